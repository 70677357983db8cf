"""Source tables stored as ``<name>.parquet`` in one folder, and shared derived DataFrames."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwatch import tables
from cardwatch.loading.blacklist import plan_blacklist_merge, get_earliest_entries
from cardwatch.loading.holders import (
    HOLDER_TABLES,
    build_card_holders,
    with_block_dates,
)
from cardwatch.loading.terminals import get_current_cities
from cardwatch.operators.groups import Sampler
from cardwatch.operators.joins import lookup
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes
from cardwatch.rules.detection import (
    to_report_events,
    flag_transactions,
    join_key_sampler,
    person_sampler,
    operations_with_holder,
    explode_rule_hits,
    materialize_holders,
)
from cardwatch.rules.verdicts import get_latest_verdicts
from cardwatch.sources.landing import Landing
from cardwatch.sources.scratch import materialize, new_scratch_path
from cardwatch.sources.warehouse import Warehouse
from cardwatch.tables import Table

# Default report timestamp for jobs that are not given one.
REPORT_DT = datetime(2024, 4, 4, 6)


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``, defaulting to an empty one in the shared scratch folder."""
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def create_landing(spark: SparkSession) -> Landing:
    """Create an empty landing folder in the shared scratch folder."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    landing.folder.create()
    return landing


@dataclass(frozen=True)
class Dataset:
    """Source tables in ``folder``. If ``until`` is set, feeds are read as of that day's end."""

    spark: SparkSession
    folder: str
    until: date | None = None

    def path(self, table: Table) -> str:
        """Return the path to a table's Parquet file or folder."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table, delivery_date_col: str | None = None) -> DataFrame:
        """Read a table with its schema, filtering ``delivery_date_col <= until`` if both are set."""
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        if self.until and delivery_date_col:
            return df.where(col(delivery_date_col) <= self.until)
        return df

    @property
    def transactions(self) -> DataFrame:
        """All delivered transactions."""
        return self.read(tables.CARD_TRANSACTIONS, "load_dt")

    @property
    def blacklist(self) -> DataFrame:
        """The daily lists of blocked passports."""
        return self.read(tables.PASSPORT_BLACKLIST, "load_dt")

    @property
    def snapshots(self) -> DataFrame:
        """The daily terminal snapshots."""
        return self.read(tables.TERMINAL_SNAPSHOTS, "effective_from")

    @property
    def clients(self) -> DataFrame:
        """The client records."""
        return self.read(tables.CLIENTS)

    @property
    def master_data(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Cards, accounts and clients."""
        return self.read(tables.CARDS), self.read(tables.ACCOUNTS), self.clients

    @property
    def lines(self) -> DataFrame:
        """The landing folder's text files, one row per line."""
        return self.read(tables.TRANSACTION_LINES)

    @property
    def workbooks(self) -> DataFrame:
        """The landing folder's workbooks."""
        return self.read(tables.WORKBOOK_FILES)

    @property
    def verdicts(self) -> DataFrame:
        """The latest verdict for each reviewed transaction ID."""
        return get_latest_verdicts(self.read(tables.CASE_VERDICTS))

    @property
    def holders(self) -> DataFrame:
        """Cards joined to their account and client."""
        return build_card_holders(*self.master_data)

    @property
    def screened_holders(self) -> DataFrame:
        """Cardholders with their passport's block date, if any."""
        return with_block_dates(self.holders, get_earliest_entries(self.blacklist))

    @property
    def cities(self) -> DataFrame:
        """Each terminal's latest city."""
        return get_current_cities(self.snapshots)

    @cached_property
    def _persons(self) -> DataFrame:
        return materialize(self.holders.select("card_num", "client_id", "passport"))

    @property
    def operations(self) -> DataFrame:
        """Transactions joined to their cardholder, limited to rows with a timestamp and passport."""
        return operations_with_holder(self.transactions, self._persons)

    @property
    def sampler(self) -> Sampler:
        """A sampler for ``operations`` that avoids computing the full DataFrame."""
        return person_sampler(self.transactions, self._persons)

    @property
    def located_operations(self) -> DataFrame:
        """``operations`` enriched with each terminal's latest city."""
        return lookup(self.operations, self.cities, "terminal")

    def located_operations_of(self, passports: DataFrame) -> DataFrame:
        """Return ``located_operations`` for ``passports``, filtering by card before the joins."""
        holders = materialize(lookup(self._persons, passports, "passport", "left_semi"))
        candidates, _ = split_by_key_hashes(
            self.transactions, ["card_num"], key_hashes(holders, ["card_num"])
        )
        return lookup(
            operations_with_holder(candidates, holders), self.cities, "terminal"
        )

    @property
    def flagged(self) -> DataFrame:
        """All transactions with a flag for each of the four fraud rules."""
        return flag_transactions(self.transactions, self.screened_holders, self.cities)

    @cached_property
    def _rule_dimensions(self) -> tuple[DataFrame, DataFrame]:
        return materialize_holders(self.screened_holders), self.cities

    @cached_property
    def key_sampler(self) -> Sampler:
        """A sampler for detecting hot join keys in the transactions, reusable for any subset."""
        _, cities = self._rule_dimensions
        return join_key_sampler(self.transactions, cities)

    def events_in(
        self,
        transactions: DataFrame,
        report_dt: datetime,
        key_sampler: Sampler | None = None,
    ) -> DataFrame:
        """Apply the four fraud rules to ``transactions`` and return the report events.

        The cardholder and city dimensions are computed on the first call and reused afterwards.
        """
        operations = transactions.select(*tables.OPERATION_COLUMNS)
        holders, cities = self._rule_dimensions
        flagged = flag_transactions(
            operations, holders, cities, holders_stored=True, key_sampler=key_sampler
        )
        return to_report_events(explode_rule_hits(flagged), self.clients, report_dt)

    def hand_history_to(self, warehouse: Warehouse) -> None:
        """Bootstrap a warehouse from the master data and feed history without copying the files."""
        for table in HOLDER_TABLES:
            if not warehouse.exists(table):
                warehouse.adopt(table, self.path(table))
        warehouse.adopt(tables.TRANSACTION_FACTS, self.path(tables.CARD_TRANSACTIONS))
        warehouse.adopt(tables.TERMINAL_SNAPSHOTS, self.path(tables.TERMINAL_SNAPSHOTS))
        warehouse.commit(plan_blacklist_merge(warehouse, self.blacklist))
