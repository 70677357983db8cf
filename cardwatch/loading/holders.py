"""Load and join cardholder master data: cards, accounts and clients."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
)

from cardwatch.functions.money import TOTAL_TYPE, sum_successful_amount
from cardwatch.operators.groups import Sampler, salted_lookup
from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import fits_broadcast
from cardwatch.sources.warehouse import Warehouse, overwrite
from cardwatch.tables import ACCOUNTS, CARDS, CLIENTS, Table

MAX_TEXT_LENGTH = 128
HOLDER_TABLES = (CARDS, ACCOUNTS, CLIENTS)


def get_rejected_rows_table(table: Table) -> Table:
    """Return the table that stores the rejected rows of a holder table."""
    return Table(f"refused_{table.name}", table.columns)


def seed_holders(
    warehouse: Warehouse, cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Overwrite the three holder tables in one commit, rejecting rows with overlong strings.

    Returns the loaded and rejected row counts for each table.
    """
    changes = []
    for table, df in zip(HOLDER_TABLES, (cards, accounts, clients), strict=True):
        lengths = [
            length(name)
            for name, data_type in table.columns.items()
            if data_type == "string"
        ]
        is_within_limit = greatest(lit(0), *lengths) <= MAX_TEXT_LENGTH
        changes.append(overwrite(table, df.where(is_within_limit)))
        changes.append(
            overwrite(get_rejected_rows_table(table), df.where(~is_within_limit))
        )
    warehouse.commit(*changes)

    def count_rows(table: Table) -> DataFrame:
        loaded = warehouse.read(table).select(lit(True).alias("loaded"))
        rejected = warehouse.read(get_rejected_rows_table(table)).select(lit(False))
        return loaded.union(rejected).select(
            lit(table.name).alias("table_name"),
            count_if("loaded").alias("rows_loaded"),
            count_if(~col("loaded")).alias("rows_refused"),
        )

    return reduce(DataFrame.union, map(count_rows, HOLDER_TABLES))


def _join_account_owners(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    account_details = accounts.select(
        "account", "valid_to", col("client").alias("client_id")
    )
    owners = clients.select("client_id", "passport_num", "passport_valid_to")
    return lookup(account_details, owners, "client_id", "inner")


def build_card_holders(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row per card that has a matching account and client.

    Columns: ``card_num``, ``account`` and its ``valid_to``, ``client_id``, ``passport`` and
    ``passport_valid_to``. Names and phones are left out to keep the join with the facts narrow.
    """
    account_owners = _join_account_owners(accounts, clients).withColumnRenamed(
        "passport_num", "passport"
    )
    return lookup(
        cards.select("card_num", "account"), account_owners, "account", "inner"
    )


def with_block_dates(holders: DataFrame, blocked_passports: DataFrame) -> DataFrame:
    """Add ``blocked_on``, the date the holder's passport was blocked, or null if it was not."""
    block_dates = blocked_passports.select("passport_num", "entry_dt").toDF(
        "passport", "blocked_on"
    )
    return lookup(holders, block_dates, "passport")


def with_holder(
    transactions: DataFrame,
    holders: DataFrame,
    how: str = "left",
    sampler: Sampler | None = None,
) -> DataFrame:
    """Join transactions on ``card_num`` to ``holders``, which must have at most one row per card.

    ``holders`` is therefore bounded by one master data record per card. Spark would estimate its
    size as the product of the source tables and shuffle the facts before runtime statistics are
    available, so it is broadcast if the master data is within the session's broadcast threshold.
    Otherwise a salted shuffle join spreads the rows of hot cards across tasks.
    """
    if fits_broadcast(holders):
        return lookup(transactions, broadcast(holders), "card_num", how)
    return salted_lookup(transactions, holders, "card_num", how, sampler)


def build_client_portfolios(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return every client with their accounts, cards and per-card activity, if any.

    An outer join from clients to accounts could not split a skewed client's partition. Instead,
    join cards to accounts and clients, then union accounts with no cards and clients with no accounts.
    """
    account_owners = _join_account_owners(accounts, clients).drop("passport_valid_to")
    card_activity = transactions.groupBy("card_num").agg(
        count("*").alias("operations"),
        sum_successful_amount(),
        F.max("transaction_date").alias("last_used"),
    )
    card_holders = lookup(
        cards.select("card_num", "account"), account_owners, "account", "inner"
    )
    owner_ids = accounts.select(col("client").alias("client_id")).distinct()
    portfolio_dfs = [
        card_holders.join(card_activity, "card_num", "left"),
        account_owners.join(cards.select("account").distinct(), "account", "left_anti"),
        clients.select("client_id", "passport_num").join(
            owner_ids, "client_id", "left_anti"
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), portfolio_dfs
    ).select(
        "client_id",
        "account",
        "card_num",
        "passport_num",
        "valid_to",
        coalesce("operations", lit(0)).alias("operations"),
        coalesce("success_amount", lit(0)).cast(TOTAL_TYPE).alias("success_amount"),
        "last_used",
    )
