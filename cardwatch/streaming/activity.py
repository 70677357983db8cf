"""Streaming aggregations of on-time transactions: rejects per terminal and sessions per card."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    window,
)

from cardwatch.functions.clock import to_calendar_date, timestamp_ntz_literal
from cardwatch.functions.money import AMOUNT_TYPE, TOTAL_TYPE, is_reject, total
from cardwatch.operators.joins import lookup
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes
from cardwatch.reports.activity import (
    SESSION_GAP,
    merge_card_sessions,
    build_card_session_fragments,
)
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import (
    Change,
    Warehouse,
    append,
    overwrite,
    overwrite_days,
)
from cardwatch.streaming.job import StreamJob
from cardwatch.streaming.lateness import is_late, compute_watermark
from cardwatch.tables import TIMESTAMP, Table

_COUNT_COLUMNS = {"operations": "bigint", "rejects": "bigint"}
REJECT_WINDOWS = Table(
    "reject_windows",
    {
        "terminal": "string",
        "window_start": TIMESTAMP,
        **_COUNT_COLUMNS,
        "reject_amount": TOTAL_TYPE,
    },
)
RECENT_OUTCOMES = Table(
    "recent_outcomes",
    {
        "terminal": "string",
        "transaction_date": TIMESTAMP,
        "rejected": "boolean",
        "amount": AMOUNT_TYPE,
    },
    day_column="transaction_date",
)
_WINDOW_KEYS = ["terminal", "window_start"]
_SESSION_COLUMNS = {
    "card_num": "string",
    "started_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
    **_COUNT_COLUMNS,
    "success_amount": TOTAL_TYPE,
}
CLOSED_SESSIONS = Table("closed_sessions", _SESSION_COLUMNS)
OPEN_SESSIONS = Table("open_sessions", _SESSION_COLUMNS)


class RejectBursts(StreamJob):
    """Counts transactions per terminal in sliding windows and stores windows with many rejects.

    A window is appended again on every update, so a burst is visible immediately rather than after
    the grace period. Only rejects are counted across all windows; other transactions are counted
    just in the few windows that reach ``min_rejects``. A state table retains the days that can
    still overlap the windows of an on-time row.
    """

    name = "reject_bursts"
    rereads_batches = True

    def __init__(
        self,
        warehouse: Warehouse,
        window_duration: str = "20 minutes",
        slide_duration: str = "5 minutes",
        min_rejects: int = 5,
    ):
        super().__init__(warehouse)
        self._length = window_duration
        self._slide = slide_duration
        self._min_rejects = min_rejects

    def transform(self, stream: DataFrame) -> DataFrame:
        on_time_df = stream.where(~is_late() & isnotnull("terminal"))
        outcome_columns = {
            "rejected": is_reject(),
            "amount": when(is_reject(), col("amount")),
        }
        return on_time_df.withColumns(outcome_columns).select(
            *RECENT_OUTCOMES.columns, "load_dt"
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        windowed = df.select("*", window("transaction_date", self._length, self._slide))
        return windowed.withColumn("window_start", col("window.start")).drop("window")

    def _changed_windows(self, df: DataFrame) -> DataFrame:
        """Aggregate the windows that meet the reject threshold and contain an ``is_new`` row."""
        reject_counts = (
            self._in_windows(df.where("rejected")).groupBy(_WINDOW_KEYS).count()
        )
        candidates = materialize(
            reject_counts.where(col("count") >= self._min_rejects).select(_WINDOW_KEYS)
        )
        prefiltered, _ = split_by_key_hashes(
            df, ["terminal"], key_hashes(candidates, ["terminal"])
        )
        grouped = lookup(
            self._in_windows(prefiltered), candidates, _WINDOW_KEYS, "left_semi"
        ).groupBy(_WINDOW_KEYS)
        return grouped.agg(
            count("*").alias("operations"),
            count_if("rejected").alias("rejects"),
            total("amount").alias("reject_amount"),
            bool_or("is_new").alias("has_changed"),
        ).where("has_changed")

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        watermark = compute_watermark(batch)
        if watermark is None:
            return []
        cutoff_expr = to_calendar_date(
            timestamp_ntz_literal(watermark) - lit(self._length).cast("interval")
        )
        [cutoff_day] = (
            self.warehouse.spark.range(1, numPartitions=1).select(cutoff_expr).first()
        )
        expired_days = [
            day for day in self.warehouse.days(RECENT_OUTCOMES) if day < cutoff_day
        ]
        new_df = batch.drop("load_dt").withColumn("is_new", lit(True))
        existing_df = self.warehouse.read(RECENT_OUTCOMES).withColumn(
            "is_new", lit(False)
        )
        recent_df = batch.where(to_calendar_date("transaction_date") >= cutoff_day)
        return [
            append(
                REJECT_WINDOWS, self._changed_windows(existing_df.unionByName(new_df))
            ),
            overwrite_days(RECENT_OUTCOMES, recent_df, expired_days),
        ]

    def bursts(self) -> DataFrame:
        """Return each stored window's latest counts where over half the transactions were rejected."""
        latest = F.max(struct(*_COUNT_COLUMNS, "reject_amount")).alias("latest")
        return (
            self.warehouse.read(REJECT_WINDOWS)
            .groupBy("terminal", "window_start")
            .agg(latest)
            .select("terminal", "window_start", "latest.*")
            .where(2 * col("rejects") > col("operations"))
        )


class CardSessions(StreamJob):
    """Sessionizes transactions per card, closing a session once no on-time row can extend it.

    Open sessions are stored in a table so they can be queried at any time; ``session_window``
    would not emit them until the grace period ends.
    """

    name = "card_sessions"
    rereads_batches = True

    def __init__(self, warehouse: Warehouse, gap: timedelta = SESSION_GAP):
        super().__init__(warehouse)
        self._gap = gap

    def transform(self, stream: DataFrame) -> DataFrame:
        required_columns = [
            "card_num",
            "transaction_date",
            "amount",
            "oper_result",
            "load_dt",
        ]
        return stream.where(~is_late()).select(required_columns)

    def process(self, batch: DataFrame, progress: dict) -> list[Change]:
        watermark = compute_watermark(batch)
        if watermark is None:
            return []
        fragments = self.warehouse.read(OPEN_SESSIONS).unionByName(
            build_card_session_fragments(batch, self._gap)
        )
        sessions = materialize(merge_card_sessions(fragments, self._gap))
        is_closed = col("ended_at") < timestamp_ntz_literal(watermark - self._gap)
        return [
            append(CLOSED_SESSIONS, sessions.where(is_closed)),
            overwrite(OPEN_SESSIONS, sessions.where(~is_closed)),
        ]

    def sessions(self) -> DataFrame:
        """Return all closed and open sessions."""
        return self.warehouse.read(CLOSED_SESSIONS).union(
            self.warehouse.read(OPEN_SESSIONS)
        )
