"""The record of which files have been taken, so that every loader takes each just once.

A file that came in pieces has a row for each ``piece``, so one that comes late is still taken. For
any other file the piece is the empty text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, when

from cardwatch.loading.lines import header_warning, in_transaction_file, is_data_line
from cardwatch.sources.warehouse import Warehouse
from cardwatch.tables import Table, string_columns

CHUNK_KEY = ["file_name", "piece"]
STAGED_FILES = Table(
    "staged_files",
    {
        **string_columns(*CHUNK_KEY, "stamp", "digest", "remark"),
        "first_data_line": "bigint",
    },
)
FAILED_BATCHES = Table(
    "failed_batches",
    {
        **string_columns("file_name", "first_fault"),
        **dict.fromkeys(
            ["bad_lines", "first_bad_line", "first_held", "last_held"], "bigint"
        ),
    },
)


def as_whole_files(lines: DataFrame) -> DataFrame:
    """Captured lines in the form of those that are read from a landing folder."""
    return lines.withColumns({"piece": lit(""), "stamp": lit(None).cast("string")})


def build_chunk_entries(lines: DataFrame) -> DataFrame:
    """The ledger's rows for the transaction files among the lines, which give no digest."""
    own = lines.where(in_transaction_file())
    # Without texts among the aggregates, the first step can hash the lines instead of sorting them.
    kinds = own.groupBy(*CHUNK_KEY, "stamp", header_warning().alias("remark")).agg(
        F.min(when(is_data_line(), col("line_no"))).alias("first_data_line")
    )
    details = [F.min(name).alias(name) for name in kinds.columns[len(CHUNK_KEY) :]]
    return kinds.groupBy(CHUNK_KEY).agg(
        *details, lit(None).cast("string").alias("digest")
    )


def read_ledger(warehouse: Warehouse, feed: str | None = None) -> DataFrame:
    """The ledger, or one feed's part, with whether a piece is ``held_back`` in a failed batch."""
    failed = warehouse.read(FAILED_BATCHES).select(
        "file_name", "first_held", "last_held"
    )
    among_held = col("first_data_line").between(col("first_held"), col("last_held"))
    judged = warehouse.read(STAGED_FILES, feed).join(failed, "file_name", "left")
    held_back = coalesce(among_held, isnotnull("first_held")).alias("held_back")
    return judged.select(*STAGED_FILES.columns, held_back)


def match_recorded_chunks(pieces: DataFrame, recorded: DataFrame) -> DataFrame:
    """Add whether a piece ``is_known``, and if so its ``known_stamp`` and ``known_digest``.

    A file that comes whole and one that comes in pieces overlap if they have the same name.
    """
    names = recorded.groupBy("file_name").agg(
        bool_or(col("piece") == "").alias("came_whole")
    )
    same = recorded.selectExpr(
        *CHUNK_KEY, "coalesce(stamp, '') known_stamp", "digest known_digest"
    )
    overlaps = col("came_whole") | (col("piece") == "") | isnotnull("known_stamp")
    joined = pieces.join(names, "file_name", "left").join(same, CHUNK_KEY, "left")
    return joined.withColumn("is_known", isnotnull("came_whole") & overlaps).drop(
        "came_whole"
    )


def match_against_ledger(warehouse: Warehouse, pieces: DataFrame) -> DataFrame:
    """:func:`compared_with` all that was taken before and has not failed to load."""
    return match_recorded_chunks(pieces, read_ledger(warehouse).where("NOT held_back"))
