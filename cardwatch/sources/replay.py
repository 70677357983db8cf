"""Replay captured data as it originally arrived, to rebuild a warehouse or backtest a stream."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from cardwatch.functions.clock import to_calendar_date
from cardwatch.operators.calendar import distinct_days
from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.session import run_concurrently
from cardwatch.sources.file_tasks import write_files
from cardwatch.sources.landing import NUMBERED_PART_PREFIX, Landing, encode_entry_name
from cardwatch.sources.scratch import materialize


def drop_text_files(
    landing: Landing, lines: DataFrame, piece_lines: int = 100_000
) -> None:
    """Write captured text files (``file_name``, ``line_no``, ``line_text``) to a landing directory.

    Files longer than ``piece_lines`` lines are split into parts written by multiple tasks, so no
    task collects more lines than that. A file's parts become visible atomically. Lines missing
    from the capture are written as blank lines to preserve line numbers.
    """
    first_line = (col("line_no") - pmod(col("line_no") - 1, piece_lines)).alias(
        "first_line"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    parts = lines.groupBy("file_name", first_line).agg(sorted_lines.alias("lines"))
    is_single_part = bool_and(col("line_no").between(1, piece_lines)).alias("is_short")
    files = lines.groupBy("file_name").agg(is_single_part)

    def format_line(line, index):
        expected_line_no = coalesce(
            get("lines", index - 1)["line_no"] + 1, col("first_line")
        )
        missing_count = (line["line_no"] - expected_line_no).cast("int")
        return concat(
            repeat(lit("\r\n"), missing_count), line["line_text"], lit("\r\n")
        )

    # Readers strip a leading BOM, so prepend one to each later part to preserve any BOM in the data.
    bom = when(col("first_line") != 1, "\ufeff")
    entry = encode_entry_name("file_name")
    staging_dir = landing.folder.new_name("_pieces-")
    part_path = format_string(
        f"{staging_dir}/%s/{NUMBERED_PART_PREFIX}%d", entry, "first_line"
    )
    output_files = lookup(parts, materialize_dimension(files), "file_name").select(
        when(col("is_short"), entry).otherwise(part_path).alias("path"),
        concat_ws("", bom, transform("lines", format_line))
        .cast("binary")
        .alias("content"),
    )
    landing.folder.create()
    write_files(output_files, landing.folder.uri)
    for name in landing.folder.names(staging_dir):
        landing.folder.rename(f"{staging_dir}/{name}", name)
    landing.folder.remove(staging_dir)


def drop_workbooks(landing: Landing, files: DataFrame) -> None:
    """Write captured workbooks (``file_name``, ``file_bytes``) to a landing directory."""
    landing.folder.create()
    output_files = files.select(encode_entry_name("file_name"), "file_bytes").toDF(
        "path", "content"
    )
    write_files(output_files, landing.folder.uri)


def drop_files(landing: Landing, lines: DataFrame, workbooks: DataFrame) -> None:
    """Write captured text files and workbooks to a landing directory concurrently."""
    writers = [
        partial(drop_text_files, landing, lines),
        partial(drop_workbooks, landing, workbooks),
    ]
    run_concurrently(landing.spark, writers)


def with_file_arrival(lines: DataFrame) -> DataFrame:
    """Set each captured line's ``arrived_at`` to the latest arrival time within its file."""
    arrivals = materialize(
        lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    )
    return lookup(lines.drop("arrived_at"), arrivals, "file_name", "inner")


def split_into_deliveries(
    df: DataFrame, arrival_column: str, max_batches: int
) -> list[DataFrame]:
    """Split rows into at most ``max_batches`` batches covering consecutive arrival date ranges."""
    days = distinct_days(df, arrival_column)
    boundaries = sorted({len(days) * i // max_batches for i in range(max_batches + 1)})
    day = to_calendar_date(arrival_column)
    return [
        df.where(day.between(days[start], days[end - 1]))
        for start, end in pairwise(boundaries)
    ]
