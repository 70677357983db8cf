"""Load transaction files that may be redelivered under the same name, with columns in any order.

A delivery is the set of lines sharing a ``file_name``, arrival time and ``channel``. Its header
defines the column order. The first valid, non-empty delivery of a file name is loaded. An earlier
invalid delivery is quarantined until the next one replaces it. Later deliveries are not loaded,
but can be compared with the loaded one to detect new or corrected transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from cardwatch.functions.money import TOTAL_TYPE, total
from cardwatch.loading.lines import (
    LOADED,
    cast_and_validate_fields,
    header_names,
    in_transaction_file,
    is_valid_line,
    split_lines,
)
from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse, append, create, overwrite
from cardwatch.tables import OPERATION_COLUMNS, TIMESTAMP, Table, string_columns

FAILED = "failed"
EMPTY = "empty"
ALREADY_LOADED = "already_loaded"

_DELIVERY_KEY = ["file_name", "arrived_at"]
_DELIVERY_ID_COLUMNS = {"file_name": "string", "delivery_no": "int"}

DELIVERED_FACTS = Table(
    "delivered_facts",
    {**_DELIVERY_ID_COLUMNS, "line_no": "bigint", **OPERATION_COLUMNS},
    "transaction_date",
)
DELIVERY_LOG = Table(
    "delivery_log",
    {
        **_DELIVERY_ID_COLUMNS,
        "arrived_at": TIMESTAMP,
        **string_columns("channel", "outcome", "fault"),
        "data_lines": "bigint",
        "amount": TOTAL_TYPE,
    },
)
HELD_BACK_LINES = Table(
    "held_back_lines",
    {**_DELIVERY_ID_COLUMNS, "line_no": "bigint", "line_text": "string"},
)
REUSED_NAMES = Table(
    "reused_names",
    {
        **_DELIVERY_ID_COLUMNS,
        "arrived_at": TIMESTAMP,
        "loaded_no": "int",
        "data_lines": "bigint",
        "finding": "string",
        "rows_added": "bigint",
        "rows_dropped": "bigint",
        "amount_change": TOTAL_TYPE,
    },
)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each delivery's ``header_width`` and, if the header is valid, its ``field_places``."""
    column_names = col("names")
    appears_once = [
        size(column_names) - size(array_remove(column_names, name)) == 1
        for name in OPERATION_COLUMNS
    ]
    positions = array(
        *(
            array_position(column_names, name).cast("int") - 1
            for name in OPERATION_COLUMNS
        )
    )
    return (
        lines.where(in_transaction_file())
        .select(*_DELIVERY_KEY, header_names().alias("names"))
        .distinct()
        .groupBy(_DELIVERY_KEY)
        .agg(F.max(column_names).alias("names"))
        .select(
            *_DELIVERY_KEY,
            size(column_names).alias("header_width"),
            when(least(*appears_once), positions).alias("field_places"),
        )
    )


def _validate_delivery_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse and validate the data lines of the deliveries in ``headers``, adding a ``verdict``."""
    lines_with_headers = lookup(lines, headers, _DELIVERY_KEY, "inner")
    raw_fields = split_lines(
        lines_with_headers, col("field_places"), col("header_width")
    )
    return cast_and_validate_fields(raw_fields).select(
        *_DELIVERY_KEY, "line_no", "verdict", *OPERATION_COLUMNS
    )


def _summarize_deliveries(headers: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each delivery's ``data_lines`` count, total ``amount`` and first ``fault``, if any."""
    verdict_stats = validated.groupBy(*_DELIVERY_KEY, "verdict").agg(
        count("*").alias("lines"),
        F.min("line_no").alias("line_no"),
        total("amount").alias("sum"),
    )
    error_message = format_string("%s in line %d", "verdict", "line_no")
    first_error = min_by(error_message, when(~is_valid_line(), col("line_no")))
    header_error = when(bool_or(isnull("field_places")), "bad_header")
    return (
        headers.join(verdict_stats, _DELIVERY_KEY, "left")
        .groupBy(_DELIVERY_KEY)
        .agg(
            coalesce(F.sum("lines"), lit(0)).alias("data_lines"),
            total("sum").alias("amount"),
            coalesce(header_error, first_error).alias("fault"),
        )
    )


def _with_outcomes(deliveries: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``delivery_no``, continuing each file name's sequence from the log."""
    history = delivery_log.groupBy("file_name").agg(
        F.max("delivery_no").alias("logged"),
        bool_or(col("outcome") == LOADED).alias("loaded"),
    )
    arrival_window = Window.partitionBy("file_name").orderBy("arrived_at")
    is_loadable = isnull("fault") & (col("data_lines") > 0)
    has_prior_loadable = bool_or(is_loadable).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        when(col("loaded") | has_prior_loadable, ALREADY_LOADED)
        .when(isnotnull("fault"), FAILED)
        .when(is_loadable, LOADED)
        .otherwise(EMPTY)
    )
    delivery_no = coalesce("logged", lit(0)) + row_number().over(arrival_window)
    with_history = deliveries.join(history, "file_name", "left")
    return with_history.withColumns({"delivery_no": delivery_no, "outcome": outcome})


def load_deliveries(warehouse: Warehouse, lines: DataFrame, channel: str) -> None:
    """Log each new delivery in ``lines`` and load the eligible ones.

    Deliveries of the same file name are ordered by call, then by arrival time within a call.
    All changes are written in a single commit, so the call is idempotent.
    """
    delivery_log = warehouse.read(DELIVERY_LOG)
    channel_log = delivery_log.where(col("channel") == channel)
    headers = materialize(
        _parse_headers(lines).join(channel_log, _DELIVERY_KEY, "left_anti")
    )
    if headers.isEmpty():
        warehouse.commit(*map(create, (DELIVERED_FACTS, DELIVERY_LOG, HELD_BACK_LINES)))
        return
    validated = materialize(_validate_delivery_lines(lines, headers))
    outcomes = _with_outcomes(
        _summarize_deliveries(headers, validated), delivery_log
    ).withColumn("channel", lit(channel))
    latest_delivery_no = F.max("delivery_no").over(Window.partitionBy("file_name"))
    deliveries = materialize(
        outcomes.withColumn("is_latest", col("delivery_no") == latest_delivery_no)
    )

    def get_delivery_lines(df: DataFrame, selected_deliveries: DataFrame) -> DataFrame:
        return lookup(
            df,
            selected_deliveries.select(*_DELIVERY_KEY, "delivery_no"),
            _DELIVERY_KEY,
            "inner",
        )

    failed = deliveries.where(col("is_latest") & (col("outcome") == FAILED))
    file_names = deliveries.select("file_name")
    still_quarantined = lookup(
        warehouse.read(HELD_BACK_LINES), file_names, "file_name", "left_anti"
    )
    warehouse.commit(
        append(
            DELIVERED_FACTS,
            get_delivery_lines(validated, deliveries.where(col("outcome") == LOADED)),
        ),
        append(DELIVERY_LOG, deliveries),
        overwrite(
            HELD_BACK_LINES,
            still_quarantined.union(
                get_delivery_lines(lines, failed)[still_quarantined.columns]
            ),
        ),
    )


def audit_reused_names(warehouse: Warehouse, lines: DataFrame, channel: str) -> None:
    """Record, once per logged redelivery in ``lines``, how it differs from the loaded delivery.

    Typed rows are compared as multisets, so row order and formatting are ignored and a corrected
    row counts as both added and dropped. Invalid deliveries are not compared.
    """
    delivery_log = warehouse.read(DELIVERY_LOG)
    loaded_deliveries = delivery_log.where(col("outcome") == LOADED).selectExpr(
        "file_name",
        "delivery_no loaded_no",
        "data_lines loaded_lines",
        "amount loaded_amount",
    )
    redeliveries = materialize(
        delivery_log.where(
            (col("outcome") == ALREADY_LOADED) & (col("channel") == channel)
        )
        .join(warehouse.read(REUSED_NAMES), list(_DELIVERY_ID_COLUMNS), "left_anti")
        .join(_parse_headers(lines), _DELIVERY_KEY)
        .join(loaded_deliveries, "file_name")
    )
    valid_redeliveries = redeliveries.where(isnull("fault")).select(
        *_DELIVERY_KEY, "header_width", "field_places"
    )
    row_struct = struct(*OPERATION_COLUMNS).alias("row")
    loaded_facts = lookup(
        warehouse.read(DELIVERED_FACTS),
        valid_redeliveries[["file_name"]],
        "file_name",
        "left_semi",
    )
    loaded_counts = loaded_facts.groupBy("file_name", row_struct).agg(
        count("*").alias("before")
    )
    incoming_counts = (
        _validate_delivery_lines(lines, valid_redeliveries)
        .groupBy(*_DELIVERY_KEY, row_struct)
        .agg(count("*").alias("now"))
    )
    matches_by_delivery = incoming_counts.join(
        loaded_counts, ["file_name", "row"]
    ).groupBy(_DELIVERY_KEY)
    overlaps = materialize_dimension(
        matches_by_delivery.agg(F.sum(least("now", "before")).alias("shared"))
    )

    is_valid = isnull("fault")
    shared_count = when(is_valid, coalesce("shared", lit(0)))
    rows_added = col("data_lines") - shared_count
    rows_dropped = col("loaded_lines") - shared_count
    diff_status = when(rows_added + rows_dropped > 0, "changed").otherwise("repeat")
    audit_columns = {
        "finding": when(is_valid, diff_status).otherwise("faulty"),
        "rows_added": rows_added,
        "rows_dropped": rows_dropped,
        "amount_change": when(is_valid, col("amount") - col("loaded_amount")).cast(
            TOTAL_TYPE
        ),
    }
    audit_results = redeliveries.join(overlaps, _DELIVERY_KEY, "left").withColumns(
        audit_columns
    )
    warehouse.commit(append(REUSED_NAMES, audit_results))
