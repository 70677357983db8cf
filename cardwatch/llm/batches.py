"""Helpers for running vectorized Python over untruncated texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwatch.llm.arrays import slice_by_budget

# Working memory is a few dozen times the sum of this value and the size of the longest text.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 512


def sanitize_text(column: str | Column = "text") -> Column:
    """Prepare text for the operators: replace invalid UTF-8 and convert null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def unused_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that no existing column name equals or contains."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def _slice_columns(
    columns: Sequence[pa.Array], budget: int
) -> Iterator[list[pa.Array]]:
    def get_lengths(column: pa.Array):
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        return length_fn(column).fill_null(0).to_numpy().astype(int)

    for row_slice in slice_by_budget(
        sum(map(get_lengths, columns)) + _BYTES_PER_ROW, budget
    ):
        yield [column[row_slice] for column in columns]


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the byte size of the ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(int) + _BYTES_PER_ROW
        yield from (
            batch[row_slice] for row_slice in slice_by_budget(sizes, SLICE_BYTES)
        )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    inputs: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` receives one Arrow array per column in ``inputs`` (by default, the sanitized text)
    and returns a mapping of output column names to arrays. All other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def cast_to_field(values, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_columns(batch.flatten(), slice_bytes):
                outputs = compute(*columns)
                arrays = [cast_to_field(outputs[field.name], field) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf_args = [
        column.alias(f"input_{n}")
        for n, column in enumerate(inputs or [sanitize_text()])
    ]
    rename_map = {unused_name(df, name): name for name in output_schema.names}
    # Unpack with a generator expression; a filter on a plain projection would re-evaluate the UDF.
    unpacked = inline(
        array(arrow_udf(process_batches, output_schema)(struct(*udf_args)))
    )
    return (
        df.select("*", unpacked.alias(*rename_map))
        .drop(*output_schema.names)
        .withColumnsRenamed(rename_map)
    )
