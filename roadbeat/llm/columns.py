"""Column helpers, including a UDF wrapper for kernels that operate on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import BATCH_BYTES, split_batches

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_in_batches(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Map ``column`` to ``return_type`` in size-bounded Arrow batches, using a kernel created once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_kernel(), split_batches(batches, max_bytes))

    # The kernels are deterministic. The flag stops the optimizer from duplicating the UDF wherever its result is used.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
