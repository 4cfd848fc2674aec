"""Single-pass approximate quantiles for multiple columns of a large table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadbeat.functions.numbers import as_double
from roadbeat.session import ARROW_BATCH_SETTINGS, unless_set

_ROWS_PER_RUN = 1_000_000


def approximate_quantiles(
    df: DataFrame,
    row_count: int,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float,
) -> list[list[float]]:
    """Return each column's quantiles, accurate to ``relative_error * row_count`` ranks. Values must be finite.

    Spark's quantile sketch costs microseconds per value, so on large tables each task first sorts its values in large
    chunks and downsamples them at a fixed stride. Each chunk adds a rank error of at most twice the stride, which is
    chosen so that downsampling uses half of the error budget. The sketch uses the other half.
    """
    numeric_df = df.select(*(as_double(name).alias(name) for name in columns))
    if row_count > _ROWS_PER_RUN:
        max_chunks = numeric_df.rdd.getNumPartitions() + row_count // _ROWS_PER_RUN
        if (stride := int(relative_error * row_count / (4 * max_chunks))) > 1:
            numeric_df = _downsample_by_rank(numeric_df, stride)
            relative_error = relative_error / 2
    with unless_set(df.sparkSession, ARROW_BATCH_SETTINGS):
        return numeric_df.approxQuantile(
            list(columns), list(probabilities), relative_error
        )


def _downsample_by_rank(df: DataFrame, stride: int) -> DataFrame:
    """Sort each column within chunks of rows and keep one in ``stride`` values, at evenly spaced ranks from min to max."""
    column_names = df.columns
    rows_per_chunk = _ROWS_PER_RUN

    def downsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk, chunk_size = [first_batch], first_batch.num_rows
            while (
                chunk_size < rows_per_chunk
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                chunk_size += batch.num_rows
            ranks = (
                np.linspace(0, chunk_size - 1, round(chunk_size / stride))
                .round()
                .astype(int)
            )
            yield pa.record_batch(
                [
                    np.sort(column)[ranks]
                    for column in pa.Table.from_batches(chunk).columns
                ],
                column_names,
            )

    return df.mapInArrow(downsample_batches, df.schema)
