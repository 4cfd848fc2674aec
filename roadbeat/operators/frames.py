"""Rolling means over a time window, vectorized across all rows of a partition.

This module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough that a batch's rows tend to stay in the CPU cache.
_BLOCKS_PER_BATCH = 512
_ROWS_PER_BATCH = 10_000


def with_earlier_means(
    batches: Iterator[pa.RecordBatch],
    span: int,
    block: int,
    measures: Sequence[str],
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Add the columns ``names``: the row count and the means of ``measures`` per ``point`` over ``[t - span, t)``.

    Each row is assigned to a ``_block`` of ``block`` microseconds. Rows from the ``span`` before their block are used
    only for lookback and are not emitted.
    """
    first = next(filter(len, batches), None)
    if first is None:
        return
    large_schema = pa.schema(
        field.with_type(pa.large_utf8()) if field.type == pa.utf8() else field
        for field in first.schema
    )
    (rows,) = (
        pa.Table.from_batches([first, *batches])
        .cast(large_schema)
        .combine_chunks()
        .to_batches()
    )
    output_fields = [field for field in first.schema if field.name != "_block"]
    offsets = (
        np.asarray(rows["event_time"].cast(pa.int64()))
        - np.asarray(rows["_block"]) * block
    )
    group_ids = _factorize(
        pa.array(_factorize(rows["point"]) * rows.num_rows + _factorize(rows["_block"]))
    )

    # Map several blocks onto one int64 time axis, spaced so that no window reaches into another block.
    blocks_per_batch = min(_BLOCKS_PER_BATCH, np.iinfo(np.int64).max // (block + span))
    for indices in _members(group_ids // blocks_per_batch):
        times = (
            group_ids[indices] % blocks_per_batch * (block + span) + offsets[indices]
        )
        order = times.argsort(kind="stable")
        indices, times = indices[order], times[order]
        in_block = offsets[indices] >= 0
        starts, ends = times.searchsorted(times[in_block] - span), times.searchsorted(
            times[in_block]
        )
        stats = [
            pa.array(ends - starts),
            *(
                _range_means(rows[name].take(indices), starts, ends)
                for name in measures
            ),
        ]
        output_idx = indices[in_block]
        for chunk_start in range(0, len(output_idx), _ROWS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _ROWS_PER_BATCH)
            columns = {
                field.name: rows[field.name].take(output_idx[chunk]).cast(field.type)
                for field in output_fields
            }
            yield pa.record_batch(
                columns | {name: values[chunk] for name, values in zip(names, stats)}
            )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode the values as zero-based integer codes, one per distinct value."""
    return np.asarray(values.dictionary_encode().indices, np.int64)


def _members(group_ids: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each zero-based group id."""
    indices = group_ids.astype(np.min_scalar_type(group_ids.max())).argsort(
        kind="stable"
    )
    return np.split(indices, np.bincount(group_ids).cumsum()[:-1])


def _range_means(values: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the mean of the non-null values in each range ``[start, end)``, or null if there are none."""
    counts = (
        _range_sums(np.asarray(values.is_valid()), starts, ends)
        if values.null_count
        else ends - starts
    )
    with np.errstate(invalid="ignore", over="ignore"):
        return pa.array(
            _range_sums(np.asarray(values.fill_null(0)), starts, ends) / counts,
            mask=counts == 0,
        )


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of each range. For 32-bit integers, a difference of prefix sums is exact.

    For other types, one infinite or huge value in a prefix sum would corrupt every later range. Their ranges are
    built from partial sums of power-of-two widths instead, one for each set bit of the range length.
    """
    if np.can_cast(values.dtype, np.int32):
        prefix_sums = np.concatenate([[0], values.cumsum(dtype=np.int64)])
        return prefix_sums[ends] - prefix_sums[starts]
    partials = np.asarray(values, np.float64)
    sums = np.zeros(len(starts))
    cursors = starts.copy()
    lengths = ends - starts
    for width in (1 << bit for bit in range(int(lengths.max(initial=0)).bit_length())):
        range_idx = np.flatnonzero((lengths & width) > 0)
        positions = cursors[range_idx]
        sums[range_idx] += partials[positions]
        cursors[range_idx] = positions + width
        partials = partials[:-width] + partials[width:]
    return sums
