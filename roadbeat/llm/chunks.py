"""Chunked tokenization: split texts at boundaries that no token can span, and encode each distinct chunk once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadbeat.llm.arrays import binary_array, flatten_bytes

MAX_CACHE_BYTES = 16 << 20


class ChunkedEncoder:
    """Encodes a batch of texts as packed 32-bit token ids, with an LRU cache of encoded chunks.

    ``find_splits`` returns a mask of the bytes before which a text can be split without changing its ids. ``encode``
    receives sorted chunks and returns the packed ids of each.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._cuts, self._encode = find_splits, encode
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(self._cuts(data), True)
        # Ignore splits before a text's last byte, because the lookahead byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        packed_ids, packed_offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return binary_array(
            packed_ids, packed_offsets[chunk_offsets.searchsorted(offsets)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        batch_indices = pc.index_in(self._chunks, distinct_chunks)
        is_miss = np.ones(len(distinct_chunks), bool)
        hit_indices = batch_indices.drop_null().to_numpy()
        is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)[
            pc.sort_indices(distinct_chunks.filter(is_miss))
        ]
        unordered_ids = pa.concat_arrays(
            [
                self._ids.filter(batch_indices.is_valid()),
                self._encode(distinct_chunks.take(miss_indices)),
            ]
        )
        ids = unordered_ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

        self._chunks = pa.concat_arrays(
            [distinct_chunks, self._chunks.filter(batch_indices.is_null())]
        )
        self._ids = pa.concat_arrays([ids, self._ids.filter(batch_indices.is_null())])
        capacity = (
            len(self._chunks)
            * MAX_CACHE_BYTES
            // max(1, self._chunks.nbytes + self._ids.nbytes)
        )
        self._chunks, self._ids = self._chunks[:capacity], self._ids[:capacity]
        return ids


def between_pairs(separable: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up each (previous byte, current byte) pair of ``data`` in the ``separable`` table."""
    return separable.ravel()[(np.roll(data, 1).astype(np.uint16) << 8) | data]
