"""A canonical, length-limited Huffman code for lists of token ids.

Each list is encoded as an MSB-first bitstream, padded to a byte boundary. A checkpoint stores the bit offset of
each block of ``IDS_PER_BLOCK`` ids, so blocks can be decoded independently and in parallel.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadbeat.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
    unpack_int32,
)

IDS_PER_BLOCK = 256
# The decoder reads a 32-bit window, in which up to 7 bits may precede the current code.
MAX_CODE_BITS = 25
ENCODED_SCHEMA = "n_tokens bigint, checkpoints array<bigint>, bits binary"


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg)."""
    if not 0 < max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"Codes must have 1 to {MAX_CODE_BITS} bits, and enough of them for {len(counts)} ids."
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int32)
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        merge_order = np.argsort(weights, kind="stable")
        levels.append(merge_order < len(counts))
        packages = (
            weights[merge_order][: len(merge_order) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.int32)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from ids and code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order].astype(np.int32)
        self._lengths = lengths[order].astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        self._spans = 1 << (self._width - self._lengths.astype(np.int64))
        self._left_aligned = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table that maps each bit window of the maximum code length to its first id and that id's code length."""
        return np.repeat(self._ids, self._spans), np.repeat(self._lengths, self._spans)

    def encode(self, packed_ids: pa.Array) -> pa.StructArray:
        """Encode lists of packed 32-bit ids as ``ENCODED_SCHEMA`` rows. Every id must have a code."""
        ids, offsets = flatten_lists(unpack_int32(packed_ids))
        symbols = pc.index_in(ids, pa.array(self._ids)).to_numpy()
        token_counts = np.diff(offsets)
        code_offsets = lengths_to_offsets(self._lengths[symbols])
        row_bit_offsets = code_offsets[offsets]
        row_byte_offsets = lengths_to_offsets((np.diff(row_bit_offsets) + 7) // 8)
        bit_positions = code_offsets[:-1] + np.repeat(
            8 * row_byte_offsets[:-1] - row_bit_offsets[:-1], token_counts
        )

        # Write each code into a 64-bit window aligned to the 32-bit word that contains its first bit.
        word_indices = bit_positions >> 5
        run_starts = run_offsets(word_indices)[:-1]
        word_pairs = np.bitwise_or.reduceat(
            self._left_aligned[symbols] >> (bit_positions & 31).view(np.uint64),
            run_starts,
        )
        stream = np.zeros(row_byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_indices[run_starts]] = word_pairs >> np.uint64(32)
        stream[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)

        block_rows, block_starts, _, row_block_offsets = _split_into_blocks(offsets)
        return struct_array(
            n_tokens=token_counts,
            checkpoints=list_array(
                code_offsets[block_starts] - row_bit_offsets[block_rows],
                row_block_offsets,
            ),
            bits=binary_array(stream.astype(">u4").view(np.uint8), row_byte_offsets),
        )

    def decode(self, encoded: pa.StructArray) -> pa.Array:
        """Decode ``ENCODED_SCHEMA`` rows into packed ids."""
        data, row_byte_offsets = flatten_bytes(encoded.field("bits"))
        windows = np.ndarray(
            len(data) + 1, ">u4", np.pad(data, (0, 4)), strides=(1,)
        ).astype(np.uint32)
        offsets = lengths_to_offsets(encoded.field("n_tokens").to_numpy())
        block_rows, block_starts, block_sizes, _ = _split_into_blocks(offsets)
        order = np.argsort(-block_sizes, kind="stable")
        bit_positions = (
            8 * row_byte_offsets[block_rows]
            + flatten_lists(encoded.field("checkpoints"))[0]
        )[order]
        block_starts = block_starts[order]
        active_counts = (-block_sizes[order]).searchsorted(
            -np.arange(block_sizes.max(initial=0))
        )

        (table_ids, table_lengths), ids = self._table, np.empty(offsets[-1], np.int32)
        for step, n_active in enumerate(active_counts):
            bit_positions = bit_positions[:n_active]
            window = (
                windows[bit_positions >> 3] >> (32 - self._width - (bit_positions & 7))
            ) & ((1 << self._width) - 1)
            ids[block_starts[:n_active] + step] = table_ids[window]
            bit_positions += table_lengths[window]
        return binary_array(ids, offsets)


def _split_into_blocks(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's row index, start offset and size, plus the row offsets into those block arrays."""
    blocks_per_row = -(-np.diff(offsets) // IDS_PER_BLOCK)
    row_block_offsets = lengths_to_offsets(blocks_per_row)
    block_rows = offsets_to_row_indices(row_block_offsets)
    block_starts = offsets[block_rows] + IDS_PER_BLOCK * ranges(0, blocks_per_row)
    return (
        block_rows,
        block_starts,
        np.minimum(offsets[block_rows + 1] - block_starts, IDS_PER_BLOCK),
        row_block_offsets,
    )
