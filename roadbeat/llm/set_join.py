"""Exact Jaccard similarity join over the bounded number of sets in one tile, using set-relation skipping.

Implements both skipping techniques from Wang, Qin, Lin, Zhang and Chang (2017). Each posting list is split into
blocks by set size and each block is sorted by position, so a probe skips the rest of a block at the first entry that
fails the positional filter. A set that is highly similar to the tile's pivot skips probing entirely: its overlaps are
derived from the pivot's, adjusted for the few elements in which the two differ.

Thresholds are integer percentages to avoid rounding errors in comparisons.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from roadbeat.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)

TILE_RESULT_SCHEMA = "doc_id bigint, parent bigint, n_links bigint"


def min_required_overlap(
    percent: int, size: np.ndarray | int, other_size: np.ndarray | int
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to meet the Jaccard threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


class SortedSets:
    """Sets ordered by size, with their elements encoded by ascending frequency and sorted."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        codes = pa.array(elements).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        order = np.argsort(counts, kind="stable")
        self.frequencies = counts[order]
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self.elements = np.sort(
            offsets_to_row_indices(offsets) << 32 | np.argsort(order)[codes]
        ).astype(np.int32)
        self._marks = np.zeros(len(counts), bool)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.elements[self.offsets[number] : self.offsets[number + 1]]

    def overlaps(self, number: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``number`` with each candidate, counted element by element."""
        self._marks[self[number]] = True
        is_shared = self._marks[
            self.elements[ranges(self.offsets[candidates], self.sizes[candidates])]
        ]
        self._marks[self[number]] = False
        return row_sums(is_shared, lengths_to_offsets(self.sizes[candidates]))


class BlockIndex:
    """Inverted index from prefix elements to sets, split into blocks by set size and sorted by position within each."""

    def __init__(self, sets: SortedSets, percent: int) -> None:
        self._sets = sets
        self._percent = percent
        self._stride = sets.sizes[-1] + 1
        prefix_lengths = (
            sets.sizes - min_required_overlap(percent, sets.sizes, sets.sizes) + 1
        )
        set_ids = offsets_to_row_indices(lengths_to_offsets(prefix_lengths))
        positions = ranges(0, prefix_lengths)
        keys = (
            sets.elements[sets.offsets[set_ids] + positions].astype(np.int64)
            * self._stride
            + sets.sizes[set_ids]
        )
        order = np.lexsort((positions, keys))
        self._owners = set_ids[order]
        self._starts = run_offsets(keys[order])
        self._block_keys = keys[order][self._starts[:-1]]
        self._entry_keys = (
            offsets_to_row_indices(self._starts) * self._stride + positions[order]
        )

    def candidates(self, number: int) -> np.ndarray:
        """Return the sets no larger than set ``number`` that pass the length, prefix and positional filters."""
        size = self._sets.sizes[number]
        percent = self._percent
        stride = self._stride
        min_size = -(-percent * size // 100)
        base_keys = self._sets[number][: size - min_size + 1].astype(np.int64) * stride
        max_sizes = np.minimum(
            (size - np.arange(len(base_keys))) * (100 + percent) // percent - size, size
        )
        starts = self._block_keys.searchsorted(base_keys + min_size)
        blocks = ranges(
            starts,
            np.maximum(
                self._block_keys.searchsorted(base_keys + max_sizes, "right") - starts,
                0,
            ),
        )
        sizes = self._block_keys[blocks] % stride
        ends = self._entry_keys.searchsorted(
            blocks * stride + sizes - min_required_overlap(percent, size, sizes),
            "right",
        )
        return self._owners[ranges(self._starts[blocks], ends - self._starts[blocks])]


class LabelIndex:
    """Bidirectional index between members and their labels."""

    def __init__(self, members: np.ndarray, labels: np.ndarray, n_members: int) -> None:
        codes = pa.array(labels).dictionary_encode().indices.to_numpy().astype(np.int64)
        self._labels = np.sort(members << 32 | codes).astype(np.int32)
        self._label_offsets = lengths_to_offsets(
            np.bincount(members, minlength=n_members)
        )
        self._members = np.sort(codes << 32 | members).astype(np.int32)
        self._lengths = np.bincount(codes)
        self._starts = lengths_to_offsets(self._lengths)
        self.costs = row_sums(self._lengths[self._labels], self._label_offsets)

    def counts(self, member: int) -> np.ndarray:
        """Count the labels that each member shares with ``member``. Scans ``costs[member]`` index entries."""
        labels = self._labels[
            self._label_offsets[member] : self._label_offsets[member + 1]
        ]
        return np.bincount(
            self._members[ranges(self._starts[labels], self._lengths[labels])],
            minlength=len(self.costs),
        )


class Pivot:
    """The most representative set, along with its overlap and symmetric difference with every set."""

    def __init__(self, sets: SortedSets, percent: int) -> None:
        n_sets = len(sets.sizes)
        set_ids = offsets_to_row_indices(sets.offsets)
        pivot = sets[
            np.argmax(
                row_sums(2 * sets.frequencies[sets.elements] - n_sets, sets.offsets)
            )
        ]
        pivot_pos = np.full(len(sets.frequencies), -1, np.int32)
        pivot_pos[pivot] = np.arange(len(pivot))
        pivot_pos = pivot_pos[sets.elements]
        is_missing = np.ones((n_sets, len(pivot)), bool)
        is_extra = pivot_pos < 0
        is_missing[set_ids[~is_extra], pivot_pos[~is_extra]] = False
        missing_set_ids, missing_pos = np.nonzero(is_missing)

        self._lacked = is_missing.sum(axis=1)
        self._answers = len(pivot) - self._lacked
        self.is_close = self._answers >= min_required_overlap(
            percent, len(pivot), sets.sizes
        )
        self.differences = LabelIndex(
            np.concatenate([missing_set_ids, set_ids[is_extra]]),
            np.concatenate([pivot[missing_pos], sets.elements[is_extra]]),
            n_sets,
        )

    def derived_overlaps(self, number: int) -> np.ndarray:
        """Derive a set's overlaps from the pivot's: subtract its missing elements and add shared differences."""
        return self._answers - self._lacked[number] + self.differences.counts(number)


class SkippingJoin:
    """Similarity join that finds the matches for one set at a time."""

    def __init__(self, sets: SortedSets, percent: int) -> None:
        self._sets, self._percent = sets, percent

    @cached_property
    def _pivot(self) -> Pivot:
        return Pivot(self._sets, self._percent)

    @cached_property
    def _index(self) -> BlockIndex:
        return BlockIndex(self._sets, self._percent)

    def partners(self, number: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets before set ``number`` whose Jaccard similarity to it meets the threshold."""
        sizes = self._sets.sizes
        if not self._pivot.is_close[number]:
            eligible = eligible & (
                np.bincount(self._index.candidates(number), minlength=number)[:number]
                > 0
            )
        candidates = np.flatnonzero(eligible)
        if self._pivot.differences.costs[number] <= sizes[candidates].sum():
            overlaps = self._pivot.derived_overlaps(number)[candidates]
        else:
            overlaps = self._sets.overlaps(number, candidates)
        return candidates[
            overlaps
            >= min_required_overlap(self._percent, sizes[number], sizes[candidates])
        ]


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """For each matched set in the tile, return its number of matching documents and the minimum id in its component.

    Pairs counted elsewhere are skipped: those in the same ``family``, those in the same ``block`` of a two-block tile,
    and those that share one of their ``earlier_heads``, which are counted in that head's neighbourhood.
    """
    tile = tile.sort_by("n_shingles")
    ids, families, blocks, copies = (
        tile[name].to_numpy() for name in ("doc_id", "family", "block", "copies")
    )
    join_sides = ids if tile["low_block"][0] == tile["high_block"][0] else blocks
    heads, head_offsets = flatten_lists(tile["earlier_heads"])
    head_index = LabelIndex(offsets_to_row_indices(head_offsets), heads, len(ids))
    join = SkippingJoin(SortedSets(*flatten_lists(tile["shingles"])), percent)

    parents = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for i in range(1, len(ids)):
        eligible = (families[:i] != families[i]) & (join_sides[:i] != join_sides[i])
        eligible &= head_index.counts(i)[:i] == 0
        if eligible.any() and len(matches := join.partners(i, eligible)):
            n_links[i] += copies[matches].sum()
            n_links[matches] += copies[i]
            roots = parents[matches]
            if (roots != roots[0]).any() or ids[i] < roots[0]:
                parents[np.isin(parents, np.unique(roots))] = min(ids[i], roots.min())
            parents[i] = parents[matches[0]]
    return pa.table({"doc_id": ids, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )
