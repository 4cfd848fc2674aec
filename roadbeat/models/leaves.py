"""Lookup tables for vectorized batch scoring of a fitted tree ensemble.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_PATTERN = re.compile(r"If \(feature (\d+) (.+)\)|Predict: (\S+)")
_WORD_BITS = 32
_ROWS_PER_BATCH = 512
# Cast to float32, a word with only bit n set has the biased exponent n + 127, and a zero word has exponent 0.
_BIAS, _MANTISSA_BITS = 127, 23


class LeafTable:
    """Bitmasks of the reachable leaves for each feature and bin.

    ANDing the masks of all of a row's features leaves one bit set per tree, so no tree traversal is needed.
    """

    def __init__(
        self, ensemble: GBTRegressionModel, splits: Sequence[Sequence[float] | None]
    ) -> None:
        """``splits`` holds the bin edges used in training for each feature, or None for an unbinned feature."""
        nodes = iter(_NODE_PATTERN.findall(ensemble.toDebugString))
        leaves = []
        self._last_words = []
        inf_bounds = np.full(len(splits), math.inf)
        for weight in ensemble.treeWeights:
            leaves += [
                (low, high, weight * value)
                for low, high, value in _iter_leaves(nodes, -inf_bounds, inf_bounds)
            ]
            leaves += [(inf_bounds, inf_bounds, 0.0)] * (-len(leaves) % _WORD_BITS)
            self._last_words.append(len(leaves) // _WORD_BITS - 1)
        lower_bounds, upper_bounds, values = map(np.array, zip(*leaves))
        self._values = np.pad(
            values.reshape(-1, _WORD_BITS), [(0, 0), (_BIAS, 0)]
        ).ravel()
        self._word_starts = np.arange(
            0, len(self._values), _BIAS + _WORD_BITS, np.int32
        )

        self._cuts, self._masks = [], []
        for edges, low, high in zip(splits, lower_bounds.T, upper_bounds.T):
            bin_values = np.unique(high) if edges is None else np.arange(len(edges) - 1)
            self._cuts.append(
                _to_sort_keys(
                    np.nextafter(bin_values[:-1], math.inf)
                    if edges is None
                    else edges[1:-1]
                )
            )
            is_reachable = (low < bin_values[:, None]) & (bin_values[:, None] <= high)
            self._masks.append(
                np.packbits(is_reachable, axis=1, bitorder="little").view("<u4")
            )

    def ranges(
        self, features: Sequence[pa.Array | pa.ChunkedArray]
    ) -> list[np.ndarray]:
        """Return each row's bin index for each feature."""
        return [
            edges.searchsorted(_to_sort_keys(values), side="right")
            for edges, values in zip(self._cuts, features)
        ]

    def predict(self, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        """Return the full ensemble's prediction for each row."""
        return np.concatenate(
            [np.empty(0), *(terms.sum(axis=1) for _, terms in self._terms(bin_indices))]
        )

    def squared_errors(
        self, bin_indices: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared errors after each boosting iteration."""
        sse = np.zeros(len(self._word_starts))
        for row_slice, terms in self._terms(bin_indices):
            sse += np.square(terms.cumsum(axis=1) - labels[row_slice, None]).sum(axis=0)
        return sse[self._last_words]

    def _terms(
        self, bin_indices: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and each mask word's contribution to the predictions, in CPU-cache-sized batches."""
        for start in range(0, len(bin_indices[0]), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            words = self._masks[0].take(bin_indices[0][row_slice], axis=0)
            for masks, feature_bins in zip(self._masks[1:], bin_indices[1:]):
                words &= masks.take(feature_bins[row_slice], axis=0)
            value_indices = words.astype(np.float32).view(np.int32)
            value_indices >>= _MANTISSA_BITS
            value_indices += self._word_starts
            yield row_slice, self._values.take(value_indices)


def _iter_leaves(
    nodes: Iterator[tuple[str, str, str]], low: np.ndarray, high: np.ndarray
) -> Iterator[tuple]:
    """Yield the feature bounds ``(low, high]`` and the value of each leaf of the next tree in ``nodes``."""
    feature, condition, value = next(nodes)
    if value:
        yield low, high, float(value)
        return
    is_split_feature = np.arange(len(low)) == int(feature)
    threshold = float(condition.removeprefix("<="))
    yield from _iter_leaves(
        nodes, low, np.where(is_split_feature, np.minimum(high, threshold), high)
    )
    yield from _iter_leaves(
        nodes, np.where(is_split_feature, np.maximum(low, threshold), low), high
    )


def _to_sort_keys(values: Sequence[float]) -> np.ndarray:
    """Convert doubles to integer sort keys that match MLlib's binning order, where -0.0 sorts below 0.0."""
    bits = np.asarray(values, np.float64).view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)
