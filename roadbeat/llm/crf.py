"""A linear-chain conditional random field (CRF) for word-level language identification.

Arrays indexed by label and word have shape ``(n_labels, n_words)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadbeat.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    mix64,
)
from roadbeat.llm.words import split_words

FEATURE_BITS = 17
LANE_WORDS = 64
EPOCHS = 3
PASSAGES_PER_STEP = 256
PASSAGES_PER_CHAIN = 8
MIN_STEPS = 24
LEARNING_RATE = 0.15
TRANSITION_RATE = 0.5


class WordCodePoints(NamedTuple):
    """The code points of each word's lowercased letters, with a 0 delimiter before each word and after the last."""

    points: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordCodePoints:
        joined = pc.binary_join(
            list_array(pc.utf8_lower(words), np.array([0, len(words)])), " "
        )[0].as_py()
        code_points = np.frombuffer(
            (f" {joined} " if len(words) else " ").encode("utf-32-le"), "<u4"
        )
        code_points = code_points[
            (code_points == ord(" ")) | np.char.isalpha(code_points.view("<U1"))
        ].astype(np.uint64)
        boundaries = np.flatnonzero(code_points == ord(" "))
        code_points[boundaries] = 0
        return cls(code_points, boundaries)

    def hashes(self) -> np.ndarray:
        positions = ranges(0, np.diff(self.borders)).astype(np.uint64)
        return np.add.reduceat(
            mix64(self.points[:-1] + positions * GOLDEN_GAMMA), self.borders[:-1]
        )


class WordSequences(NamedTuple):
    """Each text's words that contain letters, as indices into ``letters`` and word positions within the text."""

    letters: WordCodePoints
    codes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSequences:
        words = split_words(texts)
        letters = WordCodePoints.of(words.distinct)
        has_letters = (np.diff(letters.borders) > 1)[words.codes]
        return cls(
            letters,
            words.codes[has_letters],
            ranges(0, np.diff(words.offsets))[has_letters],
            lengths_to_offsets(has_letters)[words.offsets],
        )


class Lexicon(NamedTuple):
    """Sorted hashes of the words seen more than twice in training, each with an entry summarizing its labels."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, sequences: WordSequences, labels: np.ndarray, n_labels: int) -> Lexicon:
        hashes, hash_indices = np.unique(
            sequences.letters.hashes(), return_inverse=True
        )
        pairs, counts = np.unique(
            hash_indices[sequences.codes] * n_labels + labels, return_counts=True
        )
        word_ids, label_ids = np.divmod(pairs, n_labels)
        top_count_and_label = np.zeros(len(hashes), np.int64)
        np.maximum.at(top_count_and_label, word_ids, counts * n_labels + label_ids)
        totals = np.bincount(word_ids, counts, len(hashes))
        is_frequent = totals > 2
        # An entry encodes the word's most frequent label and its relative frequency, rounded down to quarters.
        top_counts, top_labels = np.divmod(top_count_and_label[is_frequent], n_labels)
        return cls(
            hashes[is_frequent],
            (1 + 5 * top_labels + 4 * top_counts // totals[is_frequent]).astype(
                np.uint64
            ),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros_like(hashes)
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return self.entries[indices] * (self.hashes[indices] == hashes)


class Features:
    """Hashed word features: character 1- to 3-grams, 3- and 4-letter affixes, and the lexicon entry."""

    def __init__(self, letters: WordCodePoints, lexicon: Lexicon) -> None:
        size = len(letters.points) - 1
        self._borders = letters.borders
        padded = np.pad(letters.points, (0, 4))
        ngrams = [(padded[:size] + np.uint64(1)) * GOLDEN_GAMMA]
        in_word = np.ones(size, bool)
        for shift in range(1, 5):
            shifted = padded[shift : shift + size]
            in_word &= shifted > 0
            ngrams.append((ngrams[-1] + shifted * in_word) * GOLDEN_GAMMA)
        starts = self._borders[:-1]
        ends = self._borders[1:]
        prefixes = [ngrams[length][starts] for length in (3, 4)]
        suffixes = [
            ngrams[length][np.maximum(ends - length, starts)] for length in (3, 4)
        ]
        entries = mix64(lexicon.look_up(letters.hashes()))
        self._of_letters, self._of_words = (
            (np.stack(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            for hashes in (ngrams[:3], [*prefixes, *suffixes, entries])
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights per label."""
        starts = self._borders[:-1]
        return np.stack(
            [
                np.add.reduceat(row[self._of_letters].sum(0), starts)
                + row[self._of_words].sum(0)
                for row in weights
            ]
        )

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from the scores to the weights."""
        features = np.concatenate([self._of_letters.ravel(), self._of_words.ravel()])
        word_indices = np.concatenate(
            [offsets_to_row_indices(self._borders)] * len(self._of_letters)
            + [np.arange(score_grad.shape[1])] * len(self._of_words)
        )
        return np.stack(
            [
                np.bincount(features, row[word_indices], 1 << FEATURE_BITS)
                for row in score_grad
            ],
            dtype=np.float32,
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF tagger with a weight per language and hashed feature, and a transition weight per language pair."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: pa.Array, languages: list[str], seed: int = 0
    ) -> LanguageTagger:
        """Fit the tagger by maximizing the conditional likelihood with AdaGrad.

        Each passage is monolingual. Passages are shuffled and concatenated into mixed-language sequences so that the
        transition weights can be learned.
        """
        classes, labels = np.unique(np.array(languages, object), return_inverse=True)
        sequences = WordSequences.of(passages)
        model = cls(
            tuple(classes),
            Lexicon.of(
                sequences,
                labels[offsets_to_row_indices(sequences.offsets)],
                len(classes),
            ),
            np.zeros((len(classes), 1 << FEATURE_BITS), np.float32),
            np.zeros((len(classes), len(classes)), np.float32),
        )
        if len(classes) < 2:
            return model
        # Initialize self-transitions to the log-odds of staying in the same language, which AdaGrad is slow to reach.
        np.fill_diagonal(
            model.transitions,
            np.log1p(len(sequences.codes) / len(passages) * len(classes)),
        )
        rng = np.random.default_rng(seed)
        steps_per_epoch = -(-len(passages) // PASSAGES_PER_STEP)
        learning_rates = (LEARNING_RATE, TRANSITION_RATE)
        params = (model.weights, model.transitions)
        squared_grad_sums = [np.ones_like(param) for param in params]
        for _ in range(max(EPOCHS, -(-MIN_STEPS // steps_per_epoch))):
            for batch_indices in np.array_split(
                rng.permutation(len(passages)), steps_per_epoch
            ):
                grads = model.gradients(
                    WordSequences.of(passages.take(batch_indices)),
                    labels[batch_indices],
                )
                for param, squared_grad_sum, lr, grad in zip(
                    params, squared_grad_sums, learning_rates, grads
                ):
                    squared_grad_sum += grad**2
                    param += lr * grad / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, sequences: WordSequences) -> np.ndarray:
        """Return the marginal probability of each language for each word, conditioned on the full text."""
        scores = Features(sequences.letters, self.lexicon).scores(self.weights)
        return forward_backward(
            scores.take(sequences.codes, axis=1), sequences.offsets, self.transitions
        )[0]

    def gradients(
        self, passages: WordSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts over the concatenated passages."""
        offsets = np.append(
            passages.offsets[:-1:PASSAGES_PER_CHAIN], passages.offsets[-1]
        )
        features = Features(passages.letters, self.lexicon)
        scores = features.scores(self.weights)
        marginals, forward = forward_backward(
            scores.take(passages.codes, axis=1), offsets, self.transitions
        )
        one_hot = np.eye(len(scores), dtype=np.float32)[
            :, labels[offsets_to_row_indices(passages.offsets)]
        ]
        score_grad = np.stack(
            [
                np.bincount(passages.codes, row, scores.shape[1])
                for row in one_hot - marginals
            ]
        )

        next_indices = np.setdiff1d(np.arange(one_hot.shape[1]), offsets)
        factors = np.exp(self.transitions)
        prev_forward = forward[:, next_indices - 1]
        expected = factors * (
            prev_forward @ (marginals[:, next_indices] / (factors.T @ prev_forward)).T
        )
        return (
            features.gradient(score_grad),
            one_hot[:, next_indices - 1] @ one_hot[:, next_indices].T - expected,
        )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals for every word in every sequence, and the forward messages up to a per-word scale factor."""
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), -40))
    factors = np.exp(transitions)
    is_boundary = np.zeros(scores.shape[1] + 1, bool)
    is_boundary[offsets] = True
    forward = emissions * _compute_forward_messages(
        emissions, is_boundary[:-1], factors.T
    )
    joint = (
        forward
        * _compute_forward_messages(emissions[:, ::-1], is_boundary[:0:-1], factors)[
            :, ::-1
        ]
    )
    return joint / joint.sum(axis=0), forward


def _compute_forward_messages(
    emissions: np.ndarray, is_sequence_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the normalized message that each word receives from the preceding words in its sequence.

    Words are split into fixed-size lanes for vectorization, regardless of sequence length. A lane is recomputed
    until the message from the previous lane converges, so the result matches a single sequential pass.
    """
    n_labels, n_words = emissions.shape
    n_lanes = -(-n_words // LANE_WORDS)
    padding = -n_words % LANE_WORDS
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_lanes, LANE_WORDS
    )
    is_sequence_start = np.pad(is_sequence_start, (0, padding)).reshape(
        n_lanes, LANE_WORDS
    )
    uniform = emissions.dtype.type(1 / n_labels)
    messages = np.full_like(emissions, uniform)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        steps = emissions[:, stale_lanes].transpose(2, 0, 1).copy()
        message = messages[:, stale_lanes, 0]
        for step, is_start in zip(steps, is_sequence_start[stale_lanes].T):
            message[:, is_start] = uniform
            step[...], message = message, factors @ (message * step)
            message /= message.sum(axis=0)
        messages[:, stale_lanes] = steps.transpose(1, 2, 0)
        next_lanes = stale_lanes[stale_lanes + 1 < n_lanes] + 1
        message = message[:, : len(next_lanes)]
        changed = ~np.isclose(
            message, messages[:, next_lanes, 0], rtol=1e-5, atol=0
        ).all(axis=0)
        changed &= ~is_sequence_start[next_lanes, 0]
        stale_lanes = next_lanes[changed]
        messages[:, stale_lanes, 0] = message[:, changed]
    return messages.reshape(n_labels, n_lanes * LANE_WORDS)[:, :n_words]
