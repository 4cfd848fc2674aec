"""SentencePiece encoding and decoding, without a shuffle.

An Aho-Corasick automaton over the vocabulary scans each text once. At each position, its output links give every piece
that ends there, and each piece relaxes that position's best score (Viterbi). In a unigram model, any piece may follow
any other. In a BPE model, two pieces may be adjacent only if applying BPE merges to their concatenation yields those
same two pieces. Exactly one path meets that condition, the one produced by running BPE on the whole text, so the ids
match those of the SentencePiece library.

The only exception is a literal U+2581 in the text. The library treats it as a space; this module encodes it with byte
fallback so that every text round-trips exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roadbeat.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    struct_array,
    unpack_int32,
)
from roadbeat.llm.chunks import ChunkedEncoder, between_pairs
from roadbeat.llm.columns import (
    Kernel,
    map_in_batches,
    sanitize_text,
    with_struct_fields,
)
from roadbeat.llm.piece_model import BYTE, NORMAL, PieceModel

MAX_CACHED_PAIRS = 1 << 17


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and add ``n_pieces`` and ``piece_ids``, replacing columns with those names.

    With ``verify``, the ids are also decoded, and ``round_trip`` reports whether the result equals the input. No BOS or
    EOS tokens are added, and null and empty texts have no pieces. Ties are broken in favour of the path with the longer
    last piece. All rows are kept, including duplicates, and no other column is read.
    """

    def make_kernel() -> Kernel:
        encode = _make_encoder(model)
        decode = _make_decoder(model)

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encode(texts.cast(pa.string()))
            verify_fields = (
                {"round_trip": pc.equal(decode(ids), texts)} if verify else {}
            )
            return struct_array(
                n_pieces=ids.value_lengths().cast(pa.int64()),
                piece_ids=ids,
                **verify_fields,
            )

        return kernel

    schema = "n_pieces bigint, piece_ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs, map_in_batches(sanitize_text(), make_kernel, schema)
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode ids to text. A null array becomes an empty string; null or unknown ids and invalid UTF-8 become U+FFFD."""
    return map_in_batches(ids, partial(_make_decoder, model), "string")


class Segmenter:
    """Segments text into the best-scoring sequence of pieces using the Viterbi algorithm."""

    def __init__(self, model: PieceModel) -> None:
        self.scores = {}
        self._packed = {}
        self._packed_bytes = {}
        for piece_id, (surface, piece_type, score) in enumerate(
            zip(model.surfaces(), model.types, model.scores)
        ):
            if piece_type == NORMAL:
                self.scores[surface.decode()], self._packed[surface.decode()] = (
                    score,
                    piece_id.to_bytes(4, "little"),
                )
            elif piece_type == BYTE:
                self._packed_bytes[surface[0]] = piece_id.to_bytes(4, "little")
        self._characters = {piece for piece in self.scores if len(piece) == 1}
        # SentencePiece scores an out-of-vocabulary character 10 below the minimum piece score.
        self._fallback_score = min(self.scores.values()) - 10
        self._may_follow = (
            lru_cache(MAX_CACHED_PAIRS)(self._merges_to)
            if model.merges_pairs
            else lambda *pair: True
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield each text's piece ids, packed as little-endian 32-bit integers.

        ``best_scores`` and ``last_pieces`` hold the score and last piece of the best path ending at each position.
        They depend only on the preceding characters, so they are reused for the prefix shared with the previous text.
        """
        best_scores = [0.0]
        last_pieces = [""]
        prev_text = ""
        may_follow = self._may_follow
        packed_ids = self._packed
        for text in texts:
            prefix_len = 0
            for char, prev_char in zip(text, prev_text):
                if char != prev_char:
                    break
                prefix_len += 1
            suffix_len = len(text) - prefix_len
            prev_text = text
            best_scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :] = [
                -math.inf
            ] * suffix_len, [""] * suffix_len

            for end, (piece, length, score) in self._matches(text):
                if end >= prefix_len:
                    end += 1
                    score += best_scores[end - length]
                    if score > best_scores[end] and may_follow(
                        last_pieces[end - length], piece
                    ):
                        best_scores[end], last_pieces[end] = score, piece

            path, end = [], len(text)
            while end:
                piece = last_pieces[end]
                path.append(
                    packed_ids.get(piece)
                    or b"".join(self._packed_bytes[byte] for byte in piece.encode())
                )
                end -= len(piece)
            yield b"".join(path[::-1])

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[str, int, float]]]:
        """Return all piece matches and out-of-vocabulary characters in the text, ordered by end position."""
        if self._characters.issuperset(text):
            return self._automaton.iter(text)
        oov_matches = [
            (i, (char, 1, self._fallback_score))
            for i, char in enumerate(text)
            if char not in self.scores
        ]
        return sorted(
            [*self._automaton.iter(text), *oov_matches], key=lambda match: match[0]
        )

    def _merges_to(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) on ``left + right`` yield these pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            pair_scores = [
                self.scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            pos = pair_scores.index(max(pair_scores))
            if pair_scores[pos] == -math.inf:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])


def _make_encoder(model: PieceModel) -> Kernel:
    segmenter = Segmenter(model)
    # A text can be split at a character boundary if no piece contains the byte pair that spans it.
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for byte_pair in {
        pair for piece in segmenter.scores for pair in pairwise(piece.encode())
    }:
        splittable[byte_pair] = False

    def segment(chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(segmenter.encode(chunks.to_numpy(zero_copy_only=False))), pa.binary()
        )

    chunked_encoder = ChunkedEncoder(partial(between_pairs, splittable), segment)

    def encode(texts: pa.Array) -> pa.Array:
        if model.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return unpack_int32(chunked_encoder(texts))

    return encode


def _make_decoder(model: PieceModel) -> Kernel:
    surfaces = pa.array([*model.surfaces(), "�".encode()])
    unknown_id = len(model.pieces)
    prefix = b" " if model.leading_space else b""

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_bytes(
            surfaces.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        joined = binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [
                raw.removeprefix(prefix).decode(errors="replace")
                for raw in joined.to_pylist()
            ],
            pa.string(),
        )

    return decode
