"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from roadbeat.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from roadbeat.llm.chunks import ChunkedEncoder, between_pairs
from roadbeat.llm.columns import Kernel, map_in_batches, sanitize_text

CHUNKS_PER_CALL = 512

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode_token_ids(
    text: Column | str, tokenizer_path: str, end_id: int | None = None
) -> Column:
    """Return the ids ``tokenizers`` produces for the full text without adding special tokens, then ``end_id`` if set.

    Ids are packed as little-endian int32, which Spark transfers much faster than an array. Null is treated as empty.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return map_in_batches(
        sanitize_text(text), partial(_make_encoder, definition, end_id), "binary"
    )


def _make_encoder(definition: str, end_id: int | None) -> Kernel:
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(config):
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        } | added_tokens
        token_lengths = np.zeros(max(id_to_token) + 1, np.int64)
        token_lengths[list(id_to_token)] = list(map(len, id_to_token.values()))
        find_splits = partial(
            _word_starts,
            _build_letter_split_table(list(added_tokens.values())),
            _build_whitespace_split_table(list(added_tokens.values())),
        )
        encode = ChunkedEncoder(
            find_splits,
            partial(_encode_concatenated, tokenizer, token_lengths, find_splits),
        )
    else:
        encode = ChunkedEncoder(
            partial(np.zeros_like, dtype=bool), partial(_encode_each, tokenizer)
        )
    suffix = b"" if end_id is None else end_id.to_bytes(4, "little")
    return lambda texts: pc.binary_join_element_wise(encode(texts), suffix, b"")


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a byte-level BPE with standard pre-tokenization whose tokens preserve the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def _build_letter_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of (ASCII letter, digit or punctuation) byte pairs, excluding pairs in added tokens."""
    table = np.zeros((256, 256), bool)
    table[
        np.ix_(
            list(string.ascii_letters.encode()),
            list((string.digits + string.punctuation).encode()),
        )
    ] = True
    for token in added_tokens:
        for byte_pair in pairwise(token):
            table[byte_pair] = False
    return table


def _build_whitespace_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of ASCII whitespace followed by a byte that cannot start whitespace or an added token."""
    whitespace = string.whitespace.encode()
    table = np.zeros((256, 256), bool)
    table[list(whitespace), 0x21:] = True
    table[:, [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]] = (
        False
    )
    return table


def _word_starts(
    separable: np.ndarray, opening: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes at which the standard pre-tokenizer starts a word, regardless of context."""
    return between_pairs(separable, data) | np.roll(between_pairs(opening, data), -1)


def _encode_concatenated(
    tokenizer: Tokenizer,
    token_lengths: np.ndarray,
    cuts: Callable[[np.ndarray], np.ndarray],
    chunks: pa.Array,
) -> pa.Array:
    """Concatenate chunks at safe split points, encode them, and split the ids back into chunks by byte offset."""
    data, offsets = flatten_bytes(chunks)
    is_run_start = ~cuts(data)[offsets[:-1]] | (np.diff(offsets) == 1)
    is_run_start[::CHUNKS_PER_CALL] = True
    runs = binary_array(data, offsets[np.append(is_run_start, True)]).view(pa.string())
    ids = flatten_bytes(_encode_each(tokenizer, runs))[0].view("<u4")
    return binary_array(
        ids, lengths_to_offsets(token_lengths[ids]).searchsorted(offsets)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return pa.array(
        [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )
