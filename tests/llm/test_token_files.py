"""Tests for token files: Huffman code optimality and write/read round trips."""

from __future__ import annotations

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from roadbeat.llm import plans
from roadbeat.llm.byte_pairs import encode_token_ids
from roadbeat.llm.huffman import IDS_PER_BLOCK, HuffmanCode, compute_code_lengths
from roadbeat.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_dicts,
    load_sample_documents,
)

SCHEMA = "doc_id bigint, ids array<int>"


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 10, 100, 1000]), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    lengths = compute_code_lengths(np.array(counts), 3)
    candidates = (
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )
    assert lengths.max() <= 3 and (2.0**-lengths).sum() == 1


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 4, 7, 1]), np.array([3, 3, 1, 2]))
    (row,) = code.encode(pa.array([pack([7, 1, 4, 9])])).to_pylist()
    assert row == {
        "n_tokens": 4,
        "checkpoints": [0],
        "bits": bytes([0b0_10_110_11, 0b1_0000000]),
    }


@pytest.mark.parametrize("n_ids, max_bits", [(1, 1), (40, 6), (40, 25)])
def test_sequences_and_single_blocks_round_trip(n_ids, max_bits):
    ids = np.arange(n_ids) * 1000 - 7
    rng = np.random.default_rng(0)
    code = HuffmanCode(ids, compute_code_lengths(2 ** np.arange(n_ids), max_bits))
    sequences = [
        rng.choice(ids, size).tolist()
        for size in (0, 1, IDS_PER_BLOCK, 0, IDS_PER_BLOCK + 1, 5000)
    ]
    encoded = code.encode(pa.array(map(pack, sequences)))
    assert code.decode(encoded).to_pylist() == list(map(pack, sequences))
    last_row = encoded[-1].as_py()
    block = pa.array(
        [
            {
                **last_row,
                "n_tokens": IDS_PER_BLOCK,
                "checkpoints": [last_row["checkpoints"][3]],
            }
        ],
        encoded.type,
    )
    assert code.decode(block).to_pylist() == [
        pack(sequences[-1][3 * IDS_PER_BLOCK : 4 * IDS_PER_BLOCK])
    ]


@pytest.mark.parametrize("name", [plans.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = np.random.default_rng(0)
    path = plans.tokenizer_path(name)
    fragments = [*"ast'' \n\t\r.,1é  \x1c😀", "  ", "'ll", "<|endoftext|>", "<|"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choice(fragments, 30)) for _ in range(1000)]
    tokenizer = Tokenizer.from_file(path)
    for row in collect_dicts(
        make_documents(spark, texts).withColumn(
            "ids", encode_token_ids("text", path, end_id=2)
        )
    ):
        assert row["ids"] == pack(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        )


def test_sample_corpus_round_trips_in_order(spark, small_dir):
    tokenizer = Tokenizer.from_file(plans.tokenizer_path(plans.BYTE_PAIR_TOKENIZER))
    docs = load_sample_documents(small_dir)
    sequences = [
        [*tokenizer.encode(docs[doc_id]["text"], add_special_tokens=False).ids, 2]
        for doc_id in sorted(docs)
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = zip(
        sorted(docs),
        offsets,
        map(len, sequences),
        (zlib.crc32(np.array(ids, "<u4")) for ids in sequences),
    )
    assert sorted(plans.stored_tokens(spark, small_dir).collect()) == list(expected)


def test_edge_case_rows_are_sorted_across_output_files(spark, path):
    max_id = 2**63 - 1
    rows = [
        (max_id, [9]),
        (max_id - 1, [5] * 300_000),
        (4, [1, None, 2]),
        (-3, None),
        (0, []),
        (4, [1, 2]),
        (None, [7]),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS start", "2 AS bits", "3 AS size"
    )
    write_token_files(docs, path("tokens"))
    files = sorted(Path(path("tokens"), "documents").glob("part-*"))
    stored = [
        (row["doc_id"], row["start"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and stored == [
        (None, 0),
        (-3, 1),
        (0, 1),
        (4, 1),
        (4, 3),
        (max_id - 1, 5),
        (max_id, 300_005),
    ]
    actual = {
        row["doc_id"]: row["ids"]
        for row in collect_dicts(read_token_files(spark, path("tokens")))
    }
    assert actual == {doc_id: pack(ids or []) for doc_id, ids in dict(rows).items()}


def test_reads_arbitrary_token_ranges_using_checkpoints(spark, path):
    rows = [(1, list(range(700))), (2, []), (3, list(range(700, 2000)))]
    write_token_files(spark.createDataFrame(rows, SCHEMA), path("tokens"))
    for start, end in (
        (0, 1),
        (IDS_PER_BLOCK, 2 * IDS_PER_BLOCK),
        (699, 1300),
        (1999, 5000),
        (700, 700),
    ):
        chunks = sorted(read_token_range(spark, path("tokens"), start, end).collect())
        assert b"".join(chunk.ids for chunk in chunks) == pack(
            list(range(start, min(end, 2000)))
        )
        assert all(chunk.ids.startswith(pack([chunk.start])) for chunk in chunks)


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, path):
    docs = spark.createDataFrame([], SCHEMA)
    write_token_files(docs, path("tokens"))
    assert collect_dicts(read_token_files(spark, path("tokens"))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path("tokens"))
