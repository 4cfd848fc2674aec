"""Tests that token IDs match the SentencePiece library and that decoding restores the original text."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadbeat.llm import plans
from roadbeat.llm.piece_model import PieceModel
from roadbeat.llm.pieces import Segmenter, encode_pieces, decode_pieces
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
)

MODEL_PATH = plans.tokenizer_path(plans.PIECE_MODEL)
MODEL = PieceModel.load(MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
SEGMENTER = Segmenter(MODEL)


def write_model_with_overrides(tmp_path: Path, overrides: bytes) -> str:
    """Copy the model file, append protobuf fields that override the existing values, and return the new path."""
    (tmp_path / "changed.model").write_bytes(Path(MODEL_PATH).read_bytes() + overrides)
    return str(tmp_path / "changed.model")


def test_sample_corpus_ids_match_sentencepiece(spark, medium_dir):
    docs = load_sample_documents(medium_dir)
    rows = collect_dicts(plans.encoded_pieces(spark, medium_dir))
    assert len(rows) == len(docs)
    for row in rows:
        assert row["piece_ids"] == LIBRARY.encode(docs[row["doc_id"]]["text"])
        assert row["round_trip"] and row["n_pieces"] == len(row["piece_ids"])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"aehinrst  .=-*/\r\né東😀𐍈", "the", "ing", "    ", "aaaa", "===="]
        ),
        min_size=1,
    )
)
def test_single_pass_segmenter_matches_bpe(fragments):
    texts = ["".join(fragments), "".join(fragments[:2] + fragments), fragments[0]]
    encoded = SEGMENTER.encode(f" {text}" for text in texts)
    assert [np.frombuffer(packed, "<i4").tolist() for packed in encoded] == [
        LIBRARY.encode(text) for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation(spark, small_dir, tmp_path):
    model_path = write_model_with_overrides(tmp_path, b"\x12\x02\x18\x01")
    model = PieceModel.load(model_path)
    processor = SentencePieceProcessor(model_file=model_path)
    assert not model.merges_pairs
    texts = [
        doc["text"][:200].replace("\n", " ")
        for doc in load_sample_documents(small_dir).values()
    ]
    rows = collect_dicts(encode_pieces(make_documents(spark, texts), model))
    scores = dict(zip(model.pieces, model.scores))
    for row in rows:
        escaped, best_scores = f" {row['text']}".replace(" ", "▁"), [0.0]
        for end in range(1, len(escaped) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(escaped[start:end], -math.inf)
                    for start in range(end)
                )
            )
        actual_score, reference_score = (
            sum(model.scores[i] for i in ids)
            for ids in (row["piece_ids"], processor.encode(row["text"]))
        )
        assert (
            best_scores[-1] == actual_score >= reference_score
            and processor.decode(row["piece_ids"]) == row["text"]
        )
    assert any(row["piece_ids"] != LIBRARY.encode(row["text"]) for row in rows)


def test_rejects_model_that_normalizes_input(tmp_path):
    with pytest.raises(ValueError, match="normalizes its input"):
        PieceModel.load(write_model_with_overrides(tmp_path, b"\x1a\x02\x20\x01"))


def test_edge_case_rows_round_trip(spark):
    docs_df = make_edge_case_documents(spark, "piece_ids", "n_pieces")
    rows = collect_dicts(
        encode_pieces(docs_df, MODEL).withColumn(
            "restored", decode_pieces(F.col("piece_ids"), MODEL)
        )
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["piece_ids"] == LIBRARY.encode(row["text"] or "")
        assert row["restored"] == (row["text"] or "")
    assert collect_dicts(encode_pieces(make_documents(spark, []), MODEL)) == []


def test_literal_whitespace_marker_round_trips(spark):
    encoded_df = encode_pieces(make_documents(spark, ["▁a ▁ b▁"]), MODEL)
    assert (
        encoded_df.select(decode_pieces(F.col("piece_ids"), MODEL)).first()[0]
        == "▁a ▁ b▁"
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_id = LIBRARY.piece_to_id("▁Hello")
    lead_byte_id = LIBRARY.piece_to_id("<0xC3>")
    ids_df = spark.createDataFrame(
        [(None,), ([1, hello_id, 2],), ([0, None, -1, 99_999, lead_byte_id],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(decode_pieces(F.col("ids"), MODEL)).collect()
    ] == ["", "Hello", "�" * 5]
