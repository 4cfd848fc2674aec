"""End-to-end pipeline tests on the sample documents with injected test cases. The email address is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from roadbeat.llm import plans
from roadbeat.sources.storage import stage
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_dicts,
    load_sample_documents,
    words_of,
)


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    longest_text = max(
        (doc["text"] for doc in load_sample_documents(small_dir).values()), key=len
    )
    reversed_text = " ".join(reversed(longest_text.split()))
    injected = {
        2001: longest_text,
        2002: f"{longest_text} and more",
        2003: f"{reversed_text} kim@example.org",
        2004: "1 2",
    }
    docs_df = (
        make_edge_case_documents(spark, "score", "spans", "copies", "row", "piece_ids")
        .withColumn("doc_id", F.col("doc_id") + 1000)
        .unionByName(plans.DOCUMENTS.read(spark, small_dir), allowMissingColumns=True)
        .unionByName(
            make_documents(spark, list(injected.values()), list(injected)),
            allowMissingColumns=True,
        )
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, small_dir), name)
        results.append(collect_dicts(docs_df))
    identified, deduplicated, masked, mixed, tokenized = (
        {row["doc_id"]: row for row in rows} for rows in results
    )

    assert not {1000, 1001, 1002, 2004} & identified.keys()
    assert len(load_sample_documents(small_dir).keys() - identified.keys()) <= 2
    assert {2001, 2002} <= identified.keys() - deduplicated.keys() and len(
        deduplicated
    ) == len(results[1])
    assert masked.keys() == deduplicated.keys() and masked[2003]["text"].endswith(
        " [EMAIL]"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in masked.values())

    n_words_before, n_words_after = (
        sum(len(words_of(row["text"])) for row in rows) for rows in results[2:4]
    )
    copy_counts = Counter(row["doc_id"] for row in results[3])
    assert (
        n_words_after > n_words_before
        and max(copy_counts.values()) == 2
        and all(mixed[doc_id] == masked[doc_id] for doc_id in mixed)
    )

    processor = SentencePieceProcessor(
        model_file=plans.tokenizer_path(plans.PIECE_MODEL)
    )
    assert Counter(row["doc_id"] for row in results[4]) == copy_counts
    assert all(
        processor.decode(row["piece_ids"]) == row["text"] for row in tokenized.values()
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 3, 4, 5, 6, 7, 8, 10, 11, None]),
        ("near_duplicates", [0, 1, 2, 3, *range(5, 12)]),
        ("personal_data", [*range(12), 3, None]),
        ("source_mix", None),
        ("sentencepiece", [*range(12), 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_without_labels_or_sources(
    spark, name, kept_ids
):
    docs_df = make_edge_case_documents(
        spark, "prediction", "digest", "spans", "plan", "size", "fields"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    id_counts = Counter(
        row["doc_id"]
        for row in collect_dicts(result_df)
        if row["plan"] == row["fields"] == "extra"
    )
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert (
        id_counts == Counter(kept_ids)
        if kept_ids
        else id_counts.keys() == {*range(3, 12), None}
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(plans.DOCUMENTS.path(str(tmp_path)))
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
