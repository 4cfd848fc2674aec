"""Tests for the corpus CLI jobs, run in the shared Spark session. Addresses and passwords are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from roadbeat.llm import cli, plans
from roadbeat.llm.token_files import read_token_files
from tests.llm.corpus import make_documents, collect_dicts

ENGLISH = "the road is clear this morning " * 5
SPANISH = "la calle está libre esta mañana " * 5
SENSITIVE_TEXT = "write to kim@example.org with password=n0t-real"


@pytest.fixture
def run(spark, path):
    """Write four documents to ``docs`` and return a job runner that takes input and output directory names."""
    texts = [ENGLISH, ENGLISH.upper(), SPANISH, SENSITIVE_TEXT]
    make_documents(
        spark, texts, lang=["en", None, "es", None], source=["a", "a", "b", "c"]
    ).write.parquet(path("docs"))
    return lambda job, src, dest, *args: cli.main(
        [job, "--input", path(src), "--output", path(dest), *args]
    )


@pytest.fixture
def column(spark, path):
    """Return a function that reads one column from a temporary Parquet directory, ordered by ``doc_id``."""
    return lambda table, name: [
        row[name]
        for row in collect_dicts(spark.read.parquet(path(table)).orderBy("doc_id"))
    ]


def test_every_job_has_help_text():
    assert all(
        job.__doc__ and name in cli.build_parser().format_help()
        for name, (job, _) in cli.JOBS.items()
    )


def test_jobs_read_upstream_job_output(spark, run, column, path):
    run("deduplicate", "docs", "distinct")
    run("mask", "distinct", "masked")
    assert column("masked", "text") == [
        ENGLISH,
        SPANISH,
        "write to [EMAIL] with [ASSIGN]",
    ]

    run("mix", "masked", "mixed", "--weights", "a=1", "c=1", "--budget", "3")
    assert Counter(column("mixed", "doc_id")) == {0: 2, 3: 2}

    run(
        "pieces",
        "mixed",
        "pieces",
        "--tokenizer",
        plans.tokenizer_path(plans.PIECE_MODEL),
    )
    assert all(column("pieces", "piece_ids"))
    tokenizer_path = plans.tokenizer_path(plans.BYTE_PAIR_TOKENIZER)
    run(
        "token-files", "mixed", "tokens", "--tokenizer", tokenizer_path, "--end-id", "7"
    )
    assert [
        row["ids"][-4] for row in collect_dicts(read_token_files(spark, path("tokens")))
    ] == [7] * 4


def test_inference_jobs_load_models_from_training_jobs(run, column, path):
    run("fit-languages", "docs", "tagger")
    run("identify-languages", "docs", "identified", "--model", path("tagger"))
    assert column("identified", "lang_pred")[:3] == ["en", "en", "es"]

    run("fit-scorer", "docs", "scorer")
    run("score", "docs", "scores", "--model", path("scorer"))
    assert column("scores", "n_known") == [31, 31, 31, 6]


def test_search_reads_queries_from_separate_table(spark, run, path):
    for name, rows in {
        "vectors": [(1, [1.0, 0.0]), (2, [0.0, 1.0])],
        "queries": [(9, [0.25, 0.5])],
    }.items():
        spark.createDataFrame(rows, plans.EMBEDDINGS.schema).write.parquet(path(name))
    run("search", "vectors", "found", "--queries", path("queries"), "--top", "1")
    assert spark.read.parquet(path("found")).collect() == [(9, 1, 2, 512 * 1024)]


def test_existing_output_is_not_overwritten(run, column):
    run("fingerprint", "docs", "output")
    with pytest.raises(SystemExit):
        run("mask", "docs", "output")
    assert len(set(column("output", "fingerprint"))) == 3
