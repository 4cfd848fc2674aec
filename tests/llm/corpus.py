"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm.plans import DOCUMENTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "One",
    "one",
    "two  spaces\tand a tab\n\nand a blank line ",
    "no break em\x1cseparator\x85next",
    "ÉCOLE İstanbul ǅ straße 東京 😀 \x00 end",
    "<s> </s> <unk> <0x41> <|endoftext|> it's 12,5%",
    "1234 5678 ...",
    "x" * 30_000,
    " ".join(f"w{i * i % 9973}" for i in range(60_000)),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a DataFrame with the ``documents`` schema. By default, IDs start at 0 and other columns are null."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(columns.get(name, [None] * len(texts)), pa.string())
            for name in ("lang", "source")
        },
        "n_chars": pa.nulls(len(texts), pa.int64()),
    }
    return spark.createDataFrame(pa.table(arrays), DOCUMENTS.schema)


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Build the edge-case documents, plus a duplicate row, a null-ID row and extra columns to test name collisions."""
    docs_df = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in (*extra_columns, "dotted.name")}
    )


def load_sample_documents(data_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(DOCUMENTS.path(data_dir)).to_pylist()
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
