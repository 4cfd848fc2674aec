"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
their input columns. Texts are never truncated, extra columns are passed through regardless of name, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm import plans
from roadbeat.llm.language_id import fit_tagger, filter_by_language_score
from roadbeat.llm.mixing import mix, assign_cyclic_weights
from roadbeat.llm.near_duplicates import drop_near_duplicates
from roadbeat.llm.personal_data import mask_personal_data
from roadbeat.llm.piece_model import PieceModel
from roadbeat.llm.pieces import encode_pieces
from roadbeat.llm.words import word_count
from roadbeat.sources.storage import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with no language covering at least half the words. Fill in a missing ``lang``.

    The tagger is fitted on the labelled documents; if there are none, every document containing a letter is kept.
    Null and empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_tagger(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    At most one row is kept per id, and rows with a null id are dropped. Null and blank texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to each source's target share of words. Upsampled copies keep their id.

    Null is treated as a separate source. Texts with no words are dropped, and duplicate rows get the same copy count.
    """
    return mix(
        docs,
        word_count(),
        assign_cyclic_weights(docs, plans.MIX_WEIGHTS),
        plans.MIX_BUDGET,
        plans.MIX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's SentencePiece token ids and token count. The count is 0 for null and empty texts."""
    return encode_pieces(docs, PieceModel.load(plans.tokenizer_path(plans.PIECE_MODEL)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = plans.DOCUMENTS.read(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
