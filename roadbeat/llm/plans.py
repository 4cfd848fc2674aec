"""Predefined corpus pipelines over a directory of tables, each a function of ``(spark, data_dir)``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm import personal_data, secret_scan
from roadbeat.llm.byte_pairs import encode_token_ids
from roadbeat.llm.language_id import fit_tagger, identify_languages
from roadbeat.llm.language_model import score_texts, train_language_model
from roadbeat.llm.mixing import plan_mix, assign_cyclic_weights
from roadbeat.llm.near_duplicates import jaccard_join
from roadbeat.llm.piece_model import PieceModel
from roadbeat.llm.pieces import encode_pieces
from roadbeat.llm.search import exact_top_k, quantize_embeddings
from roadbeat.llm.spans import span_summary
from roadbeat.llm.token_files import id_count, read_token_files, write_token_files
from roadbeat.llm.words import word_count
from roadbeat.sources.storage import new_temp_path, stage
from roadbeat.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Default data mix: round-robin source weights, the budget as a multiple of total words, and max copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_COPIES = 2


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encoded_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_read_texts(spark, data_dir), model, verify=True).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and its counts of emails, IP addresses, card numbers and phone numbers."""
    findings = personal_data.find_personal_data(_read_texts(spark, data_dir))
    return findings.select(
        "doc_id", *span_summary(F.col("spans"), personal_data.BASE_KINDS)
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and its counts of plain assignments, access keys and long hex strings."""
    findings = secret_scan.find_secrets(_read_texts(spark, data_dir))
    return findings.select(
        "doc_id", *span_summary(F.col("spans"), secret_scan.BASE_KINDS)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_holdout = _is_holdout(folds=4)
    tagger = fit_tagger(DOCUMENTS.read(spark, data_dir).filter(~is_holdout))
    predictions = identify_languages(_read_texts(spark, data_dir), tagger)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 75% Jaccard similarity on 5-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


LINKED_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY sizes.doc_id, n_shingles
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantize_embeddings(EMBEDDINGS.read(spark, data_dir))
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        coalesce(list_sum(list_transform(query.vector, lambda x, i: x * candidate.vector[i])), 0)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    ids = encode_token_ids(
        "text", tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    path = new_temp_path(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir).select("doc_id", ids.alias("ids")), path
    )
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the corpus, with one seventh held out."""
    docs = _read_texts(spark, data_dir)
    is_holdout = _is_holdout(folds=7)
    model = train_language_model(docs.filter(~is_holdout))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default data mix samples from each document."""
    sizes = stage(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "word-counts",
    )
    mix_plan = plan_mix(
        sizes,
        F.col("size"),
        assign_cyclic_weights(sizes, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_COPIES,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")


def _is_holdout(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        2
    )
