"""Language identification for texts that may switch languages.

A conditional random field is fitted on a bounded sample of passages. It then labels every word using the
forward-backward algorithm, without a shuffle. Each text is assigned the language with the highest expected word count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    BATCH_BYTES,
    list_array,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from roadbeat.llm.columns import (
    map_in_batches,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from roadbeat.llm.crf import FEATURE_BITS, WordSequences, LanguageTagger, Lexicon
from roadbeat.llm.model_files import read_arrays, write_arrays

UNDETERMINED = "und"

# Matches up to 301 characters, ending at whitespace where possible.
_PASSAGE_PATTERN = r"(?s).{1,300}(?:\s|\z)|.{1,300}"
_LETTER_PATTERN = r"\p{L}"
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, first_word: int, last_word: int>>"


def fit_tagger(
    docs: DataFrame,
    documents_per_language: int = 1000,
    passages_per_language: int = 1000,
    max_languages: int = 128,
) -> LanguageTagger:
    """Fit a tagger on the rows where both ``text`` and ``lang`` are non-null.

    The training sample is bounded. For each of the ``max_languages`` most frequent languages, it contains at most
    ``passages_per_language`` distinct passages of about 300 characters, sampled by hash from anywhere in roughly
    ``documents_per_language`` documents. The model is deterministic regardless of input row order.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    top_languages = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    sample = (
        labelled_df.join(F.broadcast(top_languages), "lang")
        .filter(uniform_hash * F.col("count") < documents_per_language)
        .select(
            "lang",
            F.explode(
                F.regexp_extract_all(sanitize_text(), F.lit(_PASSAGE_PATTERN), 0)
            ).alias("passage"),
        )
        .filter(F.col("passage").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= passages_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    return LanguageTagger.fit(
        sample["passage"].combine_chunks(), sample["lang"].to_pylist()
    )


def save_tagger(spark: SparkSession, tagger: LanguageTagger, path: str) -> None:
    """Save the tagger to the directory ``path``. Fails if the path already exists."""
    write_arrays(
        spark,
        path,
        languages=pa.array(tagger.languages, pa.string()),
        hashes=tagger.lexicon.hashes.view(np.int64),
        entries=tagger.lexicon.entries.view(np.int64),
        weights=tagger.weights.ravel(),
        transitions=tagger.transitions.ravel(),
    )


def load_tagger(spark: SparkSession, path: str) -> LanguageTagger:
    """Load a tagger saved by :func:`save_tagger`."""
    arrays = read_arrays(spark, path)
    n_languages = len(arrays["languages"])
    return LanguageTagger(
        tuple(arrays["languages"].to_pylist()),
        Lexicon(*(arrays[name].to_numpy().view(np.uint64) for name in Lexicon._fields)),
        arrays["weights"].to_numpy().reshape(n_languages, 1 << FEATURE_BITS),
        arrays["transitions"].to_numpy().reshape(n_languages, n_languages),
    )


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lang_spans``, computed from each row's full ``text``.

    The score is the language's expected fraction of the words that contain letters; ties go to the language that sorts
    first. Spans are runs of words in the same language, given as zero-based word indices. Null texts and texts without
    letters are labelled ``und`` with score 0, as is every text if the tagger has no languages. No rows are dropped.
    """
    return with_struct_fields(docs, _predict_language(tagger))


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, filling null ``lang`` with the prediction.

    A tagger with no languages cannot score texts, so in that case every row whose text contains a letter is kept.
    """
    if not tagger.languages:
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    pred_col = unique_column_name(docs, "prediction")
    lang = F.col(pred_col)["lang_pred"]
    score = F.col(pred_col)["score"]
    valid_df = docs.withColumn(pred_col, _predict_language(tagger)).filter(
        (lang != UNDETERMINED) & (score >= min_score)
    )
    return valid_df.withColumn("lang", F.coalesce("lang", lang)).drop(pred_col)


def _predict_language(tagger: LanguageTagger) -> Column:
    # Memory usage per batch grows with the number of languages.
    max_bytes = BATCH_BYTES * 4 // max(4, len(tagger.languages))
    return map_in_batches(
        sanitize_text(),
        lambda: partial(_identify_batch, tagger),
        _RESULT_SCHEMA,
        max_bytes,
    )


def _identify_batch(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    if not tagger.languages:
        empty_spans = _spans(
            pa.array([], pa.string()), *[np.zeros(0)] * 2, np.zeros(len(texts) + 1, int)
        )
        undetermined = pa.repeat(UNDETERMINED, len(texts))
        return struct_array(
            lang_pred=undetermined, score=np.zeros(len(texts)), lang_spans=empty_spans
        )
    languages = pa.array([*tagger.languages, UNDETERMINED])
    words = WordSequences.of(texts)
    marginals = tagger.marginals(words)
    n_words = np.diff(words.offsets)
    scores = np.stack([row_sums(row, words.offsets) for row in marginals]) / np.maximum(
        n_words, 1
    )
    labels = marginals.argmax(axis=0)
    runs = run_offsets(labels, offsets_to_row_indices(words.offsets))
    starts, ends = runs[:-1], runs[1:] - 1
    return struct_array(
        lang_pred=languages.take(
            np.where(n_words > 0, scores.argmax(axis=0), len(tagger.languages))
        ),
        score=scores.max(axis=0).round(4),
        lang_spans=_spans(
            languages.take(labels[starts]),
            words.places[starts],
            words.places[ends],
            runs.searchsorted(words.offsets),
        ),
    )


def _spans(
    languages: pa.Array, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    spans = struct_array(
        lang=languages,
        first_word=starts.astype(np.int32),
        last_word=ends.astype(np.int32),
    )
    return list_array(spans, offsets)
