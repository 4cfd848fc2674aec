"""Text scoring with a neural language model trained on the corpus itself.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. The network predicts a symbol:
either one of the most frequent tokens, or a class that groups the remaining tokens by their last two characters.
Within a class, tokens are weighted by add-one smoothed counts, with one extra count reserved for unseen tokens.
Probabilities therefore sum to 1 over a vocabulary of any size, while the network size stays fixed.

Counting and training use every training token. Each task trains a replica of the network on its own partition, and the
replicas are averaged after each phase. Token counts stay in a table; only a bounded number of the most frequent tokens
are sent to the tasks.
"""

from __future__ import annotations

import math
import posixpath
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.llm.arrays import (
    split_batches,
    list_array,
    ranges,
    row_sums,
    offsets_to_row_indices,
    struct_array,
)
from roadbeat.llm.columns import map_in_batches, sanitize_text
from roadbeat.llm.log_bilinear import Network, Scorer, Trainer
from roadbeat.llm.model_files import read_arrays, write_arrays
from roadbeat.llm.words import TokenizedBatch, split_words
from roadbeat.sources.storage import stage

# A space cannot collide with any real word.
END_TOKEN = " "
MAX_COMMON_TOKEN_LENGTH = 64
# The text hash buckets (out of 8) and learning rate for each phase. The short warm-up phase gives the replicas a
# common starting point, which makes averaging their parameters meaningful.
TRAINING_PHASES = (((0,), 0.3), ((1, 2, 3, 4, 5, 6, 7), 0.15))

_TOKEN_COUNTS_SCHEMA = "token string, count bigint"


@dataclass(frozen=True)
class ModelConfig:
    """Size limits for the network and for the data sent to every task."""

    context: int = 3
    dimensions: int = 16
    output_tokens: int = 256
    input_tokens: int = 2048
    classes: int = 256
    common_tokens: int = 200_000


class Symbols(NamedTuple):
    """An encoded batch: each token's context and target symbols, and each distinct token's count (0 if not common)."""

    contexts: np.ndarray
    targets: np.ndarray
    common_counts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The common tokens in descending count order. ``masses`` holds each output symbol's add-one smoothed count.

    Symbol IDs are assigned to classes first, then to individual tokens.
    """

    shape: ModelConfig
    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    @property
    def unigram(self) -> np.ndarray:
        return self.masses / self.masses.sum()

    @property
    def start_symbol(self) -> int:
        return self.shape.classes + self.shape.input_tokens

    def initial_network(self) -> Network:
        return Network.initial(
            self.start_symbol + 1,
            self.unigram,
            self.shape.context,
            self.shape.dimensions,
        )

    def symbols(self, tokens: TokenizedBatch) -> Symbols:
        config = self.shape
        ranks = self.ranks(tokens.distinct)
        suffixes = pc.utf8_slice_codeunits(tokens.distinct, -2).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()]
        )
        classes = hashes[suffixes.indices.to_numpy()] % config.classes
        inputs, outputs = (
            np.where(
                ranks < min(k, len(self.tokens)), config.classes + ranks, classes
            ).astype(np.int32)[tokens.codes]
            for k in (config.input_tokens, config.output_tokens)
        )
        pos = ranges(0, np.diff(tokens.offsets))
        lagged = [
            np.where(pos > lag, np.roll(inputs, lag + 1), self.start_symbol)
            for lag in range(config.context)
        ]
        return Symbols(
            np.stack(lagged, axis=1), outputs, np.append(self.counts, 0)[ranks]
        )

    def ranks(self, distinct_tokens: pa.Array) -> np.ndarray:
        """Return each token's index among the common tokens, or ``len(self.tokens)`` if it is not one of them."""
        return (
            pc.index_in(distinct_tokens, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )


class LanguageModel(NamedTuple):
    """A trained model. ``rare`` holds the ``token`` and ``count`` of every token outside the common vocabulary."""

    vocabulary: Vocabulary
    network: Network
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a model on the full ``text`` of every row, including duplicates.

    Null text is treated as empty. An empty DataFrame produces a uniform model.
    """
    texts = docs.select(sanitize_text().alias("text"))
    batch_counts = texts.mapInArrow(_count_tokens, _TOKEN_COUNTS_SCHEMA)
    counts = stage(
        batch_counts.groupBy("token").agg(F.sum("count").alias("count")), "token-counts"
    )

    # The unpartitioned window stays small: N tokens have fewer than sqrt(2N) distinct counts.
    running_total = F.sum("tokens").over(Window.orderBy(F.desc("count")))
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .withColumn("at_least", running_total)
    )
    count_cutoff = (
        histogram.filter(F.col("at_least") > config.common_tokens)
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    is_common = (F.col("count") > count_cutoff) & (
        F.octet_length("token") <= MAX_COMMON_TOKEN_LENGTH
    )
    common = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )

    top_k = common[: config.output_tokens]
    class_id = F.crc32(F.right("token", F.lit(2)).cast("binary")) % config.classes
    long_tail = counts.filter(~F.col("token").isin(top_k["token"].to_pylist()))
    stats = long_tail.groupBy(class_id.alias("class")).agg(
        F.sum("count").alias("count"), F.count("*").alias("tokens")
    )
    classes, class_counts, class_sizes = (
        column.to_numpy() for column in stats.toArrow().columns
    )
    masses = (
        np.append(
            np.bincount(classes, class_counts + class_sizes, config.classes),
            top_k["count"].to_numpy(),
        )
        + 1.0
    )
    tokens = common["token"].combine_chunks().cast(pa.string())
    vocabulary = Vocabulary(config, tokens, common["count"].to_numpy(), masses)

    network = vocabulary.initial_network()
    for buckets, lr in TRAINING_PHASES:
        network = _train_phase(
            texts.filter(F.pmod(F.xxhash64("text"), 8).isin(*buckets)),
            vocabulary,
            network,
            lr,
        )
    n_tokens = int(class_counts.sum() + top_k["count"].to_numpy().sum())
    return LanguageModel(
        vocabulary,
        network,
        counts.filter(~is_common),
        n_tokens,
        int(class_sizes.sum()) + len(top_k),
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the model to the new directory ``path``. The network is written last, so a partial save cannot be loaded."""
    model.rare.write.parquet(posixpath.join(path, "rare"))
    write_arrays(
        model.rare.sparkSession,
        posixpath.join(path, "network"),
        shape=np.array(astuple(model.vocabulary.shape)),
        totals=np.array([model.n_tokens, model.n_distinct]),
        tokens=model.vocabulary.tokens,
        counts=model.vocabulary.counts,
        masses=model.vocabulary.masses,
        parameters=model.network.flat(),
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`save_language_model`. Rare tokens are not collected to the driver."""
    arrays = read_arrays(spark, posixpath.join(path, "network"))
    config = ModelConfig(*arrays["shape"].to_pylist())
    vocabulary = Vocabulary(
        config,
        arrays["tokens"],
        arrays["counts"].to_numpy(),
        arrays["masses"].to_numpy(),
    )
    network = vocabulary.initial_network().with_values(arrays["parameters"].to_numpy())
    rare_counts = spark.read.schema(_TOKEN_COUNTS_SCHEMA).parquet(
        posixpath.join(path, "rare")
    )
    return LanguageModel(
        vocabulary, network, rare_counts, *arrays["totals"].to_pylist()
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with token counts and scores for its full ``text``. No other column is read.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the text's
    log10 probability, and ``base_score`` is its log10 probability under an add-one smoothed unigram model. Null text is
    treated as empty, so it has only the end token. Rows with a null or duplicate ID are scored like any other.
    """
    vocabulary = model.vocabulary
    network = model.network
    df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "row", F.struct("doc_id", F.xxhash64("text"))
    )
    result_schema = (
        "n_tokens bigint, n_known bigint, log_counts double, log_shares double"
    )
    sums = map_in_batches(
        F.col("text"),
        lambda: partial(_score_batch, vocabulary, Scorer(network)),
        result_schema,
    )
    partial_scores = df.select("row", sums.alias("sums")).select("row", "sums.*")

    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return partial_scores.join(_aggregate_rare_tokens(df, model), "row", "left").select(
        "row.doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _aggregate_rare_tokens(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the rare tokens' contribution to the known-token count and log counts of each distinct ``row`` key."""
    extract_rare = partial(_extract_rare_tokens, model.vocabulary)
    tokens = map_in_batches(
        F.col("text"), lambda: extract_rare, "array<struct<token: string, uses: int>>"
    )
    term_freq = F.col("uses")
    rows_per_key = F.count_if("is_first")
    return (
        df.select("row", tokens.alias("tokens"))
        .select("row", F.posexplode("tokens").alias("place", "entry"))
        .select("row", "entry.*", (F.col("place") == 0).alias("is_first"))
        .join(model.rare.hint("shuffle_hash"), "token", "left")
        .groupBy("row")
        .agg(
            (F.sum(F.when(F.col("count") > 0, term_freq)) / rows_per_key)
            .cast("bigint")
            .alias("n_rare_known"),
            (F.sum(term_freq * F.log10(F.col("count") + 1)) / rows_per_key).alias(
                "rare_log_counts"
            ),
        )
    )


def _train_phase(
    texts: DataFrame, vocabulary: Vocabulary, network: Network, lr: float
) -> Network:
    """Train a replica of ``network`` on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network, vocabulary.unigram, lr, TaskContext.get().partitionId()
        )
        n_seen = 0
        for batch in split_batches(batches):
            contexts, targets, _ = vocabulary.symbols(_tokenize(batch["text"]))
            trainer.learn(contexts, targets)
            n_seen += len(targets)
        if n_seen:
            params = trainer.network.flat()
            yield pa.record_batch(
                {
                    "slot": np.arange(len(params)),
                    "value": params,
                    "seen": np.full(len(params), n_seen),
                }
            )

    means = (
        texts.mapInArrow(train_partition, "slot bigint, value float, seen bigint")
        .groupBy("slot")
        .agg(
            (
                F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
            ).alias("value")
        )
        .toArrow()
    )
    return (
        network.with_values(means.sort_by("slot")["value"].to_numpy())
        if len(means)
        else network
    )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    words = split_words(texts)
    return TokenizedBatch(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _score_batch(vocabulary: Vocabulary, scorer: Scorer, texts: pa.Array) -> pa.Array:
    """Sum the score components of each text, using ``P(token) = (count + 1) * P(symbol) / mass(symbol)``."""
    tokens = _tokenize(texts)
    contexts, targets, counts = vocabulary.symbols(tokens)
    log_shares = (
        scorer.log_probabilities(contexts, targets) - np.log(vocabulary.masses)[targets]
    )
    return struct_array(
        n_tokens=np.diff(tokens.offsets),
        n_known=row_sums((counts > 0)[tokens.codes], tokens.offsets),
        log_counts=row_sums(np.log10(counts + 1.0)[tokens.codes], tokens.offsets),
        log_shares=row_sums(log_shares, tokens.offsets) / math.log(10),
    )


def _extract_rare_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    is_rare = (vocabulary.ranks(tokens.distinct) == len(vocabulary.tokens))[
        tokens.codes
    ]
    pairs, counts = np.unique(
        (offsets_to_row_indices(tokens.offsets) << 32 | tokens.codes)[is_rare],
        return_counts=True,
    )
    entries = struct_array(
        token=tokens.distinct.take(pairs & 0xFFFFFFFF), uses=counts.astype(np.int32)
    )
    return list_array(entries, (pairs >> 32).searchsorted(np.arange(len(texts) + 1)))
