"""Command-line interface for the corpus operators. Each job reads one Parquet table and writes one new directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadbeat.llm import language_id, language_model
from roadbeat.llm.byte_pairs import encode_token_ids
from roadbeat.llm.fingerprints import add_fingerprints
from roadbeat.llm.mixing import mix
from roadbeat.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from roadbeat.llm.personal_data import mask_personal_data
from roadbeat.llm.piece_model import PieceModel
from roadbeat.llm.pieces import encode_pieces
from roadbeat.llm.search import exact_top_k, quantize_embeddings
from roadbeat.llm.secret_scan import mask_secrets
from roadbeat.llm.token_files import write_token_files
from roadbeat.llm.words import word_count
from roadbeat.session import build_session
from roadbeat.sources.storage import exists


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


OPTIONS = {
    "--input": {"required": True, "help": "Parquet table to read"},
    "--output": {"required": True, "help": "folder to write, which must not exist"},
    "--model": {"required": True, "help": "folder that the matching fit job wrote"},
    "--tokenizer": {"required": True, "help": "local file of the tokenizer"},
    "--end-id": {"type": int, "help": "id to append to each document"},
    "--percent": {
        "type": int,
        "default": SimilarityConfig.percent,
        "help": "least similarity (default: %(default)s)",
    },
    "--weights": {
        "required": True,
        "nargs": "+",
        "type": source_weight,
        "metavar": "SOURCE=WEIGHT",
    },
    "--budget": {
        "type": float,
        "default": 1.0,
        "help": "words to take, as a multiple of all (default: %(default)s)",
    },
    "--max-copies": {
        "type": int,
        "default": 2,
        "help": "most copies of a document (default: %(default)s)",
    },
    "--queries": {
        "required": True,
        "help": "Parquet table of the embeddings to search for",
    },
    "--top": {
        "type": int,
        "default": 10,
        "help": "answers per query (default: %(default)s)",
    },
}

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]
JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job_fn: Job) -> Job:
        JOBS[name] = (job_fn, ("--input", "--output", *options))
        return job_fn

    return register


@job("fit-languages")
def _fit_languages(docs, args):
    """Learn languages from the documents that have a label, and save the tagger."""
    language_id.save_tagger(
        docs.sparkSession, language_id.fit_tagger(docs), args.output
    )


@job("identify-languages", "--model")
def _identify_languages(docs, args):
    """Add each document's main language, its share and the runs of words in each language."""
    return language_id.identify_languages(
        docs, language_id.load_tagger(docs.sparkSession, args.model)
    )


@job("fit-scorer")
def _fit_scorer(docs, args):
    """Train a language model on all documents, and save it."""
    language_model.save_language_model(
        language_model.train_language_model(docs), args.output
    )


@job("score", "--model")
def _score(docs, args):
    """List each document's log10 probability under a saved language model."""
    return language_model.score_texts(
        docs, language_model.load_language_model(docs.sparkSession, args.model)
    )


@job("deduplicate", "--percent")
def _deduplicate(docs, args):
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=args.percent))


@job("fingerprint")
def _fingerprint(docs, args):
    """Add a fingerprint from which the similarity of two documents can be estimated."""
    return add_fingerprints(docs)


@job("mask")
def _mask(docs, args):
    """Mask secrets, and then personal data."""
    return mask_personal_data(mask_secrets(docs))


@job("mix", "--weights", "--budget", "--max-copies")
def _mix(docs, args):
    """Drop and repeat documents to give each source its share of words. Sources without a weight go."""
    weights_df = docs.sparkSession.createDataFrame(
        args.weights, "source string, weight double"
    )
    return mix(docs, word_count(), weights_df, args.budget, args.max_copies)


@job("pieces", "--tokenizer")
def _pieces(docs, args):
    """Add each document's SentencePiece ids."""
    return encode_pieces(docs, PieceModel.load(args.tokenizer))


@job("token-files", "--tokenizer", "--end-id")
def _token_files(docs, args):
    """Write the documents as Huffman-coded token ids, in the order of their ids."""
    write_token_files(
        docs.select(
            "doc_id", encode_token_ids("text", args.tokenizer, args.end_id).alias("ids")
        ),
        args.output,
    )


@job("search", "--queries", "--top")
def _search(embeddings, args):
    """List for each query the embeddings with the highest inner product."""
    return exact_top_k(
        quantize_embeddings(embeddings.sparkSession.read.parquet(args.queries)),
        quantize_embeddings(embeddings),
        args.top,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadbeat.llm", description="Spark jobs that prepare text corpora."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_fn, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job_fn), description=inspect.getdoc(job_fn)
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job to completion."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"roadbeat {args.job}")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    job_fn, _ = JOBS[args.job]
    if (result_df := job_fn(spark.read.parquet(args.input), args)) is not None:
        result_df.write.parquet(args.output)
