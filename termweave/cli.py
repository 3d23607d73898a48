"""Command-line interface for running shard-based jobs, running queries and inspecting outputs."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termweave.functions.text import ASCII_SEPARATOR
from termweave.operators.analysis import TOKENIZERS, Analyzer
from termweave.operators.vectorizers import (
    DEFAULT_NUM_FEATURES,
    Hashing,
    VocabularyLimits,
)
from termweave.plans.ingest import ingest_all_fields, ingest_shards
from termweave.plans.resumable_fit import fit_shards
from termweave.plans.similarity_job import run_similarity_job
from termweave.plans.text_model_tuning import CANDIDATE_DOC_FREQ_BOUNDS, tune_text_model
from termweave.queries import (
    features,
    graphs,
    inspection,
    learning,
    similarity,
    streams,
    text,
    updates,
    vocabulary,
)
from termweave.session import build_session
from termweave.sources.shards import write_shards
from termweave.sources.store import open_store, publish
from termweave.streaming.ingest import ingest_arriving_shards


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (
            text,
            features,
            vocabulary,
            similarity,
            graphs,
            learning,
            updates,
            streams,
            inspection,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _analyzer(args: argparse.Namespace) -> Analyzer:
    return Analyzer.english(tokenizer=args.tokenizer, separator=args.separator)


def _similar(args: argparse.Namespace) -> None:
    """Fit TF-IDF on shards and report statistics, sample documents and one document's neighbours."""
    spark = build_session(args.master)
    limits = VocabularyLimits(args.features, args.min_docs, args.max_doc_share)
    feature_space = limits if args.vocabulary else Hashing(args.features)
    reports = run_similarity_job(
        spark,
        args.shards,
        args.output,
        args.query_id,
        args.k,
        args.max_docs,
        _analyzer(args),
        feature_space,
    )
    reports.table("statistics").show()
    reports.table("similar").drop("query_preview").orderBy("rank").show(
        args.k, truncate=80
    )


def _ingest(args: argparse.Namespace) -> None:
    """Load shards into a document table with stable ids, keeping bad lines apart."""
    ingest_fn = ingest_all_fields if args.all_fields else ingest_shards
    store = ingest_fn(build_session(args.master), args.shards, args.output)
    print(
        f"{store.row_count('documents')} documents, {store.row_count('quarantine')} lines quarantined"
    )


def _watch(args: argparse.Namespace) -> None:
    """Tokenize shards as they land, appending each document exactly once."""
    spark = build_session(args.master)
    streaming_query = ingest_arriving_shards(
        spark, args.shards, args.output, _analyzer(args), every=args.every
    )
    streaming_query.awaitTermination()


def _fit(args: argparse.Namespace) -> None:
    """Fit hashed IDF weights on shards, continuing an earlier run into the same folder."""
    spark = build_session(args.master)
    store = fit_shards(
        spark, args.shards, args.output, _analyzer(args), Hashing(args.features)
    )
    print(f"fitted on {store.document('model')['n_docs']} documents")


def _tune(args: argparse.Namespace) -> None:
    """Choose vocabulary bounds by cross-validation, and save the chain from text to topic as one model."""
    bounds = [
        (int(min_docs), float(max_share))
        for min_docs, max_share in args.bounds or CANDIDATE_DOC_FREQ_BOUNDS
    ]
    store = tune_text_model(
        build_session(args.master), args.data_dir, args.output, args.features, bounds
    )
    store.table("report").orderBy("min_df", "max_df", "fold").show(
        store.row_count("report")
    )


def _export(args: argparse.Namespace) -> None:
    """Write a Parquet table of shard, line_no and raw_line as gzip shards."""
    write_shards(build_session(args.master).read.parquet(args.lines), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made analysis on a folder of crawl tables."""
    if args.name not in available_queries():
        raise ValueError(
            f"there is no query named {args.name}; the command 'queries' lists them"
        )
    spark = build_session(args.master)
    result_df = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df = publish(spark, args.output, result=result_df).table("result")
    result_df.show(truncate=80)


def _queries(args: argparse.Namespace) -> None:
    """List the ready-made analyses."""
    for name, query_fn in available_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


def _show(args: argparse.Namespace) -> None:
    """List what an output folder holds, or print one of its outputs."""
    store = open_store(build_session(args.master), args.folder)
    if not store.version:
        raise FileNotFoundError(f"nothing has been published in {args.folder}")
    if args.name is None:
        for name in store.outputs:
            print(name, *store.paths(name))
    elif store.is_table(args.name):
        store.table(args.name).show(truncate=80)
    else:
        print(json.dumps(store.document(args.name)))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termweave", description="Text features and document similarity on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    similar = add_command("similar", _similar, "shards", "output")
    similar.add_argument(
        "--query-id",
        type=int,
        default=0,
        help="the document to search for (default: 0)",
    )
    similar.add_argument(
        "-k", type=int, default=10, help="how many neighbours to report (default: 10)"
    )
    similar.add_argument(
        "--max-docs", type=int, help="use only this many documents, for a trial run"
    )
    similar.add_argument(
        "--vocabulary",
        action="store_true",
        help="learn a vocabulary instead of hashing",
    )
    limits = VocabularyLimits()
    similar.add_argument(
        "--min-docs",
        type=int,
        default=limits.min_docs,
        help="keep terms of at least so many texts",
    )
    similar.add_argument(
        "--max-doc-share",
        type=float,
        default=limits.max_doc_share,
        help="and of at most this share",
    )
    ingest = add_command("ingest", _ingest, "shards", "output")
    ingest.add_argument(
        "--all-fields",
        action="store_true",
        help="infer the schema and keep every field",
    )
    tune = add_command("tune", _tune, "data_dir", "output")
    tune.add_argument(
        "--bounds",
        nargs=2,
        action="append",
        metavar=("MIN_DOCS", "MAX_SHARE"),
        help="a pair to try",
    )
    watch = add_command("watch", _watch, "shards", "output")
    watch.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute' (default: catch up and end)",
    )
    fit = add_command("fit", _fit, "shards", "output")
    for subparser in (similar, fit, tune):
        subparser.add_argument(
            "--features",
            type=int,
            default=DEFAULT_NUM_FEATURES,
            help="vector width (default: 20000)",
        )
    for subparser in (similar, watch, fit):
        subparser.add_argument("--tokenizer", choices=TOKENIZERS, default="regex")
        subparser.add_argument(
            "--separator",
            default=ASCII_SEPARATOR,
            help="where the regex tokenizer splits",
        )
    add_command("export", _export, "lines", "output")
    add_command("query", _query, "name", "data_dir").add_argument(
        "--output", help="a folder to publish the result in"
    )
    add_command("queries", _queries)
    add_command("show", _show, "folder").add_argument("name", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"termweave: {error}", file=sys.stderr)
        return 1
    return 0
