"""Command line: run a job on input paths and write its tables under an output folder.

    python -m reviewlens score    --reviews R --businesses B --lexicon L --out O
    python -m reviewlens profile  --reviews R --businesses B --out O
    python -m reviewlens validate --reviews R --businesses B --out O
    python -m reviewlens ingest   --reviews R --businesses B --store S
    python -m reviewlens train    --reviews R --out O [--kind count|tfidf|both] [--vocabulary-size N]
    python -m reviewlens query NAME --data FOLDER [--show N]

On a cluster: spark-submit --py-files reviewlens.zip reviewlens/__main__.py ...

Inputs are Parquet or JSON Lines (by extension).  The output folder must not
exist; every job refuses to overwrite.  ``ingest`` adds to its store, which may
exist.  ``train --kind both`` writes only the metrics of both models, as one CSV
file.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    score = sub.add_parser("score", help="score reviews, report businesses and states, evaluate")
    profile = sub.add_parser("profile", help="row and key counts, category and state tables")
    validate = sub.add_parser("validate", help="quarantine unusable review records")
    for p in (score, profile, validate):
        p.add_argument("--reviews", required=True)
        p.add_argument("--businesses", required=True)
        p.add_argument("--out", required=True)
    ingest = sub.add_parser("ingest", help="add a delivery of reviews to a store, each usable review once")
    for option in ("--reviews", "--businesses", "--store"):
        ingest.add_argument(option, required=True)
    score.add_argument("--lexicon", required=True)
    score.add_argument("--threshold", type=float, default=0.7)
    train = sub.add_parser("train", help="tune a sentiment classifier and report its held-out F1")
    train.add_argument("--reviews", required=True)
    train.add_argument("--out", required=True)
    train.add_argument("--kind", choices=["count", "tfidf", "both"], default="tfidf")
    train.add_argument("--vocabulary-size", type=int, default=10_000)
    query = sub.add_parser("query", help="run one report over a folder of tables and print it")
    query.add_argument("name")
    query.add_argument("--data", required=True)
    query.add_argument("--show", type=int, default=20)
    return parser


def _find_query(name: str):
    from reviewlens.plans import ingestion, jobs, modeling, reporting, streaming_runs, text_prep

    for module in (reporting, text_prep, jobs, ingestion, modeling, streaming_runs):
        fn = getattr(module, name, None)
        # A module also holds the functions that it imports; only its own take a folder.
        if callable(fn) and fn.__module__ == module.__name__ and list(signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewlens-{args.command}").getOrCreate()
    from reviewlens.operators import scoring
    from reviewlens.plans import ingestion, jobs
    from reviewlens.sources import read_businesses, read_lexicon, read_reviews

    if args.command == "query":
        _find_query(args.name)(spark, args.data).show(args.show, truncate=False)
        return
    if args.command == "train" and args.kind == "both":
        jobs.train_from_file(spark, args.reviews, args.out, args.vocabulary_size).show(truncate=False)
        return
    reviews = read_reviews(spark, args.reviews)
    if args.command == "train":
        jobs.train_sentiment_svm(reviews, args.out, args.kind, args.vocabulary_size).show(truncate=False)
        return
    businesses = read_businesses(spark, args.businesses)
    if args.command == "ingest":
        ingestion.ingest(reviews, businesses, args.store)
        ingestion.quarantined_reviews(spark, args.store).groupBy("reason").count().show(truncate=False)
        return
    if args.command == "score":
        scorer = scoring.lexicon_scorer(read_lexicon(spark, args.lexicon))
        result = jobs.pretrained_sentiment(reviews, businesses, scorer, args.out, args.threshold)
        result["metrics"].show(truncate=False)
    elif args.command == "profile":
        jobs.profile(reviews, businesses, args.out).show(truncate=False)
    elif args.command == "validate":
        _, quarantine = jobs.validate(reviews, businesses, args.out)
        quarantine.groupBy("reason").count().show(truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
