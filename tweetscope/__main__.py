"""Command line: run a report job, or classify a text file against a TSV training file.

    python -m tweetscope report NAME --tables DIR [--out DIR]
    python -m tweetscope classify --training FILE.tsv --input FILE.txt --output DIR

``report`` runs one job of ``tweetscope.plans`` over a folder of Parquet
tables and writes its outputs under ``--out`` (default: the session's output
root). ``classify`` reads a headerless message TSV as training data and a
plain text file whose lines form one text, and writes one line: the tied
winning places and the score.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import bayes, reports
from tweetscope.plans import classify, exploration, ingest
from tweetscope.sources.tables import read_query_text_file
from tweetscope.sources.tsv import read_training_tsv, write_text_lines

JOB_MODULES = (exploration, classify, ingest)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tweetscope")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one job over a folder of tables")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    cls = sub.add_parser("classify", help="classify one text file against a training TSV")
    cls.add_argument("--training", required=True)
    cls.add_argument("--input", required=True)
    cls.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tweetscope").getOrCreate()
    if args.command == "report":
        if args.out:
            spark.conf.set("spark.tweetscope.outputDir", args.out)
        _job(args.name)(spark, args.tables).show(truncate=False)
    else:
        training = read_training_tsv(spark, args.training)
        lines = read_query_text_file(spark, args.input)
        winners = bayes.classify_text(training, lines).withColumn("query_id", F.lit(0))
        line = reports.prediction_report(winners).select(F.col("line").alias("value"))
        write_text_lines(line, args.output)


if __name__ == "__main__":
    main()
