"""Command line: ``python -m showreel ...`` or
``spark-submit --py-files showreel.zip showreel/__main__.py ...``.

The master and resources come from ``spark-submit``; the jobs never set them.

  extract-top   --feed a|b --input PATH [--format parquet|csv|json] --stage PATH [--k N]
  unify         --stage-a PATH --stage-b PATH --report PATH
  report        --input-a PATH --input-b PATH --work PATH [--format ...]
  word-count    --input PATH [--format text|parquet]
  status-events --input PATH --application NAME --output PATH
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from showreel.operators.runs import status_events
from showreel.operators.tokens import total_tokens
from showreel.plans.catalogs import CATALOG_A, CATALOG_B, with_parsed_score
from showreel.plans.jobs import Stage, extract_top, staged_report, unify
from showreel.sources.files import read_csv, read_json

SPECS = {"a": CATALOG_A, "b": CATALOG_B}

# Schemas of the two catalogs' stages as extract-top writes them.
STAGE_SCHEMAS = {
    "a": "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int",
    "b": "sno bigint, show_name string, release_year int, seasons int, language string, "
         "genre string, imdb_score double, age_rating string",
}


def read_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "json":
        return read_json(spark, path)
    if fmt == "text":
        return spark.read.text(path)
    raise ValueError(f"unknown format {fmt}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="showreel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("extract-top", help="stage a feed's best rows as one JSON Lines file")
    p.add_argument("--feed", choices=sorted(SPECS), required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--stage", required=True)
    p.add_argument("--k", type=int)

    p = sub.add_parser("unify", help="conform two stages and write one CSV report")
    p.add_argument("--stage-a", required=True)
    p.add_argument("--stage-b", required=True)
    p.add_argument("--report", required=True)

    p = sub.add_parser("report", help="extract both feeds, then unify")
    p.add_argument("--input-a", required=True)
    p.add_argument("--input-b", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--work", required=True)

    p = sub.add_parser("word-count", help="total space-separated tokens of a corpus")
    p.add_argument("--input", required=True)
    p.add_argument("--format", default="text")

    p = sub.add_parser("status-events", help="alert events of a task-run log")
    p.add_argument("--input", required=True)
    p.add_argument("--application", required=True)
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"showreel-{args.command}").getOrCreate()

    if args.command == "extract-top":
        spec = SPECS[args.feed]
        df = with_parsed_score(read_input(spark, args.input, args.format), spec)
        extract_top(df, spec.parsed(), args.stage, args.k)
    elif args.command == "unify":
        stages = [
            Stage(args.stage_a, STAGE_SCHEMAS["a"], CATALOG_A),
            Stage(args.stage_b, STAGE_SCHEMAS["b"], CATALOG_B.parsed()),
        ]
        unify(spark, stages, args.report).show(100, truncate=False)
    elif args.command == "report":
        sources = [
            (read_input(spark, args.input_a, args.format), CATALOG_A),
            (read_input(spark, args.input_b, args.format), CATALOG_B),
        ]
        staged_report(spark, sources, args.work).show(100, truncate=False)
    elif args.command == "word-count":
        total_tokens(read_input(spark, args.input, args.format)).show()
    elif args.command == "status-events":
        events = status_events(read_input(spark, args.input, "parquet"), args.application)
        events.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
