"""The report as staged jobs: extract each feed's top rows to a JSON Lines stage,
then unify the stages into one CSV report once every extract has succeeded.

Stages and reports are replaced on every run, and every job returns what it
wrote read back with the schema it was written with, so a caller sees exactly
the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showreel.plans.catalogs import (
    CATALOG_A,
    CATALOG_B,
    CONFORMED_CATALOG_SQL,
    REPORT_SCHEMA,
    SCORE_B_SQL,
    TOP_A_SQL,
    TOP_SHOWS_REPORT_SQL,
    SourceSpec,
    conformed_catalog,
    with_parsed_score,
)
from showreel.plans.tables import read_table
from showreel.session import fresh_dir, shared_root
from showreel.sources.feeds import LAYOUT_A, LAYOUT_B, load_feed
from showreel.sources.files import read_json, read_report_csv, write_csv, write_json


@dataclass(frozen=True)
class Stage:
    """A written extract: where it is, its schema, and the spec of its rows."""

    path: str
    schema: StructType | str
    spec: SourceSpec


def extract_top(df: DataFrame, spec: SourceSpec, stage_path: str, k: int | None = None) -> Stage:
    """Write the first ``k`` rows of ``df`` in the spec's order as one JSON Lines file.

    The top-k is planned as ``TakeOrderedAndProject``; only its rows reach the
    single writer task.  The stage folder's earlier contents are replaced.
    """
    top = spec.top(df, k)
    write_json(top, stage_path, single_file=True)
    return Stage(stage_path, top.schema, spec)


def read_stage(spark: SparkSession, stage: Stage) -> DataFrame:
    """A stage read back with its written schema; only ``*.json`` files are read."""
    return read_json(spark, stage.path, stage.schema)


def unify(
    spark: SparkSession, stages: Sequence[Stage], report_path: str, single_file: bool = True
) -> DataFrame:
    """Read stages, conform each to ``(show_name, imdb_rating, source)``, write a CSV report.

    The report is one file, written by one task, unless ``single_file`` is off.  Its rows
    are computed and stored before the report folder is touched, so a missing or damaged
    stage fails the job with the earlier report still in place.
    """
    for s in stages:
        if s.path.rstrip("/") == report_path.rstrip("/"):
            raise ValueError(f"report path {report_path} is also a stage being read")
    # Reading a stage resolves its folder at once, so a missing one raises here.
    frames = [(read_stage(spark, s), s.spec.parsed()) for s in stages]
    shared_root(spark)
    report = conformed_catalog(frames).checkpoint()
    write_csv(report, report_path, single_file=single_file)
    return read_report_csv(spark, report_path, REPORT_SCHEMA)


def staged_report(
    spark: SparkSession,
    sources: Sequence[tuple[DataFrame, SourceSpec]],
    work_dir: str,
) -> DataFrame:
    """Extract every source to its stage, then unify them into ``work_dir/report``.

    Extracts run one after another; an exception in any of them stops the run
    before unification, leaving the previous report untouched.
    """
    stages = []
    for i, (df, spec) in enumerate(sources):
        parsed = with_parsed_score(df, spec)
        stages.append(
            extract_top(parsed, spec.parsed(), f"{work_dir}/stage_{i}_{spec.label.lower()}")
        )
    return unify(spark, stages, f"{work_dir}/report")


# Feed rows are ranked like the catalogs, then by their place in the feed.
FEED_A = SourceSpec("Netflix", "Titles", "IMDB_Rating", CATALOG_A.parse_score,
                    ("Titles", "file_name", "line_no"), 10)
FEED_B = SourceSpec("Prime", "show_name", "imdb_score", CATALOG_A.parse_score,
                    ("sno", "file_name", "line_no"), 15)


def report_from_feeds(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """The report built from raw CSV feed files under ``root/feeds/a`` and ``root/feeds/b``.

    Both feeds are validated (bad lines and wrong-header files go to
    ``work_dir/quarantine``), their best rows are staged as one JSON Lines file
    each, and the stages are unified into one CSV report.
    """
    stages = []
    for layout, spec in ((LAYOUT_A, FEED_A), (LAYOUT_B, FEED_B)):
        load = load_feed(spark, root, layout)
        # Quarantine and extract both come from one read and validation of the files.
        load.checked.persist()
        try:
            write_json(load.quarantine, f"{work_dir}/quarantine/{layout.name}")
            stages.append(extract_top(load.valid, spec, f"{work_dir}/stage_{layout.name}"))
        finally:
            load.checked.unpersist()
    return unify(spark, stages, f"{work_dir}/report")


# ---------------------------------------------------------------- query entry points


def extract_top_a(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Stage the first catalog's ``k`` best rows, all five columns, and read the stage back."""
    stage = extract_top(read_table(spark, tables, "catalog_a"), CATALOG_A,
                        fresh_dir(spark, "stage-a"), k)
    return read_stage(spark, stage)


def extract_top_b(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """Stage the second catalog's ``k`` best rows with the parsed score, and read it back."""
    df = with_parsed_score(read_table(spark, tables, "catalog_b"), CATALOG_B)
    stage = extract_top(df, CATALOG_B.parsed(), fresh_dir(spark, "stage-b"), k)
    return read_stage(spark, stage)


def top_shows_staged_run(spark: SparkSession, tables: str) -> DataFrame:
    """The top-shows report run as staged jobs; returns the CSV report read back."""
    sources = [
        (read_table(spark, tables, "catalog_a"), CATALOG_A),
        (read_table(spark, tables, "catalog_b"), CATALOG_B),
    ]
    return staged_report(spark, sources, fresh_dir(spark, "staged-report"))


def csv_report_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every conformed catalog row written as a CSV report and read back unchanged."""
    sources = [
        (read_table(spark, tables, "catalog_a"), CATALOG_A),
        (read_table(spark, tables, "catalog_b"), CATALOG_B),
    ]
    path = fresh_dir(spark, "conformed-report")
    write_csv(conformed_catalog(sources), path)
    return read_report_csv(spark, path, REPORT_SCHEMA)



# ---------------------------------------------------------------- DuckDB SQL
# DuckDB SQL over the tables registered as views under their names.

EXTRACT_TOP_A_SQL = TOP_A_SQL + " LIMIT 10"

EXTRACT_TOP_B_SQL = f"""
SELECT sno, show_name, release_year, seasons, language, genre, {SCORE_B_SQL} AS imdb_score,
       age_rating
FROM catalog_b ORDER BY {SCORE_B_SQL} DESC NULLS LAST, sno LIMIT 15
"""

TOP_SHOWS_STAGED_RUN_SQL = TOP_SHOWS_REPORT_SQL

CSV_REPORT_ROUND_TRIP_SQL = CONFORMED_CATALOG_SQL
