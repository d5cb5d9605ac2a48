"""Outputs published once per micro-batch as numbered versions.

A batch writes its result to a folder of its own, ``<root>/v=<batch id>``.  Readers take
the newest version whose write finished, so they never see a half-replaced result, and a
batch that is replayed after a failure rewrites its own version with the same rows.

Only the newest finished version is read; older ones may be removed by whoever runs the
job, once no reader that started before the newest one is at work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from showreel.session import storage


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"  # of one width, so that names sort by number


def publish(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of the output at ``root``."""
    df.write.mode("overwrite").parquet(_folder(root, batch_id))


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (below ``before`` if given), or None.

    Folder names are listed once; of their files only those of the version found are.
    """
    files, pattern = storage(spark, f"{root.rstrip('/')}/v=*")
    found = files.globStatus(pattern)  # in ascending order
    for i in range(len(found or ()) - 1, -1, -1):
        version = int(found[i].getPath().getName().removeprefix("v="))
        done = storage(spark, f"{_folder(root, version)}/_SUCCESS")[1]
        if (before is None or version < before) and files.exists(done):
            return spark.read.parquet(_folder(root, version))
    return None
