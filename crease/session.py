"""Session helpers: the shared working folder and tables written to it."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Intermediate tables and stream checkpoints live under it, so a lost
    executor never takes the only copy of a stage with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/crease/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the shared folder.

    What several joins read is computed once, and Spark knows its size when it
    chooses how to join it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet data in ``path``, or None where the folder does not exist yet.
    Any other failure is raised, so that a broken table never looks empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``.  No job runs."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (its ``_SUCCESS``
    marker exists).  A write that crashed part-way has no marker.  Only the
    folder is listed; no job runs."""
    return folder_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
