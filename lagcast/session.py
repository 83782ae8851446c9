"""Session helpers: the shared work folder and parallelism hints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between runs write below it, so
    every executor sees the same files.  The setting is read from the session;
    a job refuses to run without it rather than fall back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/lagcast/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold_partitions(spark: SparkSession) -> int:
    """Partitions to spread CPU-heavy per-row work (the forecast fold) over.

    The fold reads little data but does much work per row, so adaptive
    coalescing would otherwise squeeze it into a few tasks.
    """
    return max(spark.sparkContext.defaultParallelism, 1) * 2
