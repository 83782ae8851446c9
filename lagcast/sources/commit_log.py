"""Restart-safe batch output: data folders made visible by a commit record.

A job writes batch ``k`` to ``<path>/data/batch=k`` (overwriting any partial
attempt) and only then writes ``<path>/commits/batch=k``.  Readers see only
committed batches, so a job stopped between the two writes and started again
rewrites the same batch and nothing is ever read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast.sources.day_store import read_or_empty


def committed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the commit records below ``path`` (with their ``batch`` column)."""
    return read_or_empty(spark, f"{path}/commits", T.StructType([*schema.fields,
                                                           T.StructField("batch", T.LongType())]))


def next_batch(spark: SparkSession, path: str, schema: T.StructType) -> int:
    last = committed(spark, path, schema).agg(F.max("batch")).collect()[0][0]
    return 0 if last is None else int(last) + 1


def write_batch(data: DataFrame, record: DataFrame, path: str, batch: int,
                partition: str | None = None) -> None:
    """Write one batch of ``data`` and then its commit ``record``."""
    out = data.write.mode("overwrite")
    if partition:
        out = out.partitionBy(partition)
    out.parquet(f"{path}/data/batch={batch}")
    record.write.mode("overwrite").parquet(f"{path}/commits/batch={batch}")


def read_committed(spark: SparkSession, path: str, schema: T.StructType,
                   record_schema: T.StructType) -> DataFrame:
    """All committed rows of ``data``; partial batches are ignored."""
    batches = committed(spark, path, record_schema).select("batch").distinct()
    data = read_or_empty(spark, f"{path}/data", T.StructType([*schema.fields,
                                                       T.StructField("batch", T.LongType())]))
    return data.join(batches, "batch", "left_semi").drop("batch")
