"""Embedding vectors as whole numbers, so that sums and distances over them are exact.

A vector can be used if it is not null, holds finite entries only and is as long as the
table's vectors are (their most frequent length; of equally frequent ones the longest).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def vector_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors; 0 if there are none."""
    lengths = (vectors.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
               .orderBy(F.desc("count"), F.desc("length")).head())
    return lengths.length if lengths else 0


def whole_vectors(column: pa.Array, length: int, scale: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``column``, and ``floor(scale * entry)`` of their entries.

    Vectors with an entry that leaves ``-limit`` to ``limit`` are left out too, as sums
    over them could not be exact.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
                          .to_numpy(zero_copy_only=False))
    if not length or not len(rows):
        return rows[:0], np.empty((0, length), np.int64)
    entries = pc.list_flatten(column.take(pa.array(rows))).to_numpy(zero_copy_only=False)
    scaled = np.floor(entries.astype(np.float64) * scale).reshape(-1, length)
    usable = (np.abs(scaled) <= limit).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


def list_array(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32) if len(rows) else np.zeros(1, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def add_up(rows: DataFrame, size: int, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(batch)``, ``size`` numbers of type ``kind``, over all batches of ``rows``.

    Each task adds up its own batches; Spark adds up the tasks' numbers by position, so
    the driver gets ``size`` numbers however many tasks there are.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["k", "v"])

    sums = rows.mapInArrow(run, f"k int, v {kind}").groupBy("k").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[sums["k"].to_numpy()] = sums["v"].to_numpy()
    return out
