"""A bitmap of fixed size that keeps most rows without a partner out of a join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the bitmap (1 MiB).  With many more listed keys it lets more rows through, never fewer.
BITS = 23
_PAGE = 4096  # bytes in one page of Spark's bitmap functions


def marked(rows: DataFrame, listed: DataFrame, key: str) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """``rows`` with two more columns, and a function that drops these and most rows not ``listed`` from a batch."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << BITS)) + 1  # from 1: Spark puts place 0 into a page of its own
    pages = (listed.select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for row in pages:
        bits[(row.page - 1) * _PAGE: row.page * _PAGE] = np.frombuffer(row.bits, np.uint8)
    shared, names = rows.sparkSession.sparkContext.broadcast(bits), rows.columns

    def keep(part: pa.RecordBatch) -> pa.RecordBatch:
        page, bit = (part.column(c).to_numpy() for c in ("_page", "_bit"))
        known = shared.value[(page - 1) * _PAGE + bit // 8] >> (bit % 8) & 1
        return part.select(names).filter(pa.array(known.astype(bool)))

    return rows.withColumns({"_page": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)}), keep


def only_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``listed``."""
    frame, keep = marked(rows, listed, key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(keep, batches)

    return frame.mapInArrow(run, rows.schema)
