"""The outbox: addressed report rows, partitioned by as-of date for a mailer to send."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lagcast.sources.day_store import read_days, replace_days

OUTBOX_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("prediction_day_1", T.StringType()),
    T.StructField("prediction_day_2", T.StringType()),
    T.StructField("weekly_revenue", T.StringType()),
    T.StructField("percentage_change", T.StringType()),
    T.StructField("as_of", T.DateType()),
])


def write_outbox(rows: DataFrame, path: str, days: Iterable[str] = ()) -> None:
    """Write outbox rows (one per message) below ``path``, replacing whole as-of dates.

    ``days`` are replaced even if there are no rows for them.  A run that fails leaves the
    outbox as it was (see :mod:`lagcast.sources.day_store`).
    """
    replace_days(rows.select(*OUTBOX_SCHEMA.fieldNames()), path, days)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The current messages of every as-of date."""
    return read_days(spark, path, OUTBOX_SCHEMA)
