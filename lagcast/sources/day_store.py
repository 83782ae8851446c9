"""Tables kept by day, in which a day is replaced as a whole or not at all.

A run writes its rows to a new folder of its own, partitioned by day.  Only when all of
them are there does one small record say which days now come from that folder.  Readers
take each day from the folders its newest records name, so a run that fails at any point
leaves every day as it was, and a reader that has started keeps reading the old files.

    <path>/versions/version=<id>/<day column>=<day>/...   rows
    <path>/switches/...                                   records

Folders of replaced days stay until someone cleans up: whoever reads them may still need them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SWITCHES = "day string, version string, filled boolean, added boolean, number long"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written there yet.

    Only a missing folder counts as empty; one that cannot be read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_days(rows: DataFrame, path: str, days: Iterable[str] = (), partition: str = "as_of") -> None:
    """Write ``rows`` below ``path``, replacing the days they hold and all of ``days``.

    A day of ``days`` without rows is empty afterwards; every other day stays as it was.
    """
    _write(rows, path, {str(d) for d in days}, partition, added=False)


def add_rows(rows: DataFrame, path: str, partition: str = "as_of") -> DataFrame:
    """Write ``rows`` below ``path`` beside those already there for their days; returns them read back."""
    return _write(rows, path, set(), partition, added=True)


def _write(rows: DataFrame, path: str, days: set[str], partition: str, added: bool) -> DataFrame:
    spark = rows.sparkSession
    version = uuid.uuid4().hex
    folder = f"{path}/versions/version={version}"
    rows.write.partitionBy(partition).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    filled = {r[0] for r in written.select(F.col(partition).cast("string")).distinct().collect()}
    last = read_or_empty(spark, f"{path}/switches", SWITCHES).agg(F.max("number")).head()[0] or 0
    records = [(day, version, day in filled, added, last + 1) for day in sorted(filled | days)]
    if records:
        spark.createDataFrame(records, SWITCHES).coalesce(1).write.mode("append").parquet(f"{path}/switches")
    return written


def read_days(spark: SparkSession, path: str, schema: T.StructType, partition: str = "as_of") -> DataFrame:
    """The current rows of all days below ``path``; none if nothing was written yet."""
    switches = read_or_empty(spark, f"{path}/switches", SWITCHES)
    # A day's rows come from its last replacement and from what was added since.
    replaced = F.max(F.when(~F.col("added"), F.struct("number", "version"))).over(Window.partitionBy("day"))
    current = (switches.withColumn("replaced", replaced)
               .where(F.col("filled") & (F.col("replaced").isNull() | (F.struct("number", "version") >= F.col("replaced")))))
    # Short records per day, so the list grows with the calendar and not with the rows.
    folders = [f"{path}/versions/version={version}/{partition}={day}"
               for version, day in current.select("version", "day").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{path}/versions").parquet(*folders)
    return rows.select(*schema.fieldNames())
