"""Days are replaced as a whole: failed runs, empty days, additions and readers that have started."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from lagcast.plans import reports
from lagcast.sources.day_store import add_rows, read_days, read_or_empty, replace_days
from lagcast.sources.outbox import read_outbox, write_outbox

SCHEMA = StructType([StructField("v", LongType()), StructField("as_of", DateType())])


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "v long, day string").select("v", F.col("day").cast("date").alias("as_of"))


def content(df):
    return sorted((r.v, str(r.as_of)) for r in df.collect())


def test_days_are_replaced_added_to_and_emptied(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert content(read_days(spark, path, SCHEMA)) == []
    replace_days(rows(spark, (1, "2023-01-01"), (2, "2023-01-02")), path)
    started = read_days(spark, path, SCHEMA)
    replace_days(rows(spark, (3, "2023-01-02")), path)
    assert content(read_days(spark, path, SCHEMA)) == [(1, "2023-01-01"), (3, "2023-01-02")]
    assert content(started) == [(1, "2023-01-01"), (2, "2023-01-02")]
    add_rows(rows(spark, (4, "2023-01-02"), (5, "2023-01-03")), path)
    add_rows(rows(spark), path)
    assert content(read_days(spark, path, SCHEMA)) == [(1, "2023-01-01"), (3, "2023-01-02"), (4, "2023-01-02"), (5, "2023-01-03")]
    replace_days(rows(spark), path, ["2023-01-02"])
    assert content(read_days(spark, path, SCHEMA)) == [(1, "2023-01-01"), (5, "2023-01-03")]


def test_a_failed_run_leaves_the_day_readable(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = sorted(reports.daily_report(spark, tiny, out).collect(), key=str)
    broken = read_outbox(spark, f"{out}/outbox").withColumn("body", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_outbox(broken, f"{out}/outbox", ["2023-09-27"])
    with pytest.raises(ValueError, match="not ready"):
        reports.daily_report(spark, tiny, out, strict=True)
    again = read_outbox(spark, f"{out}/outbox").select(*expected[0].__fields__).collect()
    assert expected and sorted(again, key=str) == expected


def test_only_a_missing_folder_counts_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_or_empty(spark, f"{folder}/none", SCHEMA).count() == 0
    with open(f"{folder}/part-0.parquet", "w") as broken:  # deliberately not a Parquet file
        broken.write("text")
    with pytest.raises(Exception):
        read_or_empty(spark, folder, SCHEMA).count()
