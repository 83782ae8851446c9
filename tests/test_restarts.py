"""Sources, sinks and restarts: round trips, reruns and resumed streams write no duplicates."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lagcast.plans import reports, requests
from lagcast.sources.tables import REVENUE_FACTS, read_table, table
from lagcast.streaming import jobs as streaming

from compare import assert_same_rows, spark_frame


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_export_binds_columns_by_name(spark):
    raw = table(spark, folder("sf0.001"), "revenue_facts")
    out = scratch() + "/facts_csv"
    # Columns written in another order than the schema's.
    (raw.select(*reversed(raw.columns)).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "NULL").csv(out))
    back = read_table(spark, out, REVENUE_FACTS, fmt="csv", nullValue="NULL")
    assert back.columns == [f.name for f in REVENUE_FACTS.fields]
    assert_same_rows(spark_frame(back), spark_frame(raw))


def test_serving_twice_writes_nothing_twice(spark):
    out = scratch()
    first = requests.serve_run_requests(spark, folder("sf0.01"), out)
    n = first.count()
    again = requests.serve_run_requests(spark, folder("sf0.01"), out)
    assert again.count() == n
    assert again.groupBy("request_id", "series_id", "step").count().where("count > 1").count() == 0
    status = requests.request_status_rows(spark, out)
    assert status.groupBy("request_id").count().where("count > 1").count() == 0
    assert status.count() == spark.read.parquet(folder("sf0.01") + "/run_requests.parquet").count()


def test_outbox_rerun_replaces_only_its_day(spark):
    out = reports.write_outbox_twice(spark, folder("sf0.01"))
    per_day = {r[0]: r[1] for r in out.groupBy("as_of").count().collect()}
    once = reports.daily_report(spark, folder("sf0.01")).count()
    assert per_day[max(per_day)] == once
    assert out.groupBy("as_of", "recipient_id").count().where("count > 1").count() == 0


def test_waiting_request_files_are_served_in_one_batch(spark):
    source, out = scratch(), scratch()
    for name in os.listdir(folder("sf0.001")):
        if not name.startswith("run_requests"):
            os.symlink(os.path.join(folder("sf0.001"), name), os.path.join(source, name))
    waiting = pq.read_table(folder("sf0.01") + "/run_requests.parquet")
    for part in range(3):
        pq.write_table(waiting.slice(2 * part, 2), f"{source}/run_requests_{part}.parquet")
    streaming.streaming_run_requests(spark, source, out)
    assert len([name for name in os.listdir(f"{out}/commits") if name.startswith("batch=")]) == 1


def test_the_earliest_copy_of_a_request_counts_in_any_file_order(spark):
    source, out = scratch(), scratch()
    for name in os.listdir(folder("sf0.001")):
        if not name.startswith("run_requests"):
            os.symlink(os.path.join(folder("sf0.001"), name), os.path.join(source, name))
    requests_table = spark.read.parquet(folder("sf0.01") + "/run_requests.parquet")
    # Made-up requests: the later copy, request 2, comes in the first file.
    one = (spark.range(1).selectExpr("1L AS request_id", "DATE '2023-09-27' AS as_of", "CAST(NULL AS string) AS series_id", "31 AS horizon",
                                     "1 AS lag_offset", "'before' AS baseline", "'tree' AS forecaster", "'gbt_total_a' AS model_id",
                                     "TIMESTAMP '2023-09-27 08:00:00' AS requested_at").select(*requests_table.columns))
    later = one.withColumn("request_id", F.lit(2).cast("long")).withColumn("requested_at", F.lit("2023-09-27 09:00:00").cast("timestamp"))
    pq.write_table(later.toArrow(), f"{source}/run_requests_1.parquet")
    first = streaming.streaming_run_requests(spark, source, out)
    assert {r.request_id for r in first.select("request_id").distinct().collect()} == {2}
    pq.write_table(one.toArrow(), f"{source}/run_requests_2.parquet")
    got = streaming.streaming_run_requests(spark, source, out)
    pq.write_table(one.unionByName(later).toArrow(), f"{source}/run_requests.parquet")
    assert_same_rows(spark_frame(got), spark_frame(requests.serve_run_requests(spark, source)))
