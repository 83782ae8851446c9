"""Streaming jobs over export folders, with checkpoints for restart without loss.

Both read a folder as a file stream (new files are picked up in arrival
order) and write through ``foreachBatch`` into restart-safe tables: a batch
is written under its epoch number and committed after, so a batch replayed
after a failure replaces its own output.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.functions.columns import cents, clean_revenue, first_flag_by_row, parse_report_date
from lagcast.operators.requests import request_status
from lagcast.plans.inputs import Inputs
from lagcast.plans.requests import FORECAST_SCHEMA, STATUS_SCHEMA, request_forecasts
from lagcast.session import new_run_dir
from lagcast.sources import commit_log
from lagcast.sources.day_store import read_or_empty
from lagcast.sources.tables import REVENUE_FACTS, RUN_REQUESTS

DAILY_CHANGES = ("series_id string, report_date date, revenue double, flag boolean")
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
SEEN_SCHEMA = T.StructType([*RUN_REQUESTS.fields, T.StructField("batch", T.LongType())])


def file_stream(spark: SparkSession, folder: str, schema, pattern: str, batch_bytes: int = 2 << 30):
    """Stream of the tables in ``folder`` whose names match ``pattern``, be they files or folders of part files.

    A batch takes the waiting files up to ``batch_bytes`` together: each batch has a fixed cost, so
    the number of batches must follow the amount of data and not the number of files.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{folder.rstrip('/')}/{pattern}"))


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB within bounded memory.

    The default store holds every key on the heap, and a row_id is never forgotten.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def live_daily_revenue(facts_stream: DataFrame) -> DataFrame:
    """Streaming rollup of export rows to series and day, accepting any lateness.

    Copies of a row (same row_id) count once even across batches, so the
    row_id state is kept without a watermark; sums and first flags are kept
    in the aggregation state and every changed day is emitted in full.
    """
    rows = (facts_stream.dropDuplicates(["row_id"])
            .select("row_id", SERIES, parse_report_date("report_date").alias("report_date"),
                    clean_revenue("revenue").alias("revenue"), "flag")
            .where(F.col("report_date").isNotNull()))
    return (rows.groupBy(SERIES, "report_date")
            .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast("double").alias("revenue"),
                 first_flag_by_row().alias("flag")))


def current_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of an append-only change table."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return changes.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn", "batch")


def streaming_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            pattern: str = "revenue_facts*.parquet") -> DataFrame:
    """Run the live rollup over the export files in ``data_dir`` until no new
    file is left, and return the daily table it keeps current."""
    out_dir = out_dir or new_run_dir(spark, "streaming_daily_revenue")
    stream = file_stream(spark, data_dir, REVENUE_FACTS, pattern)

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={epoch}")

    with state_on_disk(spark):
        query = (live_daily_revenue(stream).writeStream.outputMode("update")
                 .option("checkpointLocation", f"{out_dir}/checkpoint")
                 .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    changes = read_or_empty(spark, f"{out_dir}/changes", DAILY_CHANGES + ", batch long")
    return current_rows(changes, [SERIES, "report_date"])


def streaming_run_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           pattern: str = "run_requests*.parquet") -> DataFrame:
    """Serve run requests as their files arrive, each served request's forecast
    written exactly once; facts, plans and models are read as static tables.

    Of copies of a request the earliest counts.  If it arrives after a later
    one has been served, it is served too and takes over: rows of requests
    that have turned out to be retries are not returned.
    """
    out_dir = out_dir or new_run_dir(spark, "streaming_run_requests")
    inp = Inputs(spark, data_dir, segments=True)
    daily = inp.daily(with_counts=True)
    current = inp.plans()
    tree_models = inp.table("tree_models")
    seen_path = f"{out_dir}/seen"

    def serve_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen_path}/batch={epoch}")
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
        # Status over every request seen so far: a retry of a request served
        # in an earlier batch stays a retry.
        status = request_status(seen.where(F.col("batch") <= epoch).drop("batch"), tree_models)
        mine = status.join(batch.select("request_id"), "request_id", "left_semi").checkpoint()
        fc = request_forecasts(inp, mine.where(F.col("status") == "pending"), daily, current).checkpoint()
        served = fc.select("request_id").distinct().withColumn("served", F.lit(True))
        rec = (mine.join(served, "request_id", "left")
               .select("request_id", F.when(F.col("status") != "pending", F.col("status"))
                       .when(F.col("served"), "served").otherwise("not ready").alias("status")))
        commit_log.write_batch(fc.select(*[f.name for f in FORECAST_SCHEMA.fields]), rec,
                               out_dir, epoch, "as_of")

    stream = file_stream(spark, data_dir, RUN_REQUESTS, pattern)
    query = (stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(serve_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    seen = read_or_empty(spark, seen_path, SEEN_SCHEMA).drop("batch")
    earliest = request_status(seen, tree_models).where("status = 'pending'").select("request_id")
    return (commit_log.read_committed(spark, out_dir, FORECAST_SCHEMA, STATUS_SCHEMA)
            .join(earliest, "request_id", "left_semi")
            .select("request_id", SERIES, "step", "forecast_date", "forecast"))
