"""Serving run requests and replaying reports for them, restart-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.operators import report as rp
from lagcast.operators.forecast import forecast_segmented, forecast_trees
from lagcast.operators.requests import request_runs, request_status
from lagcast.plans.inputs import TEMPLATE, Inputs
from lagcast.plans.reports import kpi_rows, outbox_rows
from lagcast.session import new_run_dir
from lagcast.sources import commit_log

FORECAST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField(SERIES, T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast", T.DoubleType()), T.StructField("as_of", T.DateType()),
])
STATUS_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                              T.StructField("status", T.StringType())])
BACKFILL_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField(SERIES, T.StringType()),
    T.StructField("recipient_id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("body", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in rp.PLACEHOLDERS],
    T.StructField("as_of", T.DateType()),
])
RUN_KEYS = ["request_id", SERIES, "as_of", "horizon", "lag_offset", "baseline", "forecaster", "model_id"]


def request_forecasts(inp: Inputs, pending: DataFrame, daily: DataFrame, current: DataFrame,
                      segment_daily: DataFrame | None = None) -> DataFrame:
    """Forecast rows of every pending request: ``RUN_KEYS, step, forecast_date, forecast``.

    Requests asking for the same forecast share one computation.
    """
    runs = request_runs(pending, daily, current).select(*RUN_KEYS).checkpoint()
    setting = [SERIES, "as_of", "horizon", "lag_offset", "model_id"]
    out = None
    tree_runs = runs.where(F.col("forecaster") == "tree")
    ids = [r[0] for r in tree_runs.select("model_id").distinct().collect()]
    if ids:
        distinct = tree_runs.select(*setting).distinct()
        fc = forecast_trees(daily, current, distinct, inp.packed_trees(ids))
        out = tree_runs.join(fc, setting)
    lstm_runs = runs.where(F.col("forecaster") == "lstm")
    if lstm_runs.limit(1).count():
        seg = segment_daily if segment_daily is not None else inp.segment_daily()
        distinct = lstm_runs.select(*setting[:-1]).distinct()
        fc = forecast_segmented(daily, seg, current, distinct, inp.networks())
        one = lstm_runs.join(fc, setting[:-1])
        out = one if out is None else out.unionByName(one)
    if out is None:
        return runs.withColumn("step", F.lit(None).cast("int")).withColumn(
            "forecast_date", F.lit(None).cast("date")).withColumn("forecast", F.lit(None).cast("double")).limit(0)
    return out


def _pending(inp: Inputs, out_dir: str) -> DataFrame:
    done = commit_log.committed(inp.spark, out_dir, STATUS_SCHEMA).where("status <> 'not ready'").select("request_id")
    status = request_status(inp.table("run_requests"), inp.table("tree_models"))
    return status.join(done, "request_id", "left_anti")


def serve(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Serve every request not yet done into ``out_dir``; returns the batch number.

    Forecasts are written partitioned by as-of date, then one status row per
    request (served, retry, invalid or not ready) commits the batch.
    """
    inp = Inputs(spark, data_dir, segments=True)
    batch = commit_log.next_batch(spark, out_dir, STATUS_SCHEMA)
    todo = _pending(inp, out_dir).checkpoint()
    daily = inp.daily(with_counts=True)
    fc = request_forecasts(inp, todo.where(F.col("status") == "pending"), daily, inp.plans()).checkpoint()
    served = fc.select("request_id").distinct().withColumn("served", F.lit(True))
    status = (todo.join(served, "request_id", "left")
              .select("request_id",
                      F.when(F.col("status") != "pending", F.col("status"))
                      .when(F.col("served"), "served").otherwise("not ready").alias("status")))
    commit_log.write_batch(fc.select(*[f.name for f in FORECAST_SCHEMA.fields]), status,
                           out_dir, batch, "as_of")
    return batch


def serve_run_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every valid run request with its dated forecast; returns all served rows."""
    out_dir = out_dir or new_run_dir(spark, "serve_run_requests")
    serve(spark, data_dir, out_dir)
    return (commit_log.read_committed(spark, out_dir, FORECAST_SCHEMA, STATUS_SCHEMA)
            .select("request_id", SERIES, "step", "forecast_date", "forecast"))


def request_status_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest status of every request; one that was not ready may have been served since."""
    return (commit_log.committed(spark, out_dir, STATUS_SCHEMA).groupBy("request_id")
            .agg(F.max_by("status", "batch").alias("status")))


def backfill(spark: SparkSession, data_dir: str, out_dir: str, template: str = TEMPLATE) -> int:
    """Replay the daily report of every served request not yet done into ``out_dir``."""
    inp = Inputs(spark, data_dir, segments=True)
    batch = commit_log.next_batch(spark, out_dir, STATUS_SCHEMA)
    todo = _pending(inp, out_dir).checkpoint()
    daily = inp.daily(with_counts=True)
    # Run keys take part in joins, so give them no nulls.
    pending = (todo.where(F.col("status") == "pending")
               .withColumn("baseline", F.coalesce("baseline", F.lit("on_or_before")))
               .withColumn("model_id", F.coalesce("model_id", F.lit(""))))
    fc = request_forecasts(inp, pending, daily, inp.plans()).checkpoint()
    keys = RUN_KEYS
    kpis = kpi_rows(inp, fc, daily, keys, "baseline")
    rows = outbox_rows(inp, kpis, template)
    served = fc.select("request_id").distinct().withColumn("served", F.lit(True))
    status = (todo.join(served, "request_id", "left")
              .select("request_id",
                      F.when(F.col("status") != "pending", F.col("status"))
                      .when(F.col("served"), "served").otherwise("not ready").alias("status")))
    commit_log.write_batch(rows.select(*[f.name for f in BACKFILL_SCHEMA.fields]), status,
                           out_dir, batch, "as_of")
    return batch


def report_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outbox rows of the daily report replayed for every served request."""
    out_dir = out_dir or new_run_dir(spark, "report_backfill")
    backfill(spark, data_dir, out_dir)
    return (commit_log.read_committed(spark, out_dir, BACKFILL_SCHEMA, STATUS_SCHEMA)
            .select("request_id", "as_of", SERIES, "recipient_id", "email", "subject", "body",
                    *rp.PLACEHOLDERS))
