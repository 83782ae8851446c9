"""Weekly forecast snapshots, their revisions, and rolling-origin backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.functions.columns import SEGMENTS
from lagcast.operators.forecast import candidate_series, forecast_segments, forecast_trees, runs_for
from lagcast.operators.scoring import error_summary
from lagcast.operators.series import UNMAPPED, segments_of_days
from lagcast.plans.forecasts import forecast_total
from lagcast.plans.inputs import AS_OF, HORIZON, LAG_OFFSET, MODEL, WEEKLY_AS_OF, Inputs
from lagcast.session import new_run_dir
from lagcast.sources.day_store import read_days, replace_days

SNAPSHOT_COLUMNS = ["as_of", SERIES, "step", "forecast_date", "forecast"]
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField(SERIES, T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("forecast_date", T.DateType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("as_of", T.DateType()),
])


def weekly_forecasts(inp: Inputs, daily: DataFrame, plans: DataFrame, dates, horizon: int,
                     lag_offset: int, model_id: str) -> DataFrame:
    """Tree forecasts of every ready series at each as-of date in ``dates``."""
    as_of = inp.as_of_dates(list(dates))
    series = candidate_series(daily, plans, as_of)
    runs = (runs_for(series.select(SERIES).distinct(), dates[0], horizon, lag_offset, model_id=model_id)
            .drop("as_of").join(series, SERIES).checkpoint())
    return forecast_trees(daily, plans, runs, inp.packed_trees([model_id]))


def forecast_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       dates=tuple(WEEKLY_AS_OF), horizon=HORIZON, lag_offset=LAG_OFFSET,
                       model_id=MODEL) -> DataFrame:
    """Forecast every series at each weekly as-of date and keep all snapshots,
    written partitioned by as-of date (a rerun of a date replaces only it)."""
    out_dir = out_dir or new_run_dir(spark, "forecast_snapshots")
    inp = Inputs(spark, data_dir)
    daily = inp.daily()
    fc = weekly_forecasts(inp, daily, inp.plans(), dates, horizon, lag_offset, model_id)
    replace_days(fc.select(*SNAPSHOT_SCHEMA.fieldNames()), out_dir, dates)
    return (read_days(spark, out_dir, SNAPSHOT_SCHEMA)
            .where(F.col("as_of").isin([F.lit(d).cast("date") for d in dates]))
            .select(*SNAPSHOT_COLUMNS))


def forecast_revisions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """How each day's forecast changed from the snapshot a week earlier."""
    snaps = forecast_snapshots(spark, data_dir, **settings)
    prev = snaps.select(SERIES, "forecast_date", F.date_add("as_of", 7).alias("as_of"),
                        F.col("forecast").alias("previous_forecast"))
    return (snaps.join(prev, [SERIES, "forecast_date", "as_of"])
            .select(SERIES, "forecast_date", "as_of", "forecast", "previous_forecast",
                    (F.col("forecast") - F.col("previous_forecast")).alias("change")))


def recorded_plans(daily: DataFrame, as_of: DataFrame, horizon: int) -> DataFrame:
    """Plans replayed from history: for each origin, the recorded flags of the
    first ``horizon`` daily rows on or after it (revision 1)."""
    w = Window.partitionBy(SERIES, "as_of").orderBy("report_date")
    return (daily.join(F.broadcast(as_of), F.col("report_date") >= F.col("as_of"))
            .withColumn("step", F.row_number().over(w))
            .where(F.col("step") <= horizon)
            .select(SERIES, "as_of", "step", "flag", F.lit(1).alias("revision")))


def forecast_backtest(spark: SparkSession, data_dir: str, dates=tuple(WEEKLY_AS_OF),
                      horizon=HORIZON, lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """Forecasts from each weekly origin with the flags that really happened, beside the actuals."""
    inp = Inputs(spark, data_dir)
    daily = inp.daily()
    plans = recorded_plans(daily, inp.as_of_dates(list(dates)), horizon)
    fc = weekly_forecasts(inp, daily, plans, dates, horizon, lag_offset, model_id)
    actual = daily.select(SERIES, F.col("report_date").alias("forecast_date"),
                          F.col("revenue").alias("actual"))
    return (fc.join(actual, [SERIES, "forecast_date"], "left")
            .select("as_of", SERIES, "step", "forecast_date", "forecast", "actual"))


def backtest_accuracy(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Backtest errors per series and step: how accuracy decays with the horizon."""
    bt = forecast_backtest(spark, data_dir, **settings).where(F.col("actual").isNotNull())
    return error_summary(bt, [SERIES, "step"], actual="actual", predicted="forecast")


def forecast_miss_by_segment(spark: SparkSession, data_dir: str, dates=tuple(WEEKLY_AS_OF), horizon=HORIZON,
                             lag_offset=LAG_OFFSET) -> DataFrame:
    """Split the miss of past segmented forecasts into subscription segments.

    Forecasts are made from each origin with the flags that really happened.  Per forecast day
    with revenue, each segment's actual, forecast and their difference; revenue of types outside
    every segment is ``unmapped``, which nobody forecasts.  The rows of a day add up to its totals.
    """
    inp = Inputs(spark, data_dir, segments=True)
    daily = inp.daily(with_counts=True)
    as_of = inp.as_of_dates(list(dates))
    plans = recorded_plans(daily, as_of, horizon).checkpoint()
    runs = (candidate_series(daily, plans, as_of).withColumn("horizon", F.lit(horizon))
            .withColumn("lag_offset", F.lit(lag_offset)).checkpoint())
    forecasts = forecast_segments(daily, inp.segment_daily(), plans, runs, inp.networks()).checkpoint()
    unmapped = (forecasts.where(F.col("segment") == SEGMENTS[0])
                .withColumn("segment", F.lit(UNMAPPED)).withColumn("prediction", F.lit(0.0)))
    actual = segments_of_days(inp.days(), unmapped=True).select(
        SERIES, "segment", F.col("report_date").alias("forecast_date"), F.col("revenue").alias("actual"))
    days = daily.select(SERIES, F.col("report_date").alias("forecast_date"))
    return (forecasts.unionByName(unmapped).join(days, [SERIES, "forecast_date"], "left_semi")
            .join(actual, [SERIES, "segment", "forecast_date"], "left")
            .withColumn("actual", F.coalesce("actual", F.lit(0.0)))
            .select("as_of", SERIES, "step", "forecast_date", "segment", F.col("prediction").alias("forecast"), "actual",
                    (F.col("actual") - F.col("prediction")).alias("miss")))


def forecast_intervals(spark: SparkSession, data_dir: str, as_of=AS_OF, low: float = 0.1,
                       high: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Empirical prediction bands for the current forecast.

    Per series and step, the ``low`` and ``high`` quantiles of the backtest
    errors (actual minus forecast, over the weekly origins with an actual)
    are added to the forecast of that step, giving ``lower`` and ``upper``
    for the report chart.  Steps without backtest errors are left out.
    """
    errors = (forecast_backtest(spark, data_dir).where(F.col("actual").isNotNull())
              .groupBy(SERIES, "step")
              .agg(F.percentile_approx(F.col("actual") - F.col("forecast"), [low, high], accuracy)
                   .alias("q"), F.count("*").alias("n_errors")))
    fc = forecast_total(spark, data_dir, as_of)
    return (fc.join(errors, [SERIES, "step"])
            .select(SERIES, "step", "forecast_date", "forecast",
                    (F.col("forecast") + F.col("q")[0]).alias("lower"),
                    (F.col("forecast") + F.col("q")[1]).alias("upper"), "n_errors"))
