"""Choosing a forecaster for each series by how well the candidates did on the same past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.operators.forecast import RUN, candidate_series, forecast_segmented, forecast_trees
from lagcast.plans.inputs import AS_OF, HORIZON, LAG_OFFSET, WEEKLY_AS_OF, Inputs
from lagcast.plans.snapshots import recorded_plans
from lagcast.session import new_run_dir
from lagcast.sources.day_store import read_days, replace_days

NETWORKS = "lstm"
CHOICE_SCHEMA = T.StructType([T.StructField(SERIES, T.StringType()), T.StructField("candidate", T.StringType()),
                              T.StructField("as_of", T.DateType())])


def candidate_forecasts(inp: Inputs, plans: DataFrame, series: DataFrame, horizon: int) -> DataFrame:
    """Forecasts of every candidate named in ``series`` (``series_id, as_of, candidate``) for the series ready for it.

    Tree models read lags at the offset they were trained for, the segment networks at the usual one.
    """
    daily = inp.daily(with_counts=True)
    models = inp.table("tree_models").select(F.col("model_id").alias("candidate"), "model_id", "lag_offset")
    runs = series.withColumn("horizon", F.lit(horizon)).checkpoint()
    trees = runs.join(F.broadcast(models), "candidate").drop("candidate")
    networks = runs.where(F.col("candidate") == NETWORKS).drop("candidate").withColumn("lag_offset", F.lit(LAG_OFFSET))
    columns = [SERIES, "as_of", "step", "forecast_date", "forecast"]
    return (forecast_trees(daily, plans, trees, inp.packed_trees())
            .select("*", F.col("model_id").alias("candidate")).select("candidate", *columns)
            .unionByName(forecast_segmented(daily, inp.segment_daily(), plans, networks.select(*RUN), inp.networks())
                         .select(F.lit(NETWORKS).alias("candidate"), *columns)))


def compare_candidates(scored: DataFrame) -> DataFrame:
    """Each candidate's mean absolute error per series over the forecasts that all candidates of the series have.

    ``scored`` holds ``series_id, as_of, step, candidate, forecast, actual``.  The lowest error is
    ``chosen``; of equal ones the first candidate by name.
    """
    whole = scored.where("forecast IS NOT NULL AND actual IS NOT NULL")
    taking_part = F.size(F.collect_set("candidate").over(Window.partitionBy(SERIES)))
    present = F.count("*").over(Window.partitionBy(SERIES, "as_of", "step"))
    shared = (whole.withColumn("taking_part", taking_part).withColumn("present", present)
              .where("present = taking_part"))
    # Added up in order of size, so that equal forecasts get equal errors.
    errors = F.array_sort(F.collect_list(F.abs(F.col("forecast") - F.col("actual"))))
    means = (shared.groupBy(SERIES, "candidate").agg(F.count("*").alias("n_rows"), errors.alias("errors"))
             .withColumn("mean_abs_error", F.aggregate("errors", F.lit(0.0), lambda s, e: s + e) / F.col("n_rows")))
    place = F.row_number().over(Window.partitionBy(SERIES).orderBy("mean_abs_error", "candidate"))
    return means.select(SERIES, "candidate", "n_rows", "mean_abs_error", (place == 1).alias("chosen"))


def select_forecaster(spark: SparkSession, data_dir: str, out_dir: str | None = None, dates=tuple(WEEKLY_AS_OF),
                      horizon=HORIZON) -> DataFrame:
    """Backtest every tree model and the segment networks from the same origins and choose one per series.

    Plans are the flags that really happened.  The choice is kept at ``out_dir`` under the last of
    ``dates``, for :func:`forecast_chosen` to read.
    """
    return _choose(Inputs(spark, data_dir, segments=True), out_dir or new_run_dir(spark, "select_forecaster"), dates, horizon)


def _choose(inp: Inputs, out_dir: str, dates=tuple(WEEKLY_AS_OF), horizon=HORIZON) -> DataFrame:
    """:func:`select_forecaster` over ``inp``, whose daily tables the caller may go on using."""
    daily = inp.daily()
    plans = recorded_plans(daily, inp.as_of_dates(list(dates)), horizon).checkpoint()
    candidates = (inp.table("tree_models").select(F.col("model_id").alias("candidate"))
                  .unionByName(inp.spark.createDataFrame([(NETWORKS,)], "candidate string")))
    series = candidate_series(daily, plans, inp.as_of_dates(list(dates))).join(F.broadcast(candidates))
    actual = daily.select(SERIES, F.col("report_date").alias("forecast_date"), F.col("revenue").alias("actual"))
    scored = candidate_forecasts(inp, plans, series, horizon).join(actual, [SERIES, "forecast_date"])
    compared = compare_candidates(scored).checkpoint()
    replace_days(compared.where("chosen").select(SERIES, "candidate", F.lit(max(dates)).cast("date").alias("as_of")),
                 out_dir, [max(dates)])
    return compared


def forecast_chosen(spark: SparkSession, data_dir: str, choices: str | None = None, as_of=AS_OF,
                    horizon=HORIZON) -> DataFrame:
    """Forecast every ready series with the forecaster last chosen for it on or before ``as_of``.

    ``choices`` is where :func:`select_forecaster` kept them; without it the choice is made first.
    """
    inp = Inputs(spark, data_dir, segments=True)
    if choices is None:
        choices = new_run_dir(spark, "select_forecaster")
        _choose(inp, choices)
    day = F.lit(as_of).cast("date")
    chosen = (read_days(spark, choices, CHOICE_SCHEMA).where(F.col("as_of") <= day)
              .groupBy(SERIES).agg(F.max_by("candidate", "as_of").alias("candidate")).withColumn("as_of", day))
    return (candidate_forecasts(inp, inp.plans(), chosen, horizon)
            .select(SERIES, "candidate", "step", "forecast_date", "forecast"))
