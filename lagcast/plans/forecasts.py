"""Forecast jobs: readiness, whole-series trees, five-segment networks and caller models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast import N_LAGS, SERIES
from lagcast.functions.networks import scale, stacked_output, unscale
from lagcast.operators import forecast as fc
from lagcast.operators import whole_series
from lagcast.operators.forecast import (candidate_series, forecast_trees, readiness, runs_for,
                                        segment_state, window_state)
from lagcast.operators.report import append_forecast as append_rows
from lagcast.operators.report import week_total as week_sums
from lagcast.operators.series import before, flag_plan_from_history, trailing_window as window_rows
from lagcast.operators.whole_series import Forecaster
from lagcast.plans.inputs import AS_OF, HORIZON, LAG_OFFSET, MODEL, Inputs

OUT = [SERIES, "step", "forecast_date", "forecast"]


def whole_runs(inp: Inputs, daily: DataFrame, current: DataFrame, as_of=AS_OF, horizon=HORIZON,
               lag_offset=LAG_OFFSET, **extra) -> DataFrame:
    """Runs of one setting for every series with history before ``as_of`` or a plan for it."""
    series = candidate_series(daily, current, inp.as_of_dates([as_of]))
    # Runs feed several joins of the readiness checks; write them once.
    return runs_for(series, as_of, horizon, lag_offset, **extra).checkpoint()


def readiness_rows(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                   lag_offset=LAG_OFFSET, mode: str = "whole") -> DataFrame:
    """Per series with history or a plan: the first failing check, or ok.

    ``mode`` ``segmented`` applies the checks of the five-segment forecaster.
    """
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(with_counts=True), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset)
    seg = inp.segment_daily() if mode == "segmented" else None
    return (readiness(daily, current, runs, seg)
            .select(SERIES, "status", "history_rows", F.coalesce("plan_steps", F.lit(0)).alias("plan_steps")))


def total_forecast(inp: Inputs, as_of=AS_OF, horizon=HORIZON, lag_offset=LAG_OFFSET,
                   model_id=MODEL) -> DataFrame:
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset, model_id=model_id)
    return forecast_trees(daily, current, runs, inp.packed_trees([model_id]))


def forecast_total(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                   lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """Recursive daily-total forecast of every ready series with a tree ensemble."""
    return total_forecast(Inputs(spark, data_dir), as_of, horizon, lag_offset, model_id).select(*OUT)


def forecast_dates(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                   lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """The calendar day of each forecast step: step 1 is the as-of date itself."""
    return forecast_total(spark, data_dir, as_of, horizon, lag_offset, model_id).select(
        SERIES, "step", "forecast_date")


def week_total(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
               lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """Each ready series' forecast summed over its first seven steps."""
    return week_sums(forecast_total(spark, data_dir, as_of, horizon, lag_offset, model_id), [SERIES])


def portfolio_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                       lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """Company-wide forecast: all ready series' forecasts added up per day."""
    return (forecast_total(spark, data_dir, as_of, horizon, lag_offset, model_id)
            .groupBy("forecast_date")
            .agg(F.sum("forecast").alias("total_forecast"), F.count("*").alias("n_series")))


def trailing_window(spark: SparkSession, data_dir: str, as_of=AS_OF, lag_offset=LAG_OFFSET) -> DataFrame:
    """The last 30 + lag_offset daily rows of each series before the as-of date."""
    return window_rows(Inputs(spark, data_dir).daily(), as_of, lag_offset)


def flag_plan(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON) -> DataFrame:
    """A plan replayed from the recorded flags of the days on or after the as-of date."""
    return flag_plan_from_history(Inputs(spark, data_dir).daily(), as_of, horizon)


def apply_flag_plan(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                    lag_offset=LAG_OFFSET) -> DataFrame:
    """Each ready series' first forecast feature row, the step-1 planned flag in slot 0."""
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset)
    state = window_state(readiness(daily, current, runs).where(F.col("status") == "ok"))
    return state.select(SERIES, first_features(lag_offset).alias("features"))


def first_features(lag_offset: int):
    r, f, p = F.col("revenues"), F.col("flags"), F.element_at("plan", 1)
    return F.array(*[fc.feature_slot(j, r, f, p, lag_offset) for j in range(2 * N_LAGS + 1)])


def append_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                    lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """History of each forecast series continued by its dated forecast rows."""
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset, model_id=model_id)
    fcs = forecast_trees(daily, current, runs, inp.packed_trees([model_id])).checkpoint()
    plan = current.where(F.col("as_of") == F.lit(as_of).cast("date"))
    return append_rows(before(daily, as_of), fcs, plan)


def forecast_flag_scenarios(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                            lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """What-if: each series with the driver always on and always off, and the difference."""
    inp = Inputs(spark, data_dir)
    daily = inp.daily()
    series = (before(daily, as_of).select(SERIES).distinct()
              .withColumn("as_of", F.lit(as_of).cast("date")))
    models = inp.packed_trees([model_id])
    out = None
    for name, value in (("forecast_on", True), ("forecast_off", False)):
        plan = (series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
                .withColumn("flag", F.lit(value)).withColumn("revision", F.lit(1)))
        runs = runs_for(series, as_of, horizon, lag_offset, model_id=model_id)
        one = (forecast_trees(daily, plan, runs, models)
               .select(SERIES, "step", "forecast_date", F.col("forecast").alias(name)))
        out = one if out is None else out.join(one, [SERIES, "step", "forecast_date"])
    return out.withColumn("uplift", F.col("forecast_on") - F.col("forecast_off"))


def forecast_with(spark: SparkSession, data_dir: str, model=None, as_of=AS_OF, horizon=HORIZON,
                  lag_offset=LAG_OFFSET) -> DataFrame:
    """Forecast every ready series with a caller-supplied model of the feature rows.

    ``model`` maps a NumPy array of 61-slot feature rows to predictions; by
    default a simple stand-in: half of revenue lags 1 and 30 plus 1000 times
    the planned flag.
    """
    model = model or stand_in_model()
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset)
    state = window_state(readiness(daily, current, runs).where(F.col("status") == "ok"))
    out = fc.forecast_with(state, model, [SERIES, "as_of"])
    return fc.explode_steps(out, [SERIES, "as_of"]).select(*OUT)


def stand_in_model():
    """Stand-in user model: ``0.5 * x[1] + 0.5 * x[59] + 1000 * x[0]``.

    Built inside a function so it travels to the Python workers by value.
    """
    def model(x):
        return 0.5 * x[:, 1] + 0.5 * x[:, 59] + 1000.0 * x[:, 0]
    return model


def forecast_whole_series(spark: SparkSession, data_dir: str, forecaster: Forecaster | None = None, as_of=AS_OF,
                          horizon=HORIZON) -> DataFrame:
    """Forecast every series with a caller-supplied function of its whole history and plan.

    Series need a fitting plan and 30 days of history, but no complete lag window.  By default
    a seasonal mean forecasts (:func:`lagcast.operators.whole_series.seasonal_mean`).
    """
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon)
    ready = readiness(daily, current, runs).where(F.col("status").isin("ok", "incomplete_window"))
    history = before(daily, as_of).join(ready.select(SERIES), SERIES, "left_semi")
    return whole_series.forecast_whole_series(history, ready, forecaster or whole_series.seasonal_mean()).select(*OUT)


# Segmented forecasts -------------------------------------------------------

def segmented_runs(inp: Inputs, as_of=AS_OF, horizon=HORIZON, lag_offset=LAG_OFFSET):
    daily, current = inp.daily(with_counts=True), inp.plans()
    return daily, current, whole_runs(inp, daily, current, as_of, horizon, lag_offset)


def segment_forecast_breakdown(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                               lag_offset=LAG_OFFSET) -> DataFrame:
    """Each segment network's own predictions, step by step, for every ready series."""
    inp = Inputs(spark, data_dir, segments=True)
    daily, current, runs = segmented_runs(inp, as_of, horizon, lag_offset)
    return (fc.forecast_segments(daily, inp.segment_daily(), current, runs, inp.networks())
            .select(SERIES, "segment", "step", "forecast_date", "prediction"))


def forecast_segmented(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                       lag_offset=LAG_OFFSET) -> DataFrame:
    """Five-segment network forecast of every ready series, summed per day."""
    inp = Inputs(spark, data_dir, segments=True)
    daily, current, runs = segmented_runs(inp, as_of, horizon, lag_offset)
    return (fc.forecast_segmented(daily, inp.segment_daily(), current, runs, inp.networks())
            .select(*OUT))


def sum_segment_forecasts(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                          lag_offset=LAG_OFFSET) -> DataFrame:
    """The five segment predictions of each step added into the series total."""
    return forecast_segmented(spark, data_dir, as_of, horizon, lag_offset).select(
        SERIES, "step", "forecast")


def _first_segment_rows(inp: Inputs, as_of, horizon, lag_offset, models: DataFrame) -> DataFrame:
    """First feature rows of the ready series' segments that have a row in ``models``, scaled."""
    daily, current, runs = segmented_runs(inp, as_of, horizon, lag_offset)
    seg = inp.segment_daily()
    ready = readiness(daily, current, runs, seg).where(F.col("status") == "ok")
    state = segment_state(seg, ready, models)
    x = first_features(lag_offset)
    return state.withColumn("features", x).withColumn(
        "scaled", scale(F.col("features"), F.col("m_x_center"), F.col("m_x_scale")))


def scale_features(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                   lag_offset=LAG_OFFSET) -> DataFrame:
    """Each ready series' first segment feature rows, scaled with the segment's scaler."""
    inp = Inputs(spark, data_dir, segments=True)
    scalers = inp.table("scalers").select("model_id", F.col("x_center").alias("m_x_center"),
                                          F.col("x_scale").alias("m_x_scale"))
    return _first_segment_rows(inp, as_of, horizon, lag_offset, scalers).select(
        SERIES, "segment", "features", "scaled")


def unscale_predictions(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                        lag_offset=LAG_OFFSET) -> DataFrame:
    """Each segment network's first-step output, raw and back in revenue units."""
    inp = Inputs(spark, data_dir, segments=True)
    rows = _first_segment_rows(inp, as_of, horizon, lag_offset, inp.networks())
    raw = stacked_output(F.col("scaled"), F.col("m_layers"), F.col("m_head"))
    return (rows.withColumn("raw", raw)
            .select(SERIES, "segment", "raw",
                    unscale(F.col("raw"), F.col("m_y_center"), F.col("m_y_scale")).alias("unscaled")))


def bind_segment_models(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each series' segments paired with the segment's network and scaler, if both exist."""
    inp = Inputs(spark, data_dir)
    pairs = before(inp.segment_daily(), as_of).select(SERIES, "segment").distinct()
    weights = inp.table("network_weights").groupBy("model_id").agg(F.count("*").alias("n_weight_rows"))
    scalers = inp.table("scalers").select("model_id").distinct().withColumn("has_scaler", F.lit(True))
    models = weights.join(scalers, "model_id", "left")
    return (pairs.join(models, F.col("segment") == F.col("model_id"), "left")
            .select(SERIES, "segment",
                    F.when(F.col("has_scaler"), F.col("model_id")).alias("model_id"),
                    F.coalesce("n_weight_rows", F.lit(0)).cast("bigint").alias("n_weight_rows")))
