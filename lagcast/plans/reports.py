"""Report jobs: headline figures, rendered reports, chart data and the daily outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.operators import report as rp
from lagcast.operators.forecast import (forecast_segmented as segmented_forecasts, forecast_trees,
                                        readiness, require_ready)
from lagcast.operators.series import recent_actuals
from lagcast.plans.forecasts import total_forecast, whole_runs
from lagcast.plans.inputs import AS_OF, BASELINE, HORIZON, LAG_OFFSET, MODEL, TEMPLATE, Inputs
from lagcast.session import new_run_dir
from lagcast.sources.day_store import read_days, replace_days
from lagcast.sources.outbox import read_outbox, write_outbox

KEYS = [SERIES, "as_of"]
FIGURES = rp.PLACEHOLDERS


def headline_points(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                    lag_offset=LAG_OFFSET, model_id=MODEL, baseline=BASELINE) -> DataFrame:
    """Forecast of the as-of day and the next, and the latest actual, per series."""
    inp = Inputs(spark, data_dir)
    fc = total_forecast(inp, as_of, horizon, lag_offset, model_id).checkpoint()
    return (rp.headline_points(fc, inp.daily(), KEYS, baseline)
            .select(SERIES, "day_1", "day_2", "last_actual", "last_actual_date"))


def kpi_rows(inp: Inputs, forecasts: DataFrame, daily: DataFrame, keys: list[str],
             baseline: str = BASELINE) -> DataFrame:
    points = rp.headline_points(forecasts, daily, keys, baseline)
    return rp.report_kpis(points, rp.week_total(forecasts, keys), keys)


def report_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                lag_offset=LAG_OFFSET, model_id=MODEL, baseline=BASELINE) -> DataFrame:
    """The four formatted headline figures of each ready series."""
    inp = Inputs(spark, data_dir)
    fc = total_forecast(inp, as_of, horizon, lag_offset, model_id).checkpoint()
    return kpi_rows(inp, fc, inp.daily(), KEYS, baseline).select(SERIES, *FIGURES)


def render_report(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                  lag_offset=LAG_OFFSET, model_id=MODEL, baseline=BASELINE) -> DataFrame:
    """Every template filled with each ready series' figures."""
    inp = Inputs(spark, data_dir)
    fc = total_forecast(inp, as_of, horizon, lag_offset, model_id).checkpoint()
    kpis = kpi_rows(inp, fc, inp.daily(), KEYS, baseline)
    templates = rp.load_templates(inp.table("report_templates"))
    return rp.render_reports(kpis, templates).select(SERIES, "template_id", "subject", "body")


def address_reports(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                    lag_offset=LAG_OFFSET) -> DataFrame:
    """One message row per recipient row of each ready series."""
    inp = Inputs(spark, data_dir)
    daily, current = inp.daily(), inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset)
    ok = readiness(daily, current, runs).where(F.col("status") == "ok").select(SERIES)
    return rp.address_reports(ok, inp.table("recipients")).select(SERIES, "recipient_id", "email")


def actual_vs_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                       lag_offset=LAG_OFFSET, model_id=MODEL) -> DataFrame:
    """Chart data: recent actuals and the dated forecast on one axis."""
    inp = Inputs(spark, data_dir)
    daily = inp.daily()
    fc = total_forecast(inp, as_of, horizon, lag_offset, model_id).checkpoint()
    return rp.actual_vs_forecast(recent_actuals(daily, as_of, horizon), fc, as_of)


def top_growth_series(spark: SparkSession, data_dir: str, as_of=AS_OF, horizon=HORIZON,
                      lag_offset=LAG_OFFSET, model_id=MODEL, top: int = 10) -> DataFrame:
    """The series whose forecast week grows most against their last actual week."""
    inp = Inputs(spark, data_dir)
    daily = inp.daily()
    weeks = rp.week_total(total_forecast(inp, as_of, horizon, lag_offset, model_id), KEYS)
    day = F.lit(as_of).cast("date")
    last_week = (daily.where((F.col("report_date") >= F.date_sub(day, 7)) & (F.col("report_date") < day))
                 .groupBy(SERIES).agg(F.sum("revenue").alias("baseline")))
    grown = (weeks.join(last_week, SERIES).where(F.col("baseline") > 0)
             .withColumn("growth", F.col("week_total") / F.col("baseline") - 1)
             .orderBy(F.col("growth").desc(), F.col(SERIES)).limit(top))
    w = Window.orderBy(F.col("growth").desc(), F.col(SERIES))
    return grown.select(F.row_number().over(w).alias("rank"), SERIES, "week_total", "baseline", "growth")


# The daily job -------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("history_rows", T.LongType()),
    T.StructField("plan_steps", T.LongType()),
    T.StructField("as_of", T.DateType()),
])


def outbox_rows(inp: Inputs, kpis: DataFrame, template: str, as_of=None) -> DataFrame:
    """Rendered, addressed report rows for every kpi row."""
    templates = rp.load_templates(inp.table("report_templates"), [template])
    rendered = rp.render_reports(kpis, templates, as_of)
    return rp.address_reports(rendered, inp.table("recipients"))


def run_daily_report(spark: SparkSession, data_dir: str, out_dir: str, as_of=AS_OF,
                     horizon=HORIZON, lag_offset=LAG_OFFSET, model_id=MODEL, template=TEMPLATE,
                     baseline=BASELINE, forecaster: str = "tree", strict: bool = False,
                     inputs: Inputs | None = None) -> DataFrame:
    """Forecast every ready series, write one report row per recipient to
    ``<out_dir>/outbox`` and a status row per series to ``<out_dir>/status``,
    both partitioned by as-of date; a rerun of the same day replaces that day
    only, and one that fails leaves the day's reports as they were.  Returns
    the day's outbox rows read back.  With ``strict``, a series that is not
    ready is an error and nothing is written.

    ``forecaster`` is ``tree`` (whole series, ``model_id``) or ``lstm`` (five
    segment networks).  ``inputs`` lets runs for several days share the tables they read.
    """
    inp = inputs or Inputs(spark, data_dir, segments=forecaster == "lstm")
    daily = inp.daily(with_counts=True)
    current = inp.plans()
    runs = whole_runs(inp, daily, current, as_of, horizon, lag_offset,
                      model_id=model_id if forecaster == "tree" else None)
    seg = inp.segment_daily() if forecaster == "lstm" else None
    ready = readiness(daily, current, runs, seg)
    if strict:
        ready = ready.checkpoint()
        require_ready(ready)
    if forecaster == "tree":
        fc = forecast_trees(daily, current, runs, inp.packed_trees([model_id]), ready=ready)
    else:
        fc = segmented_forecasts(daily, seg, current, runs.drop("model_id"), inp.networks())
    kpis = kpi_rows(inp, fc.checkpoint(), daily, KEYS, baseline)
    write_outbox(outbox_rows(inp, kpis, template), f"{out_dir}/outbox", [as_of])
    plan_steps = F.coalesce("plan_steps", F.lit(0)).alias("plan_steps")
    replace_days(ready.select(SERIES, "status", "history_rows", plan_steps, "as_of"), f"{out_dir}/status", [as_of])
    day = F.lit(as_of).cast("date")
    return (read_outbox(spark, f"{out_dir}/outbox").where(F.col("as_of") == day)
            .select(*rp.OUTBOX_COLUMNS))


def daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF,
                 **settings) -> DataFrame:
    """The daily job with the tree forecaster: every ready series to an addressed outbox."""
    return run_daily_report(spark, data_dir, out_dir or new_run_dir(spark, "daily_report"), as_of,
                            **settings)


def daily_report_segmented(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           as_of=AS_OF, **settings) -> DataFrame:
    """The daily job driven by the five-segment network forecaster."""
    return run_daily_report(spark, data_dir, out_dir or new_run_dir(spark, "daily_report_segmented"),
                            as_of, forecaster="lstm", **settings)


def write_outbox_twice(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       days=(AS_OF, AS_OF, "2023-09-20")) -> DataFrame:
    """Write the daily outbox for each of ``days`` in turn into one folder and
    read everything back: a repeated day replaces itself, other days stay."""
    out_dir = out_dir or new_run_dir(spark, "outbox")
    inputs = Inputs(spark, data_dir)
    for day in days:
        run_daily_report(spark, data_dir, out_dir, day, inputs=inputs)
    return read_outbox(spark, f"{out_dir}/outbox").select(*rp.OUTBOX_COLUMNS)


def read_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readiness of every series on every day reported."""
    return read_days(spark, f"{out_dir}/status", STATUS_SCHEMA)
