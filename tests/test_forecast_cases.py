"""Hand-derived cases for the recurrence, readiness, rollup and report rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lagcast.operators import forecast as fc
from lagcast.operators import report as rp
from lagcast.operators.plans import current_plans

AS_OF = dt.date(2023, 9, 27)
DAILY = "series_id string, report_date date, revenue double, flag boolean, n_rows long"
PLAN = "series_id string, as_of date, step int, flag boolean, revision int, revised_at timestamp"


def ramp(spark, n=40, scale_by=1.0, extra=()):
    start = AS_OF - dt.timedelta(days=n)
    rows = [("s", start + dt.timedelta(days=i), float(i + 1) * scale_by, False, 1) for i in range(n)]
    return spark.createDataFrame(rows + list(extra), DAILY)


def plan_rows(spark, flags, series="s"):
    now = dt.datetime(2023, 9, 1)
    return current_plans(spark.createDataFrame(
        [(series, AS_OF, k + 1, f, 1, now) for k, f in enumerate(flags)], PLAN))


def echo_forecast(spark, daily, plan, slot, lag_offset, horizon):
    runs = fc.runs_for(daily.select("series_id"), AS_OF, horizon, lag_offset)
    ready = fc.readiness(daily, plan, runs).where(F.col("status") == "ok")
    state = fc.window_state(ready)
    out = fc.recursive_forecast(state, lambda s, d: s(slot))
    return [round(v, 9) for v in out.select("forecast").first()[0]]


@pytest.mark.parametrize("slot,offset,expected", [
    (1, 1, [39, 40, 39, 40]), (1, 0, [40, 40, 40, 40]),
    (59, 1, [10, 11, 12, 13]), (59, 0, [11, 12, 13, 14]),
    (0, 1, [1, 0, 1, 1]), (0, 0, [1, 0, 1, 1]),
    (2, 1, [0, 0, 1, 0]), (2, 0, [0, 1, 0, 1]),
])
def test_lag_alignment_and_feedback(spark, slot, offset, expected):
    got = echo_forecast(spark, ramp(spark), plan_rows(spark, [True, False, True, True]), slot, offset, 4)
    assert got == expected


def test_dynamic_slots_agree_with_fixed_slots(spark):
    daily, plan = ramp(spark), plan_rows(spark, [True, False, True, True])
    runs = fc.runs_for(daily.select("series_id"), AS_OF, 4, 1)
    state = fc.window_state(fc.readiness(daily, plan, runs))
    for slot in (0, 1, 2, 13, 59, 60):
        a = fc.recursive_forecast(state, lambda s, d: s(slot)).select("forecast").first()[0]
        b = fc.recursive_forecast(state, lambda s, d: d(F.lit(slot))).select("forecast").first()[0]
        assert a == b


def test_caller_model_matches_expression_model(spark):
    daily, plan = ramp(spark), plan_rows(spark, [True, False, True, True])
    runs = fc.runs_for(daily.select("series_id"), AS_OF, 4, 1)
    state = fc.window_state(fc.readiness(daily, plan, runs))
    expr = fc.recursive_forecast(state, lambda s, d: s(1) * 0.5 + s(59) * 0.5 + s(0) * 1000)
    def model(x):
        return 0.5 * x[:, 1] + 0.5 * x[:, 59] + 1000 * x[:, 0]
    py = fc.forecast_with(state, model, ["series_id"])
    assert expr.select("forecast").first()[0] == py.select("forecast").first()[0]


@pytest.mark.parametrize("days,flags,horizon,expected", [
    (40, [True, True], 3, "plan_mismatch"),
    (29, [False] * 31, 31, "too_few_rows"),
    (30, [False] * 31, 31, "incomplete_window"),
    (31, [False] * 1, 1, "ok"),
    (31, [False] * 44, 44, "ok"),
    (31, [False, None, False], 3, "plan_mismatch"),
])
def test_readiness_order(spark, days, flags, horizon, expected):
    daily = ramp(spark, days)
    runs = fc.runs_for(daily.select("series_id"), AS_OF, horizon, 1)
    status = fc.readiness(daily, plan_rows(spark, flags), runs).select("status").first()[0]
    assert status == expected


def test_null_flag_in_window_is_incomplete(spark):
    extra = [("s", AS_OF - dt.timedelta(days=41), 5.0, None, 1)]
    daily = ramp(spark, 31).unionByName(spark.createDataFrame(extra, DAILY))
    runs = fc.runs_for(daily.select("series_id"), AS_OF, 1, 1)
    assert fc.readiness(daily, plan_rows(spark, [True]), runs).select("status").first()[0] == "ok"
    broken = daily.withColumn("flag", F.when(F.col("report_date") == AS_OF - dt.timedelta(days=5),
                                             F.lit(None)).otherwise(F.col("flag")))
    assert fc.readiness(broken, plan_rows(spark, [True]), runs).select("status").first()[0] == \
        "incomplete_window"


def test_invalid_horizon_fails(spark):
    for h in (0, 45, None):
        with pytest.raises(ValueError):
            fc.check_horizon(h)


def test_report_figures(spark):
    daily = ramp(spark, 40, 1e6, [("s", AS_OF, 41e6, False, 1)])
    plan = plan_rows(spark, [False] * 31)
    runs = fc.runs_for(daily.select("series_id"), AS_OF, 31, 1)
    ready = fc.readiness(daily.where(F.col("report_date") < AS_OF), plan, runs)
    out = fc.explode_steps(fc.recursive_forecast(fc.window_state(ready), lambda s, d: s(1)),
                           ["series_id", "as_of"])
    keys = ["series_id", "as_of"]
    for baseline, change in (("on_or_before", "-4.88"), ("before", "-2.50")):
        points = rp.headline_points(out, daily, keys, baseline)
        k = rp.report_kpis(points, rp.week_total(out, keys), keys).first()
        assert (k["prediction_day_1"], k["prediction_day_2"], k["weekly_revenue"]) == ("39.00", "40.00", "276.00")
        assert k["percentage_change"] == change
    dates = [r[0] for r in out.orderBy("step").select("forecast_date").collect()]
    assert dates[0] == AS_OF and dates[-1] == dt.date(2023, 10, 27)
    chart = rp.actual_vs_forecast(daily.select("series_id", "report_date", "revenue")
                                  .where(F.col("report_date") <= AS_OF)
                                  .orderBy(F.col("report_date").desc()).limit(31), out, AS_OF)
    assert chart.count() == 62 and chart.where("is_as_of").count() == 2


def test_zero_baseline_gives_null_change(spark):
    daily = ramp(spark, 40, 1e6, [("s", AS_OF, 0.0, False, 1)])
    plan = plan_rows(spark, [False] * 31)
    runs = fc.runs_for(daily.select("series_id"), AS_OF, 31, 1)
    ready = fc.readiness(daily.where(F.col("report_date") < AS_OF), plan, runs)
    out = fc.explode_steps(fc.recursive_forecast(fc.window_state(ready), lambda s, d: s(1)),
                           ["series_id", "as_of"])
    keys = ["series_id", "as_of"]
    k = rp.report_kpis(rp.headline_points(out, daily, keys), rp.week_total(out, keys), keys).first()
    assert k["percentage_change"] is None


def test_two_decimal_formatting(spark):
    from lagcast.functions.columns import two_decimals
    values = [0.125, 2.675, 1.005, 1234.565, -0.001, 1234567.891]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(two_decimals("v")).collect()]
    assert got == ["0.12", "2.67", "1.00", "1234.57", "-0.00", "1234567.89"]
    assert got == [f"{v:.2f}" for v in values]


def test_template_filling_is_literal(spark):
    df = spark.createDataFrame([("s", AS_OF, "0.10", None, "1.00", "-2.00")],
                               "series_id string, as_of date, prediction_day_1 string, "
                               "prediction_day_2 string, weekly_revenue string, percentage_change string")
    templates = [("t", "Report {as_of}", "{prediction_day_1} / {prediction_day_2} / {weekly_revenue} "
                  "({percentage_change}%) {unknown} 100%")]
    row = rp.render_reports(df, templates).first()
    assert row["subject"] == "Report 2023-09-27"
    assert row["body"] == "0.10 / n/a / 1.00 (-2.00%) {unknown} 100%"


def test_series_do_not_affect_each_other(spark):
    one = ramp(spark)
    other = one.withColumn("series_id", F.lit("t")).withColumn("revenue", F.col("revenue") * 3)
    both = one.unionByName(other)
    plan = plan_rows(spark, [True, False, True, True]).unionByName(
        plan_rows(spark, [True, False, True, True], "t"))
    runs = fc.runs_for(both.select("series_id"), AS_OF, 4, 1)
    state = fc.window_state(fc.readiness(both, plan, runs))
    out = {r[0]: r[1] for r in fc.recursive_forecast(state, lambda s, d: s(1) + s(59))
           .select("series_id", "forecast").collect()}
    assert out["t"] == [3 * v for v in out["s"]]
