"""Properties of the forecast: plan shape, locality in time, prefixes and segment sums."""

import os

import pytest
from pyspark.sql import functions as F

from lagcast.operators import forecast as fc
from lagcast.operators.as_known import history_by_load_time
from lagcast.plans import forecasts
from lagcast.plans.inputs import Inputs
from lagcast.sources.tables import REVENUE_FACTS


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forecasts.forecast_total, forecasts.forecast_segmented])
def test_forecast_plans_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, folder("sf0.001")))
    for python_node in ("PythonUDF", "MapInPandas", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_plan_does_not_grow_with_the_horizon(spark):
    import re
    d = folder("sf0.001")

    def shape(df):
        # Expression ids and literals differ between plans; the operators do not.
        return re.sub(r"[0-9]+", "", plan_text(df))
    short = shape(forecasts.forecast_total(spark, d, horizon=3))
    long = shape(forecasts.forecast_total(spark, d, horizon=44))
    assert short.count("\n") == long.count("\n")
    assert abs(len(short) - len(long)) < 20


def test_shorter_horizon_is_a_prefix(spark):
    d = folder("sf0.01")
    inp = Inputs(spark, d)
    daily, current = inp.daily(), inp.plans()
    runs = forecasts.whole_runs(inp, daily, current, horizon=31, model_id="gbt_total_a")
    ready = fc.readiness(daily, current, runs).where(F.col("status") == "ok")
    state = fc.window_state(ready)
    short = state.withColumn("plan", F.slice("plan", 1, 7))
    models = inp.packed_trees(["gbt_total_a"])
    full = {r[0]: r[1] for r in fc.recursive_forecast(state.join(F.broadcast(models.table), "model_id"),
                                                      lambda s, ds: fc.tree_predictor(s, ds, models.depth))
            .select("series_id", "forecast").collect()}
    part = {r[0]: r[1] for r in fc.recursive_forecast(short.join(F.broadcast(models.table), "model_id"),
                                                      lambda s, ds: fc.tree_predictor(s, ds, models.depth))
            .select("series_id", "forecast").collect()}
    assert full and all(part[s] == full[s][:7] for s in full)


def test_later_revenue_does_not_change_the_forecast(spark, tmp_path_factory):
    d = folder("sf0.01")
    base = {(r.series_id, r.step): r.forecast for r in forecasts.forecast_total(spark, d).collect()}
    raw = Inputs(spark, d).facts()
    changed = raw.withColumn("revenue", F.when(F.col("report_date") >= "2023-09-27",
                                               F.col("revenue") * 7).otherwise(F.col("revenue")))
    out = str(tmp_path_factory.mktemp("facts"))
    changed.write.mode("overwrite").parquet(f"{out}/revenue_facts.parquet")
    for t in ("flag_plans", "tree_models", "tree_nodes"):
        spark.read.parquet(f"{d}/{t}.parquet").write.mode("overwrite").parquet(f"{out}/{t}.parquet")
    other = {(r.series_id, r.step): r.forecast for r in forecasts.forecast_total(spark, out).collect()}
    assert other == base


def test_segments_add_up_to_the_total(spark):
    d = folder("sf0.01")
    parts = forecasts.segment_forecast_breakdown(spark, d).groupBy("series_id", "step").agg(
        F.sum("prediction").alias("s"))
    total = forecasts.forecast_segmented(spark, d)
    rows = parts.join(total, ["series_id", "step"]).collect()
    assert rows and all(abs(r.s - r.forecast) <= 1e-6 * max(1.0, abs(r.forecast)) for r in rows)


def test_forecast_intervals_bracket_a_band(spark):
    from lagcast.plans.snapshots import forecast_intervals
    rows = forecast_intervals(spark, folder("sf0.01")).collect()
    assert rows and all(r.lower <= r.upper and r.n_errors >= 1 for r in rows)
    steps = {(r.series_id, r.step) for r in rows}
    assert len(steps) == len(rows)


def test_scans_for_past_knowledge_only_pass_rows_on(spark):
    """Copies are looked for behind the shuffle, so a scan task's memory does not grow with its file."""
    raw = spark.createDataFrame([(1, "A", "2023-01-01", 5.0, True, 3, "x", None)], REVENUE_FACTS)
    runs = spark.sql("SELECT 'A' AS series_id, TIMESTAMP '2023-02-01' AS known_before")
    text = plan_text(history_by_load_time(raw, "2023-01-15", runs))
    assert "Aggregate" not in text.split("REPARTITION_BY_NUM")[1].split("Scan")[0]
