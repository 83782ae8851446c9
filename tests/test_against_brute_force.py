"""Whole forecasts and scores checked against one-series-at-a-time pandas/NumPy versions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

import brute
from lagcast.plans import forecasts

AS_OF = dt.date(2023, 9, 27)
SEGMENTS = ["1_2", "3", "6", "others", "empty"]


def load(folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return d, (lambda t: pd.read_parquet(os.path.join(d, f"{t}.parquet")))


def as_floats(flags):
    return [np.nan if v is None or pd.isna(v) else float(v) for v in flags]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_tree_forecast(spark, folder):
    d, read = load(folder)
    raw = read("revenue_facts")
    daily = brute.daily(raw)
    plans = brute.current_plans(read("flag_plans"))
    m = read("tree_models").set_index("model_id").loc["gbt_total_a"]
    nodes = read("tree_nodes")
    model = brute.Trees(nodes[nodes.model_id == "gbt_total_a"], m.base_score, m.left_on_equal)
    expected, statuses = {}, {}
    for s in sorted(set(daily.series_id) | set(plans.series_id)):
        hist = daily[(daily.series_id == s) & (daily.report_date < AS_OF)].sort_values("report_date")
        plan = plans[(plans.series_id == s) & (plans.as_of == AS_OF)].sort_values("step")
        if hist.empty and plan.empty:
            continue
        statuses[s] = brute.status(hist, plan, 31, 1)
        if statuses[s] != "ok":
            continue
        out = brute.recurse(hist.revenue.tolist(), as_floats(hist.flag), plan.flag.astype(float).tolist(),
                            model, 1)
        for k, v in enumerate(out, 1):
            expected[(s, k)] = v
    got = {(r.series_id, r.step): r.forecast for r in forecasts.forecast_total(spark, d).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-12)
    ready = {r.series_id: r.status for r in forecasts.readiness_rows(spark, d).collect()}
    assert ready == statuses


def test_segmented_forecast(spark):
    d, read = load("sf0.01")
    raw = read("revenue_facts")
    seg_daily = brute.segment_daily(raw)
    daily = brute.daily(raw)
    facts = brute.clean_facts(raw)
    plans = brute.current_plans(read("flag_plans"))
    weights, scalers = read("network_weights"), read("scalers").set_index("model_id")
    nets = {s: brute.Network(weights[weights.model_id == s], scalers.loc[s]) for s in SEGMENTS}
    expected = {}
    for s in sorted(set(daily.series_id)):
        hist = daily[(daily.series_id == s) & (daily.report_date < AS_OF)]
        plan = plans[(plans.series_id == s) & (plans.as_of == AS_OF)].sort_values("step")
        n_facts = ((facts.series_id == s) & (facts.day < AS_OF)).sum()
        if brute.status(hist, plan, 31, 1) == "plan_mismatch" or n_facts < 300:
            continue
        parts = []
        for seg in SEGMENTS:
            h = seg_daily[(seg_daily.series_id == s) & (seg_daily.segment == seg)
                          & (seg_daily.report_date < AS_OF)].sort_values("report_date")
            w = h.tail(31)
            if len(w) < 31 or w.flag.isna().any():
                break
            parts.append(brute.recurse(h.revenue.tolist(), as_floats(h.flag),
                                       plan.flag.astype(float).tolist(), nets[seg], 1))
        if len(parts) < 5:
            continue
        for k in range(31):
            expected[(s, k + 1)] = sum(p[k] for p in parts)
    got = {(r.series_id, r.step): r.forecast for r in forecasts.forecast_segmented(spark, d).collect()}
    assert set(got) == set(expected) and expected
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)
