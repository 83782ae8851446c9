"""Choosing forecasters, forecasts of whole series and misses by segment, checked in pandas."""

import datetime as dt
import tempfile

import brute
import numpy as np
import pandas as pd
import pytest

from lagcast.operators.whole_series import forecast_whole_series
from lagcast.plans import forecasts, inputs, selection, snapshots


def test_candidates_are_compared_on_shared_days(spark):
    # Made-up backtest: b lacks step 2 on one day, c has no actuals, d equals a.
    day = dt.date(2023, 8, 9)
    scored = [("S", day, k, c, f, 10.0) for k in (1, 2, 3) for c, f in (("a", 10.0 + k), ("b", 11.0), ("d", 10.0 + k))
              if (c, k) != ("b", 2)]
    scored += [("S", day, 1, "c", 5.0, None), ("T", day, 1, "a", 1.0, 2.0), ("T", day, 2, "b", 1.0, 2.0), ("U", day, 1, "b", 1.0, 3.0)]
    table = spark.createDataFrame(scored, "series_id string, as_of date, step int, candidate string, forecast double, actual double")
    rows = selection.compare_candidates(table).collect()
    assert sorted(tuple(r) for r in rows) == [("S", "a", 2, 2.0, False), ("S", "b", 2, 1.0, True), ("S", "d", 2, 2.0, False),
                                              ("U", "b", 1, 2.0, True)]


def test_choice_matches_pandas_and_is_used(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {(r.series_id, r.candidate): r for r in selection.select_forecaster(spark, tiny, out).collect()}
    tested = {m: snapshots.forecast_backtest(spark, tiny, model_id=m, lag_offset=int(o)).toPandas()
              for m, o in pd.read_parquet(f"{tiny}/tree_models.parquet")[["model_id", "lag_offset"]].itertuples(index=False)}
    segments = snapshots.forecast_miss_by_segment(spark, tiny).toPandas()
    if len(segments):
        tested["lstm"] = segments.groupby(["series_id", "as_of", "step", "forecast_date"])[["forecast", "actual"]].sum().reset_index()
    keys = ["series_id", "as_of", "step"]
    both = pd.concat([t.assign(candidate=c) for c, t in tested.items()]).dropna(subset=["forecast", "actual"])
    expected = {}
    for series, g in both.groupby("series_id"):
        shared = g[g.groupby(keys).candidate.transform("size") == g.candidate.nunique()]
        for c, errors in (shared.forecast - shared.actual).abs().groupby(shared.candidate):
            expected[series, c] = (len(errors), errors.mean())
    assert rows.keys() == expected.keys() and expected
    for key, (n, error) in expected.items():
        assert rows[key].n_rows == n and rows[key].mean_abs_error == pytest.approx(error, rel=1e-9)
        best = min((e, c) for (s, c), (_, e) in expected.items() if s == key[0])
        assert rows[key].chosen == (key[1] == best[1])
    chosen = {s: c for (s, c), r in rows.items() if r.chosen}
    used = selection.forecast_chosen(spark, tiny, out).collect()
    assert used and all(chosen[r.series_id] == r.candidate for r in used)


def test_choosing_and_forecasting_share_the_daily_tables(spark, tiny, monkeypatch):
    built = []
    monkeypatch.setattr(inputs, "day_table", lambda raw, build=inputs.day_table: built.append(1) or build(raw))
    selection.forecast_chosen(spark, tiny)
    assert len(built) == 1


def test_seasonal_forecast_matches_a_plain_loop(spark, tiny):
    as_of = dt.date(2023, 9, 27)
    daily = brute.daily(pd.read_parquet(f"{tiny}/revenue_facts.parquet"))
    plans = brute.current_plans(pd.read_parquet(f"{tiny}/flag_plans.parquet"))
    expected = {}
    for series in daily.series_id.unique():
        history = daily[(daily.series_id == series) & (daily.report_date < as_of)]
        plan = plans[(plans.series_id == series) & (plans.as_of == as_of)].sort_values("step")
        if brute.status(history, plan, 31, 1) in ("ok", "incomplete_window"):
            for k, flag in enumerate(plan.flag):
                day = as_of + dt.timedelta(days=k)
                same = [r.revenue for r in history.itertuples() if r.report_date.weekday() == day.weekday() and r.flag is not None
                        and r.flag == flag]
                expected[series, k + 1, day] = np.mean(same or history.revenue)
    rows = forecasts.forecast_whole_series(spark, tiny).collect()
    got = {(r.series_id, r.step, r.forecast_date): r.forecast for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in expected.items())


def test_forecasters_see_only_their_own_series_and_past(spark):
    day = dt.date(2023, 1, 10)
    history = spark.createDataFrame([(s, dt.date(2023, 1, d), float(d * k), True) for k, s in enumerate("AB", 1) for d in range(1, 15)],
                                    "series_id string, report_date date, revenue double, flag boolean")
    plans = spark.createDataFrame([("A", day, [1.0, 0.0]), ("B", day, [1.0]), ("C", day, [1.0])], "series_id string, as_of date, plan array<double>")

    def total(past, as_of, plan):
        return [past.revenue.sum() + (0.5 if flag else 0) for flag in plan]

    rows = forecast_whole_series(history, plans, total).collect()
    assert sorted((r.series_id, r.step, r.forecast) for r in rows) == [("A", 1, 45.5), ("A", 2, 45.0), ("B", 1, 90.5), ("C", 1, 0.5)]
    with pytest.raises(Exception, match="planned days"):
        forecast_whole_series(history, plans, lambda past, as_of, plan: [1.0] * 5).collect()


def test_segment_misses_add_up(spark, sf001):
    misses = snapshots.forecast_miss_by_segment(spark, sf001, dates=("2023-08-09", "2023-08-30")).toPandas()
    keys = ["as_of", "series_id", "step"]
    assert len(misses) and (misses.groupby(keys).size() == 6).all()
    daily = brute.daily(pd.read_parquet(f"{sf001}/revenue_facts.parquet")).set_index(["series_id", "report_date"]).revenue
    segments = brute.segment_daily(pd.read_parquet(f"{sf001}/revenue_facts.parquet")).set_index(["series_id", "segment", "report_date"]).revenue
    for (series, day), g in misses.groupby(["series_id", "forecast_date"]):
        assert g[g.as_of == g.as_of.iloc[0]].actual.sum() == pytest.approx(daily[series, day], abs=0.01)
    mapped = misses[misses.segment != "unmapped"]
    for r in mapped.itertuples():
        assert r.actual == segments.get((r.series_id, r.segment, r.forecast_date), 0.0) and r.miss == r.actual - r.forecast
    assert (misses[misses.segment == "unmapped"].forecast == 0).all()
