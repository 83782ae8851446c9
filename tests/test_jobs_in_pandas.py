"""Jobs checked value by value against plain pandas, one series at a time."""

import datetime as dt

import brute
import numpy as np
import pandas as pd
import pytest

from lagcast.plans import forecasts, history, reports, requests, snapshots
from lagcast.plans.inputs import WEEKLY_AS_OF

AS_OF = dt.date(2023, 9, 27)


class Plain:
    """Daily rows, plans and forecasts of a folder, worked out without Spark."""

    def __init__(self, folder):
        self.folder = folder
        self.raw = self.read("revenue_facts")
        self.daily = brute.daily(self.raw).sort_values(["series_id", "report_date"])
        self.plans, self.models = brute.current_plans(self.read("flag_plans")), {}

    def read(self, name):
        return brute.read_table(self.folder, name)

    def past(self, series, as_of=AS_OF):
        return self.daily[(self.daily.series_id == series) & (self.daily.report_date < as_of)]

    def plan(self, series, as_of=AS_OF):
        return self.plans[(self.plans.series_id == series) & (self.plans.as_of == as_of)].sort_values("step")

    def ready(self, as_of=AS_OF):
        return [s for s in self.daily.series_id.unique() if brute.status(self.past(s, as_of), self.plan(s, as_of), 31, 1) == "ok"]

    def forecast(self, series, as_of=AS_OF, plan=None, model="gbt_total_a"):
        if model not in self.models:
            self.models[model] = brute.tree_model(self.read, model)
        past = self.past(series, as_of)
        plan = self.plan(series, as_of).flag.tolist() if plan is None else plan
        return brute.recurse(past.revenue.tolist(), brute.as_floats(past.flag), [float(p) for p in plan], self.models[model], 1)


@pytest.fixture(scope="module")
def plain(tiny):
    return Plain(tiny)


def same(a, b):
    return [None if v is None or pd.isna(v) else v for v in a] == [None if v is None or pd.isna(v) else v for v in b]


def test_lags_features_and_windows(spark, tiny, plain):
    lagged = {(r.series_id, r.report_date): r for r in history.lag_features(spark, tiny).collect()}
    whole = {(r.series_id, r.report_date) for r in history.complete_lag_rows(spark, tiny).collect()}
    features = {(r.series_id, r.report_date): r for r in history.feature_vector(spark, tiny).collect()}
    windows = {r.series_id: r for r in forecasts.trailing_window(spark, tiny).collect()}
    first = {r.series_id: r.features for r in forecasts.apply_flag_plan(spark, tiny).collect()}
    assert len(lagged) == sum(len(plain.past(s)) for s in plain.daily.series_id.unique())
    complete = set()
    for series in plain.daily.series_id.unique():
        past = plain.past(series)
        revenue, flags, days = past.revenue.tolist(), brute.as_floats(past.flag), past.report_date.tolist()
        for k, day in enumerate(days):
            row = lagged[series, day]
            revenue_lags = [revenue[k - i] if k >= i else None for i in range(1, 31)]
            flag_lags = [flags[k - i] if k >= i else None for i in range(1, 31)]
            assert same(row.revenue_lags, revenue_lags) and same(row.flag_lags, flag_lags) and row.revenue == revenue[k]
            if k >= 30 and not np.isnan(flags[k - 30:k + 1]).any():
                complete.add((series, day))
                pairs = [v for pair in zip(revenue_lags, flag_lags) for v in pair]
                assert features[series, day].features == [flags[k], *pairs]
        if days:
            window = windows[series]
            assert window.dates == days[-31:] and window.revenues == revenue[-31:] and window.n_rows == len(days[-31:])
            assert same([None if f is None else float(f) for f in window.flags], flags[-31:])
    assert whole == complete == features.keys() and complete
    assert first.keys() == set(plain.ready()) and first
    for series, x in first.items():
        past = plain.past(series)
        stale = [v for i in range(2, 32) for v in (past.revenue.iloc[-i], float(past.flag.iloc[-i]))]
        assert x == [float(plain.plan(series).flag.iloc[0]), *stale]


def test_scans(spark, tiny, plain):
    scanned = history.scan_revenue(spark, tiny).toPandas()
    assert len(scanned) == len(plain.raw) and scanned.revenue.isna().sum() == plain.raw.revenue.isna().sum()
    assert scanned.revenue.sum() == pytest.approx(plain.raw.revenue.sum())
    single = plain.raw.drop_duplicates("row_id").set_index("row_id")
    rows = history.dedupe_revenue_facts(spark, tiny).collect()
    assert len(rows) == len(single)
    assert all(same((r.series_id, r.report_date, r.offer_name, r.subscription_type),
                    single.loc[r.row_id, ["series_id", "report_date", "offer_name", "subscription_type"]]) for r in rows)


def test_approximate_views_are_near_exact_ones(spark, tiny, plain):
    rows = history.approx_revenue_quantiles(spark, tiny).toPandas().set_index("series_id")
    numbers = rows.select_dtypes("number")
    for series, values in plain.daily.groupby("series_id").revenue:
        low, high = values.min(), values.max()
        middle = [c for c in numbers if "50" in c or "median" in c][0]
        assert low <= numbers.loc[series, middle] <= high
        assert (values < numbers.loc[series, middle]).mean() == pytest.approx(0.5, abs=0.02)
    active = history.approx_active_series(spark, tiny).toPandas().set_index("report_date")
    exact = plain.daily.groupby("report_date").series_id.nunique()
    name = [c for c in active if "series" in c][0]
    assert len(active) == len(exact) and (active[name] - exact).abs().max() <= 1


def test_history_continued_by_the_forecast(spark, tiny, plain):
    rows = forecasts.append_forecast(spark, tiny).toPandas()
    assert set(rows.series_id) == set(plain.ready())
    for series, g in rows.sort_values("report_date").groupby("series_id"):
        past, future = g[~g.is_forecast], g[g.is_forecast]
        assert past.revenue.tolist() == plain.past(series).revenue.tolist()
        assert future.revenue.tolist() == pytest.approx(plain.forecast(series)) and future.flag.tolist() == plain.plan(series).flag.tolist()
        assert future.report_date.tolist() == [AS_OF + dt.timedelta(days=k) for k in range(31)]
    portfolio = forecasts.portfolio_forecast(spark, tiny).toPandas().sort_values("forecast_date")
    total = np.sum([plain.forecast(s) for s in plain.ready()], axis=0)
    assert portfolio.total_forecast.tolist() == pytest.approx(total.tolist()) and set(portfolio.n_series) == {len(plain.ready())}


def test_scenarios_and_growth(spark, tiny, plain):
    rows = forecasts.forecast_flag_scenarios(spark, tiny).toPandas().sort_values("step")
    assert len(rows)
    for series, g in rows.groupby("series_id"):
        on, off = (np.array(plain.forecast(series, plan=[flag] * 31)) for flag in (True, False))
        assert g.forecast_on.tolist() == pytest.approx(on.tolist()) and g.uplift.tolist() == pytest.approx((on - off).tolist(), abs=1e-6)
    growth = {}
    for series in plain.ready():
        past = plain.past(series)
        week = past[past.report_date >= AS_OF - dt.timedelta(days=7)].revenue.sum()
        if week > 0:
            growth[series] = sum(plain.forecast(series)[:7]) / week - 1
    top = reports.top_growth_series(spark, tiny).collect()
    assert [r.series_id for r in top] == sorted(growth, key=lambda s: -growth[s])[:10]
    assert all(r.growth == pytest.approx(growth[r.series_id]) and r["rank"] == k for k, r in enumerate(top, 1))


def test_snapshots_revisions_and_backtests(spark, tiny, plain):
    snaps = {(str(r.as_of), r.series_id, r.step): r.forecast for r in snapshots.forecast_snapshots(spark, tiny).collect()}
    expected = {(day, s, k): v for day in WEEKLY_AS_OF for s in plain.ready(dt.date.fromisoformat(day))
                for k, v in enumerate(plain.forecast(s, dt.date.fromisoformat(day)), 1)}
    assert snaps.keys() == expected.keys() and all(snaps[k] == pytest.approx(v) for k, v in expected.items())
    for r in snapshots.forecast_revisions(spark, tiny).collect():
        step = (r.forecast_date - r.as_of).days + 1
        before = expected[str(r.as_of - dt.timedelta(days=7)), r.series_id, step + 7]
        assert r.previous_forecast == pytest.approx(before) and r.change == pytest.approx(expected[str(r.as_of), r.series_id, step] - before)

    tested = snapshots.forecast_backtest(spark, tiny).toPandas()
    actual = plain.daily.set_index(["series_id", "report_date"]).revenue
    assert len(tested)
    for (as_of, series), g in tested.sort_values("step").groupby(["as_of", "series_id"]):
        later = plain.daily[(plain.daily.series_id == series) & (plain.daily.report_date >= as_of)].head(31)
        assert g.forecast.tolist() == pytest.approx(plain.forecast(series, as_of, later.flag.tolist()))
        assert same(g.actual, [actual.get((series, d)) for d in g.forecast_date])
    errors = tested.dropna(subset=["actual"]).assign(e=lambda t: t.forecast - t.actual).groupby(["series_id", "step"]).e
    accuracy = snapshots.backtest_accuracy(spark, tiny).collect()
    assert len(accuracy) == errors.ngroups
    assert all(r.mean_abs_error == pytest.approx(errors.get_group((r.series_id, r.step)).abs().mean())
               and r.bias == pytest.approx(errors.get_group((r.series_id, r.step)).mean()) for r in accuracy)


def test_replayed_reports_show_the_served_forecasts(spark, sf001):
    served = requests.serve_run_requests(spark, sf001).toPandas()
    day_one = served[served.step == 1].set_index(["request_id", "series_id"]).forecast
    people = brute.read_table(sf001, "recipients")
    people = people[people.email.notna()]
    rows = requests.report_backfill(spark, sf001).collect()
    expected = {(request, series, p) for request, series in day_one.index for p in people[people.series_id == series].recipient_id}
    assert {(r.request_id, r.series_id, r.recipient_id) for r in rows} == expected and len(rows) == len(expected) > 0
    assert all(r.prediction_day_1 == f"{day_one[r.request_id, r.series_id] / 1e6:.2f}" for r in rows)


def test_segmented_report_shows_the_segmented_forecast(spark, sf001):
    forecast = forecasts.forecast_segmented(spark, sf001).toPandas()
    weeks = forecast[forecast.step <= 7].groupby("series_id").forecast.sum()
    rows = reports.daily_report_segmented(spark, sf001).collect()
    assert {r.series_id for r in rows} <= set(weeks.index) and rows
    assert all(r.weekly_revenue == f"{weeks[r.series_id] / 1e6:.2f}" and r.weekly_revenue in r.body for r in rows)
