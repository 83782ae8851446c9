"""Run requests: retries, invalid requests and every-series requests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lagcast.operators.requests import request_status
from lagcast.plans import forecasts
from lagcast.plans.inputs import Inputs
from lagcast.plans.requests import request_forecasts

REQUEST = ("request_id long, as_of date, series_id string, horizon int, lag_offset int, "
           "baseline string, forecaster string, model_id string, requested_at timestamp")
DAY = dt.date(2023, 9, 27)


def at(h):
    return dt.datetime(2023, 9, 27, h)


def made_up_requests(spark):
    # Made-up requests: a retry pair, invalid horizons and models, and an
    # every-series request.
    return spark.createDataFrame([
        (1, DAY, "BU0000000", 31, 1, None, "tree", "gbt_total_a", at(9)),
        (2, DAY, "BU0000000", 31, 1, None, "tree", "gbt_total_a", at(8)),
        (3, DAY, "BU0000000", 45, 1, None, "tree", "gbt_total_a", at(9)),
        (4, DAY, "BU0000000", None, 1, None, "tree", "gbt_total_a", at(9)),
        (5, DAY, "BU0000000", 31, 1, None, "tree", "missing_model", at(9)),
        (6, DAY, "BU0000000", 31, 1, None, "tree", None, at(9)),
        (7, DAY, None, 7, 0, "before", "tree", "gbt_total_b", at(9)),
    ], REQUEST)


def test_request_status(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inp = Inputs(spark, d)
    status = {r.request_id: r.status for r in
              request_status(made_up_requests(spark), inp.table("tree_models")).collect()}
    assert status == {1: "retry", 2: "pending", 3: "invalid", 4: "invalid", 5: "invalid",
                      6: "invalid", 7: "pending"}


def test_every_series_request_matches_the_forecast_job(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inp = Inputs(spark, d)
    status = request_status(made_up_requests(spark), inp.table("tree_models"))
    pending = status.where(F.col("status") == "pending")
    got = request_forecasts(inp, pending, inp.daily(with_counts=True), inp.plans())
    every = {(r.series_id, r.step): r.forecast for r in got.where("request_id = 7").collect()}
    expected = {(r.series_id, r.step): r.forecast for r in
                forecasts.forecast_total(spark, d, horizon=7, lag_offset=0, model_id="gbt_total_b").collect()}
    assert every == expected
    one = {(r.series_id, r.step): r.forecast for r in got.where("request_id = 2").collect()}
    base = {(r.series_id, r.step): r.forecast for r in forecasts.forecast_total(spark, d).collect()
            if r.series_id == "BU0000000"}
    assert one == base
