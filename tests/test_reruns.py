"""Reruns, folders of part files, late plans and network scoring, on small changed copies of the tables."""

import os
import tempfile

import numpy as np
import pytest
from compare import assert_same_rows, spark_frame
from lagcast.plans import forecasts, history, reports, requests
from lagcast.streaming import jobs


@pytest.fixture
def copied(spark, tiny):
    """A folder with the small tables, whose entries a test may replace before reading them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(tiny):
        os.symlink(os.path.join(tiny, name), os.path.join(folder, name))

    def replace(table, df):
        other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name in os.listdir(folder):
            if name != f"{table}.parquet":
                os.symlink(os.path.realpath(os.path.join(folder, name)), os.path.join(other, name))
        df.write.parquet(f"{other}/{table}.parquet")
        return other

    return replace


def test_stream_reads_a_folder_of_part_files(spark, tiny, copied):
    facts = spark.read.parquet(f"{tiny}/revenue_facts.parquet")
    folder = copied("revenue_facts", facts.repartition(3))
    expected = spark_frame(history.daily_revenue(spark, tiny))
    assert len(expected)
    assert_same_rows(spark_frame(jobs.streaming_daily_revenue(spark, folder)), expected)


def test_a_day_without_reports_replaces_the_old_one(spark, tiny, copied):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    other = reports.daily_report(spark, tiny, out, "2023-09-20").count()
    assert reports.daily_report(spark, tiny, out).count() and other
    no_plans = copied("flag_plans", spark.read.parquet(f"{tiny}/flag_plans.parquet").limit(0))
    assert reports.daily_report(spark, no_plans, out).count() == 0
    assert reports.read_outbox(spark, f"{out}/outbox").count() == other


def test_requests_are_served_once_their_plans_arrive(spark, tiny, copied):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    no_plans = copied("flag_plans", spark.read.parquet(f"{tiny}/flag_plans.parquet").limit(0))
    assert requests.serve_run_requests(spark, no_plans, out).count() == 0
    expected = spark_frame(requests.serve_run_requests(spark, tiny))
    assert_same_rows(spark_frame(requests.serve_run_requests(spark, tiny, out)), expected)
    assert_same_rows(spark_frame(requests.serve_run_requests(spark, tiny, out)), expected)


def test_segments_with_only_a_scaler_are_scaled(spark, tiny, copied):
    weights = spark.read.parquet(f"{tiny}/network_weights.parquet")
    fewer = copied("network_weights", weights.where("model_id <> '3'"))
    assert forecasts.scale_features(spark, fewer).count() == forecasts.scale_features(spark, tiny).count() > 0
