"""Run requests: which requests to serve, and the forecast runs they ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast import MAX_HORIZON, SERIES
from lagcast.operators.forecast import candidate_series

# Columns that identify what a request asks for; requests equal in all of
# them (nulls equal) are retries of one another.
REQUEST_FIELDS = ["as_of", SERIES, "horizon", "lag_offset", "baseline", "forecaster", "model_id"]


def request_status(requests: DataFrame, tree_models: DataFrame) -> DataFrame:
    """Each request with ``status``: ``invalid`` (bad horizon, unknown forecaster,
    or a tree request without a known model), ``retry`` (a later copy of an
    earlier request) or ``pending`` (to be served)."""
    known = tree_models.select(F.col("model_id").alias("known_model")).distinct()
    w = Window.partitionBy(*REQUEST_FIELDS).orderBy("requested_at", "request_id")
    bad = (F.col("horizon").isNull() | (F.col("horizon") < 1) | (F.col("horizon") > MAX_HORIZON)
           | ~F.coalesce(F.col("forecaster").isin("tree", "lstm"), F.lit(False))
           | ((F.col("forecaster") == "tree") & F.col("known_model").isNull()))
    return (requests.join(known, F.col("model_id") == F.col("known_model"), "left")
            .withColumn("rn", F.row_number().over(w))
            .withColumn("status", F.when(bad, "invalid").when(F.col("rn") > 1, "retry")
                        .otherwise("pending"))
            .drop("rn", "known_model"))


def request_runs(pending: DataFrame, daily: DataFrame, current: DataFrame) -> DataFrame:
    """One run per pending request and series; a null series means every series
    with history before the request's as-of date or a plan for it."""
    named = pending.where(F.col(SERIES).isNotNull())
    every = pending.where(F.col(SERIES).isNull()).drop(SERIES)
    dates = every.select("as_of").distinct()
    expanded = every.join(candidate_series(daily, current, dates), "as_of")
    return named.unionByName(expanded)
