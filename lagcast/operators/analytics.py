"""Descriptive views of the revenue history: mix, quality, outliers, gaps, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast import SERIES
from lagcast.functions.columns import (MAPPED_TYPES, cents, month_start,
                                       parse_report_date, strip_space, utc_day)


def revenue_by_subscription_type(facts: DataFrame) -> DataFrame:
    """Monthly revenue per series and subscription type, null type its own group."""
    return (facts.groupBy(SERIES, month_start("report_date").alias("month"), "subscription_type")
            .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast("double").alias("revenue"),
                 F.count("*").alias("n_rows"),
                 F.count_if(F.col("revenue").isNull()).alias("n_null_revenue")))


def segment_revenue_share(segmented: DataFrame) -> DataFrame:
    """Share of each segment in a series' monthly mapped revenue (null when the total is 0)."""
    per = (segmented.groupBy(SERIES, month_start("report_date").alias("month"), "segment")
           .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).alias("rev")))
    total = F.sum("rev").over(Window.partitionBy(SERIES, "month"))
    return (per.withColumn("total", total)
            .select(SERIES, "month", "segment", F.col("rev").cast("double").alias("revenue"),
                    F.when(F.col("total") != 0, F.col("rev").cast("double") / F.col("total").cast("double"))
                    .alias("share")))


def flag_revenue_effect(history: DataFrame) -> DataFrame:
    """Mean daily revenue on driver-on days against driver-off days, per series."""
    on, off = F.col("flag"), ~F.col("flag")
    mean_on = F.avg(F.when(on, F.col("revenue")))
    mean_off = F.avg(F.when(off, F.col("revenue")))
    return (history.where(F.col("flag").isNotNull()).groupBy(SERIES)
            .agg(F.count_if(on).alias("days_on"), F.count_if(off).alias("days_off"),
                 mean_on.alias("mean_on"), mean_off.alias("mean_off"))
            .withColumn("ratio", F.when(F.col("mean_off") != 0, F.col("mean_on") / F.col("mean_off"))))


def monthly_revenue_summary(daily: DataFrame) -> DataFrame:
    """Monthly revenue per series with active, driver-on and unknown-flag days."""
    return (daily.groupBy(SERIES, month_start("report_date").alias("month"))
            .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast("double").alias("revenue"),
                 F.count("*").alias("days_with_data"),
                 F.count_if(F.col("flag")).alias("days_flag_on"),
                 F.count_if(F.col("flag").isNull()).alias("days_flag_null")))


def series_data_quality(raw: DataFrame) -> DataFrame:
    """Per-series counts of repeats, unreadable dates, bad revenue, missing flags,
    unmapped types, and the coverage of readable days."""
    raw_counts = raw.groupBy(SERIES).agg(F.count("*").alias("raw_rows"),
                                         F.count_distinct("row_id").alias("distinct_rows"))
    distinct = (raw.select("row_id", SERIES, "report_date", "revenue", "flag", "subscription_type")
                .distinct()
                .withColumn("day", parse_report_date("report_date")))
    rev = F.col("revenue")
    per = distinct.groupBy(SERIES).agg(
        F.count_if(F.col("day").isNull()).alias("bad_dates"),
        F.count_if(rev.isNull() | F.isnan(rev)).alias("null_revenue"),
        F.count_if(rev < 0).alias("negative_revenue"),
        F.count_if(F.col("flag").isNull()).alias("null_flag"),
        F.count_if(F.col("subscription_type").isNull()
                   | ~F.col("subscription_type").isin(MAPPED_TYPES)).alias("unmapped_type"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_with_data"))
    return (raw_counts.join(per, SERIES)
            .select(SERIES, "raw_rows", (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "bad_dates", "null_revenue", "negative_revenue", "null_flag", "unmapped_type",
                    "first_day", "last_day", "days_with_data",
                    F.coalesce(F.datediff("last_day", "first_day") + 1 - F.col("days_with_data"),
                               F.lit(0)).cast("bigint").alias("missing_days")))


def late_arrivals(facts: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Fact rows loaded more than ``min_delay_days`` whole days after their day."""
    delay = F.datediff(utc_day("loaded_at"), "report_date")
    return (facts.withColumn("delay_days", delay.cast("int"))
            .where(F.col("delay_days") > min_delay_days)
            .select("row_id", SERIES, "report_date", "loaded_at", "delay_days", "revenue"))


def revenue_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each series' daily revenue (relative rank
    error about 1 / ``accuracy``), computed with mergeable sketches."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy(SERIES).agg(F.count("*").alias("n_days"), q.alias("q"))
            .select(SERIES, "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def active_series(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, the approximate number of distinct reporting series (HyperLogLog++,
    relative standard deviation ``rsd``) and the exact row count."""
    return (facts.groupBy("report_date")
            .agg(F.approx_count_distinct(SERIES, rsd).alias("active_series"),
                 F.count("*").alias("n_rows")))


def revenue_outliers(daily: DataFrame, factor: float = 10.0) -> DataFrame:
    """Days with negative revenue, or above ``factor`` times a positive series median."""
    med = daily.groupBy(SERIES).agg(F.median("revenue").alias("median"))
    reason = (F.when(F.col("revenue") < 0, "negative")
              .when((F.col("median") > 0) & (F.col("revenue") > factor * F.col("median")), "high"))
    return (daily.join(med, SERIES).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(SERIES, "report_date", "revenue", "median", "reason"))


def offer_revenue_ranking(facts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` offers by revenue in each month; ties by offer name."""
    offer = F.lower(strip_space("offer_name"))
    per = (facts.withColumn("offer", offer)
           .where(F.col("offer").isNotNull() & (F.col("offer") != ""))
           .groupBy(month_start("report_date").alias("month"), "offer")
           .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast("double").alias("revenue"),
                F.count("*").alias("n_rows")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("offer"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", "rank", "offer", "revenue", "n_rows"))
