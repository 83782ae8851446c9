"""Jobs over the revenue history: cleaning, rollups, lags and descriptive views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.operators import analytics, facts as fx, series
from lagcast.plans.inputs import AS_OF, HORIZON, Inputs
from lagcast.session import new_run_dir
from lagcast.sources.facts_store import write_clean_facts
from lagcast.sources.tables import REVENUE_FACTS


def scan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export read with an explicit schema, NaN revenue as null."""
    return fx.scan_revenue(Inputs(spark, data_dir, keep=False).facts())


def dedupe_revenue_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row_id, as stored."""
    return fx.dedupe_revenue_facts(Inputs(spark, data_dir, keep=False).facts())


def parse_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row_id: the date text, its day and whether it can be read."""
    return fx.parse_dates(Inputs(spark, data_dir, keep=False).facts())


def ingest_revenue_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export into a clean fact table partitioned by day, quarantining
    unreadable dates; returns the clean table read back."""
    out_dir = out_dir or new_run_dir(spark, "facts")
    facts_path, _ = write_clean_facts(Inputs(spark, data_dir, keep=False).facts(), out_dir)
    schema = T.StructType([f if f.name != "report_date" else T.StructField("report_date", T.DateType())
                           for f in REVENUE_FACTS.fields])
    return spark.read.schema(schema).parquet(facts_path).select(*[f.name for f in REVENUE_FACTS.fields])


def history_before(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Clean fact rows strictly before the as-of date."""
    return fx.history_before(fx.clean_facts(Inputs(spark, data_dir, keep=False).facts()), as_of)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fact rows routed to their subscription segment."""
    return fx.assign_segments(fx.clean_facts(Inputs(spark, data_dir, keep=False).facts()))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and day: total revenue and the day's driver flag."""
    return Inputs(spark, data_dir, keep=False).daily()


def segment_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series, segment and day."""
    return Inputs(spark, data_dir, keep=False).segment_daily()


def lag_features(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily history rows with 30 revenue and 30 flag lags, counted in rows."""
    return series.lag_features(Inputs(spark, data_dir, keep=False).daily(), as_of)


def complete_lag_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Lag rows whose values and lags are all present."""
    return series.complete_lag_rows(lag_features(spark, data_dir, as_of))


def feature_vector(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Complete lag rows as 61-slot feature rows."""
    return series.feature_vector(complete_lag_rows(spark, data_dir, as_of))


def recent_actuals(spark: SparkSession, data_dir: str, as_of=AS_OF, n=HORIZON) -> DataFrame:
    """The last ``n`` daily rows of each series up to and including the as-of date."""
    return series.recent_actuals(Inputs(spark, data_dir, keep=False).daily(), as_of, n)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing calendar days inside each series' daily history."""
    return series.date_gaps(Inputs(spark, data_dir, keep=False).daily())


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per series with active, driver-on and unknown-flag days."""
    return analytics.monthly_revenue_summary(Inputs(spark, data_dir, keep=False).daily())


def revenue_by_subscription_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per series and subscription type."""
    facts = fx.clean_facts(Inputs(spark, data_dir, keep=False).facts(),
                           ["row_id", SERIES, "report_date", "revenue", "subscription_type"])
    return analytics.revenue_by_subscription_type(facts)


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment in a series' monthly mapped revenue."""
    return analytics.segment_revenue_share(assign_segments(spark, data_dir))


def flag_revenue_effect(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean daily revenue with the driver on against off, per series."""
    return analytics.flag_revenue_effect(series.before(Inputs(spark, data_dir, keep=False).daily(), as_of))


def series_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series data quality counts of the raw export."""
    return analytics.series_data_quality(Inputs(spark, data_dir, keep=False).facts())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows loaded more than two days after their day."""
    facts = fx.clean_facts(Inputs(spark, data_dir, keep=False).facts(),
                           ["row_id", SERIES, "report_date", "loaded_at", "revenue"])
    return analytics.late_arrivals(facts)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each series' daily revenue."""
    return analytics.revenue_quantiles(Inputs(spark, data_dir, keep=False).daily())


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting series per day, with exact row counts."""
    facts = fx.clean_facts(Inputs(spark, data_dir, keep=False).facts(), ["row_id", SERIES, "report_date"])
    return analytics.active_series(facts)


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with negative revenue or far above the series median."""
    return analytics.revenue_outliers(Inputs(spark, data_dir, keep=False).daily())


def offer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five offers by revenue in each month."""
    facts = fx.clean_facts(Inputs(spark, data_dir, keep=False).facts(),
                           ["row_id", "report_date", "revenue", "offer_name"])
    return analytics.offer_revenue_ranking(facts)
