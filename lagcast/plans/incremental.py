"""Keeping the daily revenue table current as late export rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.functions.columns import month_start
from lagcast.operators.facts import facts_by_day
from lagcast.operators.series import daily_rollup
from lagcast.plans.inputs import Inputs
from lagcast.session import new_run_dir
from lagcast.sources.day_store import add_rows, read_days, read_or_empty, replace_days

DAILY_TABLE = T.StructType([
    T.StructField(SERIES, T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("flag", T.BooleanType()),
    T.StructField("month", T.DateType()),
])
FACT_TABLE = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField(SERIES, T.StringType()),
    T.StructField("report_date", T.DateType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("flag", T.BooleanType()), T.StructField("month", T.DateType()),
])
STATE = T.StructType([T.StructField("run", T.LongType()), T.StructField("cutoff", T.TimestampType())])


def last_cutoff(spark: SparkSession, table_dir: str):
    """The cutoff and number of the last completed run, or ``(None, -1)``."""
    row = read_or_empty(spark, f"{table_dir}/state", STATE).orderBy(F.col("run").desc()).head(1)
    return (row[0]["cutoff"], row[0]["run"]) if row else (None, -1)


def update_daily(spark: SparkSession, raw: DataFrame, table_dir: str, cutoff) -> None:
    """Merge export rows loaded after the last cutoff and up to ``cutoff`` into the daily table.

    New rows are cleaned and added to ``<table_dir>/facts``.  The days they touch are then added up
    again from there and replaced in ``<table_dir>/daily``; both are kept by month.  So a run reads
    the new part of the export and the months it touches, never the whole export.  Repeated
    rows count once, also those repeated in a later run.  The cutoff is stored last: a run that
    failed is simply run again.
    """
    prev, run = last_cutoff(spark, table_dir)
    upto = F.lit(cutoff).cast("timestamp")
    fresh = raw.where(F.col("loaded_at") <= upto)
    if prev is not None:
        fresh = fresh.where(F.col("loaded_at") > F.lit(prev))
    columns = FACT_TABLE.fieldNames()
    # Whole days go to a task, so that it writes files for a few months only.
    cleaned = facts_by_day(fresh, columns[:-1], ("report_date",))
    new = add_rows(cleaned.withColumn("month", month_start("report_date")), f"{table_dir}/facts", "month")
    touched = new.select(SERIES, "report_date").distinct()
    # A short list of months, by which both tables are pruned.
    months = [r[0] for r in new.select("month").distinct().collect()]
    in_months = F.col("month").isin(months) if months else F.lit(False)
    facts = read_days(spark, f"{table_dir}/facts", FACT_TABLE, "month").where(in_months)
    # Other days are left out before copies are looked for, where the rows of a day meet.
    changed = facts.join(touched, [SERIES, "report_date"], "left_semi").repartition(SERIES, "report_date").distinct()
    recomputed = daily_rollup(changed, [SERIES])
    kept = (read_days(spark, f"{table_dir}/daily", DAILY_TABLE, "month").where(in_months)
            .join(touched, [SERIES, "report_date"], "left_anti"))
    merged = kept.unionByName(recomputed.withColumn("month", month_start("report_date")).select(*DAILY_TABLE.fieldNames()))
    replace_days(merged.hint("rebalance", "month"), f"{table_dir}/daily", partition="month")
    (spark.createDataFrame([(run + 1,)], "run long").withColumn("cutoff", upto)
     .write.mode("append").parquet(f"{table_dir}/state"))


def read_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily table."""
    return (read_days(spark, f"{table_dir}/daily", DAILY_TABLE, "month")
            .select(SERIES, "report_date", "revenue", "flag"))


def incremental_daily_revenue(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              n_runs: int = 4) -> DataFrame:
    """Build the daily table in ``n_runs`` runs with rising cutoffs over the
    export's load times, the last past every row; returns the final table."""
    table_dir = table_dir or new_run_dir(spark, "incremental_daily_revenue")
    raw = Inputs(spark, data_dir).facts()
    lo, hi = raw.agg(F.min("loaded_at"), F.max("loaded_at")).collect()[0]
    if lo is None:
        return spark.createDataFrame([], DAILY_TABLE).drop("month")
    step = (hi - lo) / n_runs
    for k in range(1, n_runs + 1):
        update_daily(spark, raw, table_dir, hi if k == n_runs else lo + step * k)
    return read_daily(spark, table_dir)
