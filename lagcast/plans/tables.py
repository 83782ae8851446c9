"""Jobs over the plan and recipient tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import SERIES
from lagcast.functions.columns import EMAIL_PATTERN, normalised_email
from lagcast.operators.plans import current_plans, plan_coverage as coverage
from lagcast.plans.inputs import HORIZON, Inputs
from lagcast.session import new_run_dir
from lagcast.sources.day_store import read_days, replace_days

PLAN_TABLE = T.StructType([
    T.StructField(SERIES, T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("flag", T.BooleanType()), T.StructField("revision", T.IntegerType()),
    T.StructField("as_of", T.DateType()),
])


def merge_plans(spark: SparkSession, incoming: DataFrame, table_dir: str) -> None:
    """Upsert plan revisions into the plan table at ``table_dir``.

    The table holds the current plan per series and as-of date, partitioned
    by as-of date.  Only the as-of dates that ``incoming`` touches are
    rewritten: their current rows and the incoming revisions are merged, the
    newest revision replacing older ones (its missing steps are deleted).
    Merging the same revisions again changes nothing.
    """
    existing = read_days(spark, table_dir, PLAN_TABLE)
    touched = incoming.select("as_of").distinct()
    merged = current_plans(
        existing.join(touched, "as_of", "left_semi").unionByName(
            incoming.select(SERIES, "step", "flag", "revision", "as_of")))
    replace_days(merged.select(*PLAN_TABLE.fieldNames()), table_dir)


def merge_flag_plans(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all plan revisions into one current plan per series and as-of date."""
    table_dir = table_dir or new_run_dir(spark, "flag_plans")
    merge_plans(spark, Inputs(spark, data_dir).table("flag_plans"), table_dir)
    return (read_days(spark, table_dir, PLAN_TABLE)
            .select(SERIES, "as_of", "step", "flag", "revision"))


def plan_coverage(spark: SparkSession, data_dir: str, horizon=HORIZON) -> DataFrame:
    """Each current plan checked against the horizon: missing, extra and null steps."""
    return coverage(Inputs(spark, data_dir).table("flag_plans"), horizon)


def scan_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recipient list as stored."""
    return Inputs(spark, data_dir).table("recipients").select("recipient_id", SERIES, "email")


def clean_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised, well-formed address per series; the smallest recipient_id keeps its name."""
    r = Inputs(spark, data_dir).table("recipients").withColumn("email", normalised_email("email"))
    ok = (F.col(SERIES).isNotNull() & F.col("email").isNotNull() & (F.col("email") != "")
          & F.col("email").rlike(EMAIL_PATTERN))
    first = F.min(F.struct("recipient_id", "display_name"))
    return (r.where(ok).groupBy(SERIES, "email").agg(first.alias("f"))
            .select(SERIES, "email", F.col("f.recipient_id").alias("recipient_id"),
                    F.col("f.display_name").alias("display_name")))
