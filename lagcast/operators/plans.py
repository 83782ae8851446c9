"""Flag plans: the planned on/off driver value for each future step.

Plans are revised; the current plan of a series and as-of date is the rows
of its highest revision, identical rows counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagcast import SERIES

PLAN_KEYS = [SERIES, "as_of"]


def current_plans(plans: DataFrame) -> DataFrame:
    """One row per series, as-of date and step of the newest revision.

    Older revisions leave no rows, even for steps the newest one lacks; the
    result does not depend on the order revisions arrive in.
    """
    w = Window.partitionBy(*PLAN_KEYS)
    return (plans.withColumn("newest", F.max("revision").over(w))
            .where(F.col("revision") == F.col("newest"))
            .dropDuplicates([*PLAN_KEYS, "step"])
            .select(SERIES, "as_of", "step", "flag", "revision"))


def plan_summary(current: DataFrame, wanted: DataFrame, keys: list[str] = PLAN_KEYS) -> DataFrame:
    """How each current plan fits the horizon asked for.

    ``wanted`` holds ``keys`` (``series_id, as_of``) and ``horizon``.  The result adds
    ``revision``, ``plan_steps`` (distinct steps), ``missing_steps``,
    ``extra_steps``, ``null_flags``, ``plan_ok`` and ``plan`` (the flags of
    steps 1 to horizon as 1.0 / 0.0, in step order).
    """
    n = F.col("horizon")
    in_range = F.col("step").between(F.lit(1), n)
    joined = wanted.join(current, keys, "left")
    summary = (joined.groupBy(*keys, "horizon").agg(
        F.max("revision").alias("revision"),
        F.count("step").alias("plan_steps"),
        F.count_if(in_range).alias("in_range"),
        F.count_if(in_range & F.col("flag").isNull()).alias("null_flags"),
        F.sort_array(F.collect_list(F.when(in_range, F.struct("step", "flag")))).alias("steps")))
    return (summary
            .withColumn("missing_steps", (n - F.col("in_range")).cast("bigint"))
            .withColumn("extra_steps", F.col("plan_steps") - F.col("in_range"))
            .withColumn("plan_ok", (F.col("missing_steps") == 0) & (F.col("extra_steps") == 0)
                        & (F.col("null_flags") == 0))
            .withColumn("plan", F.transform("steps", lambda e: e["flag"].cast("double")))
            .drop("in_range", "steps"))


def plan_coverage(plans: DataFrame, horizon: int) -> DataFrame:
    """Per series and as-of date: how the current plan covers steps 1 to ``horizon``."""
    current = current_plans(plans)
    wanted = current.select(*PLAN_KEYS).distinct().withColumn("horizon", F.lit(horizon))
    return (plan_summary(current, wanted)
            .select(SERIES, "as_of", "revision", "plan_steps", "missing_steps", "extra_steps",
                    "null_flags",
                    F.when(F.col("plan_ok"), "ok").otherwise("plan_mismatch").alias("status"))
            .withColumnRenamed("plan_steps", "n_steps"))
