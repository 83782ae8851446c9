"""History and plans as they were known at a past moment.

Export rows and plan revisions have two dates: the day they are about and the time they
arrived.  A run here carries ``known_before``; it sees only what had arrived by then.  One
pass over the export serves all runs: day totals are kept per load time, but everything
loaded before the earliest ``known_before`` is one total, so the table is little larger than the
plain daily table, and each run adds up the totals it may see.  Load times between which
no run looked count as one, and runs between which nothing arrived can share their work
(:func:`same_knowledge`), so neither rows nor runs are multiplied by the other.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagcast import N_LAGS, SERIES
from lagcast.functions.columns import cents, first_flag_by_row
from lagcast.operators.facts import facts_by_day
from lagcast.operators.forecast import MIN_HISTORY_ROWS, first_failed_check, window_complete
from lagcast.operators.plans import plan_summary

#: ``known_before`` of runs that see everything.
EVERYTHING = "9999-12-31 00:00:00"
KNOWN_RUN = [SERIES, "as_of", "known_before"]
MONEY = "decimal(38,2)"
#: The smallest step between two times.
MOMENT = datetime.timedelta(microseconds=1)


def same_knowledge(raw: DataFrame, plans: DataFrame, runs: DataFrame, first_moment) -> DataFrame:
    """Each ``series_id, known_before`` of ``runs`` with ``known_then``, an equivalent moment.

    It lies right after the last export row or plan revision of the series before ``known_before``,
    so moments between which nothing arrived share it.
    """
    loads = raw.where(F.col("loaded_at") >= F.lit(first_moment)).select(SERIES, F.col("loaded_at").alias("at"))
    news = loads.unionByName(plans.select(SERIES, F.col("revised_at").alias("at"))).distinct()
    looks = runs.select(SERIES, F.col("known_before").alias("at")).distinct()
    # At equal times the look comes first: it does not see what arrives at that moment.
    so_far = Window.partitionBy(SERIES).orderBy("at", "arrived").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("arrived"), F.col("at")), ignorenulls=True).over(so_far)
    return (news.withColumn("arrived", F.lit(True)).unionByName(looks.withColumn("arrived", F.lit(False)))
            .withColumn("last", last).where(~F.col("arrived"))
            .select(SERIES, F.col("at").alias("known_before"),
                    F.coalesce(F.col("last") + MOMENT, F.lit(first_moment)).alias("known_then")))


def _loaded_by_look(totals: DataFrame, runs: DataFrame) -> DataFrame:
    """``totals`` with ``loaded_at`` moved to right before the next ``known_before`` of the series; later ones are left out."""
    looks = runs.select(SERIES, F.col("known_before").alias("loaded_at")).distinct().withColumn("look", F.lit(True))
    later = (Window.partitionBy(SERIES).orderBy(F.col("loaded_at").desc(), "look")
             .rowsBetween(Window.unboundedPreceding, 0))
    following = F.last(F.when(F.col("look"), F.col("loaded_at")), ignorenulls=True).over(later)
    return (totals.withColumn("look", F.lit(False)).unionByName(looks, allowMissingColumns=True)
            .withColumn("next", following).where(~F.col("look") & (F.col("loaded_at").isNull() | F.col("next").isNotNull()))
            .withColumn("loaded_at", F.when(F.col("loaded_at").isNotNull(), F.col("next") - MOMENT)).drop("look", "next"))


def history_by_load_time(raw: DataFrame, first_moment, runs: DataFrame) -> DataFrame:
    """One row per series: ``days`` in date order, each with its totals by load time.

    A day's ``totals`` are in load order; ``loaded_at`` is null for the total of all rows
    loaded before ``first_moment``.  Rows loaded between two looks of ``runs`` at the series are one total.
    """
    facts = facts_by_day(raw, ["row_id", SERIES, "report_date", "revenue", "flag", "loaded_at"], spread=True)
    late = F.when(F.col("loaded_at") >= F.lit(first_moment), F.col("loaded_at"))
    totals = (facts.groupBy(SERIES, "report_date", late.alias("loaded_at"))
              .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast(MONEY).alias("cents"),
                   F.min(F.when(F.col("flag").isNotNull(), F.col("row_id"))).alias("flag_row"),
                   first_flag_by_row().alias("flag")))
    totals = (_loaded_by_look(totals, runs).groupBy(SERIES, "report_date", "loaded_at")
              .agg(F.sum("cents").cast(MONEY).alias("cents"), F.min_by("flag", "flag_row").alias("flag"),
                   F.min("flag_row").alias("flag_row")))
    days = totals.groupBy(SERIES, "report_date").agg(
        F.sort_array(F.collect_list(F.struct("loaded_at", "cents", "flag_row", "flag"))).alias("totals"))
    return days.groupBy(SERIES).agg(F.sort_array(F.collect_list(F.struct("report_date", "totals"))).alias("days"))


def _known_day(day: Column, known_before: Column) -> Column:
    """A day as ``report_date, revenue, flag``, from the totals loaded before ``known_before``."""
    known = F.filter(day["totals"], lambda t: t["loaded_at"].isNull() | (t["loaded_at"] < known_before))
    revenue = F.aggregate(known, F.lit(0).cast(MONEY), lambda total, t: (total + t["cents"]).cast(MONEY))
    flagged = F.transform(F.filter(known, lambda t: t["flag_row"].isNotNull()), lambda t: F.struct(t["flag_row"], t["flag"]))
    return F.struct(day["report_date"].alias("report_date"), revenue.cast("double").alias("revenue"),
                    F.array_min(flagged)["flag"].alias("flag"))


def plans_known(plans: DataFrame, runs: DataFrame) -> DataFrame:
    """The plan in force for each run: the newest revision entered before ``known_before``."""
    entered = (runs.select(*KNOWN_RUN).distinct().join(plans, [SERIES, "as_of"])
               .where(F.col("revised_at") < F.col("known_before")))
    newest = F.max("revision").over(Window.partitionBy(*KNOWN_RUN))
    return (entered.withColumn("newest", newest).where("revision = newest")
            .dropDuplicates([*KNOWN_RUN, "step"]).select(*KNOWN_RUN, "step", "flag", "revision"))


def readiness_as_known(raw: DataFrame, plans: DataFrame, runs: DataFrame, first_moment) -> DataFrame:
    """Status of every run from what was known before its ``known_before``.

    The checks and columns are those of :func:`lagcast.operators.forecast.readiness` for whole
    series, with ``last_actual``, the revenue of the last known day before ``as_of``.
    ``first_moment`` is the earliest ``known_before`` of all runs.
    """
    plan = plan_summary(plans_known(plans, runs), runs.select(*KNOWN_RUN, "horizon").distinct(), KNOWN_RUN)
    first_load = F.col("known_before")
    known = F.filter("days", lambda d: (d["report_date"] < F.col("as_of")) & (
        d["totals"][0]["loaded_at"].isNull() | (d["totals"][0]["loaded_at"] < first_load)))
    size = F.lit(N_LAGS) + F.col("lag_offset")
    history = (runs.join(history_by_load_time(raw, first_moment, runs), SERIES, "left")
               .withColumn("known", F.coalesce(known, F.array()))
               .withColumn("history_rows", F.size("known").cast("bigint"))
               .withColumn("known", F.slice("known", F.greatest(F.size("known") - size, F.lit(0)) + 1, size))
               .withColumn("window", F.transform("known", lambda d: _known_day(d, F.col("known_before"))))
               .drop("days", "known"))
    too_few = F.col("history_rows") < MIN_HISTORY_ROWS
    incomplete = ~window_complete(F.col("window"), F.col("lag_offset"))
    return (history.join(plan, [*KNOWN_RUN, "horizon"], "left")
            .withColumn("status", first_failed_check(too_few, incomplete))
            .withColumn("last_actual", F.try_element_at("window", F.lit(-1))["revenue"]))
