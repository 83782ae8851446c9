"""From forecasts to report figures, chart data and addressed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast import SERIES
from lagcast.functions.columns import two_decimals

PLACEHOLDERS = ["prediction_day_1", "prediction_day_2", "weekly_revenue", "percentage_change"]
OUTBOX_COLUMNS = ["as_of", SERIES, "recipient_id", "email", "subject", "body", *PLACEHOLDERS]


def ordered_sum(steps: Column, values: Column) -> Column:
    """Aggregate: sum of ``values`` added in ``steps`` order, for reproducible totals."""
    parts = F.array_sort(F.collect_list(F.struct(steps.alias("k"), values.alias("v"))))
    return F.aggregate(parts, F.lit(0.0), lambda s, e: s + e["v"])


def week_total(forecasts: DataFrame, keys: list[str], days: int = 7) -> DataFrame:
    """Sum of the first ``days`` forecast steps of each run (all steps if fewer)."""
    first = F.col("step") <= days
    return (forecasts.where(first).groupBy(*keys)
            .agg(ordered_sum(F.col("step"), F.col("forecast")).alias("week_total")))


def last_actuals(daily: DataFrame, runs: DataFrame, keys: list[str], baseline: Column) -> DataFrame:
    """Per run, the latest daily row on or before ``as_of`` (strictly before when
    ``baseline`` is ``before``): ``last_actual`` and ``last_actual_date``."""
    joined = (runs.select(*keys, baseline.alias("_baseline")).join(daily, SERIES)
              .where(F.when(F.col("_baseline") == "before", F.col("report_date") < F.col("as_of"))
                     .otherwise(F.col("report_date") <= F.col("as_of"))))
    return (joined.groupBy(*keys)
            .agg(F.max_by("revenue", "report_date").alias("last_actual"),
                 F.max("report_date").alias("last_actual_date")))


def first_days(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Per run: its forecast of the as-of day, ``day_1``, and of the next, ``day_2``."""
    return forecasts.groupBy(*keys).agg(
        F.max(F.when(F.col("step") == 1, F.col("forecast"))).alias("day_1"),
        F.max(F.when(F.col("step") == 2, F.col("forecast"))).alias("day_2"))


def headline_points(forecasts: DataFrame, daily: DataFrame, keys: list[str],
                    baseline: str = "on_or_before") -> DataFrame:
    """Per run with forecasts: ``day_1``, ``day_2`` (null for a one-day horizon),
    ``last_actual`` and ``last_actual_date``.

    ``baseline`` is ``on_or_before`` (the as-of day's own actual counts),
    ``before``, or the name of a key column holding one of them per run.
    """
    points = first_days(forecasts, keys)
    base = F.col(baseline) if baseline in keys else F.lit(baseline)
    return points.join(last_actuals(daily, points, keys, base), keys, "left")


def report_kpis(points: DataFrame, weeks: DataFrame, keys: list[str]) -> DataFrame:
    """The four figures of a report as two-decimal text, in millions except the change.

    The change is ``(day_1 / last_actual - 1) * 100``, null when there is no
    last actual or it is 0.
    """
    change = F.when(F.col("last_actual") != 0,
                    (F.col("day_1") / F.col("last_actual") - 1) * 100)
    return (points.join(weeks, keys, "left")
            .select(*keys,
                    two_decimals(F.col("day_1") / 1e6).alias("prediction_day_1"),
                    two_decimals(F.col("day_2") / 1e6).alias("prediction_day_2"),
                    two_decimals(F.col("week_total") / 1e6).alias("weekly_revenue"),
                    two_decimals(change).alias("percentage_change")))


def fill_template(text: Column, as_of: Column) -> Column:
    """Replace ``{as_of}`` and the four figure placeholders; null figures become n/a.

    Inserted values are dates, numbers or n/a, which hold no braces, so
    replacing one placeholder after another never rewrites inserted text.
    Other brace names, literal % signs and all other text stay as they are.
    """
    out = F.replace(text, F.lit("{as_of}"), F.date_format(as_of, "yyyy-MM-dd"))
    for name in PLACEHOLDERS:
        out = F.replace(out, F.lit("{" + name + "}"), F.coalesce(F.col(name), F.lit("n/a")))
    return out


def load_templates(templates: DataFrame, template_ids: list[str] | None = None) -> list[tuple]:
    """The template table as ``(template_id, subject, body)`` tuples; a named template that it lacks is an error."""
    t = templates if template_ids is None else templates.where(F.col("template_id").isin(template_ids))
    rows = [tuple(r) for r in t.select("template_id", "subject", "body").collect()]
    missing = set(template_ids or []) - {r[0] for r in rows}
    if missing:
        raise ValueError(f"unknown template {sorted(missing)[0]!r}")
    return rows


def render_reports(kpis: DataFrame, templates: list[tuple], as_of: Column | None = None) -> DataFrame:
    """One rendered ``subject`` and ``body`` per kpi row and template."""
    as_of = F.col("as_of") if as_of is None else as_of
    choices = F.array(*[F.struct(F.lit(tid).alias("template_id"), F.lit(subj).alias("t_subject"),
                                 F.lit(body).alias("t_body")) for tid, subj, body in templates])
    return (kpis.withColumn("_t", F.explode(choices))
            .select("*", "_t.template_id", "_t.t_subject", "_t.t_body").drop("_t")
            .withColumn("subject", fill_template(F.col("t_subject"), as_of))
            .withColumn("body", fill_template(F.col("t_body"), as_of))
            .drop("t_subject", "t_body"))


def address_reports(reports: DataFrame, recipients: DataFrame) -> DataFrame:
    """One message row per recipient row of the report's series with an address.

    Addresses are kept as stored: a repeated address gets repeated messages,
    as one message is sent per listed address.
    """
    listed = recipients.where(F.col("email").isNotNull() & F.col(SERIES).isNotNull())
    return reports.join(listed.select(SERIES, "recipient_id", "email"), SERIES)


def actual_vs_forecast(recent: DataFrame, forecasts: DataFrame, as_of) -> DataFrame:
    """Chart rows: recent actuals and dated forecasts on one axis, the as-of day marked."""
    day = F.lit(as_of).cast("date")
    fc_series = forecasts.select(SERIES).distinct()
    actual = (recent.join(fc_series, SERIES)
              .select(SERIES, "report_date", F.lit("actual").alias("kind"),
                      F.col("revenue").alias("value")))
    fc = forecasts.select(SERIES, F.col("forecast_date").alias("report_date"),
                          F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return actual.unionByName(fc).withColumn("is_as_of", F.col("report_date") == day)


def append_forecast(history: DataFrame, forecasts: DataFrame, plan: DataFrame) -> DataFrame:
    """History rows of forecast series followed by one dated row per forecast step."""
    fc_series = forecasts.select(SERIES).distinct()
    past = (history.join(fc_series, SERIES)
            .select(SERIES, "report_date", "revenue", "flag", F.lit(False).alias("is_forecast")))
    future = (forecasts.join(plan.select(SERIES, "step", "flag"), [SERIES, "step"], "left")
              .select(SERIES, F.col("forecast_date").alias("report_date"),
                      F.col("forecast").alias("revenue"), "flag", F.lit(True).alias("is_forecast")))
    return past.unionByName(future)
