"""Reports looked at again: what they said from the data of their day, and what they would say today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast import SERIES
from lagcast.functions.columns import utc_midnight
from lagcast.operators import report as rp
from lagcast.operators.as_known import EVERYTHING, KNOWN_RUN, readiness_as_known, same_knowledge
from lagcast.operators.forecast import forecast_trees
from lagcast.plans.inputs import HORIZON, LAG_OFFSET, MODEL, TEMPLATE, WEEKLY_AS_OF, Inputs
from lagcast.session import new_run_dir
from lagcast.sources.day_store import add_rows
from lagcast.sources.outbox import OUTBOX_SCHEMA, read_outbox

FIGURES = rp.PLACEHOLDERS
REPORT = [SERIES, "as_of"]


def everything() -> Column:
    """``known_before`` of figures that today's data gives."""
    return F.lit(EVERYTHING).cast("timestamp")


def figures_as_known(inp: Inputs, moments: DataFrame, horizon: int = HORIZON, lag_offset: int = LAG_OFFSET,
                     model_id: str = MODEL) -> DataFrame:
    """The four report figures of every ``series_id, as_of, known_before`` that was ready, from what was known then.

    The change is measured against the last actual before ``as_of``.  Moments at which a
    series looked the same share one forecast, so late data costs forecasts only where it
    changed something.
    """
    plans = inp.table("flag_plans")
    # A report needs a plan for its day, so other days are left out before anything is computed.
    asked = (moments.select(*KNOWN_RUN).distinct()
             .join(plans.select(*REPORT).distinct(), REPORT, "left_semi").checkpoint())
    first_moment = asked.agg(F.min("known_before")).head()[0]
    asked = asked.join(same_knowledge(inp.facts(), plans, asked, first_moment), [SERIES, "known_before"]).checkpoint()
    runs = (asked.select(*REPORT, F.col("known_then").alias("known_before")).distinct()
            .withColumn("horizon", F.lit(horizon)).withColumn("lag_offset", F.lit(lag_offset))
            .withColumn("model_id", F.lit(model_id)).checkpoint())
    state = [*REPORT, "state"]
    ready = (readiness_as_known(inp.facts(), plans, runs, first_moment).where("status = 'ok'")
             .withColumn("state", F.sha2(F.to_json(F.struct("window", "plan")), 256)).checkpoint())
    states = ready.dropDuplicates(state)
    forecasts = forecast_trees(None, None, runs, inp.packed_trees([model_id]), state, states).checkpoint()
    points = rp.first_days(forecasts, state).join(states.select(*state, "last_actual"), state)
    figures = rp.report_kpis(points, rp.week_total(forecasts, state), state)
    known = ready.select(*REPORT, F.col("known_before").alias("known_then"), "state").join(figures, state).drop("state")
    return asked.join(known, [*REPORT, "known_then"]).drop("known_then")


def _differ(one: str, other: str) -> Column:
    """True if any figure differs between two sets of columns; two nulls are equal."""
    same = F.lit(True)
    for name in FIGURES:
        same = same & F.col(name + one).eqNullSafe(F.col(name + other))
    return ~same


def restated_reports(spark: SparkSession, data_dir: str, dates=tuple(WEEKLY_AS_OF), **settings) -> DataFrame:
    """Each past report's figures from what was known on its day, beside those today's data gives.

    What was known is what had been loaded, or planned, by the end of the as-of date (UTC).
    One row per series and date ready on at least one side; ``changed`` marks reports to correct.
    """
    inp = Inputs(spark, data_dir)
    planned = inp.table("flag_plans").join(F.broadcast(inp.as_of_dates(list(dates))), "as_of").select(*REPORT).distinct()
    day_end = utc_midnight(F.date_add("as_of", 1))
    figures = figures_as_known(inp, planned.withColumn("known_before", F.explode(F.array(day_end, everything()))), **settings)
    now = F.col("known_before") == everything()
    sides = [F.max(F.when(now if side == "_now" else ~now, F.col(name))).alias(name + side)
             for side in ("_then", "_now") for name in FIGURES]
    return (figures.groupBy("as_of", SERIES).agg(*sides).withColumn("changed", _differ("_then", "_now")))


def reports_to_correct(inp: Inputs, **settings) -> DataFrame:
    """The last report each person got whose figures have changed since, with the new figures.

    A person counts if ``recipients`` still lists them for the series with an address.
    """
    people = inp.table("recipients").where("email IS NOT NULL").select("recipient_id", SERIES, "email")
    sent = (inp.table("outbox_log").groupBy("recipient_id", *REPORT).agg(F.max("written_at").alias("sent_at"))
            .join(people, ["recipient_id", SERIES])
            .withColumn("known_before", F.col("sent_at") + F.expr("INTERVAL 1 MICROSECOND")))
    moments = sent.select(*KNOWN_RUN).unionByName(sent.select(*REPORT).distinct().withColumn("known_before", everything()))
    figures = figures_as_known(inp, moments, **settings).checkpoint()
    then = figures.where(F.col("known_before") < everything()).select(*KNOWN_RUN, *[F.col(c).alias(c + "_then") for c in FIGURES])
    now = figures.where(F.col("known_before") == everything()).drop("known_before")
    return (sent.join(then, KNOWN_RUN).join(now, REPORT).where(_differ("_then", ""))
            .select(*REPORT, "recipient_id", "email", "sent_at", *FIGURES))


def corrected_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, template: str = TEMPLATE,
                      **settings) -> DataFrame:
    """Write a corrected report to everyone whose last report shows figures that have changed since.

    Corrections are added to the outbox at ``out_dir``; the reports there stay, and a
    correction that is there already is not written again.
    """
    out_dir = out_dir or new_run_dir(spark, "corrected_reports")
    inp = Inputs(spark, data_dir)
    templates = rp.load_templates(inp.table("report_templates"), [template])
    corrected = rp.render_reports(reports_to_correct(inp, **settings), templates).checkpoint()
    there = read_outbox(spark, out_dir).select("recipient_id", *REPORT, "subject", "body")
    new = corrected.join(there, there.columns, "left_anti")
    add_rows(new.select(*OUTBOX_SCHEMA.fieldNames()), out_dir)
    return corrected.select("as_of", SERIES, "recipient_id", "email", "sent_at", "subject", "body")
