"""The report of a whole company from one CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast import SERIES
from lagcast.operators import report as rp
from lagcast.operators.facts import clean_facts
from lagcast.operators.forecast import forecast_trees, readiness, require_ready, runs_for
from lagcast.operators.series import daily_rollup, flag_plan_from_history
from lagcast.plans.inputs import AS_OF, BASELINE, HORIZON, LAG_OFFSET, MODEL, TEMPLATE, Inputs
from lagcast.plans.reports import KEYS, kpi_rows
from lagcast.session import new_run_dir
from lagcast.sources.outbox import read_outbox, write_outbox
from lagcast.sources.tables import REVENUE_FACTS, read_table

COMPANY = "company"


def company_report(spark: SparkSession, export: str, data_dir: str, out_dir: str | None = None, as_of=AS_OF,
                   horizon=HORIZON, lag_offset=LAG_OFFSET, model_id=MODEL, template=TEMPLATE, baseline=BASELINE,
                   **csv_options) -> DataFrame:
    """Forecast the CSV export at ``export`` as one series and write its report to every listed recipient.

    All rows count, whatever their series.  The plan is replayed from the flags recorded on the
    first ``horizon`` days on or after ``as_of``.  Models, templates and recipients come from
    ``data_dir``.  If the plan is short or lacks a flag, or the history before ``as_of`` does, a
    ``ValueError`` says so and the outbox at ``out_dir`` stays as it was.
    """
    out_dir = out_dir or new_run_dir(spark, "company_report")
    inp = Inputs(spark, data_dir)
    facts = clean_facts(read_table(spark, export, REVENUE_FACTS, "csv", **csv_options),
                        ["row_id", "report_date", "revenue", "flag"])
    # Map-side sums per day, so one series of all rows needs no task that sees them all.
    daily = daily_rollup(facts, []).withColumn(SERIES, F.lit(COMPANY)).drop("n_rows").checkpoint()
    day = F.lit(as_of).cast("date")
    plan = (flag_plan_from_history(daily, as_of, horizon).drop("report_date")
            .withColumn("as_of", day).withColumn("revision", F.lit(1)))
    runs = runs_for(spark.createDataFrame([(COMPANY,)], f"{SERIES} string"), as_of, horizon, lag_offset, model_id=model_id)
    ready = readiness(daily, plan, runs).checkpoint()
    require_ready(ready)

    forecast = forecast_trees(daily, plan, runs, inp.packed_trees([model_id]), ready=ready).checkpoint()
    templates = rp.load_templates(inp.table("report_templates"), [template])
    report = rp.render_reports(kpi_rows(inp, forecast, daily, KEYS, baseline), templates).head()
    texts = [F.lit(report[name]).cast("string").alias(name) for name in ("subject", "body", *rp.PLACEHOLDERS)]
    messages = (inp.table("recipients").where("email IS NOT NULL")
                .select(F.lit(COMPANY).alias(SERIES), "recipient_id", "email", *texts, day.alias("as_of")))
    write_outbox(messages, out_dir, [as_of])
    return (read_outbox(spark, out_dir).where(F.col("as_of") == day)
            .select("as_of", "recipient_id", "email", "subject", "body", *rp.PLACEHOLDERS))
