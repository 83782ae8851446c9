"""Past reports worked out again: figures as known then and now, checked one report at a time in pandas."""

import datetime as dt
import os
import tempfile

import brute
import pandas as pd
from pyspark.sql import functions as F

from lagcast.operators.as_known import history_by_load_time, same_knowledge
from lagcast.plans import restated
from lagcast.plans.inputs import WEEKLY_AS_OF
from lagcast.sources.outbox import read_outbox

FIGURES = ["prediction_day_1", "prediction_day_2", "weekly_revenue", "percentage_change"]


def load(folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return d, (lambda t: brute.read_table(d, t))


class PlainFigures:
    """The figures of one series and day from the rows and revisions that had arrived before a moment."""

    def __init__(self, read):
        self.facts, self.plans = brute.clean_facts(read("revenue_facts")), read("flag_plans")
        self.model, self.known = brute.tree_model(read, "gbt_total_a"), {}

    def __call__(self, series, as_of, before=None):
        if (series, as_of, before) not in self.known:
            self.known[series, as_of, before] = self.work_out(series, as_of, before)
        return self.known[series, as_of, before]

    def work_out(self, series, as_of, before):
        facts = self.facts[(self.facts.series_id == series) & (self.facts.day < as_of)]
        plans = self.plans[(self.plans.series_id == series) & (self.plans.as_of == as_of)]
        if before is not None:
            facts, plans = facts[facts.loaded_at < before], plans[plans.revised_at < before]
        history = brute.daily(facts).sort_values("report_date") if len(facts) else pd.DataFrame()
        plan = brute.current_plans(plans).sort_values("step")
        if brute.status(history, plan, 31, 1) != "ok":
            return None
        return brute.figures(history, plan, self.model, history.revenue.iloc[-1])


def test_restated_reports(spark):
    d, read = load("sf0.001")
    plain = PlainFigures(read)
    expected = {}
    for day in WEEKLY_AS_OF:
        as_of = dt.date.fromisoformat(day)
        for series in plain.facts.series_id.unique():
            then = plain(series, as_of, pd.Timestamp(day) + pd.Timedelta(days=1))
            now = plain(series, as_of)
            if then or now:
                expected[as_of, series] = (*(then or [None] * 4), *(now or [None] * 4), then != now)
    rows = restated.restated_reports(spark, d).collect()
    got = {(r.as_of, r.series_id): (*[r[c + "_then"] for c in FIGURES], *[r[c + "_now"] for c in FIGURES], r.changed) for r in rows}
    assert len(rows) == len(got) and got == expected and any(v[-1] for v in expected.values())


def test_corrected_reports(spark):
    d, read = load("sf0.001")
    plain = PlainFigures(read)
    log, people = read("outbox_log"), read("recipients")
    days = set(plain.plans.as_of)
    sent = log[log.as_of.isin(days)].groupby(["recipient_id", "series_id", "as_of"]).written_at.max().reset_index()
    sent = sent.merge(people[people.email.notna()][["recipient_id", "series_id", "email"]], on=["recipient_id", "series_id"])
    expected = {}
    for r in sent.itertuples():
        then, now = plain(r.series_id, r.as_of, r.written_at + pd.Timedelta(microseconds=1)), plain(r.series_id, r.as_of)
        if then and now and then != now:
            expected[r.as_of, r.recipient_id] = (r.series_id, r.email, r.written_at.to_pydatetime(), now)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = restated.corrected_reports(spark, d, out).collect()
    body = read("report_templates").set_index("template_id").body["daily_fr"]
    assert len(rows) == len(expected)
    for r in rows:
        series, email, at, now = expected[r.as_of, r.recipient_id]
        text = body
        for name, value in zip(FIGURES, now):
            text = text.replace("{" + name + "}", value or "n/a")
        assert (r.series_id, r.email, r.sent_at, r.body) == (series, email, at, text)
    # A second run finds its corrections in the outbox and adds nothing.
    assert read_outbox(spark, out).count() == len(rows)
    restated.corrected_reports(spark, d, out)
    assert read_outbox(spark, out).count() == len(rows)


def test_rows_loaded_later_never_change_what_was_known(spark, tiny):
    d, other = tiny, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(d):
        if name != "revenue_facts.parquet":
            os.symlink(os.path.join(d, name), os.path.join(other, name))
    facts = spark.read.parquet(f"{d}/revenue_facts.parquet")
    # Made-up rows: every row is entered again a year later with ten times the revenue.
    late = (facts.withColumn("row_id", F.col("row_id") + 10**9).withColumn("revenue", F.col("revenue") * 10)
            .withColumn("loaded_at", F.lit("2024-09-30").cast("timestamp")))
    facts.unionByName(late).write.parquet(f"{other}/revenue_facts.parquet")
    then = [f"{c}_then" for c in FIGURES]
    before, after = (restated.restated_reports(spark, folder).select("as_of", "series_id", *then).where(f"{then[0]} IS NOT NULL")
                     .orderBy("as_of", "series_id").collect() for folder in (d, other))
    assert before and before == after


def test_looks_between_which_nothing_arrived_share_one_moment(spark):
    # Made-up export: one row a minute from 8:00 on, and a thousand looks within the second after 8:02:30.
    facts = spark.range(10).selectExpr(
        "id AS row_id", "'A' AS series_id", "'2023-09-01' AS report_date", "1.0D AS revenue", "true AS flag",
        "TIMESTAMP '2023-09-02 08:00:00' + make_interval(0, 0, 0, 0, 0, id) AS loaded_at")
    plans = spark.createDataFrame([], "series_id string, revised_at timestamp")
    looks = spark.range(1000).selectExpr(
        "'A' AS series_id", "TIMESTAMP '2023-09-02 08:02:30' + make_interval(0, 0, 0, 0, 0, 0, id / 1000) AS known_before")
    first = looks.agg(F.min("known_before")).head()[0]
    late = looks.limit(1).withColumn("known_before", F.lit("9999-12-31").cast("timestamp"))
    shared = same_knowledge(facts, plans, looks.unionByName(late), first)
    assert shared.count() == 1001
    runs = shared.select("series_id", F.col("known_then").alias("known_before")).distinct()
    assert runs.count() == 2
    # Three rows were there at the first look; the other seven came between the looks and are one total.
    day, = history_by_load_time(facts, first, runs).head()["days"]
    assert [(t["loaded_at"] is None, int(t["cents"])) for t in day["totals"]] == [(True, 3), (False, 7)]
