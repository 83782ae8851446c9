"""The company-wide report from a CSV export, checked in pandas, and the exports it refuses."""

import datetime as dt
import tempfile

import brute
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagcast.plans.company import company_report
from lagcast.sources.outbox import read_outbox

AS_OF = dt.date(2023, 9, 27)


@pytest.fixture(scope="module")
def facts(spark, tiny):
    return spark.read.parquet(f"{tiny}/revenue_facts.parquet")


def write_csv(facts):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    facts.coalesce(1).write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def test_report_matches_pandas_and_bad_exports_leave_it(spark, tiny, facts):
    daily = brute.daily(pd.read_parquet(f"{tiny}/revenue_facts.parquet").assign(series_id="all")).sort_values("report_date")
    history, plan = daily[daily.report_date < AS_OF], daily[daily.report_date >= AS_OF].head(31)
    last = daily[daily.report_date <= AS_OF].revenue.iloc[-1]
    expected = brute.figures(history, plan, brute.tree_model(lambda t: brute.read_table(tiny, t), "gbt_total_a"), last)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = company_report(spark, write_csv(facts), tiny, out).collect()
    people = pd.read_parquet(f"{tiny}/recipients.parquet")
    people = people[people.email.notna()]
    assert sorted((r.recipient_id, r.email) for r in rows) == sorted(zip(people.recipient_id, people.email))
    assert {tuple(r)[5:] for r in rows} == {expected} and all(expected[2] in r.body and "2023-09-27" in r.subject for r in rows)

    day = F.substring(F.trim("report_date"), 1, 10)
    faults = {
        "plan_mismatch": facts.where(day < "2023-10-20"),
        "too_few_rows": facts.where(day >= "2023-09-01"),
        "incomplete_window": facts.withColumn("flag", F.when(day != "2023-09-20", F.col("flag"))),
    }
    for fault, export in faults.items():
        with pytest.raises(ValueError, match=fault):
            company_report(spark, write_csv(export), tiny, out)
    with pytest.raises(ValueError, match="template"):
        company_report(spark, write_csv(facts), tiny, out, template="none")
    assert sorted(read_outbox(spark, out).select(*rows[0].__fields__).collect(), key=str) == sorted(rows, key=str)
