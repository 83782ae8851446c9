"""The delivery log: missed reports and each person's history, checked in pandas."""

import os
import tempfile

import brute
import pytest

from lagcast.plans import delivery


def check(spark, folder):
    log = brute.read_table(folder, "outbox_log").drop_duplicates("entry_id")
    people = brute.read_table(folder, "recipients")
    first = log.groupby(["as_of", "series_id"]).written_at.min()
    served = set(zip(log.as_of, log.series_id, log.recipient_id))
    people = people[people.email.notna()]
    expected = {(day, series, p.recipient_id): (p.email, at.to_pydatetime())
                for (day, series), at in first.items() for p in people[people.series_id == series].itertuples()
                if p.added_at < at and (day, series, p.recipient_id) not in served}
    missed = delivery.missed_reports(spark, folder).collect()
    assert {(r.as_of, r.series_id, r.recipient_id): (r.email, r.first_written_at) for r in missed} == expected
    assert len(missed) == len(expected)

    groups = log.sort_values(["written_at", "entry_id"]).groupby(["recipient_id", "series_id", "as_of"])
    wanted = {key: (len(g), g.written_at.iloc[0].to_pydatetime(), g.written_at.iloc[-1].to_pydatetime(), g.email.iloc[-1])
              for key, g in groups}
    history = delivery.recipient_report_history(spark, folder).collect()
    assert len(history) == len(wanted)
    assert {(r.recipient_id, r.series_id, r.as_of): tuple(r)[3:] for r in history} == wanted
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_matches_pandas(spark, folder):
    assert check(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))


def test_reruns_shared_addresses_and_repeated_entries(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made up for the test: two people share an address, and a late rerun serves one of them.
    people = [(1, "a@example.org", "n", "S", "2023-01-01"), (2, "a@example.org", "n", "S", "2023-01-01"),
              (3, None, "n", "S", "2023-01-01"), (4, "new@example.org", "n", "S", "2023-05-02 08:00:00"), (5, "@@", "n", "S", "2023-01-01")]
    entries = [(1, 1, "S", 1, "2023-05-02 06:00:00"), (1, 1, "S", 1, "2023-05-02 06:00:00"), (2, 2, "S", 2, "2023-06-01 06:00:00"),
               (3, 1, "S", 9, "2023-05-02 05:00:00")]
    (spark.createDataFrame(people, "recipient_id long, email string, display_name string, series_id string, added_at string")
     .selectExpr("recipient_id", "email", "display_name", "series_id", "CAST(added_at AS timestamp) AS added_at")
     .write.parquet(f"{folder}/recipients.parquet"))
    (spark.createDataFrame(entries, "entry_id long, run_id long, series_id string, recipient_id long, written_at string")
     .selectExpr("entry_id", "run_id", "DATE '2023-05-02' AS as_of", "series_id", "recipient_id", "'x' AS email",
                 "CAST(written_at AS timestamp) AS written_at").write.parquet(f"{folder}/outbox_log.parquet"))
    assert [key[2] for key in check(spark, folder)] == [5]
