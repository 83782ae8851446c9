"""The daily table that whole-series and per-segment jobs share."""

import datetime as dt

from lagcast.functions.columns import parse_report_date
from lagcast.sources.tables import REVENUE_FACTS

LOADED = dt.datetime(2023, 9, 2)


def made_up_export(spark):
    # Made-up rows: a copy, types in and outside segments, missing revenue and flags, an impossible day.
    return spark.createDataFrame([
        (1, "A", "2023-09-01", 10.25, None, 1, "x", LOADED),
        (1, "A", "2023-09-01", 10.25, None, 1, "x", LOADED),
        (2, "A", "2023-09-01 08:00:00", 5.0, True, 2, "x", LOADED),
        (3, "A", "2023-09-01", 1.5, False, 99, "x", LOADED),
        (4, "A", "2023-09-01", None, None, 3, "x", LOADED),
        (5, "A", "2023-09-02", float("nan"), False, None, "x", LOADED),
        (6, "A", "2023-02-30", 7.0, True, 1, "x", LOADED),
    ], REVENUE_FACTS)


def test_date_text_must_fit_the_pattern_to_its_end(spark):
    texts = {"2023-09-01": 1, "\t2023-09-01 23:59:59\n": 1, "2023-09-01\u0085": None, "2023-09-01 24:00:00": None,
             "2023-9-001": None, "2023-02-30 10:00:00": None, "2023-09-01T10:00:00": None, "2023-09-01 10:00:60": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.day and r.day.day for r in df.select("t", parse_report_date("t").alias("day")).collect()}
    assert found == texts
