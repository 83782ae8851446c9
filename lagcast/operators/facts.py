"""Cleaning the raw revenue export into fact rows.

The export repeats some rows (identical copies sharing a row_id), carries
dates as text in several shapes, NaN revenues and unmapped subscription
types.  These operators turn it into one clean row per row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.functions.columns import clean_revenue, parse_report_date, segment_of

FACT_COLUMNS = ["row_id", "series_id", "report_date", "revenue", "flag",
                "subscription_type", "offer_name", "loaded_at"]


def scan_revenue(raw: DataFrame) -> DataFrame:
    """The export as stored, with NaN revenue turned into null and nothing else."""
    return raw.select(*[clean_revenue("revenue").alias(c) if c == "revenue" else F.col(c)
                        for c in FACT_COLUMNS])


def dedupe_revenue_facts(raw: DataFrame) -> DataFrame:
    """One row per row_id; copies of an export row share row_id and all values.

    Copies are removed with a partial aggregate before the shuffle, so even a
    row repeated very often costs one row per input partition.
    """
    return _distinct_rows(raw, FACT_COLUMNS)


def _distinct_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``row_id`` and ``columns``.

    Copies agree on every column, so distinct rows are one per row_id.  A
    plain ``distinct`` keys a hash aggregate on the columns themselves, where
    keeping the first value of each string column per row_id would force a
    sort-based aggregate.
    """
    cols = list(dict.fromkeys(["row_id", *columns]))
    return raw.select(*cols).distinct()


def parse_dates(raw: DataFrame) -> DataFrame:
    """Per distinct row_id: the date text, the parsed day and whether it is readable."""
    return (_distinct_rows(raw, ["report_date"])
            .select("row_id",
                    F.col("report_date").alias("report_date_text"),
                    parse_report_date("report_date").alias("report_date"))
            .withColumn("readable", F.col("report_date").isNotNull()))


def parsed_facts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct fact rows with the parsed day (null when unreadable) and clean revenue.

    ``columns`` limits the output to what the caller needs, so the scan reads
    only those columns.  The date is parsed once per row before copies are
    removed; copies carry the same text, so they still collapse.
    """
    cols = columns or FACT_COLUMNS
    needed = list(dict.fromkeys(["row_id", "report_date", *cols]))
    exprs = []
    for c in needed:
        if c == "report_date":
            exprs.append(parse_report_date("report_date").alias("report_date"))
        elif c == "revenue":
            exprs.append(clean_revenue("revenue").alias("revenue"))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs).distinct()


def facts_by_day(raw: DataFrame, columns: list[str], together: tuple[str, ...] = ("series_id", "report_date"),
                 spread: bool = False) -> DataFrame:
    """:func:`clean_facts` with all rows of a series and day in one partition.

    Copies share series and day, so they are removed there, and sums per series and day need no
    further shuffle.  The scan only passes rows on and holds no table of them in memory.
    ``columns`` include ``series_id`` and ``report_date``; ``together`` may name other columns whose
    equal values are to meet.  With ``spread`` all shuffle partitions are used even where fewer would
    do, so that a task holds fewer rows.
    """
    cols = list(dict.fromkeys(["row_id", *columns]))
    parsed = raw.select(*[parse_report_date(c).alias(c) if c == "report_date" else
                          clean_revenue(c).alias(c) if c == "revenue" else F.col(c) for c in cols])
    parts = [int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if spread else []
    return (parsed.where(F.col("report_date").isNotNull()).repartition(*parts, *together)
            .distinct().select(*columns))


def clean_facts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct fact rows whose date is readable, with NaN revenue as null."""
    cols = columns or FACT_COLUMNS
    return parsed_facts(raw, cols).where(F.col("report_date").isNotNull()).select(*cols)


def unreadable_facts(raw: DataFrame) -> DataFrame:
    """Quarantine: distinct rows whose date cannot be read, with their original text."""
    return (dedupe_revenue_facts(raw)
            .where(parse_report_date("report_date").isNull())
            .select(*[clean_revenue("revenue").alias(c) if c == "revenue" else F.col(c)
                      for c in FACT_COLUMNS]))


def history_before(facts: DataFrame, as_of) -> DataFrame:
    """Clean fact rows strictly before the as-of date, the history a forecast may see."""
    return facts.where(F.col("report_date") < F.lit(as_of).cast("date"))


def assign_segments(facts: DataFrame) -> DataFrame:
    """Clean fact rows with their segment; rows of unmapped types are left out."""
    return (facts.withColumn("segment", segment_of("subscription_type"))
            .where(F.col("segment").isNotNull())
            .select("row_id", "series_id", "report_date", "subscription_type", "segment",
                    "revenue", "flag"))
