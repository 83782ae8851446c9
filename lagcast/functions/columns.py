"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An exported date: YYYY-MM-DD, optionally one space and HH:MM:SS (hours 00-23,
# minutes and seconds 00-59), with white space around it.  Group 1 is the day.
REPORT_DATE_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*$"

# Subscription types served by each segment model.  Types outside these lists
# (0, 99, null, ...) belong to no segment.
SEGMENT_TYPES = {
    "empty": [-1],
    "1_2": [1, 2],
    "3": [3],
    "6": [6],
    "others": [4, 5, 7, 8, 9],
}

# Order in which the five segment predictions of a step are added up.
SEGMENTS = ["1_2", "3", "6", "others", "empty"]

# Subscription types that map to a segment, for data-quality counts.
MAPPED_TYPES = sorted(t for types in SEGMENT_TYPES.values() for t in types)


def parse_report_date(text: Column | str) -> Column:
    """The calendar day of an exported date text, or null if unreadable.

    The text, trimmed of white space, must be ``YYYY-MM-DD`` or
    ``YYYY-MM-DD HH:MM:SS`` (:data:`REPORT_DATE_PATTERN`).  Impossible days such as
    2021-02-30 are null; the time of day is dropped.  One match of the pattern and a cast
    cost far less per row than strict parsers, which build a formatter's objects for each text.
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c, F.lit(" \t\n\r\f\u000b"))
    # The pattern's end also matches before a line separator, which the length rules out.
    readable = F.length(t).isin(10, 19) & t.rlike(REPORT_DATE_PATTERN)
    return F.when(readable, F.substring(t, 1, 10).try_cast("date"))


def clean_revenue(revenue: Column | str) -> Column:
    """Revenue with NaN turned into null; every other value is kept."""
    c = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.when(~F.isnan(c), c)


def cents(revenue: Column | str) -> Column:
    """Revenue as an exact decimal of cents, so sums do not drift."""
    c = F.col(revenue) if isinstance(revenue, str) else revenue
    return c.cast("decimal(30,2)")


def money_sum(revenue: Column | str) -> Column:
    """Sum of non-null revenue, exact to the cent, 0 when every value is null."""
    return F.coalesce(F.sum(cents(revenue)), F.lit(0)).cast("double")


def first_flag_by_row(flag: str = "flag", row_id: str = "row_id") -> Column:
    """The flag of the row with the smallest row_id among rows with a non-null flag.

    ``min_by`` skips rows whose ordering is null, so rows without a flag are
    given no ordering.  Its buffer is fixed-width, so it runs in a hash
    aggregate and is combined map-side before the shuffle.
    """
    f = F.col(flag)
    return F.min_by(f, F.when(f.isNotNull(), F.col(row_id)))


def segment_of(subscription_type: Column | str, mapping: dict[str, list[int]] = SEGMENT_TYPES) -> Column:
    """The segment a subscription type belongs to, null for unmapped types."""
    c = F.col(subscription_type) if isinstance(subscription_type, str) else subscription_type
    expr = None
    for segment, types in mapping.items():
        cond = c.isin(types)
        expr = F.when(cond, F.lit(segment)) if expr is None else expr.when(cond, F.lit(segment))
    return expr


def segment_rank(segment: Column | str) -> Column:
    """Position of a segment in :data:`SEGMENTS`, used to add predictions in a fixed order."""
    c = F.col(segment) if isinstance(segment, str) else segment
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), c)


def flag_value(flag: Column | str) -> Column:
    """A boolean flag as the 1.0 / 0.0 feature value the models read."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.cast("double")


def two_decimals(value: Column | str) -> Column:
    """Text with exactly two decimals and no thousands separator.

    Rounds the exact binary value with halves to even, as Python's ``:.2f``
    does (2.675 gives 2.67), and keeps the sign of a negative value that
    rounds to zero (-0.00).
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def strip_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (tabs and line breaks too)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalised_email(email: Column | str) -> Column:
    return F.lower(strip_space(email))


# An address with exactly one @, text on both sides and no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+$"


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def utc_midnight(day: Column | str) -> Column:
    """The moment at which a calendar day begins in UTC, whatever the session time zone."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 86400)
