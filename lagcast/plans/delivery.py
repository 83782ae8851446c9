"""Who was sent which report, read from the log of past outbox writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast import SERIES
from lagcast.plans.inputs import Inputs


def missed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed recipients whom a report never reached, so that it can be sent after all.

    A report is a series and day with a log entry.  It was due to everyone listed for the
    series, with an address, before its first entry was written; whoever a later rerun
    served is not missed.  People are told apart by ``recipient_id``, not by address.
    """
    inp = Inputs(spark, data_dir)
    log = inp.table("outbox_log")
    served = log.groupBy("as_of", SERIES, "recipient_id").agg(F.min("written_at").alias("written_at"))
    reports = served.groupBy("as_of", SERIES).agg(F.min("written_at").alias("first_written_at"))
    people = inp.table("recipients").where("email IS NOT NULL").select(SERIES, "recipient_id", "email", "added_at")
    due = reports.join(people, SERIES).where("added_at < first_written_at")
    return (due.join(served, ["as_of", SERIES, "recipient_id"], "left_anti")
            .select("as_of", SERIES, "recipient_id", "email", "first_written_at"))


def recipient_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, series and day: how often the report was written, when, and the last address used.

    Repeated log entries (equal in ``entry_id``) count once.
    """
    log = (Inputs(spark, data_dir).table("outbox_log")
           .select("entry_id", "recipient_id", SERIES, "as_of", "written_at", "email").distinct())
    return (log.groupBy("recipient_id", SERIES, "as_of")
            .agg(F.count("*").alias("times_written"), F.min("written_at").alias("first_written_at"),
                 F.max("written_at").alias("last_written_at"),
                 F.max_by("email", F.struct("written_at", "entry_id")).alias("email")))
