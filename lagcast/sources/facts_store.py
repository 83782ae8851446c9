"""The clean fact table and its quarantine, written as partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lagcast.operators.facts import clean_facts, unreadable_facts


def write_clean_facts(raw: DataFrame, path: str) -> tuple[str, str]:
    """Write distinct readable fact rows to ``<path>/facts`` partitioned by
    report_date, and unreadable ones with their raw text to
    ``<path>/quarantine``.  A rerun over the same input replaces both, never
    appends.  Returns the two folders.
    """
    facts_path, quarantine_path = f"{path}/facts", f"{path}/quarantine"
    # Rebalance by day: each day's rows land in few files, and adaptive
    # execution splits a day that holds a large share of all rows.
    (clean_facts(raw).hint("rebalance", "report_date")
     .write.mode("overwrite").partitionBy("report_date").parquet(facts_path))
    unreadable_facts(raw).write.mode("overwrite").parquet(quarantine_path)
    return facts_path, quarantine_path
