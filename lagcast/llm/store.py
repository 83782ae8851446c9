"""Intermediate tables kept in the shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

from lagcast.session import saved


__all__ = ["documents", "saved"]


def documents(spark, data_dir: str) -> DataFrame:
    """The documents of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
