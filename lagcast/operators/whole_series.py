"""Forecasters that see a series' whole history and plan at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast import SERIES

#: Takes the history (``report_date, revenue, flag`` in date order), the as-of date and the planned
#: flags, and returns one number per planned day.
Forecaster = Callable[[pd.DataFrame, dt.date, list[bool]], Sequence[float]]


def forecast_whole_series(history: DataFrame, plans: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Run ``forecaster`` on every series of ``plans`` (``series_id, as_of, plan``), all in parallel.

    ``history`` holds daily rows before each plan's ``as_of``.  A task works on one series at a time,
    and a series has at most one row per day, so memory is bounded by the calendar.  Returns
    ``series_id, as_of, step, forecast_date, forecast``.
    """
    def run(past: pd.DataFrame, planned: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for as_of, plan in zip(planned["as_of"], planned["plan"]):
            days = past[past["report_date"] < as_of].sort_values("report_date", ignore_index=True)
            values = np.asarray(forecaster(days[["report_date", "revenue", "flag"]], as_of, [bool(f) for f in plan]), float)
            if values.shape != (len(plan),):
                raise ValueError(f"the forecaster returned {values.shape} values for {len(plan)} planned days")
            parts.append(pd.DataFrame({SERIES: planned[SERIES].iloc[0], "as_of": as_of,
                                       "step": np.arange(1, len(plan) + 1, dtype=np.int32), "forecast": values}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[SERIES, "as_of", "step", "forecast"])

    # Both sides may stem from one table, so the key of one gets a name of its own.
    out = (history.select(F.col(SERIES).alias("of"), "report_date", "revenue", "flag").groupBy("of")
           .cogroup(plans.select(SERIES, "as_of", "plan").groupBy(SERIES))
           .applyInPandas(run, f"{SERIES} string, as_of date, step int, forecast double"))
    return out.select(SERIES, "as_of", "step", F.date_add("as_of", F.col("step") - 1).alias("forecast_date"), "forecast")


def seasonal_mean() -> Forecaster:
    """Mean revenue of past days with the same weekday and flag; of all past days if there are none."""
    def forecast(history: pd.DataFrame, as_of: dt.date, plan: list[bool]) -> list[float]:
        weekday = pd.to_datetime(history["report_date"]).dt.weekday
        means = history["revenue"].groupby([weekday, history["flag"].astype("boolean")]).mean()
        overall = history["revenue"].mean()
        days = [(as_of.weekday() + k) % 7 for k in range(len(plan))]
        return [means.get((day, flag), overall) for day, flag in zip(days, plan)]
    return forecast
