"""Shared inputs of the jobs: tables of a data folder and the pipeline stages built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.functions.trees import PackedTrees, TreeEnsemble, load_tree_ensembles, pack_trees
from lagcast.operators.plans import current_plans
from lagcast.operators.series import daily_revenue, day_table, segment_daily_revenue, segments_of_days
from lagcast.session import saved
from lagcast.sources.models import pack_networks
from lagcast.sources.tables import table

AS_OF = "2023-09-27"
HORIZON = 31
LAG_OFFSET = 1
MODEL = "gbt_total_a"
IN_SAMPLE_MODEL = "gbt_total_b"
TEMPLATE = "daily_fr"
BASELINE = "on_or_before"
# The eight weekly as-of dates (Wednesdays) of the snapshot and backtest jobs.
WEEKLY_AS_OF = ["2023-08-09", "2023-08-16", "2023-08-23", "2023-08-30",
                "2023-09-06", "2023-09-13", "2023-09-20", "2023-09-27"]


class Inputs:
    """Lazily built tables and stages of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, keep: bool = True,
                 segments: bool = False):
        """``keep`` reuses stages through checkpoints; ``segments`` says the job
        needs the per-segment daily table too, so both come from one pass."""
        self.spark = spark
        self.data_dir = data_dir
        self.keep = keep
        self.segments = segments
        self._kept: dict[str, DataFrame] = {}
        self._models: dict = {}

    def kept(self, name: str, build) -> DataFrame:
        """``build()`` written once to the shared folder and reused by every
        consumer of this job, which cuts its lineage as well.  Jobs that use a
        stage once (``keep=False``) skip the write."""
        if not self.keep:
            return build()
        if name not in self._kept:
            self._kept[name] = saved(build(), name)
        return self._kept[name]

    def table(self, name: str) -> DataFrame:
        return table(self.spark, self.data_dir, name)

    def facts(self) -> DataFrame:
        return self.table("revenue_facts")

    def days(self) -> DataFrame:
        """Series days with their segments, from which both daily tables are read."""
        return self.kept("days", lambda: day_table(self.facts()))

    def daily(self, with_counts: bool = False) -> DataFrame:
        """The daily rollup, computed once per job; ``n_rows`` kept on request."""
        if not self.keep:
            return daily_revenue(self.facts(), with_counts)
        if self.segments:
            daily = self.days().drop("segments")
        else:
            daily = self.kept("daily", lambda: daily_revenue(self.facts(), True))
        return daily if with_counts else daily.drop("n_rows")

    def segment_daily(self) -> DataFrame:
        if not (self.keep and self.segments):
            return segment_daily_revenue(self.facts())
        return segments_of_days(self.days())

    def plans(self) -> DataFrame:
        return self.kept("plans", lambda: current_plans(self.table("flag_plans")))

    def trees(self, model_ids: list[str] | None = None) -> dict[str, TreeEnsemble]:
        key = tuple(sorted(model_ids)) if model_ids is not None else None
        if ("trees", key) not in self._models:
            self._models[("trees", key)] = load_tree_ensembles(
                self.table("tree_models"), self.table("tree_nodes"), model_ids)
        return self._models[("trees", key)]

    def packed_trees(self, model_ids: list[str] | None = None) -> PackedTrees:
        """Packed tree models ready to broadcast, with the depth of their walk."""
        return pack_trees(self.spark, self.trees(model_ids))

    def networks(self) -> DataFrame:
        return pack_networks(self.table("network_weights"), self.table("scalers"))

    def as_of_dates(self, dates: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in dates], "as_of string").select(
            F.col("as_of").cast("date").alias("as_of"))
