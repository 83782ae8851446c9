"""From raw documents to token files: one corpus for training a language model.

Stages, in order: texts that the quality classifier rejects go; of each group of near
duplicates one stays; documents with benchmark passages go; sources are mixed to
their target weights; what is left is written as token ids.  Every stage is a
function ``(spark, docs, data_dir)`` and works on all rows the stage before it kept.
All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.decontaminate import benchmark_hits
from lagcast.llm.mixing import take_mix
from lagcast.llm.ngram_join import similar_documents
from lagcast.llm.quality import fit_quality, score_quality
from lagcast.llm.store import documents, saved
from lagcast.llm.tokens import tokenize_documents


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(saved(ids.select("doc_id"), "pipeline"), "doc_id", "left_anti").select(*docs.columns)


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality classifier, fitted to the table ``labels``, rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    accepted = _unused(docs, "accepted")
    scored = score_quality(docs, fit_quality(docs, labels), _unused(docs, "score"), accepted)
    return scored.where(F.col(accepted) == 1).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a five-word Jaccard similarity of 0.8 or more, keep the one with the smallest id.

    Rows that lack an id or share one are told apart by their text; of rows equal in both, one stays.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return _without(docs, similar_documents(docs, count_links=False).where("component_id < doc_id"))
    row = _unused(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = similar_documents(rows.select(F.col(row).alias("doc_id"), "text"), count_links=False).select(
        F.col("doc_id").alias(row), "component_id").distinct()
    kept = (rows.select(row, "doc_id").join(groups, row).groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("one")).select(f"one.{row}"))
    return (rows.join(saved(kept, "pipeline"), row, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of an item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, benchmark_hits(docs, benchmark).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that each source meets its share of words; some are taken twice, some not at all."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return tokenize_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's rows are written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
