"""Mix sources to target weights without sorting the documents.

Every document has a fixed pseudo-random hash.  Words are summed by source and
leading hash bits; the running sums say in which bucket a source's word budget
is used up.  Only that bucket is summed again by the next hash bits, until it
holds one hash.  A document is then taken if its hash is below its source's
threshold, so the choice needs one pass, no sort, and comes out the same in
every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lagcast.llm.store import documents, saved
from lagcast.llm.text import NON_SPACE, cut_words, flat, text_slices

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words.
SHARE = 1.5
#: Most copies of a document, and so the most a source can give.
MOST = 2
#: Hash bits that one round of sums splits a bucket by, and all bits used.
STEP_BITS = 12
HASH_BITS = 60


def document_hash() -> Column:
    """The fixed pseudo-random hash of a document, ``HASH_BITS`` wide."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - HASH_BITS)


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with ``size``, the words between white space, and ``hash``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            size = np.diff(cut_words(*flat(part.column("text")), NON_SPACE).bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), part.column("hash"), pa.array(size, pa.int64())],
                ["doc_id", "source", "hash", "size"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), document_hash().alias("hash"), "text")
            .mapInArrow(run, "doc_id long, source string, hash long, size long"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    The budget is dealt by weight; no source gets more than ``most`` times its size, and
    what it cannot use goes to the others by weight.  In order of size per weight the
    sources that reach their limit come first, so one running sum finds the level
    that the others share.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * most))
    fill = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    level = ((budget - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.when(F.col("limit") > F.col("weight") * level, level)
    return (ranked.withColumn("own_level", level)
            .withColumn("level", F.first("own_level", ignorenulls=True).over(
                fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), F.col("limit").cast("double"))).alias("target")))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document (``base``) and the hash below which one more is taken.

    The budget left after the whole copies is met to within the words of one hash
    value, which is taken if that comes nearer.
    """
    keep = ["source", "source_size", "target", "base"]
    base = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    start = (targets.withColumn("base", base.cast("long"))
             .withColumn("left", F.col("target") - F.col("base") * F.col("source_size")))
    done = start.where("left <= 0").select(*keep, F.lit(0).cast("long").alias("threshold"))
    state = start.where("left > 0").select(*keep, "left", F.lit(0).cast("long").alias("prefix"))
    for rest in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        boundary = state.withColumnRenamed("source", "of")
        buckets = (sized.join(boundary, F.col("source").eqNullSafe(F.col("of"))
                              & (F.shiftright("hash", rest + STEP_BITS) == F.col("prefix")))
                   .groupBy(*keep, "left", F.shiftright("hash", rest).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        upto = F.sum("words").over(W.partitionBy("source").orderBy("bucket"))
        edge = (buckets.withColumn("left", F.col("left") - upto + F.col("words"))
                .where(F.col("left") <= F.col("words")).groupBy(*keep)
                .agg(F.min_by(F.struct("left", "words", "low", "high", "bucket"), "bucket").alias("edge")))
        edge = saved(edge.select(*keep, "edge.*"), "mixing")
        last = F.col("low") + (F.col("left") * 2 >= F.col("words")).cast("long")
        done = done.unionByName(edge.where("low = high").select(*keep, last.alias("threshold")))
        state = edge.where("low < high").select(*keep, "left", F.col("bucket").alias("prefix"))
        if not state.head(1):
            break
    return done


def _with_copies(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """``rows`` (``source``, ``hash``) with their source's sizes and ``copies``, how often the mix takes each."""
    copies = F.col("base") + (F.col("hash") < F.col("threshold")).cast("long")
    return (rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.least(copies, F.lit(most)).cast("long")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST) -> DataFrame:
    """One row per row of ``docs`` with the number of times the mix takes it.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (words to take from its
    source), ``copies`` (0 to ``most``) and ``taken`` (words taken).  A null text has size 0;
    documents without a source form one source; rows equal in id and text are taken or
    left together.
    """
    sized = saved(with_sizes(docs), "mixing")
    plan = thresholds(sized, saved(source_targets(sized, weights, share, most), "mixing"))
    return (_with_copies(sized, plan, most).select("doc_id", "source", "size", "source_size", "target", "copies")
            .withColumn("taken", F.col("size") * F.col("copies")))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
             most: int = MOST) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does (see ``mix_sources``)."""
    sized = saved(with_sizes(docs), "mixing")
    plan = thresholds(sized, saved(source_targets(sized, weights, share, most), "mixing"))
    plan = plan.select("source", "base", "threshold")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").cast("string"), document_hash().alias("hash"))
    taken = _with_copies(rows, plan, most).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the standard mix takes each document."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")
