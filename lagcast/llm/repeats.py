"""Remove passages that occur more than once anywhere in a corpus.

A passage of fixed length is repeated if the same bytes also start at another
place.  Comparing all places of a corpus with each other is split up by content: every
passage has an anchor, its short substring with the smallest hash, and equal
passages have equal anchors.  Neighbouring passages with the same anchor form a
stretch.  Anchors that occur once, nearly all of them, cannot hold a repeat.
Stretches that are equal as a whole are repeated as a whole.  Only where
stretches share an anchor but differ are their texts brought together, and a merge
of Burrows-Wheeler transforms (see ``bwt``) finds the passages they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.bwt import repeated, transform
from lagcast.llm.prefilter import only_listed
from lagcast.llm.store import documents, saved
from lagcast.llm.text import flat, prefix_sums, ragged, range_hash, text_slices

#: Symbols in a passage; a passage's length is a multiple of it.
DEPTH = 4
#: Bytes of text in one shard.
SHARD_BYTES = 1 << 19


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First passage, number of passages, anchor hash, hash of all bytes and text of every stretch."""
    anchor, size = length // 2, np.diff(offsets)
    places = ragged(offsets[:-1], np.maximum(size - length + 1, 0))
    if not len(places):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    sums = prefix_sums(data)
    start = np.arange(len(data) - anchor + 1)
    least = range_hash(sums, start, start + anchor) >> np.uint64(32) << np.uint64(32) | start.astype(np.uint64)
    window, step = length - anchor + 1, 1
    while step * 2 <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = window - step
    least = np.minimum(least[: len(least) - rest], least[rest:])[places].astype(np.int64) & 0xFFFFFFFF
    turn = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    first, count = places[turn], np.diff(np.append(turn, len(places)))
    at = least[turn]
    return (first, count, range_hash(sums, at, at + anchor), range_hash(sums, first, first + count + length - 1),
            np.searchsorted(offsets, first, side="right") - 1)


def stretch_table(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of all texts of ``docs`` (``key``, ``text``): ``key``, ``first``, ``n``, ``anchor`` and ``content``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = flat(part.column("text"))
            first, count, anchor, content, owner = stretches(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(owner)), pa.array((first - offsets[owner]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                ["key", "first", "n", "anchor", "content"])

    return docs.select("key", "text").mapInArrow(run, "key long, first int, n int, anchor long, content long")


def common_passages(docs: DataFrame, differing: DataFrame, length: int) -> DataFrame:
    """Repeated passages inside ``differing`` stretches: ``key``, ``first`` and ``n`` of each run of them.

    The texts of an anchor's stretches meet in one task; each task merges the transforms of
    a few shards at a time.
    """
    unit = length // DEPTH
    wanted = differing.groupBy("key").agg(F.collect_list(F.struct("first", "n", "anchor")).alias("parts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [(p["anchor"], key, p["first"], text[p["first"]: p["first"] + p["n"] + length - 1])
                    for key, text, parts in zip(part.column("key").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(),
                                                part.column("parts").to_pylist()) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["anchor", "key", "first", "bytes"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, where, texts, size, anchor = [], [], [], 0, None

        def close_shard() -> None:
            nonlocal texts, size
            begun = sum(len(w[0]) for w in where) - len(texts)
            shards.append(transform(texts, np.arange(begun, begun + len(texts)) << 32, unit, DEPTH))
            texts, size = [], 0

        def found() -> pa.RecordBatch:
            if texts:
                close_shard()
            place = np.sort(repeated(shards, DEPTH))
            turn = np.flatnonzero(np.diff(place, prepend=-2) != 1)
            row, first = place[turn] >> 32, place[turn] & 0xFFFFFFFF
            keys, starts = (np.concatenate([w[k] for w in where]) for k in (0, 1))
            shards.clear()
            where.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array((starts[row] + first).astype(np.int32)),
                 pa.array(np.diff(np.append(turn, len(place))).astype(np.int32))], ["key", "first", "n"])

        for batch in batches:
            anchors = batch.column("anchor").to_pylist()
            for a, key, first, raw in zip(anchors, *(batch.column(c).to_pylist() for c in ("key", "first", "bytes"))):
                if size >= SHARD_BYTES:
                    close_shard()
                if len(shards) >= 2 and a != anchor:
                    yield found()
                anchor = a
                where.append((np.array([key]), np.array([first])))
                texts.append(raw)
                size += len(raw)
        if where:
            yield found()

    texts = (only_listed(docs, wanted, "key").join(wanted, "key")
             .mapInArrow(cut, "anchor long, key long, first int, bytes binary"))
    return (texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "key long, first int, n int"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the bytes that lie in repeated passages of ``length`` bytes.

    Texts count as UTF-8 bytes.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest
    runs removed), ``kept_sha256`` and ``kept`` (the remaining bytes).  All occurrences of a repeated
    passage go, in the same text too; passages never cross texts.  Null and empty texts
    have nothing to remove.  ``length`` is a multiple of 4.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))  # equal rows lose the same passages
    table = saved(stretch_table(docs, length), "repeats")
    classes = table.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "n")).alias("one"))
    shared = classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    classes = saved(classes.join(shared.select("anchor", "kinds"), "anchor"), "repeats")
    whole = table.join(classes.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    differing = classes.where("kinds > 1").select("one.*", "anchor")
    found = whole.select("key", "first", "n").unionByName(common_passages(docs.select("key", "text"), differing, length))
    spans = saved(found.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("spans")), "repeats")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for key, text, runs in zip(part.column("key").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(),
                                       part.column("spans").to_pylist()):
                edge = np.zeros(len(text) + 1, np.int64)
                first, n = (np.array([r[k] for r in runs]) for k in ("first", "n"))
                np.add.at(edge, first, 1)
                np.add.at(edge, first + n + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((key, int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()),
                            hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)],
                                             ["key", "n_removed", "n_spans", "kept_sha256", "kept"])

    touched = only_listed(docs.select("key", "text"), spans, "key").dropDuplicates(["key"]).join(spans, "key").mapInArrow(
        run, "key long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    nothing = F.lit(0).cast("long")
    whole_text = docs.withColumnRenamed("text", "own").join(touched, "key", "left")
    return whole_text.select(
        "doc_id", F.octet_length("own").cast("long").alias("n_bytes"), F.coalesce("n_removed", nothing).alias("n_removed"),
        F.coalesce("n_spans", nothing).alias("n_spans"), F.coalesce("kept_sha256", F.sha2("own", 256)).alias("kept_sha256"),
        F.coalesce("kept", F.col("own").cast("binary")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
