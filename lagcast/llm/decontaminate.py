"""Benchmark decontamination: find passages of test items inside documents.

A Wu-Manber search over words.  All windows of the same length are searched
together: a shift table, indexed by the hash of a block of two words, says how
far the search may jump because no window ends there; where it may not jump,
the hash of the window's last words selects a bucket of windows, and these are
compared with the text word by word.  Many texts are searched side by side, one
lane each, so a jump is one array operation for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.store import documents, saved
from lagcast.llm.text import LOWER, WORD, cut_words, flat, prefix_sums, ragged, range_hash, text_slices

WINDOW = 10
#: Words in a block of the shift table.
BLOCK = 2
#: Words of a text that one lane searches; longer texts take several lanes.
LANE = 512
#: Text of items that one set of tables holds; more items take several passes over the documents.
BLOCK_BYTES = 2 << 20


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the bounds of each text's words."""
    data, offsets = flat(column)
    data = LOWER[data]
    words = cut_words(data, offsets, WORD)
    return range_hash(prefix_sums(data), words.starts, words.ends), words.bounds


class Windows:
    """Search tables for all windows of one length."""

    def __init__(self, windows: np.ndarray, owners: list[frozenset[str]]):
        self.windows, self.owners, self.width = windows, owners, windows.shape[1]
        self.block = min(BLOCK, self.width)
        self.bits = int(np.clip(np.ceil(np.log2(windows.size + 1)) + 4, 12, 24))
        self.shift = np.full(1 << self.bits, self.width - self.block + 1, np.int32)
        for end in range(self.block, self.width + 1):
            np.minimum.at(self.shift, self._slot(windows[:, end - self.block: end]), self.width - end)
        key = self._slot(windows[:, -self.block:])
        order = np.argsort(key, kind="stable")
        self.members = order
        self.first = np.searchsorted(key[order], np.arange((1 << self.bits) + 1))

    def _slot(self, words: np.ndarray) -> np.ndarray:
        total = words[:, 0]
        for k in range(1, words.shape[1]):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[:, k]
        return ((total ^ (total >> np.uint64(31))) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences and the window found at each."""
        size = np.diff(bounds)
        lanes = np.maximum(1, -(-size // LANE))
        step = ragged(np.zeros(len(size), np.int64), lanes)
        start = np.repeat(bounds[:-1], lanes) + step * LANE
        last = np.minimum(start + LANE + self.width - 1, np.repeat(bounds[1:], lanes))
        at = start + self.width  # just behind the window that is looked at
        found, which = [], []
        live = at <= last
        at, last = at[live], last[live]
        while len(at):
            slot = self._slot(np.stack([words[at - self.block + k] for k in range(self.block)], axis=1))
            jump = self.shift[slot]
            stop = np.flatnonzero(jump == 0)
            if len(stop):
                begin, end = self.first[slot[stop]], self.first[slot[stop] + 1]
                candidate = self.members[ragged(begin, end - begin)]
                place = np.repeat(at[stop], end - begin) - self.width
                same = (words[place[:, None] + np.arange(self.width)] == self.windows[candidate]).all(axis=1)
                found.append(place[same])
                which.append(candidate[same])
            at = at + np.maximum(jump, 1)
            live = at <= last
            at, last = at[live], last[live]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *found]), np.concatenate([empty, *which])


def build(items: list[tuple[str | None, str]], width: int = WINDOW) -> list[Windows]:
    """Tables for the windows of ``items``; an item with fewer words is one window of its own length."""
    hashes, bounds = word_hashes(pa.array([text for _, text in items], pa.string()))
    owners: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for (name, _), a, b in zip(items, bounds, bounds[1:]):
        n = min(width, b - a)
        for k in range(a, b - n + 1) if n else ():
            owners[n][hashes[k: k + n].tobytes()].add(name)
    return [Windows(np.frombuffer(b"".join(found), np.uint64).reshape(len(found), n),
                    [frozenset(x for x in names if x is not None) for names in found.values()])
            for n, found in sorted(owners.items())]


def item_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in lists of about ``limit`` bytes of text, read one after another."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= limit:
            yield block
            block, size = [], 0
    yield block


def runs(cover: np.ndarray, bounds: np.ndarray) -> list[list[dict[str, int]]]:
    """Longest runs of covered words in each text, as word ranges within the text."""
    marked = np.concatenate([[False], cover, [False]])
    edge = np.zeros(len(cover) + 1, bool)
    edge[bounds] = True
    turn = edge | (marked[1:] != marked[:-1])
    first, last = np.flatnonzero(marked[1:] & turn), np.flatnonzero(marked[:-1] & turn)
    owner = np.searchsorted(bounds, first, side="right") - 1
    out: list[list[dict[str, int]]] = [[] for _ in bounds[1:]]
    for doc, a, b in zip(owner.tolist(), (first - bounds[owner]).tolist(), (last - bounds[owner]).tolist()):
        out[doc].append({"first": a, "behind": b})
    return out


def search_items(docs: DataFrame, items: list[tuple[str | None, str]], width: int) -> DataFrame:
    """``docs`` with ``n_words``, the runs of words hit and the items found in place of the text."""
    tables = build(items, width)
    kept = [c for c in docs.columns if c != "text"]
    span = pa.list_(pa.struct([("first", pa.int64()), ("behind", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, bounds = word_hashes(part.column("text"))
            cover = np.zeros(len(words) + 1, np.int64)
            names: dict[int, set] = defaultdict(set)
            for table in tables:
                places, which = table.search(words, bounds)
                np.add.at(cover, places, 1)
                np.add.at(cover, places + table.width, -1)
                owner = np.searchsorted(bounds, places, side="right") - 1
                for doc, window in set(zip(owner.tolist(), which.tolist())):
                    names[doc] |= table.owners[window]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(runs(np.cumsum(cover[:-1]) > 0, bounds), span),
                 pa.array([sorted(names.get(i, ())) for i in range(part.num_rows)], pa.list_(pa.string()))],
                [*kept, "n_words", "hits", "items"])

    kinds = "".join(f"`{c}` long, " for c in kept)
    return docs.mapInArrow(run, f"{kinds}n_words long, hits array<struct<first:long,behind:long>>, items array<string>")


def words_covered(hits: Column) -> Column:
    """Words in the union of sorted ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(hits, start, lambda acc, x: F.struct(
        F.greatest(acc.upto, x["behind"]).alias("upto"),
        (acc.total + F.greatest(x["behind"] - F.greatest(acc.upto, x["first"]), F.lit(0))).alias("total")),
        lambda acc: acc.total)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` with the benchmark passages in its whole text.

    A document's word is hit if it lies in an occurrence of ``width`` consecutive
    words of an item (of the whole item if that is shorter).  ``items`` are the
    distinct ids of the items found, sorted as text.  Null or empty texts hit
    nothing; items without words match nothing; an item without an id marks words
    but is not listed.  A benchmark with more than ``block_bytes`` of text is searched
    block by block and the results of each row are put together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = item_blocks(benchmark, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = search_items(docs, first, width)
    else:
        docs = saved(docs.withColumn("row", F.monotonically_increasing_id()), "decontaminate")
        every = search_items(docs, first, width)
        for block in (second, *blocks):
            every = every.unionByName(search_items(docs, block, width))
        found = every.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return (found.withColumn("n_hit", words_covered(F.col("hits")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "items", "hits"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_hits(documents(spark, data_dir), benchmark).drop("items", "hits")
