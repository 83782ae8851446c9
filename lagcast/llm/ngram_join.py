"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

The join is a T-occurrence search: a document can only be linked to those that
occur in at least T of its n-grams' inverted lists.  As in DivideSkip, a
document's lists are divided by length.  Only the short ones are merged, in the
sorted shuffle, and a candidate must occur in as many of them as the long ones
leave open; the long lists, which frequent passages fill, are never read but
probed for the candidates by binary search.

Large groups of copies must not become all their pairs.  Equal n-gram sets form one
class first.  Then each short list links its members to its smallest one, and
only members that are still in different components afterwards are compared
with each other.  That settles the components.  All links lie inside them, so they are
counted there: blocks of a component's classes meet in pairs, and each class
adds up the sizes of the classes it is linked to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.components import components
from lagcast.llm.prefilter import only_listed
from lagcast.llm.store import documents, saved
from lagcast.llm.text import LOWER, NON_SPACE, cut_words, flat, prefix_sums, range_hash, run_hash, text_slices

#: Words in an n-gram and the least similarity in percent.
WIDTH = 5
PERCENT = 80
#: Slots in which list lengths are counted.  Lists that share a slot count together, so in a large corpus only
#: lists far above the average stand out as long.  Any order of the lists gives the same links.
LENGTH_BITS = 18
#: Documents compared with one copy of a set.
GROUP = 500
#: Classes and n-grams in one block of a component, on average.
BLOCK = 500
BLOCK_GRAMS = 1 << 21
#: Inverted lists counted at a time.
LISTS = 4096


def ngram_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and the bounds of each text's set.

    A text with fewer than ``width`` words has its whole word sequence as its only n-gram.
    """
    data, offsets = flat(column)
    data = LOWER[data]
    words = cut_words(data, offsets, NON_SPACE)
    hashes, bounds = range_hash(prefix_sums(data), words.starts, words.ends), words.bounds
    size = np.diff(bounds)
    grams = np.zeros(len(hashes), np.uint64)
    grams[: max(len(hashes) - width + 1, 0)] = run_hash(hashes, width)
    count = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    for i in np.flatnonzero((size > 0) & (size < width)).tolist():
        grams[bounds[i]] = run_hash(hashes[bounds[i]: bounds[i + 1]], int(size[i]))[0]
    keep = np.zeros(len(grams), bool)
    for a, n in zip(bounds[:-1].tolist(), count.tolist()):
        part = grams[a: a + n]
        part.sort()
        keep[a: a + 1] = n > 0
        keep[a + 1: a + n] = part[1:] != part[:-1]
    return grams[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def set_digest(grams: np.ndarray) -> bytes:
    """Digest by which equal sets are recognized."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - LENGTH_BITS)).astype(np.int64)


def list_lengths(docs: DataFrame, width: int) -> np.ndarray:
    """Length of the inverted lists by slot, counted over all of ``docs``."""
    chunk = 1 << 14

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LENGTH_BITS, np.int64)
        for part in text_slices(batches):
            total += np.bincount(_slot(ngram_sets(part.column("text"), width)[0]), minlength=len(total))
        if total.any():
            parts = [total[k: k + chunk].astype(np.uint32).tobytes() for k in range(0, len(total), chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32 if len(x) == 4 * chunk else np.int64).astype(np.int64)
                    for x in table.column("counts").to_pylist())
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    lengths = np.zeros(1 << LENGTH_BITS, np.int64)
    for row in (docs.select("text").mapInArrow(count, "chunk int, counts binary").groupBy("chunk")
                .applyInArrow(add, "chunk int, counts binary").collect()):  # a fixed number of slots
        lengths[row.chunk * chunk: (row.chunk + 1) * chunk] = np.frombuffer(row.counts, np.int64)
    return lengths


def short_lists(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (size of the set), ``digest`` of the set and ``lists``, its shortest inverted lists.

    A partner shares at least T = ceil(percent / 100 * n) n-grams, so it misses n - T lists at
    most and occurs in one of any n - T + 1.  ``lists`` goes from short to long, in an order that
    is the same for all documents.
    """
    lengths = docs.sparkSession.sparkContext.broadcast(list_lengths(docs, width))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, bounds = ngram_sets(part.column("text"), width)
            longest_last = (np.minimum(lengths.value[_slot(grams)], (1 << 24) - 1).astype(np.uint64) << np.uint64(40)
                            | grams & np.uint64((1 << 40) - 1))
            digests, lists = [], []
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                digests.append(set_digest(grams[a:b]))
                take = (b - a) - (percent * (b - a) + 99) // 100 + 1 if b > a else 0
                order = np.argsort(longest_last[a:b], kind="stable")[:take]
                lists.append(grams[a:b][order].view(np.int64))
            at = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(digests, pa.binary()), pa.ListArray.from_arrays(at, pa.array(np.concatenate([np.zeros(0, np.int64), *lists])))],
                ["doc_id", "n", "digest", "lists"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, digest binary, lists array<long>")


def confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a`` < ``b``) whose n-gram sets are similar enough.

    Each text goes to its partner ``a`` once; ``a``'s text is repeated for every ``GROUP``
    partners, so no task depends on how many there are.  Texts travel rather than their sets of
    n-grams, which take more room and do not compress.
    """
    known = only_listed(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    groups = pairs.groupBy("a").agg(F.count("*").alias("n")).select(
        "a", F.floor((F.col("n") - 1) / GROUP).cast("int").alias("last"))
    hubs = groups.select(F.col("a").alias("doc_id"), F.explode(F.sequence(F.lit(0), "last")).alias("part"), "last",
                         F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"))
    partners = pairs.join(groups, "a").select(
        F.col("b").alias("doc_id"), F.pmod(F.hash("b"), F.col("last") + 1).alias("part"), "last", "a", "b")
    work = (hubs.unionByName(partners).join(known, "doc_id").select("a", "part", "b", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for part in text_slices(batches):
            found = []
            all_grams, bounds = ngram_sets(part.column("text"), width)
            for a, b, first, end in zip(*(part.column(c).to_pylist() for c in ("a", "b")), bounds.tolist(), bounds[1:].tolist()):
                grams = all_grams[first:end]
                if b is None:
                    own = grams.copy()
                    continue
                short, long = (own, grams) if len(own) < len(grams) else (grams, own)
                if 100 * len(short) < percent * len(long) or not len(short):
                    continue
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                common = int((long[at] == short).sum())
                if 100 * common >= percent * (len(own) + len(grams) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return work.mapInArrow(probe, "a long, b long")


def linked_copies(sets: list[np.ndarray], copies: np.ndarray, split: int, percent: int) -> np.ndarray:
    """Sum of ``copies`` over the sets that each of ``sets`` is similar enough to.

    The first ``split`` sets are compared with the others; if it is 0, all are with each other.
    Occurrences in common inverted lists are counted for all pairs at once, as a matrix product.
    """
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    size = np.array([len(x) for x in sets])
    _, column, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = length[column] > 1  # a list with one member is in common with nobody
    row, column = np.repeat(np.arange(len(sets)), size)[shared], (np.cumsum(length > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(size[left]), len(size[right])))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, LISTS):
        a, b = np.searchsorted(column, [first, first + LISTS])
        member = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        member[row[a:b], column[a:b] - first] = 1
        common += member[left] @ member[right].T
    linked = 100 * common >= percent * (size[left, None] + size[None, right] - common)
    if not split:
        np.fill_diagonal(linked, False)
    out = np.zeros(len(sets), np.int64)
    out[left] += linked @ copies[right]
    if split:
        out[right] += copies[left] @ linked
    return out


def link_counts(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``digest`` and ``partners``, the number of documents in other classes that a class is linked to.

    ``classes`` has ``digest``, ``doc_id`` (a member), ``n``, ``copies`` and ``component``.  A
    component of many classes is cut into blocks, and every two blocks meet in a task.
    """
    blocks = classes.groupBy("component").agg(F.count("*").alias("kinds"), F.sum("n").alias("grams")).where("kinds > 1").select(
        "component", F.floor(F.greatest((F.col("kinds") - 1) / BLOCK, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("last"))
    members = saved(classes.join(blocks, "component").select(
        "doc_id", "digest", "copies", "component", "last", F.pmod(F.xxhash64("digest"), F.col("last") + 1).cast("int").alias("block")), "ngram_join")
    work = (only_listed(docs, members, "doc_id").join(members, "doc_id")
            .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
            .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "digest", "copies", "text")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "block"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            digests = list(held)
            copies, sets = np.array([held[x][1] for x in digests]), [held[x][2] for x in digests]
            split = sum(held[x][0] == met[1] for x in digests) if met[1] < met[2] else 0
            partners = (linked_copies(sets, copies, split, percent) if met[1] == met[2] or 0 < split < len(sets)
                        else np.zeros(len(sets), np.int64))  # one of the two blocks is empty
            return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(partners, pa.int64())], ["digest", "partners"])

        met, held = None, {}
        for part in text_slices(batches):
            grams, bounds = ngram_sets(part.column("text"), width)
            keys = zip(*(part.column(c).to_pylist() for c in ("component", "low", "high")))
            rows = zip(*(part.column(c).to_pylist() for c in ("block", "digest", "copies")))
            for key, (block, digest, copies), a, b in zip(keys, rows, bounds.tolist(), bounds[1:].tolist()):
                if key != met and held:
                    yield counted()
                    held = {}
                met = key
                if set_digest(grams[a:b]) == digest:  # rows that share an id can have other texts
                    held[digest] = block, copies, grams[a:b].copy()
        if held:
            yield counted()

    return work.mapInArrow(count, "digest binary, partners long").groupBy("digest").agg(F.sum("partners").alias("partners"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, count_links: bool = True) -> DataFrame:
    """One row per row of ``docs`` with its n-gram count and its group of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of distinct ``width``-word
    n-grams is ``percent`` / 100 or more.  Returns ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` reachable by links, and with ``count_links``
    ``n_links``, the number of other rows that the row is linked to.  Texts without words, null
    or not, have no n-grams and no links.  Rows without an id have no component and no
    links; rows that share an id are in one component, reached by the links of all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = saved(short_lists(docs, width, percent), "ngram_join")
    linkable = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = linkable.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("size"), F.count("*").alias("copies"))
    copies = linkable.join(classes, "digest").where("doc_id > first_id").select(
        F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    # The one shuffle that both uses of the lists read also keeps them; a saved copy would take half as much room again.
    postings = (
        linkable.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
        .select("doc_id", "n", F.posexplode("lists").alias("before", "gram"))
        # If this is the first n-gram shared with a partner, they share n - before at most, so the partner is no larger than:
        .select("doc_id", "n", "gram",
                F.floor((F.col("n") - F.col("before")) * (100 + percent) / percent + 1e-6).alias("both"))
        .select("doc_id", "n", "gram", (F.col("both") - F.col("n")).alias("largest"))
        .repartition("gram"))
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    # What two sets share beyond their short lists lies in the long lists of one of them, at most T - 1 of these.
    # A list's smallest member sees only the lists it heads, so a quarter is enough to try it.
    least = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent)) - F.ceil(F.greatest("n", "m") * percent / 100) + 1

    # Finding the heads and joining them read the same columns of one shuffle.  No pair is made in a list
    # whose members all have too many n-grams before it.
    heads = postings.groupBy("gram").agg(F.min("doc_id").alias("a"), F.min_by("n", "doc_id").alias("m"), F.count("*").alias("length"),
                                         F.max(F.col("largest") - F.col("n")).alias("room"))
    heads = heads.where("length > 1 AND room >= 0").select("gram", "a", "m")
    # Most lists have one member; only the others are needed from here on.
    shared = saved(postings.join(heads, "gram").select("gram", "doc_id", "n", "largest", "a", "m"), "ngram_join")
    stars = saved(shared.where(near & (F.col("doc_id") != F.col("a")))
                  .groupBy(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b"), "n", "m").agg(F.count("*").alias("common"))
                  .where(F.col("common") * 4 >= least).select("a", "b"), "ngram_join")
    links = saved(confirmed(docs, stars, width, percent), "ngram_join")
    groups = components(links)

    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "gram", "doc_id", "n", "largest", F.coalesce("component", "doc_id").alias("component"))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = saved(grouped.join(mixed.where("low < high").select("gram"), "gram", "left_semi"), "ngram_join")
    other = open_lists.select("gram", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("largest").alias("most"), F.col("component").alias("other"))
    # Each pair is made from its smaller set; one whose n-grams before this list are too many has no larger partner here.
    larger = (F.col("n") < F.col("m")) | (F.col("n") == F.col("m")) & (F.col("doc_id") < F.col("b"))
    fits = larger & (F.col("m") <= F.col("largest")) & (F.col("n") <= F.col("most"))
    maybe = saved(open_lists.where("largest >= n").join(other, "gram").where(fits & (F.col("component") != F.col("other")))
                  .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
                  .join(stars, ["a", "b"], "left_anti"), "ngram_join")
    # Before whole sets travel, the short lists alone must hold as many common n-grams as the long ones leave open.
    asked = saved(only_listed(linkable.select("doc_id", "n", "lists"),
                              maybe.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id"), "ngram_join")
    one = asked.select(F.col("doc_id").alias("a"), "n", F.col("lists").alias("own_lists"))
    two = asked.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("lists").alias("other_lists"))
    rest = saved(maybe.join(one, "a").join(two, "b")
                 .where(F.size(F.array_intersect("own_lists", "other_lists")) >= least)
                 .select("a", "b").distinct(), "ngram_join")
    every = links.unionByName(confirmed(docs, rest, width, percent)).unionByName(copies)
    final = components(every).withColumnRenamed("node", "doc_id")
    grouped_rows = sets.join(final, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"), "digest")
    if not count_links:
        return grouped_rows.drop("digest")
    located = saved(classes.withColumnRenamed("first_id", "doc_id").join(final, "doc_id", "left").select(
        "doc_id", "digest", F.col("size").alias("n"), "copies", F.coalesce("component", "doc_id").alias("component")), "ngram_join")
    counts = located.join(link_counts(docs, located, width, percent), "digest", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")).where("links > 0")
    links_of_row = F.when(F.col("doc_id").isNotNull(), F.col("links"))
    return grouped_rows.join(counts, "digest", "left").select(
        "doc_id", "n_shingles", "component_id", F.coalesce(links_of_row, F.lit(0)).alias("n_links"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word sequences."""
    return similar_documents(documents(spark, data_dir), width=3, percent=90)
