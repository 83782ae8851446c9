"""Document fingerprints from improbable features.

Every 64-byte window of a text is ranked by how improbable its bytes are (their
information content under a corpus's byte-pair frequencies).  A window that is
the most improbable one in enough neighbourhoods, or in the whole text, is a feature;
features go into a chain of Bloom filters in text order, a new filter whenever one is full.  Two
fingerprints are compared by the bits that their filters share beyond what chance
explains, so a likeness estimates the share of common text.

Fingerprints can be compared if they were made with the same frequencies.  Keep a table
of ``byte_pairs`` and pass it to later runs to compare new documents with old ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.store import documents
from lagcast.llm.text import flat, prefix_sums, ragged, range_hash, text_slices

#: Bytes in a window, and windows in a neighbourhood.
WIDTH = 64
#: Neighbourhoods that a window must win to become a feature.
WINS = 16
#: Bits of a Bloom filter, features it takes and bits that each sets.
FILTER_BITS = 2048
FILTER_FEATURES = 160
PROBES = 5

_PROBE_BITS = FILTER_BITS.bit_length() - 1


def byte_pairs(docs: DataFrame) -> DataFrame:
    """How often each two bytes follow each other in all texts of ``docs``: ``pair`` (256 * first + second) and ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for part in text_slices(batches):
            data, _ = flat(part.column("text"))
            total += np.bincount(data[:-1].astype(np.int64) << 8 | data[1:], minlength=1 << 16)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(total[pair], pa.int64())], ["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def byte_pair_information(pairs: DataFrame) -> np.ndarray:
    """Information content of each byte after each other, in 1/16 bits, from ``byte_pairs``."""
    count = np.full((256, 256), 0.5)
    for row in pairs.collect():  # 65,536 byte pairs at most
        count[row.pair >> 8, row.pair & 255] += row.n
    return np.rint(-16 * np.log2(count / count.sum(axis=1, keepdims=True))).astype(np.int64).ravel()


def features(column: pa.Array, information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of all texts in text order, and the bounds of each text's features."""
    data, offsets = flat(column)
    size = np.diff(offsets)
    spread = offsets[:-1] + np.arange(len(size)) * WIDTH  # a gap behind each text keeps texts apart
    padded = np.zeros(int(offsets[-1]) + len(size) * WIDTH + 1, np.uint8)
    padded[ragged(spread, size)] = data
    windows = np.where(size >= WIDTH, size - WIDTH + 1, np.minimum(size, 1))
    places = ragged(spread, windows)
    content = np.zeros(len(padded), np.int64)
    np.cumsum(information[padded[:-1].astype(np.int64) << 8 | padded[1:]], out=content[1:])
    rank = np.zeros(len(padded) + WIDTH, np.int64)
    rank[places] = ((content[np.minimum(places + WIDTH - 1, len(padded) - 1)] - content[places] + 1) << 32) + (
        len(padded) - places)  # of equal windows the first wins
    best = rank
    step = 1
    while step < WIDTH:
        best = np.maximum(best[:-step], best[step:])
        step *= 2
    winner = len(padded) - (best[places] & 0xFFFFFFFF)
    wins = np.bincount(winner, minlength=len(padded))
    filled = np.flatnonzero(windows)
    top = np.maximum.reduceat(rank[places], (np.cumsum(windows) - windows)[filled])
    wins[len(padded) - (top & 0xFFFFFFFF)] = WINS  # where windows repeat, none may win often enough
    short = np.repeat(windows < WIDTH, windows)
    chosen = places[(wins[places] >= WINS) | (short & (wins[places] > 0))]
    owner = np.searchsorted(spread, chosen, side="right") - 1
    ends = np.minimum(chosen + WIDTH, spread[owner] + size[owner])
    return range_hash(prefix_sums(padded), chosen, ends), np.searchsorted(chosen, [*spread, len(padded)])


def fingerprints(column: pa.Array, information: np.ndarray) -> list[np.ndarray]:
    """Chained filters of each text: a row of bytes per filter; a text without bytes has one empty filter."""
    hashes, bounds = features(column, information)
    count = np.diff(bounds)
    filters = np.maximum(1, -(-count // FILTER_FEATURES))
    first = np.concatenate([[0], np.cumsum(filters)])
    bits = np.zeros((int(first[-1]), FILTER_BITS), bool)
    row = np.repeat(first[:-1], count) + ragged(np.zeros(len(count), np.int64), count) // FILTER_FEATURES
    for k in range(PROBES):
        bits[row, (hashes >> np.uint64(k * _PROBE_BITS)).astype(np.int64) & (FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b] for a, b in zip(first, first[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of bits in common beyond chance, 0 to 1, averaged over the shorter chain's filters.

    Each filter counts with the filter of the other chain that it is most like.  Equal
    fingerprints give 1, an empty one gives 0 with any other.
    """
    if a.shape == b.shape and np.array_equal(a, b):
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    x, y = a.view(np.uint64), b.view(np.uint64)
    m, n = np.bitwise_count(x).sum(axis=1).astype(float), np.bitwise_count(y).sum(axis=1).astype(float)
    common = np.stack([np.bitwise_count(row & y).sum(axis=1) for row in x]).astype(float)
    chance = np.outer(m, n) / FILTER_BITS
    room = np.minimum.outer(m, n) - chance
    score = np.where(room > 0, (common - chance) / np.where(room > 0, room, 1), 0)
    return float(np.clip(score.max(axis=1), 0, 1).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _encode(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.tobytes()).decode()


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` sorted by ``doc_id`` in ranges, each closed by a marked copy of the text that follows it.

    Returns ``bucket``, ``marker``, ``doc_id`` and ``text``.  Every bucket lies in one
    partition in order, so a task sees each text's successor.  The last text is
    followed by the first.  Null ids come first, equal ids are ordered by text.
    """
    spark = docs.sparkSession
    cuts = docs.where("doc_id IS NOT NULL").approxQuantile(
        "doc_id", [k / parts for k in range(1, parts)], 0.25 / parts) if parts > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, ids, side="right"), pa.int64()), *part.columns],
                ["bucket", *part.schema.names])

    heads = (docs.select("doc_id").mapInArrow(place, "bucket long, doc_id long").groupBy("bucket")
             .agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("head"))
             .orderBy("bucket").collect())  # one row per bucket
    before = [(r.head.doc_id, heads[k - 1].bucket) for k, r in enumerate(heads)]
    ends = spark.createDataFrame(before, "head long, bucket long")
    markers = (docs.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("head"))).groupBy("bucket")
               .agg(F.min("text").alias("text"))
               .select("bucket", F.lit(True).alias("marker"), F.lit(None).cast("long").alias("doc_id"), "text"))
    placed = docs.mapInArrow(place, "bucket long, doc_id long, text string")
    return (placed.select("bucket", F.lit(False).alias("marker"), "doc_id", "text").unionByName(markers)
            .repartitionById(parts, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "marker", "doc_id", "text"))


def fingerprint_documents(docs: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Fingerprint of each whole text and of its edited text, and their likeness to each other.

    The edited text is ``edited_text`` of a row and its successor by ``doc_id`` (see
    ``in_order``).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (base64), ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the successor).  A null text counts as empty.  ``pairs`` are saved
    ``byte_pairs``; without them those of ``docs`` are counted.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    information = byte_pair_information(byte_pairs(docs) if pairs is None else pairs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for part in text_slices(batches):
            rows = pa.Table.from_batches([held, part] if held is not None else [part]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows == 1:
                continue
            texts = rows.column("text").to_pylist()
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
            own = fingerprints(rows.column("text"), information)
            other = fingerprints(pa.array(edited, pa.large_string()), information)
            out = [(i, len(texts[k]), hashlib.sha256(edited[k].encode()).hexdigest(), _encode(own[k]), _encode(other[k]),
                    likeness(own[k], other[k]), likeness(own[k], own[k + 1]))
                   for k, (i, marker) in enumerate(zip(rows.column("doc_id").to_pylist()[:-1],
                                                       rows.column("marker").to_pylist())) if not marker]
            if out:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return in_order(docs, parts).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(documents(spark, data_dir))
