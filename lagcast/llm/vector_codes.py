"""Short codes for embeddings: product quantisation with codebooks fitted over cover trees.

Vectors are cut into parts, and a part is stored as the number of the nearest entry of its
codebook.  Codebooks are fitted by Lloyd's rounds over all vectors.  Every task keeps its
vectors in blocks with one cover tree per part, built once and saved: a round compares a
point with the whole codebook only if the triangle inequality has not settled it together
with a point above it (see ``cover_tree``).  Vectors are whole numbers, so sums, means and
ties come out the same however the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.cover_tree import CoverTree, assign, build_tree
from lagcast.llm.store import saved
from lagcast.llm.vectors import add_up, embeddings, list_array, matrix, vector_length, whole_vectors

#: Entries are multiplied by this and rounded down.
SCALE = 1024
#: Largest whole-number entry of a usable vector; squared distances stay exact in doubles.
LIMIT = 2**22
PARTS = 4
#: Entries of a codebook; a code takes two hexadecimal digits.
ENTRIES = 256
ROUNDS = 4
#: Vectors per block; a tree needs the distances between all pairs of its block while it is built.
BLOCK = 1024

Codebooks = list[np.ndarray]


def _cuts(length: int) -> list[slice]:
    return [slice(length * k // PARTS, length * (k + 1) // PARTS) for k in range(PARTS)]


def plant_trees(vectors: DataFrame, key: str, vector: str, label: str, length: int) -> DataFrame:
    """One row per block of usable vectors: their keys, labels and whole-number parts, and a tree per part."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch.column(1), length, SCALE, LIMIT)
            for start in range(0, len(rows), BLOCK):
                block, keep = x[start:start + BLOCK], pa.array(rows[start:start + BLOCK])
                trees = [build_tree(block[:, cut].astype(float)) for cut in _cuts(length)]
                points = np.concatenate([block[t.rows, cut].ravel() for t, cut in zip(trees, _cuts(length))])
                yield pa.RecordBatch.from_arrays(
                    [_one_list(batch.column(0).take(keep)), _one_list(batch.column(2).take(keep)),
                     list_array(points[None], pa.int32()),
                     *[list_array(np.concatenate(v)[None], pa.float64() if name == "reach" else pa.int32())
                       for name, v in zip(CoverTree._fields, zip(*trees))]],
                    ["keys", "labels", "points", *CoverTree._fields])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in (key, label)}
    return vectors.select(key, vector, label).mapInArrow(
        run, f"keys array<{kinds[key]}>, labels array<{kinds[label]}>, points array<int>, rows array<int>, "
             "parent array<int>, level array<int>, stop array<int>, reach array<double>")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, list[CoverTree], list[np.ndarray]]]:
    """Row number, trees and points (in tree order, as doubles) of every block of a batch."""
    for k in range(batch.num_rows):
        arrays = [matrix(batch.column(name).slice(k, 1)).reshape(PARTS, -1) for name in CoverTree._fields]
        points, start, parts = matrix(batch.column("points").slice(k, 1))[0].astype(float), 0, []
        n = arrays[0].shape[1]
        for cut in _cuts(length):
            end = start + n * (cut.stop - cut.start)
            parts.append(points[start:end].reshape(n, -1))
            start = end
        yield k, [CoverTree(*(a[p] for a in arrays)) for p in range(PARTS)], parts


def _sums_by_entry(books: Codebooks, length: int):
    """For ``add_up``: per part and codebook entry, the number of points assigned to it and their sums."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        totals = [np.zeros((book.shape[1] + 1, len(book))) for book in books]
        for _, trees, parts in _blocks(batch, length):
            for total, tree, points, book in zip(totals, trees, parts, books):
                code, start, stop = assign(tree, points, book)
                total[0] += np.bincount(code, stop - start, len(book))
                for d in range(points.shape[1]):
                    running = np.r_[0, np.cumsum(points[:, d])]
                    total[d + 1] += np.bincount(code, running[stop] - running[start], len(book))
        return np.concatenate([t.ravel() for t in totals]).astype(np.int64)

    return part


def fit_codebooks(trees: DataFrame, books: Codebooks, length: int, rounds: int = ROUNDS) -> Codebooks:
    """Lloyd's rounds over all vectors: assign them, then move each entry to its points' mean, rounded down."""
    for _ in range(rounds):
        sizes = [(book.shape[1] + 1, len(book)) for book in books]
        sums = add_up(trees, sum(a * b for a, b in sizes), _sums_by_entry(books, length), "long")
        moved = []
        for book, size, total in zip(books, sizes, np.split(sums, np.cumsum([a * b for a, b in sizes])[:-1])):
            count, *entry_sums = total.reshape(size)
            means = np.array(entry_sums).reshape(-1, len(book)).T // np.maximum(count, 1)[:, None]
            moved.append(np.where(count[:, None] > 0, means, book).astype(float))
        books = moved
    return books


def first_codebooks(vectors: DataFrame, key: str, vector: str, length: int) -> Codebooks:
    """The parts of the usable vectors with the smallest keys; null keys come last."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch.column(1), length, SCALE, LIMIT)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), list_array(x, pa.int32())], ["key", "x"])

    first = (vectors.select(key, vector).mapInArrow(run, f"key {vectors.schema[key].dataType.simpleString()}, x array<int>")
             .orderBy(F.col("key").asc_nulls_last(), "x").limit(ENTRIES).toArrow())
    x = np.array(first["x"].to_pylist(), float).reshape(first.num_rows, length)
    return [x[:, cut] for cut in _cuts(length)]


def encode(trees: DataFrame, books: Codebooks, length: int) -> DataFrame:
    """``key``, ``label``, ``code`` and ``error`` (squared distance to the code's entries) of every vector."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block_trees, parts in _blocks(batch, length):
                codes, error = np.empty((len(parts[0]), PARTS), np.uint8), np.zeros(len(parts[0]))
                for p, (tree, points, book) in enumerate(zip(block_trees, parts, books)):
                    code, start, stop = assign(tree, points, book)
                    each = np.repeat(code, stop - start)
                    codes[tree.rows, p] = each
                    error[tree.rows] += ((points - book[each]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys").slice(k, 1).flatten(), batch.column("labels").slice(k, 1).flatten(),
                     pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]),
                     pa.array(error.astype(np.int64))], ["key", "label", "code", "error"])

    kinds = {c: trees.schema[c].dataType.elementType.simpleString() for c in ("keys", "labels")}
    return trees.mapInArrow(run, f"key {kinds['keys']}, label {kinds['labels']}, code string, error long")


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Fit codebooks to a table of vectors and encode it: one row per usable vector.

    Returns ``key``, ``code``, ``error``, ``label_error`` (the error of all vectors with the same
    label; those without one count as one label) and ``codebooks_sha256``.  Null vectors, vectors
    with null or non-finite entries, with entries of 4096 or more in size and of another length
    than most are left out.  Repeated rows are all encoded.  An empty table gives no rows.
    """
    length = vector_length(vectors, vector)
    trees = saved(plant_trees(vectors, key, vector, label, length), "vector_codes")
    books = first_codebooks(vectors, key, vector, length)
    if not len(books[0]):
        books = [np.zeros((1, book.shape[1])) for book in books]
    books = fit_codebooks(trees, books, length)
    digest = hashlib.sha256(",".join(str(int(v)) for book in books for v in book.ravel()).encode()).hexdigest()
    coded = saved(encode(trees, books, length), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding."""
    return compress_vectors(embeddings(spark, data_dir))
