"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few counts and shares, each cut into bins.  Boosting goes
round the features again and again and fits a tree of a few leaves to one
feature at a time; adding the trees of a feature up gives one lookup table from
bin to log-odds.  Pairs of features that still explain errors get a
two-dimensional table the same way.  Scoring a text adds one entry of each
table, so every part of a score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.store import documents
from lagcast.llm.text import LOWER, NON_SPACE, cut_words, flat, mix, prefix_sums, range_hash, text_slices

#: Labelled rows that a model is fitted on at most; beyond it an even sample by id hash.
SAMPLE = 30_000
#: Score from which a text is accepted.
ACCEPT = 0.7
BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 6
PAIR_ROUNDS = 40
#: Weight of a leaf's prior; keeps leaves with few rows near zero.
PRIOR = 5.0

FEATURES = ["bytes", "words", "word_bytes", "capitals", "symbols", "digits", "symbol_ends", "one_byte_words",
            "repeated_words", "distinct_words", "lines", "repeated_lines"]

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SMALL = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_CAPITAL & ~_SMALL & ~_DIGIT & ~np.isin(_BYTES, list(b".,;:'\"()-?"))
_IN_LINE = _BYTES != 10


def describe(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of an empty text are 0."""
    data, offsets = flat(column)
    size = np.diff(offsets)
    sums = prefix_sums(LOWER[data])
    words = cut_words(data, offsets, NON_SPACE)
    lines = cut_words(data, offsets, _IN_LINE)

    def per_text(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return upto[bounds[1:]] - upto[bounds[:-1]]

    def repeats(units) -> tuple[np.ndarray, np.ndarray]:
        """How many of each text's units occurred before in it, and which equal the unit before."""
        owner = np.repeat(np.arange(len(size), dtype=np.uint64), np.diff(units.bounds))
        value = mix(range_hash(sums, units.starts, units.ends) + owner * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(value, kind="stable")
        again = np.zeros(len(value), bool)
        again[order[1:]] = value[order[1:]] == value[order[:-1]]
        next_to = np.zeros(len(value), bool)
        next_to[1:] = value[1:] == value[:-1]
        return per_text(again, units.bounds), per_text(next_to, units.bounds)

    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    word_size = words.ends - words.starts
    word_again, word_next = repeats(words)
    line_again, _ = repeats(lines)
    capitals, small = per_text(_CAPITAL[data], offsets), per_text(_SMALL[data], offsets)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    return np.stack([
        np.log2(size + 1), np.log2(n_words + 1), share(size, n_words), share(capitals, capitals + small),
        share(per_text(_SYMBOL[data], offsets), size), share(per_text(_DIGIT[data], offsets), size),
        share(per_text(_SYMBOL[data[words.ends - 1]], words.bounds), n_words),
        share(per_text(word_size == 1, words.bounds), n_words), share(word_next, n_words),
        1 - share(word_again, n_words), share(n_lines, n_words), share(line_again, n_lines)], axis=1)


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step for each bin from a tree of ``depth`` levels over neighbouring bins."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_h = gradient.sum(), weight.sum()
    if depth and len(g):
        gain = g**2 / (h + PRIOR) + (total_g - g) ** 2 / (total_h - h + PRIOR)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total_g**2 / (total_h + PRIOR) + 1e-9:
            return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1),
                                   _leaves(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total_g / (total_h + PRIOR))


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of the best tree that cuts the first feature once and each side by the second, and its gain."""
    best, table = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        sides = [(slice(None, cut), _leaves(gradient[:cut].sum(0), weight[:cut].sum(0), 1)),
                 (slice(cut, None), _leaves(gradient[cut:].sum(0), weight[cut:].sum(0), 1))]
        gain = sum(float((gradient[s].sum(0) * step).sum()) for s, step in sides)
        if gain > best:
            best, table = gain, np.concatenate([np.broadcast_to(step, gradient[s].shape) for s, step in sides])
    return table, best


class AdditiveModel:
    """Log-odds as a sum of lookup tables over binned features and pairs of them."""

    COARSE = 4  #: bins of a single feature that one bin of a pair covers

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit to rows ``x`` with labels ``y`` (0 or 1).  Without rows every text is accepted."""
        good, n = float(y.sum()), len(y)
        self.start = float(np.log((good + 1) / (n - good + 0.01)))
        self.cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if n else np.zeros(0) for c in x.T]
        self.tables = [np.zeros(BINS) for _ in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not n:
            return
        bins = self.bins(x)
        odds = np.full(n, self.start)
        for _ in range(ROUNDS):
            for i, table in enumerate(self.tables):
                step = RATE * _leaves(*self._slopes(odds, y, bins[i], BINS), depth=2)
                table += step
                odds += step[bins[i]]
        wide = BINS // self.COARSE
        cells = {(i, j): bins[i] // self.COARSE * wide + bins[j] // self.COARSE
                 for i, j in combinations(range(len(self.cuts)), 2)}

        def fit(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
            g, h = self._slopes(odds, y, cells[pair], wide * wide)
            return _pair_leaves(g.reshape(wide, wide), h.reshape(wide, wide))

        chosen = sorted(cells, key=lambda pair: -fit(pair)[1])[:PAIRS]
        self.pairs = {pair: np.zeros((wide, wide)) for pair in chosen}
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                step = RATE * fit(pair)[0]
                table += step
                odds += step.ravel()[cells[pair]]

    @staticmethod
    def _slopes(odds: np.ndarray, y: np.ndarray, cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, c, side="right") for cuts, c in zip(self.cuts, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(x)
        odds = np.full(len(x), self.start)
        for table, b in zip(self.tables, bins):
            odds += table[b]
        for (i, j), table in self.pairs.items():
            odds += table[bins[i] // self.COARSE, bins[j] // self.COARSE]
        return 1 / (1 + np.exp(-odds))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model to texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    At most about ``sample`` labelled rows are read, chosen evenly by the hash of
    their id; texts may be null, labels must not be.
    """
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
    keep = int(min(1.0, sample / max(1, marked.count())) * (1 << 30))
    marked = marked.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < keep)
    width = len(FEATURES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = describe(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * width,
                                                                  pa.array(x.ravel()))], ["quality", "x"])

    rows = (docs.join(F.broadcast(marked), F.col("doc_id") == F.col("labelled_id")).select("quality", "text")
            .mapInArrow(run, "quality int, x array<double>").toArrow())
    x = rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return AdditiveModel(x, rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, score_name: str = "score",
                  predicted_name: str = "predicted") -> DataFrame:
    """``docs`` with a score (0 to 1, higher is better) and a prediction (1: accepted) for each whole text.

    A null text is scored as an empty one.  Columns that have the new names are replaced.
    """
    docs = docs.drop(score_name, predicted_name)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = model.score(describe(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(score), pa.array((score >= ACCEPT).astype(np.int32))],
                [*part.schema.names, score_name, predicted_name])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, `{score_name}` double, `{predicted_name}` int")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels whose id hash is not in the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = fit_quality(docs.where("NOT held_out"), labels)
    return score_quality(docs, model).drop("text")
