"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bitmask with one bit per language.  An n-gram
sets its language's bit in a few slots; the bitwise AND of these slots returns
every language that has the n-gram at once.  A text's n-grams are counted per
language, the counts are corrected for the filter's false positives, and the
language with most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lagcast.llm.store import documents
from lagcast.llm.text import LOWER, flat, mix, text_slices

#: Bytes in an n-gram.
GRAM = 4
#: An n-gram belongs to a language if it makes up this share of its n-grams, so a language has 1 / SHARE at most.
SHARE = 2e-5
#: Slots that each n-gram sets.
PROBES = 3
#: Slots per n-gram in the filter.
SLOTS = 8

UNKNOWN = "und"
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_FOLD = np.where(_LETTER[LOWER], LOWER, 0x20).astype(np.uint8)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of lower-cased letters and blanks, and the bounds of each text's n-grams.

    Runs of other characters count as one blank.
    """
    data, offsets = flat(column)
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep].astype(np.uint32)
    n = max(len(data) - GRAM + 1, 0)
    codes = np.zeros(n, np.uint32)
    for k in range(GRAM):
        codes = (codes << np.uint32(8)) | data[k: k + n]
    within = np.ones(n, bool)
    for k in range(1, GRAM):
        cut = bounds[1:-1] - k
        within[cut[(cut >= 0) & (cut < n)]] = False
    return codes[within], np.concatenate([[0], np.cumsum(within)])[np.minimum(bounds, n)]


def gram_shares(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """N-grams that make up at least ``share`` of a language's n-grams, counted over all of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        pending: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            codes, count = np.unique(np.concatenate(pending.pop(lang)), return_counts=True)
            if lang in total:
                codes, where = np.unique(np.concatenate([total[lang][0], codes]), return_inverse=True)
                count = np.bincount(where, np.concatenate([total[lang][1], count])).astype(np.int64)
            total[lang] = codes, count

        for part in text_slices(batches):
            names = part.column("lang").to_pylist()
            codes, bounds = grams(part.column("text"))
            for i, lang in enumerate(names):
                pending.setdefault(lang, []).append(codes[bounds[i]: bounds[i + 1]])
            for lang in list(pending):
                if sum(map(len, pending[lang])) > 1 << 20:
                    settle(lang)
        for lang in list(pending):
            settle(lang)
        for lang, (codes, count) in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(count, pa.int64())],
                ["lang", "gram", "n"])

    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
              .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    return (counts.withColumn("all", F.sum("n").over(W.partitionBy("lang")))
            .where(F.col("n") >= F.col("all") * share).select("lang", "gram"))


class LanguageFilter:
    """Bit-sliced Bloom filter over the n-grams of several languages."""

    def __init__(self, pairs: Iterable[tuple[str, int]]):
        pairs = list(pairs)
        self.languages = sorted({lang for lang, _ in pairs})
        index = {lang: i for i, lang in enumerate(self.languages)}
        codes = np.array([gram for _, gram in pairs], np.uint32)
        owner = np.array([index[lang] for lang, _ in pairs], np.int64)
        self.bits = max(10, int(np.ceil(np.log2(len(np.unique(codes)) * SLOTS + 1))))
        self.masks = np.zeros((1 << self.bits, max(1, -(-len(self.languages) // 8))), np.uint8)
        for slot in self._slots(codes):
            np.bitwise_or.at(self.masks, (slot, owner // 8), (1 << (owner % 8)).astype(np.uint8))
        filled = np.array([self._bit(self.masks, i).mean() for i in range(len(self.languages))])
        self.false_positives = filled ** PROBES

    def _slots(self, codes: np.ndarray) -> list[np.ndarray]:
        spread = mix(codes.astype(np.uint64) + np.uint64(1))
        other = mix(spread) | np.uint64(1)
        return [((spread + np.uint64(k) * other) >> np.uint64(64 - self.bits)).astype(np.int64) for k in range(PROBES)]

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 8] >> (language % 8)) & 1

    def counts(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Estimated n-grams of each text (rows) in each language (columns)."""
        first, *more = self._slots(codes)
        masks = self.masks[first]
        for slot in more:
            masks &= self.masks[slot]
        size = np.diff(bounds)
        out = np.zeros((len(size), len(self.languages)))
        for i, wrong in enumerate(self.false_positives):
            upto = np.concatenate([[0], np.cumsum(self._bit(masks, i), dtype=np.int64)])
            out[:, i] = np.clip((upto[bounds[1:]] - upto[bounds[:-1]] - size * wrong) / (1 - wrong + 1e-9), 0, None)
        return out


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def predict_languages(docs: DataFrame, learned: LanguageFilter, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``keep`` columns, ``lang_pred`` and ``score`` for the whole text of every row.

    ``lang_pred`` is one of the languages learned, or ``und`` for a text that is null or has
    no letter (and for every text if nothing was learned).  ``score`` is the winner's share of the
    n-grams found in any language, 0 for ``und``; a text whose n-grams are all unknown gets the first
    language in alphabetical order with score 0.
    """
    columns = ["doc_id", *keep]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lettered = np.fromiter(map(has_letter, part.column("text").to_pylist()), bool, part.num_rows)
            if learned.languages:
                counts = learned.counts(*grams(part.column("text")))
                best = counts.argmax(axis=1)
                score = np.where(lettered, counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1), 0.0)
                names = [learned.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered)]
            else:
                names, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                [*columns, "lang_pred", "score"])

    frame = docs.select(*columns, "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name != "text")
    return frame.mapInArrow(run, f"{kinds}, lang_pred string, score double")


def learn_languages(docs: DataFrame, share: float = SHARE) -> LanguageFilter:
    """Filter over the usual n-grams of every language in ``docs`` (``text``, ``lang``)."""
    return LanguageFilter((r.lang, r.gram) for r in gram_shares(docs, share).toLocalIterator())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose id hash is not in the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    learned = learn_languages(docs.where("NOT held_out"))
    return predict_languages(docs, learned, ("held_out",))
