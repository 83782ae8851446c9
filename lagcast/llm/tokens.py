"""Token ids of a corpus in a compact binary format.

Documents are brought into ``doc_id`` order, their texts turned into token ids and
written as segments: whole documents whose ids together fill a few thousand
coding blocks (see ``idcoder``).  A segment is one binary value in a Parquet
table, so any store that Spark can write to will do, a lost task is repeated
whole, and every segment can be read without the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lagcast.llm import idcoder
from lagcast.llm.store import documents
from lagcast.llm.text import flat, mix, ragged, text_slices
from lagcast.session import new_run_dir

#: Id put behind each document.
END_ID = 2
#: Ids in a segment; a longer document has a segment of its own.
SEGMENT = 2_000_000
#: Places for pieces of text whose ids a worker remembers (a power of two), and ids held for them.
REMEMBERED = 1 << 20
IDS_HELD = 8_000_000
#: Longest piece remembered, in bytes; longer ones seldom come again.
SHORT = 24
#: New words merged in one call, in bytes; more in one take longer each.
MERGED_BYTES = 1000

_BYTES = np.arange(256)
_BLANK = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
_PUNCTUATION = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER_OR_DIGIT & (_BYTES != ord("'"))
#: 1 for white space, 2 for punctuation, 3 for letters and digits, 0 for other bytes.
_KINDS = (_BLANK + 2 * _PUNCTUATION + 3 * _LETTER_OR_DIGIT).astype(np.uint8).tobytes()
#: Last two UTF-8 bytes of the white space characters beyond ASCII.
_WIDE_BLANK = np.zeros(1 << 16, bool)
for _code in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000):
    _WIDE_BLANK[int.from_bytes(chr(_code).encode()[-2:], "big")] = True
#: Bytes of the letters A-Z, a-z and \u00c0 to \u00ff (without the signs for times and divided by); no other UTF-8 text has only these.
_LETTER = np.array([chr(b).isalpha() and b < 0x80 or b == 0xC3 or 0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])
#: Characters that byte-level vocabularies write bytes as: visible ones as themselves, others from 256 on.
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F) | (_BYTES > 0xA0) & (_BYTES != 0xAD)
_WRITTEN = np.where(_VISIBLE, _BYTES, 255 + np.cumsum(~_VISIBLE)).astype("<u2")
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    These places are before white space that follows other characters, and before ASCII
    punctuation other than an apostrophe that follows an ASCII letter or digit.  This holds for
    byte-level vocabularies whose words are runs of letters or digits with the blank before them
    and which never look back across their start.
    """
    kind = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    cut = kind == 1
    cut[1:] &= kind[:-1] != 1
    first = np.flatnonzero(cut[2:]) + 2
    cut[first[_WIDE_BLANK[data[first - 2].astype(np.int64) << 8 | data[first - 1]]]] = False
    cut[1:] |= (kind[1:] == 2) & (kind[:-1] == 3)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Token ids of texts; a short piece that came before is looked up, not encoded again.

    The memory is a table with one place per hash.  A place holds a piece's own bytes, so
    ids are reused for equal bytes only, and a new piece takes the place of an old one.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        #: Bytes that each id stands for; in a byte-level vocabulary a character of a token is a byte.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.width[number] = len(token)
        #: Special tokens, which texts must not be cut in.
        self.whole = []
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.whole.append(token.content.encode())
            self.width[number] = len(self.whole[-1])
        #: The same merges without the search for words in a text, which takes most of the library's time.
        self.merges = Tokenizer(self.tokenizer.model) if self._merges_words_alone() else None
        self.forget()

    def _merges_words_alone(self) -> bool:
        """Whether letters with the blank before them are one word, whose ids depend on the merges only."""
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        words, model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        return (self.tokenizer.normalizer is None and isinstance(words, ByteLevel) and words.use_regex
                and not words.add_prefix_space and isinstance(model, BPE)
                and not (model.dropout or model.ignore_merges or model.continuing_subword_prefix or model.end_of_word_suffix)
                and not any(_LETTER[list(token.lstrip(b" "))].all() for token in self.whole))

    def forget(self) -> None:
        #: For each place a piece's bytes and, in the last column, its size, number of ids and where they start in ``ids``.
        self.places = np.zeros((REMEMBERED, SHORT // 8 + 1), np.uint64)
        self.held, self.ids = 0, np.zeros(1 << 20, np.uint32)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and how many each text has with it."""
        if self.held > IDS_HELD:
            self.forget()
        data, offsets = flat(column)
        raw = data.tobytes()
        starts = piece_starts(data, offsets)
        for token in self.whole:
            at = raw.find(token)
            while at >= 0:  # seldom: a text that spells out a special token
                starts = np.delete(starts, slice(*np.searchsorted(starts, [at + 1, at + len(token)])))
                at = raw.find(token, at + 1)
        size = np.diff(np.append(starts, len(data))).astype(np.int32)
        words = _leading_words(data, starts, size)
        place = (mix(words[0] ^ words[1] * _ODD[0] ^ words[2] * _ODD[1] ^ size.astype(np.uint64)) & np.uint64(REMEMBERED - 1)).astype(np.int64)
        found = self.places.take(place, axis=0)
        about = found[:, -1].astype(np.int64)
        known = (about & 0xFF) == size  # at most SHORT
        for k, own in enumerate(words):
            known &= found[:, k] == own
        first, count = about >> 16, (about >> 8 & 0xFF).astype(np.int32)
        new = np.flatnonzero(~known)
        if len(new):
            numbers: dict[bytes, int] = {}
            which = np.array([numbers.setdefault(raw[a:b], len(numbers))
                              for a, b in zip(starts[new].tolist(), (starts[new] + size[new]).tolist())])
            sample = np.zeros(len(numbers), np.int64)
            sample[which] = new
            found_first, found_count = self._encode_pieces(
                list(numbers), size[sample], _can_be_joined(data, starts[sample], size[sample]))
            first[new], count[new] = found_first[which], found_count[which]
            short = new[size[new] <= SHORT]
            at = place[short]
            about = first[short] << 16 | count[short].astype(np.int64) << 8 | size[short]
            self.places[at] = np.stack([*(own[short] for own in words), about.astype(np.uint64)], axis=1)
        ids = self.ids[ragged(first, count)]
        upto = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[np.searchsorted(starts, offsets)]
        return np.insert(ids, upto[1:], end_id), np.diff(upto) + 1

    def _encode_pieces(self, pieces: list[bytes], size: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the ids of each piece start, and how many there are.

        The pieces marked in ``joined`` go through the library as one text, as if they stood in
        it side by side; the bytes that each id stands for tell them apart.
        """
        first, count = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int32)
        words, spaced = self._are_words(pieces, size) if self.merges else np.zeros((2, len(pieces)), bool)
        alone = [np.flatnonzero(~joined & ~words)]
        for together, encode in ((np.flatnonzero(words), self._merge), (np.flatnonzero(joined & ~words), self._encode_joined)):
            if not len(together):
                continue
            ids = encode(b"".join([pieces[k] for k in together.tolist()]), size[together])
            upto, ends = np.cumsum(self.width[ids]), np.cumsum(size[together])
            last = np.searchsorted(upto, ends)
            begun = (ends - size[together] + 1)[words[together] & ~spaced[together]]  # behind a line break
            if last[-1] == len(ids) - 1 and (upto[last] == ends).all() and (upto[np.searchsorted(upto, begun)] == begun).all():
                count[together] = np.diff(last, prepend=-1)
                first[together] = self._keep(ids) + last + 1 - count[together]
            else:  # some id stands for other bytes than its own or for parts of two words
                alone.append(together)
        alone = np.concatenate(alone)
        if len(alone):
            found = self._library([pieces[k] for k in alone.tolist()])
            count[alone] = np.fromiter(map(len, found), np.int32, len(found))
            start = self._keep(np.fromiter(chain.from_iterable(found), np.uint32, int(count[alone].sum())))
            first[alone] = start + np.cumsum(count[alone]) - count[alone]
        return first, count

    @staticmethod
    def _are_words(pieces: list[bytes], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that are a blank or line break and letters behind it, and which begin with a blank."""
        data, start = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size
        blank = data[start] == 0x20
        letters = np.add.reduceat(_LETTER[data], start, dtype=np.int64)
        return (blank | (data[start] == 0x0A)) & (letters == size - 1) & (size > 1), blank

    def _merge(self, words: bytes, size: np.ndarray) -> np.ndarray:
        """Ids of words that stand side by side, a few of them at a time."""
        written = _WRITTEN[np.frombuffer(words, np.uint8)].tobytes().decode("utf-16-le")
        ends = np.cumsum(size)
        cuts = [0, *ends[np.flatnonzero(np.diff(ends // MERGED_BYTES))].tolist(), len(written)]
        found = self.merges.encode_batch_fast([written[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        return np.concatenate([np.array(x.ids, np.uint32) for x in found])

    def _encode_joined(self, pieces: bytes, size: np.ndarray) -> np.ndarray:
        return np.array(self._library([pieces])[0], np.uint32)

    def _library(self, texts: list[bytes]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _keep(self, ids: np.ndarray) -> int:
        """Append ``ids`` to those held and return where they start."""
        start, self.held = self.held, self.held + len(ids)
        if self.held > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], np.zeros(self.held, np.uint32)])
        self.ids[start:self.held] = ids
        return start


def _can_be_joined(data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pieces that begin with white space and end with something else: side by side they keep their ids."""
    last = starts + size - 1
    wide = _WIDE_BLANK[data[np.maximum(last - 1, 0)].astype(np.int64) << 8 | data[last]]
    return _BLANK[data[starts]] & ~_BLANK[data[last]] & ~wide


def _leading_words(data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """The first ``SHORT`` bytes of each piece as 64-bit words, with zeros behind its end."""
    padded = np.concatenate([data, np.zeros(SHORT + 8, np.uint8)])
    at_any_byte = np.ndarray(len(data) + SHORT, "<u8", padded, strides=(1,))
    return [at_any_byte[starts + k] & _MASKS[np.clip(size - k, 0, 8)] for k in range(0, SHORT, 8)]


_encoders: dict[int, TextEncoder] = {}


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, segment: int = SEGMENT) -> None:
    """Write the token ids of every whole text of ``docs`` to ``path`` in ascending ``doc_id`` order.

    ``vocabulary`` is the JSON text of a byte-level vocabulary of the tokenizers library;
    no special tokens are added but ``end_id`` behind each document.  A null text has
    no other ids.  Rows without an id come first; repeated rows are all kept.
    Columns written: ``shard`` and ``segment`` (their order is that of the documents),
    ``n_ids``, ``doc_ids``, ``lengths`` and ``ids`` (the coded segment).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value.encode())
        encoder = _encoders.get(key) or _encoders.setdefault(key, TextEncoder(shared.value))
        number, held, shard = 0, [], 0

        def flush() -> pa.RecordBatch:
            ids, lengths, doc_ids = (np.concatenate([x[k] for x in held]) for k in (0, 1, 2))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([doc_ids.tolist()], pa.list_(pa.int64())),
                 pa.array([lengths.tolist()], pa.list_(pa.int64())), pa.array([idcoder.encode(ids)], pa.binary())],
                ["shard", "segment", "n_ids", "doc_ids", "lengths", "ids"])

        for part in text_slices(batches):
            shard = part.column("shard")[0].as_py()
            ids, lengths = encoder.encode(part.column("text"), end_id)
            held.append((ids, lengths, np.array(part.column("doc_id").to_pylist(), object)))
            if sum(len(x[0]) for x in held) >= segment:
                yield flush()
                number, held = number + 1, []
        if held:
            yield flush()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
               .withColumn("shard", F.spark_partition_id()))
    (ordered.mapInArrow(run, "shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _read(spark, path, "ids array<long>", lambda ids: ids.astype(np.int64), pa.list_(pa.int64()))


def read_token_sums(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The sum is the CRC-32 of a document's ids as little-endian unsigned 32-bit integers.
    """
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())


def _read(spark: SparkSession, path: str, column: str, value, kind: pa.DataType) -> DataFrame:
    files = spark.read.parquet(path)
    order = W.orderBy("shard", "segment").rowsBetween(W.unboundedPreceding, -1)
    before = files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    name = column.split()[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, doc_ids, lengths, coded = (batch.column(c)[row] for c in (
                    "shard", "segment", "doc_ids", "lengths", "ids"))
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = idcoder.decode(coded.as_py())
                for k in range(0, len(ends), 2000):
                    a, b = ends[k: k + 2000] - lengths[k: k + 2000], ends[k: k + 2000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard.as_py()] * len(a), pa.int32()), pa.array([segment.as_py()] * len(a), pa.int32()),
                         doc_ids.values[k: k + 2000], pa.array(a, pa.int64()), pa.array(b - a, pa.int64()),
                         pa.array([value(ids[x:y]) for x, y in zip(a.tolist(), b.tolist())], kind)],
                        ["shard", "segment", "doc_id", "at", "n_tokens", name])

    rows = files.select("shard", "segment", "doc_ids", "lengths", "ids").mapInArrow(
        run, f"shard int, segment int, doc_id long, at long, n_tokens long, {column}")
    return rows.join(before, ["shard", "segment"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", name)


def vocabulary_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` (to a new folder in the shared one by default) and list them as read back."""
    spark = docs.sparkSession
    path = path or new_run_dir(spark, "tokens")
    write_tokens(docs, vocabulary_text(), path)
    return read_token_sums(spark, path)


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return tokenize_documents(documents(spark, data_dir))
