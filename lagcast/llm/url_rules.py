"""Allow and block lists for web addresses, looked up in a memory-mapped array of digests.

A list may hold many millions of rules, so it is not shipped to the tasks as a Python set.
Its index is a file of sorted 64-bit xxHash digests with the rules' text behind them.  The
file is written once, Spark hands it to every executor, and all tasks of a machine map
the same pages.  A batch of candidates is found by one vectorised binary search; the stored
text is then compared, so that two texts with one digest are never taken for each other.

A rule names a host and a path such as ``example.org/en/``.  It fits that host and all its
subdomains where the address's path starts with the rule's.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.session import shared_dir

#: The standard rules: verdict, and host with path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Rules per index file; the driver holds one file's rules at a time, and longer lists get more files.
RULES_PER_FILE = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


class DigestArray(NamedTuple):
    """Texts in the order of their digests, each with a number."""
    digests: np.ndarray
    starts: np.ndarray
    values: np.ndarray
    text: np.ndarray

    @staticmethod
    def of(values: dict[bytes, int]) -> DigestArray:
        texts = sorted(values, key=lambda t: (xxhash.xxh64_intdigest(t), t))
        return DigestArray(np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64),
                           np.cumsum([0, *map(len, texts)], dtype=np.int64),
                           np.array([values[t] for t in texts], np.int64), np.frombuffer(b"".join(texts), np.uint8))

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The number stored with each text, or -1."""
        found = np.full(len(texts), -1, np.int64)
        wanted = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        open_ = np.flatnonzero(at < len(self.digests))
        while len(open_):
            open_ = open_[self.digests[at[open_]] == wanted[open_]]
            same = np.array([self.text[self.starts[k]:self.starts[k + 1]].tobytes() == texts[i]
                             for i, k in zip(open_.tolist(), at[open_].tolist())], bool)
            found[open_[same]] = self.values[at[open_[same]]]
            open_ = open_[~same]
            at[open_] += 1  # another text with the same digest follows, if there is one
            open_ = open_[at[open_] < len(self.digests)]
        return found

    def parts(self) -> list[np.ndarray]:
        return [np.array([len(self.digests), len(self.text)], np.int64), self.digests, self.starts, self.values, self.text]


class RuleIndex(NamedTuple):
    """Two digest arrays: hosts with the set of their rules' path lengths, and rules with their verdict."""
    hosts: DigestArray
    rules: DigestArray
    length_sets: list[list[int]]


def index_bytes(rules: list[tuple[str, str]], verdicts: list[str]) -> bytes:
    """The index file of ``(verdict, rule)`` pairs; verdicts are stored as their place in ``verdicts``."""
    lengths: dict[bytes, set[int]] = {}
    numbers: dict[bytes, int] = {}
    for verdict, rule in rules:
        text = rule.encode()
        host, slash, path = text.partition(b"/")
        lengths.setdefault(host, set()).add(len(slash + path))
        numbers[text] = min(numbers.get(text, len(verdicts)), verdicts.index(verdict))
    sets = sorted({tuple(sorted(s)) for s in lengths.values()})
    place = {s: k for k, s in enumerate(sets)}
    hosts = DigestArray.of({host: place[tuple(sorted(s))] for host, s in lengths.items()})
    flat = np.array([n for s in sets for n in (len(s), *s)], np.int64)
    parts = [np.array([len(flat)], np.int64), flat, *hosts.parts(), *DigestArray.of(numbers).parts()]
    return b"".join(p.tobytes() + b"\0" * (-p.nbytes % 8) for p in parts)


def open_index(path: str) -> RuleIndex:
    """Map an index file; only the pages that searches touch are read."""
    data, at = np.memmap(path, np.uint8, "r"), 0

    def take(count: int, kind: type) -> np.ndarray:
        nonlocal at
        size = count * np.dtype(kind).itemsize
        part = data[at:at + size].view(kind)
        at += size + -size % 8
        return part

    flat, sets = take(int(take(1, np.int64)[0]), np.int64).tolist(), []
    while flat:
        sets.append(flat[1:1 + flat[0]])
        flat = flat[1 + flat[0]:]
    arrays = []
    for _ in range(2):
        count, size = take(2, np.int64).tolist()
        arrays.append(DigestArray(take(count, np.uint64), take(count + 1, np.int64), take(count, np.int64), take(size, np.uint8)))
    return RuleIndex(*arrays, sets)


def share_rules(rules: DataFrame, verdicts: list[str], rules_per_file: int = RULES_PER_FILE) -> list[str]:
    """Write the index of ``rules`` (``verdict``, ``rule``) below the shared folder and hand it to every executor.

    Returns the names of the files.  The rules of one host are in one file.
    """
    spark = rules.sparkSession
    rules = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").distinct()
    count = -(-max(rules.count(), 1) // rules_per_file)
    target, folder = fs.FileSystem.from_uri(_uri(shared_dir(spark)))
    names = []
    for k in range(count):
        host = F.substring_index("rule", "/", 1)
        part = rules.where(F.pmod(F.xxhash64(host), F.lit(count)) == k).toArrow()
        names.append(f"url-rules-{uuid.uuid4().hex}")
        path = f"{folder}/lagcast/url_rules/{names[-1]}"
        target.create_dir(os.path.dirname(path))
        with target.open_output_stream(path) as out:
            out.write(index_bytes(list(zip(part["verdict"].to_pylist(), part["rule"].to_pylist())), verdicts))
        spark.sparkContext.addFile(f"{_uri(shared_dir(spark))}/lagcast/url_rules/{names[-1]}")
    return names


def _uri(path: str) -> str:
    """A path as a URI that both Spark and Arrow take."""
    if path.startswith("file:"):
        return "file://" + path.removeprefix("file:").removeprefix("//")
    return path if "://" in path else "file://" + os.path.abspath(path)


def longest_rules(index: RuleIndex, hosts: list[bytes], paths: list[bytes]) -> tuple[list[bytes | None], np.ndarray]:
    """The longest rule that fits each address, and its verdict's number (-1 without one).

    Hosts are looked up once each with all domains above them; only path lengths that
    their rules have are then tried.  Of equally long rules the one for the longer host wins.
    """
    domains = {host: [host.split(b".", k)[k] for k in range(host.count(b".") + 1)] for host in set(hosts) if host}
    names = list({name for above in domains.values() for name in above})
    known = {name: index.length_sets[k] for name, k in zip(names, index.hosts.find(names).tolist()) if k >= 0}
    tries = {host: [(name, length) for name in above for length in known.get(name, [])] for host, above in domains.items()}
    rows, texts = [], []
    for row, (host, path) in enumerate(zip(hosts, paths)):
        for name, length in tries.get(host, []):
            if length <= len(path):
                rows.append(row)
                texts.append(name + path[:length])
    rule: list[bytes | None] = [None] * len(hosts)
    verdict = np.full(len(hosts), -1, np.int64)
    for row, text, number in zip(rows, texts, index.rules.find(texts).tolist()):
        if number >= 0 and (rule[row] is None or len(text) > len(rule[row])):
            rule[row], verdict[row] = text, number
    return rule, verdict


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               rules_per_file: int = RULES_PER_FILE) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``) and ``rule``; of a rule listed with
    both, ``block`` counts.  Addresses that no rule fits are allowed if they name a host; null
    addresses and those without ``://`` or a host are blocked, as nothing can be fetched there.
    """
    verdicts = ["block", "allow"]
    names = share_rules(rules, verdicts, rules_per_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [open_index(SparkFiles.get(name)) for name in names]
        for batch in batches:
            hosts, paths = ([t.encode() for t in batch.column(k).to_pylist()] for k in (1, 2))
            best: list[bytes | None] = [None] * len(hosts)
            verdict = ["allow" if host else "block" for host in hosts]
            for index in indexes:
                for row, (rule, number) in enumerate(zip(*longest_rules(index, hosts, paths))):
                    if rule is not None and (best[row] is None or _order(rule) > _order(best[row])):
                        best[row], verdict[row] = rule, verdicts[number]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if r is None else r.decode() for r in best], pa.string()),
                 pa.array(verdict, pa.string())], [key, "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    return (pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
            .mapInArrow(run, f"`{key}` {kind}, host string, path string, rule string, verdict string"))


def _order(rule: bytes) -> tuple[int, int]:
    return len(rule), len(rule.partition(b"/")[0])


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standard rules on every page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(RULES, "verdict string, rule string"))
