"""Repeated passages of a text collection from merged Burrows-Wheeler transforms.

The alphabet is coarse: a symbol stands for ``unit`` bytes, and the suffix at byte i reads
the symbols at i, i + unit, i + 2 unit, ...  A passage of ``depth * unit`` bytes that occurs
twice is then a common prefix of ``depth`` symbols, so its length costs ``depth`` rounds.

Transforms of two shards are merged by refining their interleave: given all suffixes
in the order of their first h symbols, dealing them out by the symbol before each
gives the order by h + 1 symbols.  The shards' own orders are never sorted again; only
the sequence of which shard comes next changes.  Where neighbours stop sharing
symbols is carried along, which leaves the intervals of equal passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lagcast.llm.text import prefix_sums, ragged, range_hash


class Transform(NamedTuple):
    """All suffixes of a shard in order."""

    places: np.ndarray  #: where each starts
    symbols: np.ndarray  #: the symbol before each, if there is one
    led: np.ndarray  #: whether there is one
    ends: int  #: suffixes shorter than a symbol; they come first
    runs: np.ndarray  #: number of the run of suffixes that share ``depth`` symbols


def _dealt(symbols: np.ndarray) -> np.ndarray:
    """Stable order by 32-bit symbols, in two rounds of 16 bits."""
    first = np.argsort(symbols.astype(np.uint16), kind="stable")
    return first[np.argsort((symbols >> np.uint32(16)).astype(np.uint16)[first], kind="stable")]


def _runs(ends: int, symbols: np.ndarray, former: np.ndarray) -> np.ndarray:
    """Runs after one more symbol: neighbours stay together if they agree in it and did before."""
    apart = np.ones(ends + len(symbols), bool)
    apart[ends + 1:] = (symbols[1:] != symbols[:-1]) | (former[1:] != former[:-1])
    return np.cumsum(apart, dtype=np.int32)


def transform(texts: list[bytes], places: np.ndarray, unit: int, depth: int) -> Transform:
    """Transform of a shard of short ``texts``; ``places`` says where each begins.

    Every text is followed by one empty suffix.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    inside = ragged(np.zeros(len(size), np.int64), size + 1)
    left = np.repeat(size, size + 1) - inside
    whole = np.flatnonzero(left >= unit)
    symbol = np.zeros(len(data), np.uint32)
    symbol[whole] = range_hash(prefix_sums(data), whole, whole + unit) >> np.uint64(32)
    ends = np.flatnonzero(left < unit)
    order, runs, found = np.arange(len(data)), np.zeros(len(data), np.int32), None
    for done in range(1, max(depth, int(size.max(initial=0)) // unit + 1) + 1):
        led = np.flatnonzero(inside[order] >= unit)
        before = order[led] - unit
        deal = _dealt(symbol[before])
        order, runs = np.concatenate([ends, before[deal]]), _runs(len(ends), symbol[before[deal]], runs[led[deal]])
        found = runs if done == depth else found
    led = inside[order] >= unit
    return Transform((np.repeat(places, size + 1) + inside)[order], np.where(led, symbol[order - unit], 0), led, len(ends), found)


def merge(a: Transform, b: Transform, depth: int) -> Transform:
    """Transform of both shards' texts together, by refining how their suffixes interleave."""
    second = np.concatenate([np.zeros(len(a.places), bool), np.ones(len(b.places), bool)])
    ends = np.concatenate([np.zeros(a.ends, bool), np.ones(b.ends, bool)])
    runs, found, done = np.zeros(len(second), np.int32), None, 0

    def woven(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = np.empty(len(second), x.dtype)
        out[~second], out[second] = x, y
        return out

    while True:
        led = np.flatnonzero(woven(a.led, b.led))
        symbols = woven(a.symbols, b.symbols)[led]
        deal = _dealt(symbols)
        refined = np.concatenate([ends, second[led[deal]]])
        runs = _runs(len(ends), symbols[deal], runs[led[deal]])
        done += 1
        found = runs if done == depth else found
        if done >= depth and np.array_equal(refined, second):
            return Transform(woven(a.places, b.places), woven(a.symbols, b.symbols), woven(a.led, b.led), len(ends), found)
        second = refined


def repeated(shards: list[Transform], depth: int) -> np.ndarray:
    """Places of all suffixes whose first ``depth`` symbols begin another suffix of any shard."""
    while len(shards) > 1:
        shards = [merge(*shards[k: k + 2], depth) if k + 1 < len(shards) else shards[k] for k in range(0, len(shards), 2)]
    if not shards:
        return np.zeros(0, np.int64)
    count = np.bincount(shards[0].runs)
    return shards[0].places[count[shards[0].runs] > 1]
