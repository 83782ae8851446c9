"""Texts as flat byte arrays: cutting words and hashing them without a Python loop.

Word characters of every operator here are told apart by ASCII characters
only, and every byte of a longer UTF-8 sequence is 0x80 or above, so a cut
made on bytes is the cut on code points.

Hashes of byte ranges are differences of prefix sums (polynomials over random
values per byte), so any word, phrase or window costs a few operations once the
sums of a slice exist.  There are two sums, modulo 2^64 and modulo a prime:
the first is wide, but some texts of a few hundred characters, made of two patterns in a
certain order, agree in it for any base.  The second tells these apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; keeps the arrays derived from them in cache.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes inside words made of letters, digits and anything beyond ASCII (after LOWER).
WORD = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Bytes inside words cut at ASCII white space only.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_PRIME = (1 << 31) - 1
_PRIME_BASE = 0x4F6CDD1D
_PRIME_VALUES = _VALUES >> np.uint64(34)
_STEPS = {"up": _BASE, "down": _INVERSE, "prime up": _PRIME_BASE, "prime down": pow(_PRIME_BASE, -1, _PRIME)}
_powers = {which: np.ones(1, np.uint64) for which in _STEPS}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and the offsets between them; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[off[0]: off[-1]], off - off[0]


class Words(NamedTuple):
    """Byte ranges of the words of several texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def cut_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of bytes that ``inside`` marks, never crossing from one text to the next."""
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    turn = marked[1:] != marked[:-1]
    starts = np.flatnonzero(marked[1:] & (turn | edge))
    ends = np.flatnonzero(marked[:-1] & (turn | edge))
    return Words(starts, ends, np.searchsorted(starts, offsets))


def _folded(x: np.ndarray) -> np.ndarray:
    """A smaller number that is equal modulo the prime; below 2^32 if ``x`` is below 2^62."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _power(which: str, size: int) -> np.ndarray:
    """Powers 0 to ``size`` of a base ("up") or of its inverse ("down")."""
    known = _powers[which]
    while len(known) <= max(size, SLICE_BYTES + 4096):
        more = known * np.uint64(pow(_STEPS[which], len(known), _PRIME if "prime" in which else 1 << 64))
        known = np.concatenate([known, more % np.uint64(_PRIME) if "prime" in which else more])
    _powers[which] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sums(NamedTuple):
    """Running sums over bytes, from which ``range_hash`` takes the hash of any byte range."""

    wide: np.ndarray
    prime: np.ndarray


def prefix_sums(data: np.ndarray) -> Sums:
    """Running sums of ``data``, for texts of up to 2 GB together."""
    sums = Sums(np.zeros(len(data) + 1, np.uint64), np.zeros(len(data) + 1, np.uint64))
    np.cumsum(_VALUES[data] * _power("up", len(data))[: len(data)], out=sums.wide[1:])
    np.cumsum(_folded(_PRIME_VALUES[data] * _power("prime up", len(data))[: len(data)]), out=sums.prime[1:])
    return sums


def range_hash(sums: Sums, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in each range; equal bytes give equal hashes anywhere."""
    size = len(sums.wide)
    wide = (sums.wide[ends] - sums.wide[starts]) * _power("down", size)[starts]
    prime = _folded(_folded(sums.prime[ends] - sums.prime[starts])) * _power("prime down", size)[starts]
    return mix(wide + prime % np.uint64(_PRIME) * np.uint64(_BASE))


def run_hash(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (empty if there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = (total ^ words[k: k + n]) * np.uint64(_BASE) + np.uint64(k + 1)
        total ^= total >> np.uint64(29)
    return mix(total)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of many ranges, one after another."""
    total = int(lengths.sum())
    first = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return first + np.arange(total)
