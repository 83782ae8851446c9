"""Adaptive range coder for token ids.

Ids are cut into blocks that start from the same fresh state and carry a checksum,
so any block can be read alone.  Before each id three predictions are mixed:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how frequent each id is in the whole segment.

Each remembered successor has a confidence that rises when it is right and falls
when it is wrong; the confidences set how much of the coding range each prediction
gets.  All blocks of a segment are coded side by side, one array lane each, and
encoder and decoder run the very same model.

Layout of a segment (little-endian): ``LCT1``; ids, ids per block, distinct ids;
the distinct ids and their frequencies; per block its code words and CRC-32; the
code words.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"LCT1"
#: Ids in a block.
BLOCK = 1024
#: Successors remembered for each order.
SLOTS = 512
#: The range is shared in 2^12 parts between the predictions, and order 0's part in 2^18 between ids.
SHARE_BITS, ID_BITS = 12, 18
TOTAL_BITS = SHARE_BITS + ID_BITS
LEVELS = 8

_WORD = np.uint64(16)
_TOP = np.uint64(1 << 48)
_BOTTOM = np.uint64(1 << 32)


def _shares() -> tuple[np.ndarray, np.ndarray]:
    """Parts of the range for the order-2 and order-1 successors by their confidences (order 0 has the rest)."""
    trust = np.array([0.02, 0.1, 0.25, 0.45, 0.62, 0.76, 0.87, 0.94])
    two = np.repeat(trust, LEVELS)
    one = np.tile(trust, LEVELS) * (1 - two) * 0.8
    return (np.maximum(1, (two * (1 << SHARE_BITS)).astype(np.uint64)),
            np.maximum(1, (one * (1 << SHARE_BITS)).astype(np.uint64)))


SHARE_TWO, SHARE_ONE = _shares()


def scaled(count: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2^ID_BITS."""
    total = 1 << ID_BITS
    if len(count) > total:
        raise ValueError(f"a segment can hold {total} distinct ids")
    freq = 1 + (count * ((total - len(count)) / count.sum())).astype(np.int64)
    freq[count.argmax()] += total - freq.sum()
    return freq


def _ranges(freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id's part of order 0 starts and how wide it is; ids count from 1."""
    return np.concatenate([[0, 0], np.cumsum(freq)[:-1]]).astype(np.uint64), np.concatenate([[0], freq]).astype(np.uint64)


class _Model:
    """What each lane remembers; a lane is left out once its block has run out.

    A slot holds a successor and, in its lowest three bits, the confidence in it.  The same slot of
    all lanes lies together, as many lanes look up the same frequent ids at the same time.
    """

    def __init__(self, lanes: int):
        self.two, self.one = np.zeros(lanes * SLOTS, np.int32), np.zeros(lanes * SLOTS, np.int32)
        self.lane = np.arange(lanes)
        self.last, self.older = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self, n: int):
        """Successors of order 2 and 1, and the parts of the range they get, for the first ``n`` lanes."""
        last, lane, lanes = self.last[:n], self.lane[:n], len(self.lane)
        self.at_two = ((last * 7 ^ self.older[:n] * 13) & (SLOTS - 1)) * lanes + lane
        self.at_one = (last & (SLOTS - 1)) * lanes + lane
        self.was_two, self.was_one = self.two.take(self.at_two), self.one.take(self.at_one)
        level = (self.was_two & 7) << 3 | self.was_one & 7
        return self.was_two >> 3, self.was_one >> 3, SHARE_TWO.take(level), SHARE_ONE.take(level)

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        fresh = ids << 3
        for table, at, was in ((self.two, self.at_two, self.was_two), (self.one, self.at_one, self.was_one)):
            trust = was & 7
            table[at] = np.where(was - trust == fresh, was + (trust < LEVELS - 1),
                                 np.where(trust < 2, fresh, was - trust + (trust >> 1)))
        self.older[:n] = self.last[:n]
        self.last[:n] = ids


def _lanes(n_ids: int, block: int) -> np.ndarray:
    """Ids in each block; only the last can be shorter, so live lanes are always the first ones."""
    full, rest = divmod(n_ids, block)
    return np.array([block] * full + [rest] * bool(rest), np.int64)


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, the place of each id among them, and their counts."""
    if len(ids) and ids.max() >= 1 << 20:
        return np.unique(ids, return_inverse=True, return_counts=True)
    count = np.bincount(ids)
    known = np.flatnonzero(count)
    return known.astype(np.uint32), (np.cumsum(count > 0) - 1).astype(np.int32)[ids], count[known]


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """One segment with all ``ids``, which are whole numbers from 0 to 2^32 - 1."""
    ids = np.ascontiguousarray(ids, np.uint32)
    known, place, count = _distinct(ids)
    head = MAGIC + np.array([len(ids), block, len(known)], np.uint32).tobytes()
    if not len(ids):
        return head
    freq = scaled(count)
    before, width = _ranges(freq)
    size = _lanes(len(ids), block)
    lanes = len(size)
    grid = np.zeros(lanes * block, np.int32)
    grid[: len(ids)] = place + 1  # 0 is no id, so a fresh slot predicts nothing
    symbols = np.ascontiguousarray(grid.reshape(lanes, block).T)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    room = 2 * block + 8
    out, used = np.zeros(lanes * room, np.uint16), np.arange(lanes) * room
    model = _Model(lanes)
    for step in range(int(size[0])):
        n = lanes if step < size[-1] else lanes - 1
        x = symbols[step, :n]
        two, one, share_two, share_one = model.predict(n)
        is_two, is_one = two == x, one == x
        rest = np.uint64(1 << SHARE_BITS) - share_two - share_one
        start = np.where(is_two, np.uint64(0), np.where(
            is_one, share_two << np.uint64(ID_BITS),
            (share_two + share_one << np.uint64(ID_BITS)) + rest * before.take(x)))
        part = np.where(is_two, share_two << np.uint64(ID_BITS), np.where(
            is_one, share_one << np.uint64(ID_BITS), rest * width.take(x)))
        unit = span[:n] >> np.uint64(TOTAL_BITS)
        low[:n] += start * unit
        span[:n] = part * unit
        todo = _full(low[:n], span[:n])
        while len(todo):
            out[used[todo]] = low[todo] >> np.uint64(48)
            used[todo] += 1
            low[todo] <<= _WORD
            span[todo] <<= _WORD
            todo = todo[_full(low[todo], span, todo)]
        model.learn(x)
    for shift in (48, 32, 16, 0):
        out[used] = low >> np.uint64(shift) & np.uint64(0xFFFF)
        used += 1
    words = used - np.arange(lanes) * room
    sums = [zlib.crc32(ids[k: k + block].tobytes()) for k in range(0, len(ids), block)]
    code = b"".join(out[k * room: k * room + w].tobytes() for k, w in enumerate(words.tolist()))
    return b"".join([head, known.tobytes(), freq.astype(np.uint32).tobytes(), words.astype(np.uint32).tobytes(),
                     np.array(sums, np.uint32).tobytes(), code])


def _full(low: np.ndarray, span: np.ndarray, lanes: np.ndarray | None = None) -> np.ndarray:
    """Lanes whose leading 16 bits are settled; a range too small to go on is cut so that they are.

    With ``lanes``, ``low`` holds these lanes only, ``span`` all, and the result indexes ``lanes``.
    """
    own = span if lanes is None else span[lanes]
    small = own < _BOTTOM
    settled = (low ^ (low + own)) < _TOP
    cut = np.flatnonzero(small & ~settled)
    if len(cut):
        span[cut if lanes is None else lanes[cut]] = (~low[cut] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    return np.flatnonzero(settled | small)


def decode(segment: bytes) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` if a block does not match its checksum."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of coded ids")
    n_ids, block, n_known = np.frombuffer(segment, np.uint32, 3, 4).tolist()
    if not n_ids:
        return np.zeros(0, np.uint32)
    size = _lanes(n_ids, block)
    lanes, at = len(size), 16
    parts = []
    for length in (n_known, n_known, lanes, lanes):
        parts.append(np.frombuffer(segment, np.uint32, length, at))
        at += 4 * length
    known, freq, words, sums = parts
    before, width = _ranges(freq)
    which = np.repeat(np.arange(1, n_known + 1, dtype=np.int32), freq)
    code = np.concatenate([np.frombuffer(segment, np.uint16, -1, at), np.zeros(8, np.uint16)]).astype(np.uint64)
    read = np.concatenate([[0], np.cumsum(words[:-1], dtype=np.int64)])
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    value = np.zeros(lanes, np.uint64)
    for _ in range(4):
        value = value << _WORD | code[read]
        read += 1
    symbols = np.zeros((block, lanes), np.int32)
    model = _Model(lanes)
    for step in range(int(size[0])):
        n = lanes if step < size[-1] else lanes - 1
        two, one, share_two, share_one = model.predict(n)
        unit = span[:n] >> np.uint64(TOTAL_BITS)
        point = np.minimum((value[:n] - low[:n]) // unit, np.uint64((1 << TOTAL_BITS) - 1))
        edge_two, edge_one = share_two << np.uint64(ID_BITS), share_two + share_one << np.uint64(ID_BITS)
        rest = np.uint64(1 << SHARE_BITS) - share_two - share_one
        is_two, is_one = point < edge_two, point < edge_one
        slot = np.where(is_one, np.uint64(0), point - edge_one) // rest
        x = np.where(is_two, two, np.where(is_one, one, which.take(slot.astype(np.int64))))
        start = np.where(is_two, np.uint64(0), np.where(is_one, edge_two, edge_one + rest * before.take(x)))
        part = np.where(is_two, edge_two, np.where(is_one, edge_one - edge_two, rest * width.take(x)))
        low[:n] += start * unit
        span[:n] = part * unit
        todo = _full(low[:n], span[:n])
        while len(todo):
            value[todo] = value[todo] << _WORD | code[np.minimum(read[todo], len(code) - 1)]
            read[todo] += 1
            low[todo] <<= _WORD
            span[todo] <<= _WORD
            todo = todo[_full(low[todo], span, todo)]
        model.learn(x)
        symbols[step, :n] = x
    ids = known[symbols.T.ravel()[: n_ids] - 1]
    for k, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[k * block: (k + 1) * block].tobytes()) != expected:
            raise ValueError(f"block {k} does not match its checksum")
    return ids
