"""Words of many texts as arrays of hashes, for counting runs of words.

Texts are lower-cased (A-Z), split into pieces at punctuation and line ends,
and pieces into words at spaces and tabs.  A word's 64-bit hash is a
polynomial in its bytes, so one running sum over a text gives all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

# Bytes of text that are split at a time, and words that are counted together.
CHUNK_BYTES = 1 << 20
BLOCK_WORDS = 1 << 21
LONGEST_RUN = 3

_BREAKS = np.zeros(256, np.uint8)
_BREAKS[list(b" \t")] = 1
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = 2
_FACTOR = 0x9E3779B97F4A7C13
_BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


@lru_cache(4)
def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Block:
    """Consecutive words: `hashes`, the `pieces` they stand in, and how many at the start were `seen` before."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, pieces: np.ndarray,
                 seen: int) -> None:
        self.data, self.starts, self.ends = data, starts, ends
        self.hashes, self.pieces, self.seen = hashes, pieces, seen

    def runs(self, size: int) -> np.ndarray:
        """Where a run of `size` words begins that lies in one piece and has a new last word."""
        last = len(self.hashes) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        whole = self.pieces[:last] == self.pieces[size - 1:]
        whole[:max(0, self.seen - size + 1)] = False
        return np.flatnonzero(whole)

    def words(self, at: np.ndarray) -> pa.Array:
        """The words themselves at these places."""
        data = self.data
        return pa.array([data[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)],
                        pa.binary()).cast(pa.string())


class WordRuns:
    """Takes texts and gives their words block by block; the last words of a block begin the next one."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.size = self.seen = self.pieces = 0

    def add(self, texts: bytes) -> Iterator[Block]:
        """Add texts that are separated by line ends."""
        texts = texts.lower() + b"\n"
        start = 0
        while start < len(texts):
            end = min(start + CHUNK_BYTES, len(texts))
            while end < len(texts) and not _BREAKS[texts[end]]:
                end += 1
            self._split(texts[start:end])
            start = end
            if self.size >= BLOCK_WORDS:
                yield self.take()

    def _split(self, data: bytes) -> None:
        values = np.frombuffer(data, np.uint8)
        breaks = _BREAKS[values]
        edges = np.flatnonzero(np.diff(breaks == 0, prepend=False, append=False)).astype(np.int32)
        starts, ends = edges[::2], edges[1::2]
        # Few different lengths, so that the powers are made once.
        length = max(2 * CHUNK_BYTES, 1 << len(values).bit_length())
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_BYTES[values] * _powers(_FACTOR, length)[:len(values)], out=sums[1:])
        back = _powers(pow(_FACTOR, -1, 1 << 64), length)
        hashes = mixed((sums[ends] - sums[starts]) * back[starts])
        pieces = np.cumsum(breaks == 2)
        self.parts.append((data, starts, ends, hashes, self.pieces + pieces[starts]))
        self.pieces += int(pieces[-1])
        self.size += len(starts)

    def take(self) -> Block:
        """All words since the last block."""
        shifts = accumulate((len(p[0]) for p in self.parts), initial=0)
        data = b"".join(p[0] for p in self.parts)
        shifted = [(p[1] + shift, p[2] + shift) for p, shift in zip(self.parts, shifts, strict=False)]
        starts, ends = (np.concatenate([s[i] for s in shifted] or [np.zeros(0, np.int32)]) for i in (0, 1))
        hashes, pieces = (np.concatenate([p[i] for p in self.parts] or [np.zeros(0, kind)])
                          for i, kind in ((3, np.uint64), (4, np.int64)))
        block = Block(data, starts, ends, hashes, pieces, self.seen)
        kept = max(0, len(starts) - LONGEST_RUN + 1)
        self.parts, self.size, self.seen = [], 0, len(starts) - kept
        if self.seen:
            first = int(starts[kept])
            self.parts.append((data[first:int(ends[-1])], starts[kept:] - first, ends[kept:] - first, hashes[kept:],
                               pieces[kept:]))
        return block
