"""Words and word shingles of texts, as bytes and with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

# Bytes of a text that are split into words at a time.
BLOCK_BYTES = 1 << 20
_SPACES = b" \t\n\r\x0b\x0c"


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, separated by ASCII white space, block by block."""
    start, end = 0, len(data)
    while end - start > BLOCK_BYTES:
        cut = start + BLOCK_BYTES
        while cut < end and data[cut] not in _SPACES:
            cut += 1
        yield data[start:cut].split()
        start = cut
    yield data[start:].split()


def shingle_hashes(data: bytes, size: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of every run of `size` words joined by one space, block by block.

    A text with fewer words has one shingle, all of its words; a text
    without words has none.
    """
    carried: list[bytes] = []
    hashed = False
    for block in word_blocks(data):
        words = carried + block
        if len(words) >= size:
            runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
            yield np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, len(words) - size + 1)
            hashed = True
            carried = words[len(words) - size + 1:]
        else:
            carried = words
    if carried and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), seed)], np.uint64)
