"""Hashed word shingles of whole texts, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from meterflow.llm.common import SPACES, mix64

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 20

IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
# A random number for every byte, A-Z taking those of a-z.
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    rise, fall = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    rise[0] = fall[0] = 1
    return np.cumprod(rise), np.cumprod(fall)


def running_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``run`` and ``fall``: the hash of ``codes[a:b]`` is ``(run[b] - run[a]) * fall[a]``."""
    rise, fall = _powers(max(CHUNK_BYTES, 1 << int(len(codes)).bit_length()))
    run = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * rise[:len(codes)], out=run[1:])
    return run, fall


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    first, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > CHUNK_BYTES:
            yield first, i
            first, total = i, 0
        total += n
    if len(sizes):
        yield first, len(sizes)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text its distinct shingles as sorted 64-bit hashes.

    Words are lower-cased A-Z. A text with fewer than ``width`` words has one shingle, all
    its words; one without words, or null, has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first, last in _chunks(np.diff(bounds)):
        chunk = data[bounds[first]:bounds[last]]
        cuts = bounds[first:last + 1] - bounds[first]
        # Text boundaries part words as spaces do.
        visible = np.append(~IS_SPACE[chunk], False)
        before = np.concatenate([[False], visible[:-1]])
        before[cuts] = False
        starts = np.flatnonzero(visible & ~before)
        after = np.append(visible[1:], False)
        after[cuts[cuts > 0] - 1] = False
        ends = np.flatnonzero(visible & ~after) + 1
        run, fall = running_hash(BYTE_CODES[chunk])
        words = mix64((run[ends] - run[starts]) * fall[starts])
        shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            shingles = mix64(shingles + words[k:k + len(shingles)])
        at = np.searchsorted(starts, cuts)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            else:
                whole = np.full(min(1, b - a), width - (b - a), np.uint64)
                for w in words[a:b]:
                    whole = mix64(whole + w)
                yield whole
