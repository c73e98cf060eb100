"""Texts of an Arrow batch as flat NumPy byte arrays: slicing, words, shingles.

The helpers work on many texts at once, in slices of bounded size, so that a
batch of long texts needs no more memory than one of short texts.  Words are
runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; hashing folds A-Z to a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer, so that every bit of a hash is usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and int64 offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` each; a longer text has a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``offsets`` are relative to ``data`` and no word crosses them."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))[:-1]
    after = np.concatenate((inside, [False]))[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def spaced_piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that together cover every text, cut before each single space between two other characters."""
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-2] = inside[:-2] & (data[1:-1] == 32) & inside[2:] if len(data) > 2 else False
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold`` reads A-Z as a-z."""
    return running_hash(data, fold)(starts, ends - starts)


def running_hash(data: np.ndarray, fold: bool = False) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes the bytes from each start over a length, in constant time each."""
    power, inverse = _power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODE if fold else _BYTE_CODE)[data] * power[:-1], out=running[1:])
    return lambda starts, lengths: mix((running[starts + lengths] - running[starts]) * inverse[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    starts, ends = word_spans(data, offsets)
    words = piece_hashes(data, starts, ends, fold=True)
    first = np.searchsorted(starts, offsets)
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        hashes += words[k : k + count] * _WORD_FACTORS[k]
    hashes = mix(hashes)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found = np.sort(hashes[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix(np.array([(words[a:b] * _WORD_FACTORS[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


TRIGRAM_BITS = 16
NO_TRIGRAM = 1 << TRIGRAM_BITS


def byte_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte; ``NO_TRIGRAM`` where a text has no three bytes left."""
    padded = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    codes = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TRIGRAM_BITS)
    for back in (1, 2):
        ends = offsets[1:] - back
        codes[ends[ends >= offsets[:-1]]] = NO_TRIGRAM
    return codes
