"""Words and lines of many texts as exact integer identifiers.

Spans between separator bytes become an Arrow string array whose dictionary
numbers equal spans alike, so phrases can be compared and counted as integers
without hashing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"


class Spans(NamedTuple):
    starts: np.ndarray
    text: np.ndarray
    ids: np.ndarray
    names: pa.Array


def byte_set(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is one of ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> Spans:
    """The non-empty runs of bytes between ``separators``; none crosses the edge of a text.

    ``offsets`` are relative to ``data``.  ``text`` numbers the text of each span
    and ``names[ids]`` is its content.
    """
    inside = ~byte_set(separators)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    padded = np.concatenate(([False], inside, [False]))
    starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
    bounds = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    content = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data[inside])))
    numbered = content.dictionary_encode()
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Spans(starts, text, numbered.indices.to_numpy(zero_copy_only=False).astype(np.int64), numbered.dictionary)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers that are equal exactly where both inputs are; inputs lie between 0 and 2^31."""
    return np.unique(first << 32 | second, return_inverse=True)[1]
