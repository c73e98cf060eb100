"""Suffix arrays of byte strings in NumPy, and the long substrings they repeat."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from netvigil.llm.text_arrays import piece_hashes

LANE = 64
BLOCK_BYTES = 4 << 20


def _leading_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data),), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by Larsson-Sadakane refinement; returns the order and each suffix's rank.

    Suffixes are first sorted by eight bytes.  Each round then sorts only the
    groups that are still equal, by the rank of the suffix as far behind as the
    group's suffixes agree, which doubles that length.
    """
    n = len(data)
    lead = _leading_bytes(data)
    order = np.argsort(lead, kind="stable")
    fresh = np.concatenate(([True], lead[order][1:] != lead[order][:-1])) if n else np.zeros(0, bool)
    places = np.arange(n)
    heads = np.maximum.accumulate(np.where(fresh, places, 0))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = heads
    width = 8
    alone = fresh & np.append(fresh[1:], True)
    open_places = places[~alone]
    while len(open_places):
        suffixes = order[open_places]
        behind = suffixes + width
        # a suffix that ends within the compared length comes first, shorter ones before longer ones
        follow = np.where(behind < n, rank[np.minimum(behind, n - 1)] + n, n - suffixes - 1)
        group = rank[suffixes]
        by = np.lexsort((follow, group))
        suffixes, follow, group = suffixes[by], follow[by], group[by]
        order[open_places] = suffixes
        fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        heads = np.maximum.accumulate(np.where(fresh, open_places, 0))
        rank[suffixes] = heads
        open_places = open_places[~(fresh & np.append(fresh[1:], True))]
        width *= 2
    return order, rank


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """Kasai's common prefix of each suffix with its predecessor in ``order``, counted up to ``most``.

    The text is walked in lanes of 64 positions side by side; within a lane each
    prefix is at most one byte shorter than the last, so little is compared twice.
    """
    n = len(data)
    lead = _leading_bytes(data)
    previous = np.where(rank > 0, order[np.maximum(rank, 1) - 1], -1)
    found = np.zeros(n, dtype=np.int64)
    lanes = np.arange(0, n, LANE)
    length = np.zeros(len(lanes), dtype=np.int64)
    for step in range(min(LANE, n)):
        at = lanes + step
        if at[-1] >= n:
            at, length = at[:-1], length[:-1]
            lanes = lanes[:-1]
        other = previous[at]
        length = np.where(other >= 0, np.maximum(length - 1, 0), 0)
        active = np.flatnonzero((other >= 0) & (length < most))
        while len(active):
            a, b = at[active] + length[active], other[active] + length[active]
            inside = np.maximum(a, b) < n
            differ = lead[np.minimum(a, n - 1)] ^ lead[np.minimum(b, n - 1)]
            # equal leading bytes of the two numbers, but none behind the end of the text
            equal = np.full(len(active), 8)
            for k in range(8):
                equal[(differ >> np.uint64(56 - 8 * k) != 0) & (equal == 8)] = k
            equal = np.where(inside, np.minimum(equal, n - np.maximum(a, b)), 0)
            length[active] += equal
            active = active[(equal == 8) & (length[active] < most)]
        found[at] = np.minimum(length, most)
    return found


def repeated_starts(segments: Sequence[bytes], size: int) -> list[np.ndarray]:
    """For each segment, which of its ``size``-byte windows also start elsewhere in the segments.

    Segments are sorted in blocks of bounded size.  What is not repeated within
    its block is looked up by binary search among the windows of the others.
    """
    blocks, held, length = [], [], 0
    for segment in segments:
        held.append(segment)
        length += len(segment)
        if length >= BLOCK_BYTES:
            blocks.append(held)
            held, length = [], 0
    if held:
        blocks.append(held)
    flags, keys = zip(*[_repeated_in_block(b, size, len(blocks) > 1) for b in blocks]) if blocks else ((), ())
    if len(blocks) > 1:
        merged = np.sort(np.concatenate([np.unique(k) for k in keys]))
        shared = np.append(merged[1:][merged[1:] == merged[:-1]], np.uint64(0))
        shared.sort()
        for flag, key in zip(flags, keys):
            flag |= shared[np.minimum(np.searchsorted(shared, key), len(shared) - 1)] == key
    result = []
    for block, flag in zip(blocks, flags):
        counts = [max(0, len(s) - size + 1) for s in block]
        result += np.split(flag, np.cumsum(counts)[:-1])
    return result


def _repeated_in_block(block: list[bytes], size: int, keyed: bool) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(block), np.uint8)
    ends = np.cumsum([len(s) for s in block])
    starts = np.concatenate([np.arange(e - len(s), e - size + 1) for s, e in zip(block, ends)])
    order, rank = suffix_array(data)
    prefix = common_prefixes(data, order, rank, size)
    run = np.cumsum(prefix[order] < size)
    own = run[rank[starts]]
    repeated = np.bincount(own, minlength=len(data) + 1)[own] > 1
    return repeated, piece_hashes(data, starts, starts + size) if keyed else starts
