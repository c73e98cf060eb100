"""Benchmark decontamination by pigeonhole search and bit-parallel edit distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROBES = (16, 8, 4)
TABLE_BITS = 18
MATCHES = "array<struct<item_id:long,edits:int,end:long>>"


def normalized(text: str | None) -> bytes:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def pieces(length: int, error_rate: float) -> list[tuple[int, int]]:
    """Cut an item into one piece more than it may have edits: one piece must then be intact."""
    count = math.floor(length * error_rate) + 1
    edges = [length * k // count for k in range(count + 1)]
    return list(zip(edges[:-1], edges[1:]))


def edit_distance_within(pattern: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """Myers' bit-parallel search: the fewest edits that turn ``pattern`` into a part of ``text``.

    Returns (edits, end of the part), or None if it takes more than ``most``.
    """
    size = len(pattern)
    masks: dict[int, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        raised, lowered = down | ~(diagonal | up) & full, up & diagonal
        score += bool(raised & top) - bool(lowered & top)
        if score < best[0]:
            best = (score, end)
        raised, lowered = raised << 1 & full, lowered << 1 & full
        up, down = lowered | ~(diagonal | raised) & full, raised & diagonal
    return best if best[0] <= most else None


def _windows(data: np.ndarray, width: int) -> np.ndarray:
    """A number for the ``width`` (4, 8 or 16) bytes from each position on."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    if width == 4:
        return np.ndarray((len(data) - 3,), dtype="<u4", buffer=data, strides=(1,)).astype(np.uint64)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    return eight.copy() if width == 8 else eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:] * np.uint64(0xD1B54A32D192ED03)


@dataclass
class _Probe:
    """The pieces found by their first ``width`` bytes."""

    width: int
    values: np.ndarray
    owners: list[list[tuple[int, int]]]
    table: np.ndarray


class ItemIndex:
    """Exact search for the pieces of benchmark items, and for whole items under ``min_bytes``."""

    def __init__(self, items: list[tuple[int, bytes]], error_rate: float, min_bytes: int):
        self.short = ahocorasick.Automaton()
        for number, text in items:
            if 0 < len(text) < min_bytes:
                phrase = f" {text.decode()} "
                self.short.add_word(phrase, [number, *self.short.get(phrase, [])])
        if len(self.short):
            self.short.make_automaton()
        items = [(number, text) for number, text in items if len(text) >= max(min_bytes, 1)]
        self.items, self.error_rate = items, error_rate
        found: dict[int, dict[int, list[tuple[int, int]]]] = {w: {} for w in PROBES}
        for number, (_, text) in enumerate(items):
            spans = pieces(len(text), error_rate)
            width = next((w for w in PROBES if min(b - a for a, b in spans) >= w), None)
            if width is None:
                raise ValueError(f"error_rate {error_rate} leaves pieces of under {PROBES[-1]} bytes to search for")
            for start, _ in spans:
                value = int(_windows(np.frombuffer(text[start : start + width], np.uint8), width)[0])
                found[width].setdefault(value, []).append((number, start))
        self.probes = []
        for width, owners in found.items():
            if owners:
                values = np.array(sorted(owners), dtype=np.uint64)
                table = np.zeros(1 << TABLE_BITS, dtype=bool)
                table[self._slots(values)] = True
                self.probes.append(_Probe(width, values, [owners[int(v)] for v in values], table))

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - TABLE_BITS)

    def short_matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """The same as ``matches`` for short items, which must stand between spaces as they are."""
        ends: dict[int, int] = {}
        if len(self.short) and text:
            padded = f" {text.decode()} "
            for last, numbers in self.short.iter(padded):
                for number in numbers:
                    ends.setdefault(number, len(padded[1:last].encode()))
        yield from ((number, 0, end) for number, end in sorted(ends.items()))

    def matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Item identifier, edits and end position for each item found in a normalized text."""
        yield from self.short_matches(text)
        data, seen, best = np.frombuffer(text, np.uint8), set(), {}
        for probe in self.probes:
            windows = _windows(data, probe.width)
            at = np.flatnonzero(probe.table[self._slots(windows)])
            nearest = np.minimum(np.searchsorted(probe.values, windows[at]), len(probe.values) - 1)
            real = probe.values[nearest] == windows[at]
            for position, k in zip(at[real].tolist(), nearest[real].tolist()):
                for number, start in probe.owners[k]:
                    pattern = self.items[number][1]
                    most = math.floor(len(pattern) * self.error_rate)
                    origin = position - start
                    # pieces of one occurrence lie within the error budget of one another
                    near = {(number, origin // (most + 1) + d) for d in (-1, 0, 1)}
                    if best.get(number, (most + 1,))[0] == 0 or near <= seen:
                        continue
                    seen |= near
                    low = max(0, origin - 2 * (most + 1))
                    part = text[low : origin + len(pattern) + 2 * (most + 1)]
                    exact = part.find(pattern)
                    result = (0, exact + len(pattern)) if exact >= 0 else edit_distance_within(pattern, part, most)
                    if result and result[0] < best.get(number, (most + 1,))[0]:
                        best[number] = (result[0], low + result[1])
        for number, (edits, end) in sorted(best.items()):
            yield self.items[number][0], edits, end


def benchmark_matches(
    benchmark: DataFrame, text: str = "text", error_rate: float = 0.05, min_bytes: int = 32, block_bytes: int = 8 << 20
) -> list[Column]:
    """Columns that list the benchmark items found in a text, up to ``error_rate`` edits per byte of the item.

    Case and white space do not count.  The whole text is searched for the
    pieces of all items, and each hit is verified.  There is one column for each
    ``block_bytes`` of the benchmark, so that a large benchmark means more passes
    over the text and not more memory.  Each is an array of item_id, edits and
    end (byte where the best match ends in the normalized text).

    Null or empty texts match nothing, and repeated items are searched for once.  An
    item under ``min_bytes`` is too short to tell an edited copy from chance; it is
    found only as it is, between spaces or the ends of a text.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = sorted((r["item_id"], normalized(r["text"])) for r in rows)
        columns.append(_search(ItemIndex(listed, error_rate, min_bytes), text))
    return columns


def _search(index: ItemIndex, text: str) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @F.arrow_udf(MATCHES)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end", pa.int64())]))
        for column in texts:
            found = ([dict(zip(("item_id", "edits", "end"), m)) for m in shared.value.matches(normalized(t.as_py()))] for t in column)
            yield pa.array(found, kind)

    return search(F.col(text).cast("string"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, edits, end (see ``benchmark_matches``)."""
    matches = F.flatten(F.array(*benchmark_matches(benchmark, **options)))
    return docs.select("doc_id", F.inline(matches))
