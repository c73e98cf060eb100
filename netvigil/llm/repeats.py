"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import block_count, block_of, map_groups, text_or_empty
from netvigil.llm.suffix_arrays import repeated_starts
from netvigil.llm.text_arrays import SLICE_BYTES, mix, running_hash, slices, text_buffers
from netvigil.sources.tables import materialize

GRAM = 24
CELL = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("row", "<i8"), ("start", "<i8"), ("end", "<i8"), ("settled", "?")])
SPANS = "array<struct<start:long,end:long>>"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, from running minima of blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def find_cells(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Cut the ``size``-byte windows of texts into cells that share an anchor.

    The anchor of a window is the smallest hash among its 24-byte strings, so
    equal windows have equal anchors wherever they stand.  ``row`` is the number of the text.
    """
    count = len(data) - size + 1
    if count < 1:
        return np.zeros(0, CELL)
    hashed = running_hash(data)
    grams = hashed(np.arange(len(data) - GRAM + 1), GRAM)
    place = np.uint64((1 << len(grams).bit_length()) - 1)
    anchors = _window_minimum((grams & ~place) | np.arange(len(grams), dtype=np.uint64), size - GRAM + 1)
    crossing = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(crossing, np.maximum(offsets[1:] - size + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    whole = np.cumsum(crossing)[:count] == 0
    changed = anchors[1:] != anchors[:-1]
    starts = np.flatnonzero(whole & np.concatenate(([True], changed | ~whole[:-1])))
    last = np.flatnonzero(whole & np.concatenate((changed | ~whole[1:], [True])))
    cells = np.zeros(len(starts), CELL)
    cells["anchor"] = grams[(anchors[starts] & place).astype(np.int64)]
    cells["content"] = mix(hashed(starts, last - starts + size) + (last - starts).astype(np.uint64))
    cells["row"] = np.searchsorted(offsets, starts, side="right") - 1
    cells["start"], cells["end"] = starts - offsets[cells["row"]], last + size - offsets[cells["row"]]
    return cells


def _text_parts(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cells of all texts, in slices; a very long text is read in parts that overlap by a window less one byte."""
    for a, b in slices(offsets):
        low, high = int(offsets[a]), int(offsets[b])
        if b - a > 1 or high - low <= 2 * SLICE_BYTES:
            cells = find_cells(data[low:high], offsets[a : b + 1] - low, size)
            cells["row"] += a
            yield cells
            continue
        for part in range(low, high - size + 1, SLICE_BYTES):
            stop = min(part + SLICE_BYTES + size - 1, high)
            cells = find_cells(data[part:stop], np.array([0, stop - part]), size)
            cells["row"] = a
            cells["start"] += part - low
            cells["end"] += part - low
            yield cells


def _settle(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry per distinct cell, settled if it occurs again, and all entries that are thereby repeated."""
    cells = cells[np.argsort(cells["content"], kind="stable")]
    first = np.concatenate(([True], (cells["content"][1:] != cells["content"][:-1]) | (cells["anchor"][1:] != cells["anchor"][:-1])))[: len(cells)]
    group = np.cumsum(first) - 1
    again = (np.bincount(group) > 1) if len(cells) else np.zeros(0, bool)
    again |= np.bincount(group, cells["settled"]) > 0 if len(cells) else False
    repeated = cells[again[group] & ~cells["settled"]]
    kept = cells[first].copy()
    kept["settled"] = again
    return kept, repeated


def _spans_batch(cells: np.ndarray, repeated: bool) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(cells[c])) for c in ("row", "start", "end")]
    anchors = pa.array(np.ascontiguousarray(cells["anchor"]).view(np.int64))
    flags = [pa.array(np.full(len(cells), repeated)), pa.array(np.ascontiguousarray(cells["settled"]))]
    return pa.RecordBatch.from_arrays([*columns, anchors, *flags], ["row", "start", "end", "anchor", "repeated", "settled"])


def _repeated_cells(texts: DataFrame, size: int) -> DataFrame:
    """Cells that occur again as a whole (``repeated``), and distinct cells that share an anchor with another."""
    blocks = block_count(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            rows = batch.column("row").to_numpy()
            for cells in _text_parts(data, offsets, size):
                if not len(cells):
                    continue
                cells["row"] = rows[cells["row"]]
                kept, repeated = _settle(cells)
                kept = kept[np.argsort(kept["anchor"])]
                edges = np.searchsorted(block_of(kept["anchor"], blocks), np.arange(blocks + 1))
                used = np.flatnonzero(edges[1:] > edges[:-1])
                raw = [kept[edges[k] : edges[k + 1]].tobytes() for k in used]
                done = [repeated.tobytes() if k == 0 else b"" for k in range(len(used))]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(raw, pa.binary()), pa.array(done, pa.binary())], ["block", "cells", "done"])

    def match(block: pa.Table) -> Iterator[pa.RecordBatch]:
        yield _spans_batch(np.frombuffer(b"".join(block["done"].to_pylist()), CELL), True)
        cells = np.frombuffer(b"".join(block["cells"].to_pylist()), CELL)
        anchors, which, times = np.unique(cells["anchor"], return_inverse=True, return_counts=True)
        kept, repeated = _settle(cells[times[which] > 1])
        yield _spans_batch(repeated, True)
        anchors, which, times = np.unique(kept["anchor"], return_inverse=True, return_counts=True)
        yield _spans_batch(kept[times[which] > 1], False)

    cut_up = texts.select("row", "text").mapInArrow(cut, "block int, cells binary, done binary")
    return map_groups(cut_up, "block", match, "row long, start long, end long, anchor long, repeated boolean, settled boolean")


def remove_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts anywhere else.

    Texts are read as UTF-8 bytes; matches never cross documents, may overlap,
    and are judged on the input.  Windows of ``size`` bytes are grouped into
    cells by content-defined anchors, so equal windows meet in one shard.  Cells
    that occur again as a whole are settled by their hash.  The distinct cells
    that share an anchor are compared by suffix arrays of the shard.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept (the remaining bytes).  A null text
    counts as empty.  All copies of a repeated passage go, the first included;
    texts shorter than ``size`` stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    cells = materialize(_repeated_cells(texts, size), "cells")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text, spans in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("spans").to_pylist()):
                raw = text.as_buffer()
                found += [(s["anchor"], row, s["start"], s["settled"], raw.slice(s["start"], s["end"] - s["start"]).to_pybytes()) for s in spans]
            columns = zip(*found) if found else ((),) * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "row", "start", "settled", "bytes"])

    def compare(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        flags = repeated_starts(shard["bytes"].to_pylist(), size)
        rows, starts, found = shard["row"].to_pylist(), shard["start"].to_pylist(), []
        for row, start, settled, flag in zip(rows, starts, shard["settled"].to_pylist(), flags):
            if flag.any() and not settled:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], flag.astype(np.int8), [0]))))
                found += [(row, start + a, start + b - 1 + size) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        columns = zip(*found) if found else ((),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "start", "end"])

    unsettled = cells.where("not repeated").groupBy("row").agg(F.collect_list(F.struct("start", "end", "anchor", "settled")).alias("spans"))
    parts = texts.join(unsettled, "row").select("row", "text", "spans").mapInArrow(extract, "anchor long, row long, start long, settled boolean, bytes binary")
    parts = parts.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(block_count(docs))))
    partial = map_groups(parts, "shard", compare, "row long, start long, end long")
    spans = cells.where("repeated").select("row", "start", "end").union(partial)
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            raw, kept, at, runs = memoryview(text.as_buffer()), [], 0, 0
            end = -1
            for span in spans or []:
                if span["start"] > end:
                    kept.append(raw[at : span["start"]])
                    runs += 1
                end = at = max(end, span["end"])
            kept = b"".join([*kept, raw[at:]])
            found.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*found) if found else ((),) * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])
