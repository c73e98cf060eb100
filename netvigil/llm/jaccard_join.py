"""Exact self-join of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.components import connected_components
from netvigil.llm.frames import block_count, block_of, map_groups, membership, to_members
from netvigil.llm.text_arrays import mix, shingles, slices, text_buffers
from netvigil.sources.tables import materialize

BLOCK_SHINGLES = 400_000
BLOCK_TEXTS = 1_000
SPARSE = 16
SLOTS = 1 << 22
COMMON = 60
ENTRY = np.dtype([("signature", "<u8"), ("node", "<u8")])
# An entry on its way to another task: the upper 48 bits of the signature are enough, since
# links only name candidates, and sets that share them by chance are compared and found different.
SENT_ENTRY = np.dtype([("signature", "<u2", 3), ("node", "<u4")])


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(column)
    for a, b in slices(offsets):
        yield from shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)


def _set_key(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit hashes of a set; equal sets have equal keys."""
    low, high = (mix(np.array([mix(grams ^ np.uint64(salt)).sum(dtype=np.uint64)], np.uint64))[0] for salt in (3, 7))
    return int(low), int(high)


class SizeClasses:
    """Which pieces of two sets must agree if the sets are similar enough.

    Sets with overlap of at least ``percent`` differ in a bounded number of
    members.  Cut by hash into more pieces than that, two such sets agree in at
    least one piece.  The number of pieces depends on the size, so sizes form
    classes, and a set near the upper end of its class also joins the next one.
    """

    def __init__(self, percent: int):
        self.share = percent / 100
        self.ratio = max(1.3, 1.05 / self.share)

    def largest(self, size_class: int) -> int:
        return math.ceil(self.ratio ** (size_class + 1) - 1e-9) - 1

    def of(self, size: int) -> list[int]:
        own = int(math.log(size) / math.log(self.ratio))
        own += (size > self.largest(own)) - (own > 0 and size <= self.largest(own - 1))
        return [own, own + 1] if size >= self.share * (self.largest(own) + 1) - 1e-9 else [own]

    def signatures(self, grams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """One hash for each piece, of its rare members if it has any.

        Pieces of common members alone would tie together all texts that share
        a passage; they are left out where enough other pieces remain.
        """
        rare = ~common[grams & np.uint64(len(common) - 1)]
        start = np.zeros(1, np.uint64)
        running, rarely, rares = (np.concatenate((start, np.cumsum(x, dtype=np.uint64))) for x in (grams, grams * rare, rare))
        found = []
        for size_class in self.of(len(grams)):
            differing = int((1 - self.share) / (1 + self.share) * 2 * self.largest(size_class) + 1e-9)
            spare = 2 + differing // 8
            count = differing + 1 + spare
            # the hashes are sorted, so a piece is a range of them
            edges = np.searchsorted((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1))
            pieces = np.arange(count, dtype=np.uint64) + np.uint64(size_class << 32)
            total, rare_total, members = (x[edges[1:]] - x[edges[:-1]] for x in (running, rarely, rares))
            values = mix(np.where(members > 0, rare_total, total) + mix(pieces))
            # similar sets agree in more pieces than the spare ones, so up to that many of the least telling pieces can go
            choices = (members > 0, edges[1:] > edges[:-1], np.ones(count, bool))
            found.append(values[next(kept for kept in choices if count - kept.sum() <= spare)])
        return np.concatenate(found)


def _stars(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each signature, and links from its node to the others that have the signature.

    A node has 32 bits, and a link is a number with the smaller node in its upper half.
    """
    entries = entries[np.argsort(entries["signature"])]
    first = np.flatnonzero(np.concatenate(([True], entries["signature"][1:] != entries["signature"][:-1])))
    heads = entries[first]
    heads["node"] = np.minimum.reduceat(entries["node"], first)
    leaders = np.repeat(heads["node"], np.diff(np.append(first, len(entries))))
    return heads, np.unique((leaders << np.uint64(32) | entries["node"])[leaders != entries["node"]])


def _packed(entries: np.ndarray) -> np.ndarray:
    packed = np.empty(len(entries), SENT_ENTRY)
    packed["signature"] = entries["signature"].copy().view("<u2").reshape(-1, 4)[:, 1:]
    packed["node"] = entries["node"]
    return packed


def _unpacked(packed: np.ndarray) -> np.ndarray:
    signatures = np.zeros((len(packed), 4), "<u2")
    signatures[:, 1:] = packed["signature"]
    entries = np.empty(len(packed), ENTRY)
    entries["signature"], entries["node"] = signatures.view("<u8").ravel(), packed["node"]
    return entries


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Which of ``SLOTS`` hash slots hold shingles that many documents share, as packed bits.

    Counts every document.  A slot is common if it has well over twice the mean
    count.  Tasks send one table of fixed size each, and the driver receives one
    bit for each slot.
    """
    parts, least = 64, COMMON

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(SLOTS, np.uint32), [], 0
        for batch in batches:
            for grams in _sets(batch.column("text"), words):
                held.append((grams & np.uint64(SLOTS - 1)).astype(np.int32))
                size += len(grams)
                if size > SLOTS:
                    counts += np.bincount(np.concatenate(held), minlength=SLOTS).astype(np.uint32)
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=SLOTS).astype(np.uint32)
        if counts.any():
            for part, own in enumerate(counts.reshape(parts, -1)):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["part", "counts"])

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        for part, total in totals.items():
            bits = np.packbits(total >= 2 * total.mean() + least)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["part", "bits"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary")
    flags = np.zeros((parts, SLOTS // parts // 8), np.uint8)
    for row in counted.repartition("part").mapInArrow(flag, "part int, bits binary").collect():
        flags[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return flags.ravel()


def candidate_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) such that all similar sets are connected, directly or not.

    A set is named by the upper half of its first key; sets that share it are candidates together.
    """
    blocks, classes, flags = block_count(docs), SizeClasses(percent), common_shingles(docs, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(flags).astype(bool)
        for batch in batches:
            held, count = [], 0
            for grams in _sets(batch.column("text"), words):
                if len(grams):
                    signed = classes.signatures(grams, common)
                    entries = np.empty(len(signed), ENTRY)
                    entries["signature"], entries["node"] = signed, _set_key(grams)[0] >> 32
                    held.append(entries)
                    count += len(signed)
                if count > 500_000:
                    yield send(held)
                    held, count = [], 0
            if held:
                yield send(held)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        entries, links = _stars(np.concatenate(held))
        packed = _packed(entries)
        block = block_of(entries["signature"], blocks)
        edges = np.searchsorted(block, np.arange(blocks + 1))
        used = np.flatnonzero(edges[1:] > edges[:-1])
        raw = [packed[edges[k] : edges[k + 1]].tobytes() for k in used]
        known = [links.tobytes() if k == 0 else b"" for k in range(len(used))]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(raw, pa.binary()), pa.array(known, pa.binary())], ["block", "entries", "links"])

    def link(block: pa.Table) -> Iterator[pa.RecordBatch]:
        entries = _unpacked(np.frombuffer(b"".join(block["entries"].to_pylist()), SENT_ENTRY))
        known = np.frombuffer(b"".join(block["links"].to_pylist()), "<u8")
        links = np.concatenate((known, _stars(entries)[1]))
        ends = (links >> np.uint64(32), links & np.uint64(0xFFFFFFFF))
        yield pa.RecordBatch.from_arrays([pa.array(end.view(np.int64)) for end in ends], ["a", "b"])

    signed = docs.select("text").mapInArrow(sign, "block int, entries binary, links binary")
    return map_groups(signed, "block", link, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common members of every two sets: the product of the incidence matrix with its transpose.

    Members of one set only are dropped.  Columns with few entries add their
    pairs, the others are multiplied in dense blocks.
    """
    n = len(sets)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    times = np.diff(np.append(first, len(grams)))
    column, often = np.repeat(np.arange(len(first)), times), np.repeat(times, times)
    few = (often > 1) & (often <= SPARSE)
    who, where = owner[few], column[few]
    product = np.zeros(n * n, dtype=np.int64)
    for step in range(1, SPARSE):
        same = where[step:] == where[:-step]
        if not same.any():
            break
        product += np.bincount((who[:-step][same] * n + who[step:][same]), minlength=n * n)
    product = product.reshape(n, n)
    product += product.T
    dense = np.flatnonzero(times > SPARSE)
    for k in range(0, len(dense), 2048):
        part = dense[k : k + 2048]
        matrix = np.zeros((len(part), n), dtype=np.float32)
        for row, c in enumerate(part):
            matrix[row, owner[first[c] : first[c] + times[c]]] = 1
        product += (matrix.T @ matrix).astype(np.int64)
    return product


def _linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """Which texts of a block pair are similar; texts of the same side are compared in another block pair."""
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if sides.any():
        similar &= sides[:, None] != sides[None, :]
    np.fill_diagonal(similar, False)
    return similar


def _smallest_reachable(similar: np.ndarray) -> np.ndarray:
    labels, numbers = np.arange(len(similar)), np.arange(len(similar))
    while True:
        near = np.minimum(labels, np.where(similar, labels[None, :], len(labels)).min(axis=1))
        near = near[near]
        if (near == labels).all():
            return labels
        labels = near


def block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each candidate component into pairs of blocks to be compared.

    A component that fits one block is compared at once.  A larger one is cut by
    set size into bands, so that only sets of the same or the next band can be
    similar, and the bands into blocks of bounded text.  Adds ``pair``, ``side`` and
    ``whole`` (the pair is the entire component).
    """
    step = math.log(100 / percent)
    banded = members.withColumn("band", F.floor(F.log("n_shingles") / F.lit(step)).cast("int"))
    parts = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int")
    whole = members.groupBy("component").agg(parts.alias("blocks"))
    large = whole.where("blocks > 1").select("component")
    bands = banded.join(large, "component", "left_semi").groupBy("component", "band").agg(parts.alias("parts"))
    bands = bands.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "parts"))).alias("bands"))
    placed = banded.join(bands, "component", "left")
    own = F.pmod(F.xxhash64("representative"), F.element_at("bands", F.col("band"))).cast("int")
    code = lambda band, part: F.struct(band.alias("band"), part.alias("part"))
    partners = F.flatten(
        F.transform(
            F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1), lambda b: F.map_contains_key("bands", b)),
            lambda b: F.transform(F.sequence(F.lit(0), F.element_at("bands", b) - 1), lambda k: code(b, k)),
        )
    )
    placed = placed.withColumn("own", F.when(F.col("bands").isNotNull(), code(F.col("band"), own)))
    placed = placed.withColumn("partner", F.explode(F.when(F.col("bands").isNull(), F.array(F.lit(None).cast("struct<band:int,part:int>"))).otherwise(partners)))
    low, high = F.least("own", "partner"), F.greatest("own", "partner")
    return placed.select(
        "representative", "copies", F.xxhash64("component", low, high).alias("pair"),
        F.when(F.col("own") < F.col("partner"), 1).when(F.col("own") > F.col("partner"), 2).otherwise(0).alias("side"),
        F.col("bands").isNull().alias("whole"),
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    The join is exact.  Documents of equal sets are one representative with
    copies.  Representatives that may be similar are connected through equal
    pieces of their sets, rare shingles first; within each such component, the product of the
    document by n-gram matrix with its transpose, taken in blocks, gives the
    overlap of every two documents whose sizes allow a link.  Blocks return how
    documents are connected and how many links each has, never the pairs.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable by links) and n_links (documents linked with it, copies
    included).  A null text, or one without words, has no shingles and no links.
    Rows that share a doc_id are versions of one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(g), *_set_key(g)) for g in _sets(batch.column("text"), words)]
            sizes, low, high = np.array(sets, dtype=np.uint64).reshape(-1, 3).T.astype(np.uint64).copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x.view(np.int64)) for x in (sizes, low, high))], ["doc_id", "n_shingles", "node", "check"]
            )

    described = texts.mapInArrow(describe, "doc_id long, n_shingles long, node long, check long")
    rows = materialize(described.withColumn("run", F.spark_partition_id()), "shingle-sets")
    key = ["node", "check"]
    distinct = rows.where("n_shingles > 0").groupBy(*key, "n_shingles").agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
    near = connected_components(candidate_links(texts, words, percent))
    near = near.union(near.select("component", "component").distinct()).withColumnRenamed("node", "upper")
    members = materialize(distinct.withColumn("upper", F.shiftrightunsigned("node", 32)).join(near, "upper").drop("upper"), "candidates")

    def compare(pair: pa.Table) -> Iterator[pa.RecordBatch]:
        sets = [g for chunk in pair["text"].chunks for g in _sets(chunk, words)]
        ids, copies, sides = (pair[c].to_numpy() for c in ("doc_id", "copies", "side"))
        order = np.argsort(ids, kind="stable")
        similar = _linked([sets[i] for i in order], sides[order], percent)
        linked = np.flatnonzero(similar.any(axis=1))
        ids, leaders, links = ids[order], _smallest_reachable(similar), similar @ copies[order]
        whole = np.full(len(ids), pair["whole"][0].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, ids[leaders], links, whole)], ["a", "b", "links", "whole"])

    # only texts to be compared are moved
    compared = texts.where(membership(members.select("representative"))(F.col("doc_id")))
    pairs = compared.join(block_pairs(members, percent).withColumnRenamed("representative", "doc_id").hint("merge"), "doc_id")
    found = materialize(map_groups(pairs, "pair", compare, "a long, b long, links long, whole boolean"), "similar")
    joined = connected_components(found.where("not whole"))
    joined = joined.union(joined.select("component", "component").distinct()).union(found.where("whole").select("a", "b"))
    joined = joined.withColumnRenamed("node", "representative")
    links = found.groupBy(F.col("a").alias("representative")).agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "representative", "left").join(joined, "representative", "left").where("copies > 1 or links is not null")
    classes = classes.select(*key, F.coalesce("component", "representative").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return to_members(rows, classes, key).select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
    )
