"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000
MARKS = 1 << 25
MARK_PARTS = 64


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def spread_key(*columns: str, seed: int = 0) -> Column:
    """A reproducible number from 0 up to 2^62, evenly spread over the rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), 2)


def to_members(rows: DataFrame, groups: DataFrame, key: Sequence[str], run: str = "run") -> DataFrame:
    """Left-join group values to the rows of each group, however large a group is.

    The values go first to the runs that hold rows of a group, then to the rows
    of each run, so no task receives more of a group than one run had.
    """
    key = list(key)
    per_run = rows.select(*key, run).distinct().join(groups, key)
    return rows.join(per_run, [*key, run], "left")


def running_total(rows: DataFrame, groups: DataFrame, group: str, key: str, weight: str) -> DataFrame:
    """Add ``before``: the weight of the rows of the same group that precede a row by ``key``.

    ``groups`` has one row per ``group`` value with its ``n_rows`` and any columns
    to carry along.  Each group is cut into ranges of ``key`` (made by
    ``spread_key``) of about ``ROWS_PER_BUCKET`` rows; the totals of the ranges
    are summed first, then the rows inside each range, so a group that holds
    most of the data is shared among as many tasks as its size asks for.
    """
    salts = 16
    spread = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    left = rows.withColumn("_salt", F.pmod(F.col(key), F.lit(salts)).cast("int")).alias("l")
    same = F.col(f"l.{group}").eqNullSafe(F.col(f"r.{group}")) & (F.col("l._salt") == F.col("r._salt"))
    carried = [F.col(f"r.{c}") for c in groups.columns if c != group]
    dealt = (
        left.join(spread.alias("r"), same)
        .select(*[F.col(f"l.{c}") for c in rows.columns], *carried)
        .withColumn("_buckets", F.ceil(F.col("n_rows") / F.lit(ROWS_PER_BUCKET)))
        .withColumn("_bucket", F.shiftright(F.shiftright(F.col(key), 31) * F.col("_buckets"), 31))
    )
    # null groups get a stand-in, so that joins and windows treat them alike
    dealt = dealt.withColumn("_group", F.struct(F.col(group).isNull().alias("none"), F.col(group).alias("value")))
    dealt = dealt.withColumn("_group", F.xxhash64("_group.none", "_group.value"))
    ranges = dealt.groupBy("_group", "_bucket").agg(F.sum(weight).alias("_weight"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_group", "_bucket", F.coalesce(F.sum("_weight").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_group", "_bucket").orderBy(key, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(ranges, ["_group", "_bucket"])
        .withColumn("before", F.col("_start") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .drop("_group", "_bucket", "_buckets", "_start")
    )


def block_count(rows: DataFrame) -> int:
    """Blocks to deal hashed entries into: a few for each shuffle partition, so it follows the configured size of a task."""
    return 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each 64-bit hash; higher hashes have higher blocks."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``function`` with the rows of each ``key``; a task holds one group at a time."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if held and held[-1].column(key)[0].as_py() != keys[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield pa.Table.from_batches(held)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            yield from function(group)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def membership(ids: DataFrame) -> Callable[[Column], Column]:
    """A test whether a value may be in the one column of ``ids``: it passes a few others, but misses none.

    Use it to leave most rows where they are before a join with ``ids``.  The ids
    are marked in a bit set of fixed size, which is all that the driver receives.
    """
    size = MARKS // MARK_PARTS
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(MARKS))

    def mark(part: pa.Table) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, dtype=bool)
        for chunk in part["place"].chunks:
            bits[chunk.to_numpy() % size] = True
        yield pa.RecordBatch.from_arrays([part["part"].chunk(0)[:1], pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    places = ids.select(place(F.col(ids.columns[0])).alias("place")).distinct()
    marked = np.zeros((MARK_PARTS, size // 8), dtype=np.uint8)
    for row in map_groups(places.withColumn("part", F.expr(f"int(place div {size})")), "part", mark, "part int, bits binary").collect():
        marked[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(marked.ravel())

    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return lambda value: F.arrow_udf(test, "boolean")(place(value))
