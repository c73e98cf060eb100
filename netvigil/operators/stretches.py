"""Rows of a key cut into stretches wherever nothing happens for long enough.

A key's rows are dealt to tasks by time range, so a key that holds a third of
all rows is shared by as many tasks as it has ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.sources.tables import materialize


def with_stretch(rows: DataFrame, key: str, time: str, gap: int, span: int, row_id: str) -> DataFrame:
    """Add ``stretch``: the ``time`` of the first row since the last pause of at least ``gap``.

    ``span`` is the length of the time ranges.  Of rows equal in ``key``, ``time``
    and ``row_id``, one stays.
    """
    rows = rows.withColumn("__range", F.floor(F.col(time) / span))
    inside = Window.partitionBy(key, "__range").orderBy(time, row_id)
    before = F.lag(F.struct(time, row_id)).over(inside)
    rows = rows.withColumn("__before", before).where(~F.col("__before").eqNullSafe(F.struct(time, row_id)))
    rows = rows.withColumn("__begin", F.when(F.col(time) - F.col(f"__before.{time}") >= gap, F.col(time)))
    ranges = rows.groupBy(key, "__range").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.max("__begin").alias("begin"))
    in_order = Window.partitionBy(key).orderBy("__range")
    pause = F.col("first") - F.lag("last").over(in_order)
    ranges = ranges.withColumn("own", F.when(pause.isNull() | (pause >= gap), F.col("first")))
    latest = F.last(F.coalesce("begin", "own"), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(key, "__range", F.coalesce("own", latest).alias("__open"))
    running = F.max("__begin").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(ranges, [key, "__range"]).withColumn("stretch", F.coalesce(running, "__open")).drop("__range", "__before", "__begin", "__open")


def folded(rows: DataFrame, key: str, needs_fold: Column, simple: Column, order: list[str], step, result: str) -> DataFrame:
    """Add ``result`` to rows that have a ``stretch``.

    It is ``simple`` except in stretches for which the aggregate ``needs_fold``
    holds; these are read in ``order`` and judged by ``step(rows, times, state)``.
    It gets a stretch piece by piece, with the first column of ``order`` as
    ``times``, and returns the results and the state to go on with (None at first).
    """
    rows = materialize(rows, "stretches")
    hard = rows.groupBy(key, "stretch").agg(needs_fold.alias("hard")).where("hard").select(key, "stretch")
    easy = rows.join(hard, [key, "stretch"], "left_anti").withColumn(result, simple)
    kind = easy.schema[result].dataType

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(order[0]).to_numpy(zero_copy_only=False)
            keys = list(zip(batch.column(key).to_pylist(), batch.column("stretch").to_pylist()))
            edges = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            found = []
            for a, b in zip(edges[:-1], edges[1:]):
                if keys[a] != current:
                    current, state = keys[a], None
                part, state = step(batch.slice(a, b - a), values[a:b], state)
                found.append(part)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, result])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.join(hard, [key, "stretch"], "left_semi").select(rows.columns).repartition(key, "stretch").sortWithinPartitions(key, "stretch", *order)
    return easy.unionByName(dealt.mapInArrow(fold, f"{fields}, {result} {kind.simpleString()}"))
