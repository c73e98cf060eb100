"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import spread_key
from netvigil.llm.text_arrays import NO_TRIGRAM, byte_trigrams, slices, text_buffers

SAMPLE_SEED = 11


def labelled_trigrams(labelled: DataFrame, per_class: int) -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """Trigram codes and counts of about ``per_class`` texts of each class.

    ``labelled`` has doc_id, text and label.  Texts are chosen by a hash of
    doc_id, so a rerun takes the same ones.  Trigrams are counted on the
    executors; the driver receives at most 65,536 counts per chosen text.  Rows
    without label or text are left out.
    """
    rows = labelled.select("doc_id", "text", F.col("label").cast("string").alias("label")).where("label is not null and text is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_class / n))])
    chosen = rows.where(spread_key("doc_id", seed=SAMPLE_SEED) < F.element_at(shares, F.col("label")) * float(1 << 62))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            found = []
            for a, b in slices(offsets):
                own = offsets[a : b + 1] - offsets[a]
                codes = byte_trigrams(data[offsets[a] : offsets[b]], own)
                for start, end in zip(own[:-1], own[1:]):
                    code, times = np.unique(codes[start:end], return_counts=True)
                    real = code < NO_TRIGRAM
                    found.append((code[real].astype("<u2").tobytes(), times[real].astype("<u4").tobytes()))
            codes, times = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(codes, pa.binary()), pa.array(times, pa.binary())], ["label", "codes", "times"]
            )

    result: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {label: [] for label in sorted(sizes)}
    for r in chosen.select("label", "text").mapInArrow(count, "label string, codes binary, times binary").toLocalIterator():
        result[r["label"]].append((np.frombuffer(r["codes"], "<u2"), np.frombuffer(r["times"], "<u4")))
    for texts in result.values():
        texts.sort(key=lambda t: (len(t[0]), t[0].tobytes(), t[1].tobytes()))
    return result
