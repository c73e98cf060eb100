"""Rules on the shape of a text, with cutoffs that labelled documents certify."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import spread_key
from netvigil.llm.text_arrays import slices, text_buffers
from netvigil.llm.word_ids import SPACES, byte_set, pair_ids, spans
from netvigil.sources.tables import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_STEPS = (1, 2, 4)  # joining a span of words with the next one doubles it: windows of eight words
SLICE_BYTES = 8 << 20
FIGURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# A text is rejected when one of these values exceeds its cutoff.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "short_words": "-word_chars / greatest(n_words, 1)",
}
# Shares of good texts that a single rule may reject, from lenient to strict.
LEVELS = (0.0, 0.0005, 0.001, 0.0025, 0.005)


def words_in_repeats(text: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which words lie in an eight-word window that their text holds more than once."""
    size = 2 * WINDOW_STEPS[-1]
    if len(ids) < size:
        return np.zeros(len(ids), dtype=bool)
    windows = pair_ids(text, ids)
    for step in WINDOW_STEPS:
        windows = pair_ids(windows[:-step], windows[step:])
    whole = text[: len(windows)] == text[size - 1 :]
    times = np.bincount(windows[whole], minlength=len(windows))
    starts = np.flatnonzero(whole & (times[windows] > 1))
    depth = np.bincount(starts, minlength=len(ids) + 1) - np.bincount(starts + size, minlength=len(ids) + 1)
    return np.cumsum(depth[:-1]) > 0


def figures_of_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``FIGURES`` of each text; ``offsets`` are relative to ``data``."""
    rows = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(offsets, np.flatnonzero(flags), side="right") - 1, minlength=rows)

    words, lines = spans(data, offsets), spans(data, offsets, b"\n")
    with_word = np.zeros(len(lines.starts), dtype=bool)
    with_word[np.searchsorted(lines.starts, words.starts, side="right") - 1] = True
    n_lines = np.bincount(lines.text[with_word], minlength=rows)
    distinct = np.unique(lines.text[with_word] << 32 | lines.ids[with_word]) >> 32
    return [
        np.bincount(words.text, minlength=rows),
        per_text(~byte_set(SPACES)[data] & ((data & 0xC0) != 0x80)),
        per_text(byte_set(SYMBOLS)[data]),
        n_lines,
        n_lines - np.bincount(distinct, minlength=rows),
        np.bincount(words.text[words_in_repeats(words.text, words.ids)], minlength=rows),
    ]


def text_figures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Count words, their characters, symbols, lines and repeats in every whole text.

    Returns doc_id, ``stratum`` and ``FIGURES``, one row per input row.  A null
    text counts as empty.  A line counts if it has a word; it is repeated if an
    earlier line of its text is equal.  Texts are read in slices of about
    ``SLICE_BYTES``; a longer text is a slice of its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in slices(offsets, SLICE_BYTES):
                found = figures_of_slice(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                own = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("stratum"), *[pa.array(x, pa.int64()) for x in found]],
                    ["doc_id", "stratum", *FIGURES],
                )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("und")).alias("stratum"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(count, "doc_id long, stratum string, " + ", ".join(f"{name} long" for name in FIGURES))


def chance_of_at_most(errors: int, trials: int, risk: float) -> float:
    """The exact binomial probability of ``errors`` or fewer in ``trials`` when each has probability ``risk``."""
    if errors >= trials * risk:
        return 1.0  # an upper bound that certifies nothing
    log_term = math.lgamma(trials + 1) - math.lgamma(errors + 1) - math.lgamma(trials - errors + 1)
    term = math.exp(log_term + errors * math.log(risk) + (trials - errors) * math.log1p(-risk))
    total = 0.0
    for k in range(errors, -1, -1):
        total += term
        term *= k * (1 - risk) / ((trials - k + 1) * risk)
        if term < total * 1e-17:
            break
    return total


def certified_cutoffs(good: DataFrame, risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """For each stratum the strictest cutoffs that reject at most ``risk`` of its good texts.

    ``good`` has doc_id, stratum and the ``MEASURES`` of texts labelled as good.
    One half of them, by a hash of doc_id, proposes a set of cutoffs for every
    level of ``LEVELS``; the other half tests each set as a whole.  A set passes
    if the exact binomial bound on its share of rejected good texts holds, with
    ``doubt`` shared among all sets of all strata (Bonferroni).  So the chance
    that any stratum loses more than ``risk`` of its good texts is at most
    ``doubt``.  A stratum with too few good texts has no row.
    """
    good = good.withColumn("tests", spread_key("doc_id", seed=13) % 2 == 1)
    shares = F.array(*[F.lit(1 - level) for level in LEVELS])
    proposed = good.where("not tests").groupBy("stratum").agg(
        *[F.percentile_approx(name, shares, 100_000).alias(name) for name in MEASURES]
    )
    # written first: Spark then knows the size of these few rows and need not gather a stratum in one task
    sets = materialize(proposed.select("stratum", F.posexplode(F.arrays_zip(*MEASURES)).alias("level", "cutoffs")), "proposed")
    rejected = F.greatest(*[(F.col(name) > F.col(f"cutoffs.{name}")).cast("int") for name in MEASURES])
    tested = good.where("tests").join(sets, "stratum").groupBy("stratum", "level").agg(
        F.first("cutoffs").alias("cutoffs"), F.sum(rejected).alias("errors"), F.count("*").alias("trials")
    )
    n_tests = tested.agg(F.count("*").alias("n_tests"))

    @F.pandas_udf("double")
    def chance(errors: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_most(int(k), int(n), risk) for k, n in zip(errors, trials)], dtype=float)

    passed = tested.crossJoin(F.broadcast(n_tests)).where(chance("errors", "trials") * F.col("n_tests") <= doubt)
    return passed.groupBy("stratum").agg(F.max_by("cutoffs", "level").alias("cutoffs"))


def judge_texts(docs: DataFrame, labels: DataFrame, base_failed: str, stratum: str = "lang", **limits: float) -> DataFrame:
    """Judge every text by ``base_failed``, a condition on ``FIGURES``, then by the certified cutoffs of its stratum.

    ``labels`` has doc_id and quality (1: good).  A document labelled twice
    counts as good if one label says so.  Returns doc_id, stratum, ``FIGURES``,
    base_failed and kept, one row per input row.  Texts that pass ``base_failed``
    stay where nothing is certified: without labels, or in small strata.
    """
    figures = materialize(text_figures(docs, stratum).withColumn("base_failed", F.expr(base_failed)), "figures")
    measured = figures.withColumns({name: F.expr(rule) for name, rule in MEASURES.items()})
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id")
    cutoffs = certified_cutoffs(measured.where("not base_failed").join(good, "doc_id"), **limits)
    exceeded = F.greatest(*[F.col(name) > F.col(f"cutoffs.{name}") for name in MEASURES])
    judged = measured.join(materialize(cutoffs, "cutoffs"), "stratum", "left")
    return judged.select(
        *figures.columns, (~F.col("base_failed") & ~F.coalesce(exceeded, F.lit(False))).alias("kept")
    )
