"""Text quality by naive Bayes support vectors over byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import spread_key
from netvigil.llm.samples import SAMPLE_SEED, labelled_trigrams
from netvigil.llm.text_arrays import NO_TRIGRAM, byte_trigrams, slices, text_buffers


def log_count_ratios(good: list[np.ndarray], bad: list[np.ndarray], smoothing: float = 1.0) -> np.ndarray:
    """How much more often each trigram occurs in good texts than in bad ones, as a log ratio."""
    ratios = np.zeros(NO_TRIGRAM)
    for sign, texts in ((1, good), (-1, bad)):
        seen = np.full(NO_TRIGRAM, smoothing)
        for codes in texts:
            seen[codes] += 1
        ratios += sign * np.log(seen / seen.sum())
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 0
) -> np.ndarray:
    """Weights of a linear classifier with hinge loss; rows are (codes, values), labels -1 or 1."""
    order, weights, alphas = np.random.default_rng(seed), np.zeros(NO_TRIGRAM), np.zeros(len(rows))
    squares = np.array([values @ values for _, values in rows])
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            codes, values = rows[i]
            if squares[i] == 0:
                continue
            gradient = labels[i] * (weights[codes] @ values) - 1
            alpha = min(max(alphas[i] - gradient / squares[i], 0.0), cost)
            weights[codes] += (alpha - alphas[i]) * labels[i] * values
            alphas[i] = alpha
    return weights


def calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities (labels 0 or 1)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        fit = fit - np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * fit)
    return float(fit[0]), float(fit[1])


class QualityModel:
    """Scores a text by the distinct trigrams it contains.

    Without texts of either label there is nothing to tell them apart, and every
    text scores one half.
    """

    def __init__(self, good: list[np.ndarray], bad: list[np.ndarray]):
        self.table, self.slope, self.intercept = np.zeros((NO_TRIGRAM, 2)), 0.0, 0.0
        if not good or not bad:
            return
        # every fifth text sets the probabilities, the others the weights
        held, used = [x[::5] for x in (good, bad)], [[t for i, t in enumerate(x) if i % 5] or x for x in (good, bad)]
        ratios = log_count_ratios(*used)
        rows = [(codes, ratios[codes] / max(np.linalg.norm(ratios[codes]), 1e-9)) for x in used for codes in x]
        weights = dual_coordinate_descent(rows, np.repeat([1.0, -1.0], [len(x) for x in used]))
        self.table = np.column_stack([weights * ratios, ratios**2])
        margins = np.array([self.margin(codes) for x in held for codes in x])
        self.slope, self.intercept = calibration(margins, np.repeat([1.0, 0.0], [len(x) for x in held]))

    def margin(self, codes: np.ndarray) -> float:
        value, square = self.table[codes].sum(axis=0)
        return value / max(np.sqrt(square), 1e-9)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        codes = byte_trigrams(data, offsets)
        seen = np.zeros(NO_TRIGRAM + 1, dtype=bool)
        margins = np.zeros(len(offsets) - 1)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            seen[codes[a:b]] = True
            margins[i] = self.margin(np.flatnonzero(seen[:-1]))
            seen[codes[a:b]] = False
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit on about ``per_class`` texts of either label; ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1).

    The texts are chosen from ``labels`` alone, by a hash of doc_id, and only these
    few thousand identifiers are sent to the scan of ``docs``; no text is shuffled.
    A document labelled twice counts for each label row.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = known.agg(*[F.count_if(F.col("label") == label).alias(str(label)) for label in (0, 1)]).first()
    draw = spread_key("doc_id", seed=SAMPLE_SEED) / float(1 << 62)
    chosen = known.where(draw < F.when(F.col("label") == 1, per_class / max(sizes["1"], 1)).otherwise(per_class / max(sizes["0"], 1)))
    samples = labelled_trigrams(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), per_class)
    good, bad = ([codes for codes, _ in samples.get(label, [])] for label in ("1", "0"))
    return QualityModel(good, bad)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and score, the probability of label 1.

    A null or empty text has no trigram and gets the score of a text that says
    nothing for either label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            parts = [shared.value.scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *parts]))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
