"""Language identification by mixture inference over byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.samples import labelled_trigrams
from netvigil.llm.text_arrays import NO_TRIGRAM, byte_trigrams, slices, text_buffers

UNDETERMINED = "und"
BLOCK = 48


class LanguageModel:
    """Trigram log-likelihoods of each language, and the mixtures that explain a text."""

    def __init__(self, samples: dict[str, list[tuple[np.ndarray, np.ndarray]]], smoothing: float = 0.3):
        self.languages = sorted(samples)
        counts = np.full((NO_TRIGRAM, len(self.languages)), smoothing)
        for k, language in enumerate(self.languages):
            for codes, times in samples[language]:
                counts[codes, k] += times
        # neighbouring trigrams share two of three bytes, so each counts a third
        table = np.log(counts / counts.sum(axis=0)) / 3
        self.table = np.vstack([table, np.zeros(len(self.languages))]).astype(np.float32)

    def block_likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood per language of each block of bytes, and the first block of each text."""
        blocks = -(-np.diff(offsets) // BLOCK)
        first = np.concatenate(([0], np.cumsum(blocks)))
        within = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
        starts = np.repeat(offsets[:-1], blocks) + within * BLOCK
        codes = byte_trigrams(data, offsets)
        likelihoods = np.empty((first[-1], len(self.languages)))
        for k in range(len(self.languages)):
            if len(starts):
                likelihoods[:, k] = np.add.reduceat(self.table[:, k][codes], starts, dtype=np.float64)
        return likelihoods, first

    @staticmethod
    def mixture(likelihoods: np.ndarray, steps: int = 25) -> tuple[float, np.ndarray]:
        """Expectation-maximisation of the language proportions of one text's blocks."""
        top = likelihoods.max(axis=1, keepdims=True)
        scaled = np.exp(likelihoods - top)
        shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
        for _ in range(steps):
            joint = scaled * shares
            shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return float((np.log((scaled * shares).sum(axis=1)) + top[:, 0]).sum()), shares

    def explain(self, likelihoods: np.ndarray, penalty: float) -> tuple[list[int], np.ndarray]:
        """The languages of one text and their proportions; a further language must earn ``penalty``."""
        totals = likelihoods.sum(axis=0)
        chosen, best, shares = [int(totals.argmax())], float(totals.max()), np.ones(1)
        while len(chosen) < len(self.languages):
            others = [k for k in range(len(self.languages)) if k not in chosen]
            tried = [(self.mixture(likelihoods[:, [*chosen, k]]), k) for k in others]
            (value, new), k = max(tried, key=lambda t: t[0][0])
            if value - best <= penalty:
                break
            chosen, best, shares = [*chosen, k], value, new
        return chosen, shares

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Main language of each text, and its share of the text times its odds against the runner-up."""
        if not self.languages:
            return [UNDETERMINED] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
        likelihoods, first = self.block_likelihoods(data, offsets)
        names, scores = [], np.zeros(len(offsets) - 1)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            own = likelihoods[a:b]
            totals = own.sum(axis=0)
            penalty = 2 + np.log(b - a + 1)
            k, share = int(totals.argmax()), 1.0
            # no mixture beats the best language of every block, so most texts are settled here
            if own.max(axis=1).sum() - totals[k] > penalty:
                chosen, shares = self.explain(own, penalty)
                k, share = chosen[int(shares.argmax())], float(shares.max())
            gap = totals[k] - np.delete(totals, k).max() if len(totals) > 1 else np.inf
            names.append(self.languages[k])
            scores[i] = share if share < 1 else 1 / (1 + np.exp(-min(gap, 50)))
        return names, scores


def fit_languages(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit the trigram model on about ``per_language`` texts of each non-null ``lang``."""
    return LanguageModel(labelled_trigrams(docs.select("doc_id", "text", F.col("lang").alias("label")), per_language))


def main_language(model: LanguageModel, text: str = "text") -> Column:
    """The main language of a whole text, as a struct of lang_pred and score (0 to 1).

    A text is a mixture of languages over blocks of 48 bytes.  Its proportions
    are found by expectation-maximisation, and a language joins the mixture only
    if it raises the likelihood by more than a penalty that grows with the text.
    A text that is null, empty or without any letter is ``und`` with score 0, and
    so is every text if the model has learned no language.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            data, offsets = text_buffers(column)
            names, scores = [], [np.zeros(0)]
            for a, b in slices(offsets):
                name, score = shared.value.predict(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                names += name
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(lettered, predict(F.when(lettered, F.col(text)))).otherwise(nothing)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: doc_id, lang_pred and score as ``main_language`` gives them."""
    return docs.select("doc_id", main_language(model).alias("found")).select("doc_id", "found.lang_pred", "found.score")
