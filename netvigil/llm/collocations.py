"""Word phrases that stick together, found best first in a tree of phrases.

The tree grows from words to pairs to triples.  A phrase occurs at most as often
as each phrase inside it, so the counts of short phrases bound the scores of
longer ones, and only pairs whose bound can still reach the result are extended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.llm.text_arrays import mix, running_hash, slices, text_buffers
from netvigil.llm.word_ids import byte_set, spans
from netvigil.sources.tables import materialize

PIECE_ENDS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
SLICE_BYTES = 4 << 20
MARKS = 1 << 26
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SCALE = 1_000_000
EXACT = "decimal(15,0)"  # wide enough for counts, and for exact products of two of them

# language number, text and count of each distinct phrase
Phrases = tuple[np.ndarray, pa.Array, np.ndarray]


def distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of numbers below 2^31, the pair of each row, and the size of each pair."""
    pairs, rows, times = np.unique(first << 32 | second, return_inverse=True, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, rows, times


def string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = text_buffers(strings)
    parts = [
        running_hash(data[offsets[a] : offsets[b]])(offsets[a:b] - offsets[a], np.diff(offsets[a : b + 1])) for a, b in slices(offsets)
    ]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def places(languages: pa.Array, language: np.ndarray, phrases: pa.Array) -> np.ndarray:
    """The place of each phrase among ``MARKS``; ``language`` numbers ``languages``."""
    own = mix(string_hashes(languages))[language]
    return (mix(string_hashes(phrases) + own) & np.uint64(MARKS - 1)).astype(np.int64)


def marked(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases`` as bits: a set of fixed size that may hold a phrase too many, but misses none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            found = places(lang.dictionary, lang.indices.to_numpy(), batch.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(found >> 3), pa.array(1 << (found & 7))], ["byte", "bit"])

    cells = phrases.select("lang", "phrase").mapInArrow(find, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits"))
    bits, rows = np.zeros(MARKS // 8, dtype=np.uint8), cells.toArrow()
    bits[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return bits


class Words:
    """The words of some texts in reading order, numbered alike where language and word are equal."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array, language: np.ndarray):
        found = spans(data, offsets, PIECE_ENDS + SPACES)
        self.languages = languages
        self.language, names, self.ids, self.times = distinct(language[found.text], found.ids)
        self.texts = found.names.take(pa.array(names))
        piece = np.searchsorted(np.flatnonzero(byte_set(PIECE_ENDS)[data]), found.starts)
        self.joined = np.flatnonzero((piece[1:] == piece[:-1]) & (found.text[1:] == found.text[:-1]))

    def among(self, bits: np.ndarray, language: np.ndarray, phrases: pa.Array) -> np.ndarray:
        found = places(self.languages, language, phrases)
        return (bits[found >> 3] >> (found & 7) & 1).astype(bool)

    def single(self) -> Phrases:
        return self.language, self.texts, self.times

    def pairs(self, frequent: np.ndarray) -> Phrases:
        """Pairs of two frequent words."""
        known = self.among(frequent, self.language, self.texts)[self.ids]
        at = self.joined[known[self.joined] & known[self.joined + 1]]
        first, second, _, times = distinct(self.ids[at], self.ids[at + 1])
        return self.language[first], self.phrases(first, second), times

    def triples(self, frequent: np.ndarray, extended: np.ndarray) -> Phrases:
        """Triples of two frequent pairs, at least one of which is to be extended."""
        first, second, rows, _ = distinct(self.ids[self.joined], self.ids[self.joined + 1])
        texts = self.phrases(first, second)
        known, chosen = (self.among(bits, self.language[first], texts) for bits in (frequent, extended))
        next_too = np.flatnonzero(self.joined[1:] == self.joined[:-1] + 1)
        left, right = rows[next_too], rows[next_too + 1]
        kept = known[left] & known[right] & (chosen[left] | chosen[right])
        pair, third, _, times = distinct(left[kept], self.ids[self.joined[next_too[kept]] + 2])
        return self.language[first[pair]], pc.binary_join_element_wise(texts.take(pa.array(pair)), self.texts.take(pa.array(third)), " "), times

    def phrases(self, first: np.ndarray, second: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(self.texts.take(pa.array(first)), self.texts.take(pa.array(second)), " ")


def count_phrases(texts: DataFrame, phrases: Callable[..., Phrases], *marks: np.ndarray) -> DataFrame:
    """Total the ``phrases`` of all texts: lang, phrase and n."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            data, offsets = text_buffers(batch.column("text"))
            for a, b in slices(offsets, SLICE_BYTES):
                own = lang.indices.to_numpy()[a:b].astype(np.int64)
                words = Words(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], lang.dictionary, own)
                language, found, times = phrases(words, *shared.value)
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(language)), found, pa.array(times)], ["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def millionths(counts: tuple[str, str], of: tuple[str, str]) -> Column:
    """The product of two counts over the product of two others, in millionths, rounded down."""
    (a, b), (c, d) = ([F.col(name).cast(EXACT) for name in names] for names in (counts, of))
    return F.call_function("div", a * b * F.lit(SCALE).cast("decimal(7,0)"), c * d)


def with_count(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Add the count of ``part``, a phrase inside each phrase, as ``name``."""
    return phrases.withColumn("part", part).join(counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name)), ["lang", "part"]).drop("part")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50, language: str = "lang") -> DataFrame:
    """List the ``top`` best phrases of two or three words of every language.

    Words are lower-cased (A-Z) and phrases end at punctuation and line ends.  A
    phrase that occurs a >= ``least`` times, cut into two parts that occur l and
    r times, scores a * a / (l * r) in millionths; its lowest cut counts.  A pair
    is left out if one triple around it has ``share`` percent of its count.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score,
    best first, then by a and phrase.

    The search keeps for each language the score that a phrase must reach.  It
    starts at the score of the pair at rank 2 * ``top``.  Pairs whose bound, a / l
    of the pair, lies below can neither reach it nor begin a triple that does, so
    only the others are extended.  If the phrase at rank ``top`` then stays below,
    its score is the next one to reach, and that search settles the language.

    A null text has no words, a null language is ``und``, and equal rows count
    each.  Texts are read in slices of about ``SLICE_BYTES``; a longer text is a
    slice of its own.
    """
    texts = docs.select(
        F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    words = materialize(count_phrases(texts, Words.single), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)

    frequent = marked(words)
    pairs = materialize(count_phrases(texts, Words.pairs, frequent).where(F.col("n") >= least), "pairs")
    frequent = marked(pairs)
    pairs = with_count(with_count(pairs, words, first, "l"), words, last, "r")
    pairs = pairs.withColumns({"score": millionths(("n", "n"), ("l", "r")), "bound": millionths(("n", "n"), ("l", "n"))})
    pairs = materialize(pairs, "scored-pairs")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    at_rank = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2 * top)
    reach = at_rank.groupBy("lang").agg(F.when(F.count("*") == 2 * top, F.min("score")).otherwise(0).alias("reach"))
    reach = materialize(reach, "reach")
    settled = []
    while not reach.isEmpty():
        extended = pairs.join(reach, "lang").where("bound >= reach").drop("bound", "reach")
        triples = materialize(count_phrases(texts, Words.triples, frequent, marked(extended)).where(F.col("n") >= least), "triples")
        begin = F.substring_index("phrase", " ", 2)
        end = F.substring_index("phrase", " ", -2)
        around = triples.select("lang", F.explode(F.array(begin, end)).alias("phrase"), "n")
        around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
        alone = extended.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {share} * n"))

        cuts = with_count(with_count(triples, words, first, "l1"), pairs, end, "r1")
        cuts = with_count(with_count(cuts, pairs, begin, "l2"), words, last, "r2")
        cut = F.least(*[F.struct(millionths(("n", "n"), (f"l{k}", f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
        cuts = cuts.withColumn("cut", cut).select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")
        found = alone.drop("around").unionByName(cuts)
        found = materialize(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top), "phrases")
        lowest_found = found.groupBy("lang").agg(F.when(F.count("*") == top, F.min("score")).otherwise(0).alias("next"))
        state = materialize(reach.join(lowest_found, "lang", "left").na.fill(0, ["next"]), "reach")
        settled.append(found.join(state.where("next >= reach"), "lang", "left_semi"))
        reach = state.where("next < reach").select("lang", F.col("next").alias("reach"))

    if not settled:
        return _listed(pairs.withColumn("rank", F.lit(1)), totals)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return _listed(result, totals)


def _listed(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    return phrases.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
