"""Phrase collocations against counting every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from netvigil.llm.collocations import collocations


def counted_by_brute_force(docs, top, least, share):
    counts = defaultdict(Counter)
    for row in docs.select("lang", "text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[row["lang"] or "und"].update(zip(*[words[k:] for k in range(size)]))
    result = []
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        inside = {p for t, times in f.items() if len(t) == 3 and times >= least for p in (t[:2], t[1:]) if 100 * times >= share * f[p]}
        phrases = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in inside:
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, l, r = min(((1_000_000 * a * a // (l * r), l, r) for l, r in cuts), key=lambda cut: cut[0])
                phrases.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize("top, least, share", [(2000, 10, 50), (30, 3, 50), (5, 2, 90)])
def test_equal_brute_force(spark, sf001, top, least, share):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = sorted(tuple(row) for row in collocations(docs, top, least, share).collect())
    assert found == counted_by_brute_force(docs, top, least, share)


def test_odd_rows(spark, odd_docs, no_docs, odd_dir):
    for docs in (odd_docs, spark.read.parquet(f"{odd_dir}/documents.parquet")):
        found = sorted(tuple(row) for row in collocations(docs, 10, 2).collect())
        assert found == counted_by_brute_force(docs, 10, 2, 50)
    assert collocations(no_docs).count() == 0


def test_ties_go_by_count_then_phrase(spark):
    """Made-up texts in which four pairs always stand together, two of them more often."""
    texts = ["b b2, a a2, d d2"] * 2 + ["é é2, d d2"] * 2
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    found = [(row["phrase"], row["a"], row["score"]) for row in collocations(docs, 3, 2).orderBy("rank").collect()]
    assert found == [("d d2", 4, 1_000_000), ("a a2", 2, 1_000_000), ("b b2", 2, 1_000_000)]
