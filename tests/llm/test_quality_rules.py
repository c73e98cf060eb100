"""Text figures against plain Python, and cutoffs against exact binomial sums."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from netvigil.llm import quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def plain_figures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def test_figures_equal_plain_python(spark, sf001, odd_docs, no_docs):
    made_up = ["a b c d e f g h " * 3, "x " * 9, "one\n\none\r\none\n \none", "é|é é <é>\vz", "a b c d e f g h i\na b c d e f g h"]
    extra = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "doc_id long, text string").withColumn("lang", F.lit("en"))
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_docs, extra):
        texts = sorted((r["doc_id"], plain_figures(r["text"])) for r in docs.select("doc_id", "text").collect())
        found = quality_rules.text_figures(docs).collect()
        assert sorted((r["doc_id"], tuple(r[name] for name in quality_rules.FIGURES)) for r in found) == texts
    assert quality_rules.text_figures(no_docs).count() == 0


@pytest.mark.parametrize("errors, trials, risk", [(0, 50, 0.1), (3, 200, 0.05), (9, 200, 0.05), (12, 1000, 0.02)])
def test_binomial_chance(errors, trials, risk):
    exact = sum(math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k) for k in range(errors + 1))
    assert quality_rules.chance_of_at_most(errors, trials, risk) == pytest.approx(exact, rel=1e-9)
    assert quality_rules.chance_of_at_most(trials, trials, risk) == 1.0


def test_cutoffs_reject_bad_texts_and_spare_good_ones(spark):
    """Made-up texts: good prose in two languages, and bad texts full of symbols; the third language is too rare to judge."""
    sizes = {"en": 2000, "fr": 1000, "de": 20}
    rows = [(i, lang, "word " * 5 + " ".join(f"w{i}x{k}" for k in range(30)), 1) for lang, n in sizes.items() for i in range(n)]
    rows += [(i, lang, " ".join(f"w{i}$$ {k}##" for k in range(30)), 0) for lang in sizes for i in range(50)]
    rows = [(n, *row[1:]) for n, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    kept = quality_rules.judge_texts(docs, docs, BASE).join(docs.select("doc_id", "lang", "quality"), "doc_id").where("kept")
    found = {(r["lang"], r["quality"]): r["count"] for r in kept.groupBy("lang", "quality").count().collect()}
    assert found.keys() == {("en", 1), ("fr", 1), ("de", 1), ("de", 0)}
    assert all(found[lang, 1] >= 0.95 * n for lang, n in sizes.items())


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs, odd_dir):
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_rules.judge_texts(odd_docs, none, BASE).collect()
    assert len(found) == odd_docs.count() and all(r["kept"] != r["base_failed"] for r in found)
    assert quality_rules.judge_texts(no_docs, none, BASE).count() == 0
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert queries.rule_abiding_documents(spark, odd_dir).count() == documents.count()
