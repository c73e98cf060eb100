"""Corpus operators against brute force, on small tables and on odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from netvigil.llm import (
    decontamination, exact_dedup, jaccard_join, language, mixing, quality, queries, repeats, sharding, suffix_arrays,
    token_counts, url_templates,
)
from netvigil.llm.frames import membership

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").toPandas()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# exact duplicates


def test_exact_duplicates_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = sorted(con.execute(queries.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in queries.exact_duplicates(spark, sf001).collect()) == expected


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(odd_docs, "smallest").collect()}
    assert (found[2]["keep_id"], found[2]["group_size"]) == (1, 2)  # null counts as empty
    assert [found[i]["kept"] for i in (10, 11)] == [True, False]
    assert found[8]["group_size"] == 2 and found[8]["kept"]
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


# url templates


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://A.Example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/"),
        ("http://example.com", "example.com", "", None),
        ("http://b.net/es/1#t", "b.net", "/es/1", "net/es/"),
        ("http://bnet/es/1", "bnet", "/es/1", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ],
)
def test_site_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_templates.filter_urls(pages, queries.SITE_RULES).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)


def test_templates_reject_branches_that_are_mostly_blocked(spark):
    urls = [f"http://bad.org/shop/{i}" for i in range(30)] + [f"http://good.org/news/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", f"bad.org/shop/{k}") for k in range(1, 10)]
    verdicts = {r["path"] + r["host"]: r["verdict"] for r in url_templates.filter_urls(pages, rules).collect()}
    assert verdicts["/shop/0bad.org"] == "block" and verdicts["/news/0good.org"] == "allow"
    assert url_templates.filter_urls(pages.where("false"), rules).count() == 0


def in_letters(number):
    return "".join("ghijklmnop"[int(c)] for c in str(number))


def test_labelled_pages_decide_for_the_others(spark):
    """Made-up hosts: a third of the /shop/ pages are labelled, and small hosts have a section without labels."""
    urls = [f"http://large.org/shop/{'old' if i % 3 == 0 else 'new'}-{i}" for i in range(100)]
    urls += [f"http://small{h}.org/{section}/{i}" for h in range(8) for section in ("fr", "es", "de") for i in range(4)]
    rows = [(url.split("/")[2], "/" + url.split("/", 3)[3], url) for url in urls]
    blocked = lambda path: path.startswith("/shop/old") or path[:4] in ("/fr/", "/es/")
    pages = spark.createDataFrame([(h, p, "block" if blocked(p) else None) for h, p, _ in rows], "host string, address string, label string")
    found = url_templates.path_templates(pages).collect()
    assert len(found) == len(urls)
    assert {r["address"] for r in found if not r["rejected"]} == {p for _, p, _ in rows if p.startswith("/de/")}


def test_templates_generalise_words_at_every_depth(spark):
    """Made-up shop and news pages with a word of their own at the second or third segment."""
    paths = [f"/{kind}/{in_letters(i)}{end}" for i in range(40) for kind in ("shop", "news", "en/shop", "en/news") for end in ("", "/photos")]
    pages = spark.createDataFrame([(i, "http://one.org" + p) for i, p in enumerate(paths)], "page_id long, url string")
    rules = [("block", f"one.org/{kind}/{in_letters(i)}") for kind in ("shop", "en/shop") for i in range(10, 40)]
    found = url_templates.filter_urls(pages, rules).collect()
    assert len(found) == len(paths)
    assert all((r["verdict"] == "block") == ("shop" in r["path"]) for r in found)
    open_templates = {r["template"] for r in found if r["rule"] is None}
    assert open_templates == {f"/{kind}/*{end}" for kind in ("shop", "news", "en/shop", "en/news") for end in ("", "/photos")}


def test_no_task_holds_the_addresses_of_a_host(spark, monkeypatch):
    plans, write = [], url_templates.materialize
    plan_of = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(url_templates, "materialize", lambda rows, purpose: plans.append(plan_of(rows)) or write(rows, purpose))
    urls = [f"http://one.org/{'ab'[i % 2]}/{in_letters(i)}" for i in range(3000)]
    found = url_templates.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [])
    assert not any(word in plan for plan in [*plans, plan_of(found)] for word in ("Window", "collect_set"))
    assert found.count() == 3000


# similarity join


def joined_by_brute_force(documents, words, percent):
    sets = []
    for text in documents["text"]:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    holders, links = defaultdict(list), defaultdict(set)
    for i, grams in enumerate(sets):
        common = Counter(j for g in grams for j in holders[g])
        for j, n in common.items():
            if 100 * n >= percent * (len(grams) + len(sets[j]) - n):
                links[i].add(j)
                links[j].add(i)
        for g in grams:
            holders[g].append(i)
    ids, result = documents["doc_id"].tolist(), {}
    for i in range(len(ids)):
        reached, ahead = {i}, [i]
        while ahead:
            new = links[ahead.pop()] - reached
            reached |= new
            ahead += new
        result[ids[i]] = (len(sets[i]), min(ids[j] for j in reached), len(links[i]))
    return result


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_equal_brute_force(spark, documents, words, percent):
    found = jaccard_join.similar_documents(spark.createDataFrame(documents.head(600)), words, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == joined_by_brute_force(documents.head(600), words, percent)


def test_similar_documents_of_common_shingles(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMMON", 3)
    found = jaccard_join.similar_documents(spark.createDataFrame(documents.head(600)), 5, 80).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == joined_by_brute_force(documents.head(600), 5, 80)


def test_large_components_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 10)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join("changed%d" % rng.integers(99) if rng.random() < 0.03 else w for w in base[: rng.integers(90, 120)]) for _ in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").toPandas()
    found = jaccard_join.similar_documents(spark.createDataFrame(documents), 4, 70).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == joined_by_brute_force(documents, 4, 70)


def test_similar_documents_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(odd_docs, 4, 85).collect()}
    assert all((found[i]["n_shingles"], found[i]["component_id"]) == (0, i) for i in (1, 2, 3))
    assert found[8]["component_id"] == 7 and found[6]["component_id"] == 6 and found[11]["component_id"] == 10
    assert jaccard_join.similar_documents(no_docs).count() == 0


# models with held-out rows


def test_language_and_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    rates = {r["quality"]: r["good"] for r in scored.groupBy("quality").agg(F.avg("predicted").alias("good")).collect()}
    assert rates[1] > 0.95 and rates[0] < 0.2


def test_models_of_odd_rows(odd_docs, no_docs):
    model = language.fit_languages(odd_docs)
    found = {r["doc_id"]: r for r in language.identify_languages(odd_docs, model).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert language.identify_languages(odd_docs, language.fit_languages(no_docs)).where("lang_pred <> 'und'").count() == 0
    nothing = quality.fit_quality(no_docs, no_docs.selectExpr("doc_id", "1 AS label"))
    assert {r["score"] for r in quality.score_quality(odd_docs, nothing).collect()} == {0.5}


def test_quality_of_held_out_documents(spark, data_root):
    """At least 95 % of the good documents and 85 % of the bad ones are told right."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").groupBy("label")
    for row in found.agg(F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("right")).collect():
        assert row["right"] >= (0.95 if row["label"] else 0.85)


def test_quality_sample_shuffles_no_text(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(quality, "labelled_trigrams", lambda rows, n: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or {})
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    quality.fit_quality(docs, labels.withColumnRenamed("quality", "label"))
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_mixture_finds_both_languages():
    sample = lambda text: [(np.arange(i, i + 3), np.array([5, 5, 5])) for i in text]
    model = language.LanguageModel({"a": sample([0]), "b": sample([100])})
    blocks = np.array([[0.0, -9.0]] * 6 + [[-9.0, 0.0]] * 4)
    chosen, shares = model.explain(blocks, penalty=3)
    assert chosen == [0, 1] and shares == pytest.approx([0.6, 0.4], abs=0.01)
    assert model.explain(blocks[:6], penalty=3)[0] == [0]


# benchmark items


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_equals_dynamic_programming():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pattern, text = (bytes(rng.integers(97, 100, rng.integers(low, 14)).tolist()) for low in (1, 0))
        assert decontamination.edit_distance_within(pattern, text, 14)[0] == plain_distance(pattern, text)


def test_short_benchmark_items_are_found_as_they_are(spark):
    """Made-up questions: short ones count between word borders and without edits, at any error rate."""
    texts = ["So: what  is\nPI? Nobody knows", "what is pi?", "what is pi?x", "what is pie?", "é 2 + 2 é", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is pi?"), (2, "2 + 2"), (3, "what is PI?"), (4, " ")], "item_id long, text string")
    found = [tuple(r) for r in decontamination.find_benchmark_items(docs, benchmark, error_rate=0.12).collect()]
    assert sorted(found) == [(0, 1, 0, 15), (0, 3, 0, 15), (1, 1, 0, 11), (1, 3, 0, 11), (4, 2, 0, 8)]


def test_high_error_rates_find_more_or_say_so(spark):
    item = "the quick brown fox jumps over the lazy dog while nobody is looking"
    copy = "".join("#" if i % 10 == 5 else c for i, c in enumerate(item))  # made up: every tenth letter is wrong
    docs = spark.createDataFrame([(1, f"before {copy} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.find_benchmark_items(docs, benchmark, error_rate=0.12).count() == 1
    assert decontamination.find_benchmark_items(docs, benchmark, error_rate=0.05).count() == 0
    with pytest.raises(ValueError, match="error_rate"):
        decontamination.find_benchmark_items(docs, benchmark, error_rate=0.4)


def test_benchmark_items_are_found_despite_edits(spark, odd_docs, no_docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards boil toxic jelly in the yard"
    edited = item.replace("brown", "brovn").replace("seven", "sevens").upper().replace(" ", "\n ")
    texts = [(1, "before " + item + " after"), (2, "x" * 40_000 + edited), (3, item[: len(item) // 2]), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item), (10, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 7, 0), (2, 7, 2)]
    in_blocks = decontamination.find_benchmark_items(docs, benchmark, block_bytes=20).collect()
    assert sorted(in_blocks) == sorted(found)
    assert decontamination.find_benchmark_items(odd_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark.where("false")).count() == 0
    assert decontamination.find_benchmark_items(no_docs, benchmark).count() == 0


# mixing


def test_targets_stop_at_two_epochs_and_reshare(spark):
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 900}
    totals = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, n_rows long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(totals, (5, 2, 1), 1.5, 2).collect()}
    weights, fixed = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        rest = 4500 - sum(fixed.values())
        level = rest / sum(w for s, w in weights.items() if s not in fixed)
        full = {s: 2 * sizes[s] for s, w in weights.items() if s not in fixed and level * w > 2 * sizes[s]}
        if not full:
            break
        fixed |= full
    assert targets == pytest.approx({s: fixed.get(s, level * w) for s, w in weights.items()})


def test_mix_takes_each_target(spark, sf001, odd_docs, no_docs):
    mixed = queries.mixed_sources(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "text").toPandas()
    joined = docs.merge(mixed.toPandas(), on="doc_id")
    assert (joined["size"] == joined["text"].map(lambda t: len(WORD.findall(t or "")))).all()
    assert (joined["taken"] <= 2 * joined["size"]).all()
    per_source = joined.groupby("source").agg(taken=("taken", "sum"), target=("target", "max"))
    assert (per_source["taken"] - per_source["target"]).abs().max() <= 0.5
    assert sorted(mixed.collect()) == sorted(queries.mixed_sources(spark, sf001).collect())
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count() and mixing.mix_sources(no_docs).count() == 0


# token counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(spark, documents, odd_docs, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    # made-up texts: special-token strings and unusual white space
    made_up = ["<|endoftext|> a<|ENDOFTEXT|>b", "it's  two\n\n words ", " ", "a b ́c"]
    texts = [*documents["text"].head(200), *made_up, *(r["text"] for r in odd_docs.collect())]
    counted = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary(name))
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r["n_tokens"] for r in counted.orderBy("doc_id").collect()] == expected


# shards


def test_shards_are_even_and_keep_equal_texts(spark, sf001, odd_docs, no_docs):
    placed = queries.document_shards(spark, sf001).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() - sizes.min() < 2 * placed["size"].max()
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert sharding.shard_documents(odd_docs, target_bytes=100_000).count() == odd_docs.count()
    assert sharding.shard_documents(no_docs, shards=3).count() == 0


# repeated passages


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(100):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 200)).astype(np.uint8)
        raw = data.tobytes()
        order, rank = suffix_arrays.suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        prefixes = suffix_arrays.common_prefixes(data, order, rank, 20)
        for a, b in zip(order[:-1], order[1:]):
            assert prefixes[b] == min(20, len(os.path.commonprefix([raw[a:], raw[b:]])))


def without_repeats(texts, size):
    windows = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if windows[text[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("block", [4 << 20, 2_000])
def test_repeated_passages_equal_brute_force(spark, documents, odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(suffix_arrays, "BLOCK_BYTES", block)
    texts = [*documents["text"].head(250), *(r["text"] for r in odd_docs.where("doc_id not in (5, 6)").collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r)[1:] for r in repeats.remove_repeats(docs).drop("kept").orderBy("doc_id").collect()]
    assert found == list(without_repeats([(t or "").encode() for t in texts], 200))
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count() and repeats.remove_repeats(no_docs).count() == 0


def test_few_bytes_are_moved_to_find_similar_texts(spark):
    """Entries of similar texts travel in ten bytes, and texts without a similar one are not joined."""
    rng = np.random.default_rng(1)
    entries = np.zeros(1000, jaccard_join.ENTRY)
    entries["signature"], entries["node"] = rng.integers(0, 2**63, 1000, dtype=np.uint64), rng.integers(0, 2**32, 1000)
    packed = jaccard_join._packed(entries)
    assert packed.nbytes == 10 * len(entries)
    back = jaccard_join._unpacked(packed)
    assert (back["signature"] == entries["signature"] >> np.uint64(16) << np.uint64(16)).all() and (back["node"] == entries["node"]).all()
    may_be = membership(spark.range(0, 2000, 2))
    found = {r.id for r in spark.range(2000).where(may_be(F.col("id"))).collect()}
    assert found >= set(range(0, 2000, 2)) and len(found) < 1010
