"""Corpus jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm import (
    collocations, decontamination, exact_dedup, jaccard_join, language, mixing, quality, quality_rules, repeats, sharding, token_counts, url_templates,
)
from netvigil.sources.tables import read_table

SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY = 0.7
SHARDS = 40

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def held_out() -> Column:
    """A quarter of the documents, by a checksum of doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text; the largest doc_id of a group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules, else by the path templates of its host."""
    return url_templates.filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share 85 % of their four-word shingles and name each linked group."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, as learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.where(~held_out()))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item."""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take words from every source by weight, one and a half times the corpus in all."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document with the word vocabulary of ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, as learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that the corpus repeats, and describe what remains."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def rule_abiding_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents of 20 words or more that hardly repeat themselves and stay within the certified cutoffs of their language."""
    judged = quality_rules.judge_texts(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        base_failed="n_words < 20 or 100 * n_repeat_words > 30 * n_words",
    )
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 2,000 phrases of two or three words that stick together most in every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), top=2000, least=10, share=50)
