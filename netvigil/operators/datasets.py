"""Labelled capture data: cleaning, labels, exact seeded splits and shuffles."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.contract import BENIGN, FEATURE_COLUMNS, FEATURES, HELD_OUT_LABELS, LABEL, candidates
from netvigil.functions.numbers import finite_numbers
from netvigil.functions.text import WS_CHARS
from netvigil.sources.csv_lines import _width, data_lines, file_headers, header_position_sql
from netvigil.sources.tables import materialize

SEED = 42
TEST_FRACTION = 0.2

# Case-insensitive rewrites of the web-attack spellings, applied in order.
LABEL_REWRITES: tuple[tuple[str, str], ...] = (
    (r"(?isu)Web Attack.*Brute Force", "Web Attack - Brute Force"),
    (r"(?isu)Web Attack.*XSS", "Web Attack - XSS"),
    (r"(?isu)Web Attack.*SQL Injection", "Web Attack - SQL Injection"),
)


def _exact(fraction: float) -> Column:
    """A fraction as an exact decimal literal, so ceil and floor of n * fraction are exact."""
    return F.lit(Decimal(repr(fraction))).cast("decimal(20,10)")


class MissingFeaturesError(ValueError):
    """A labelled file lacks contract features or the label column."""


def normalize_label(raw: Column) -> Column:
    """Trim the label, map a missing or blank one to 'nan', and unify web-attack spellings."""
    trimmed = F.btrim(raw, F.lit(WS_CHARS))
    out = F.when(raw.isNull() | (F.length(trimmed) == 0), F.lit("nan")).otherwise(trimmed)
    for pattern, repl in LABEL_REWRITES:
        out = F.regexp_replace(out, pattern, repl)
    return out


def labeled_headers(lines: DataFrame, width: int) -> DataFrame:
    """Per file: 1-based positions of the 34 features (name, then aliases) and of Label."""
    heads = file_headers(lines, width, keep="first")
    cols = [F.expr(header_position_sql("names", candidates(f))).alias(f"p_{i}") for i, f in enumerate(FEATURES)]
    return heads.select(
        "file_name",
        "names",
        "idx",
        F.array(*cols).alias("feature_pos"),
        F.expr(f"nullif(array_position(names, '{LABEL}'), 0)").alias("label_pos"),
    )


def check_headers(heads: DataFrame, require_features: bool) -> None:
    """Fail naming every missing contract feature (and files without Label).

    Runs a small aggregate over the header rows only.
    """
    missing_feats = F.filter(
        F.arrays_zip(F.col("feature_pos").alias("p"), F.array(*[F.lit(f) for f in FEATURES]).alias("f")),
        lambda z: z["p"].isNull(),
    )
    row = heads.agg(
        F.count_if(F.col("label_pos").isNull()).alias("no_label"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform(missing_feats, lambda z: z["f"]))))).alias(
            "missing"
        ),
        F.max(F.when(F.col("label_pos").isNull(), F.col("file_name"))).alias("example"),
    ).collect()[0]
    if row["no_label"]:
        raise MissingFeaturesError(f"{row['no_label']} labelled file(s) lack a Label column, e.g. {row['example']}")
    if require_features and row["missing"]:
        raise MissingFeaturesError("labelled files lack contract features: " + ", ".join(row["missing"]))


def _bound_lines(lines: DataFrame, require_features: bool) -> DataFrame:
    width = _width(lines)
    heads = labeled_headers(lines, width)
    check_headers(heads, require_features)
    data = data_lines(lines, width)
    # The header table holds one row per file; the join lets adaptive execution
    # broadcast it when its measured size is small.
    return data.join(heads, "file_name")


def _field(pos: Column) -> Column:
    """Field of the header name at 1-based position ``pos`` of the unique-name list."""
    return F.try_element_at(F.col("fields"), F.try_element_at(F.col("idx"), pos.cast("int")) + 1)


def scan_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, record``: every data line keyed by its file's header names."""
    bound = _bound_lines(lines, require_features=False)
    record = F.map_from_arrays(F.col("names"), F.transform("idx", lambda i: F.col("fields")[i]))
    return bound.select("file_name", "line_no", record.alias("record"))


def contract_text(lines: DataFrame, require_features: bool = True) -> DataFrame:
    """The 34 feature fields as text, exactly as read, plus the raw label text.

    A file that lacks a feature is an error, or with ``require_features`` off has null there.
    """
    bound = _bound_lines(lines, require_features)
    texts = bound.select(
        "file_name", "line_no", F.transform("feature_pos", _field).alias("texts"), _field(F.col("label_pos")).alias("label")
    )
    return texts.select("file_name", "line_no", *[F.col("texts")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)], "label")


def clean_rows(lines: DataFrame, require_features: bool = False) -> DataFrame:
    """Cleaned labelled rows: 34 finite doubles (0.0 for an absent feature), tidy label and benign/attack subset."""
    text = contract_text(lines, require_features)
    numbers = finite_numbers(F.array(*FEATURE_COLUMNS)).alias("numbers")
    out = text.select("file_name", "line_no", numbers, normalize_label(F.col("label")).alias("label"))
    out = out.select("file_name", "line_no", *[F.col("numbers")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)], "label")
    return out.withColumn("subset", F.when(F.col("label") == BENIGN, F.lit("benign")).otherwise(F.lit("attack")))


# ---------------------------------------------------------------- exact seeded ranks

RANK_BUCKET_BITS = 12
ROWS_PER_RANGE = 100_000


def seeded_hash(salt: str, seed: int = SEED) -> Column:
    """Partition-independent 64-bit hash of a row's file and line."""
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col("file_name"), F.col("line_no"))


def ranked(df: DataFrame, hash_col: str, out: str = "rank", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add a 1-based rank by ``(hash, file_name, line_no)``.

    The rows are cut by the first bits of their hash into ranges of about
    ``rows_per_range`` rows, however many there are, ranked inside each range,
    and shifted by the row count of all lower ranges.
    """
    bits = max(1, math.ceil(math.log2(max(df.count(), 1) / rows_per_range + 1)))
    with_b = df.withColumn("__b", F.shiftright(F.col(hash_col), 64 - bits))
    counts = with_b.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    lower = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__b", F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__off"))
    local = Window.partitionBy("__b").orderBy(hash_col, "file_name", "line_no")
    joined = with_b.join(offsets, "__b")
    return joined.withColumn(out, (F.col("__off") + F.row_number().over(local)).cast("long")).drop("__b", "__off")


def split_quotas(clean: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Per label: row count and test quota.

    Benign rows get ceil(fraction * n); known attacks share ceil(fraction * m)
    by floors plus largest remainders (ties by label); held-out kinds are all
    test.  A small table: one row per label.
    """
    per = clean.groupBy("label").agg(F.count(F.lit(1)).alias("n_l"))
    is_benign = F.col("label") == BENIGN
    is_held = F.col("label").isin(*HELD_OUT_LABELS)
    known = per.where(~is_benign & ~is_held)
    tot = Window.partitionBy()
    known = known.withColumn("m", F.sum("n_l").over(tot))
    known = known.withColumn("t", F.ceil(F.col("m") * _exact(fraction)).cast("long"))
    # exact at any size: the product of two counts exceeds 64 bits long before the counts do
    product = F.col("t").cast("decimal(19,0)") * F.col("n_l").cast("decimal(18,0)")
    known = known.withColumn("rem", (product % F.col("m")).cast("long"))
    known = known.withColumn("base", F.round((product - F.col("rem")) / F.col("m")).cast("long"))
    known = known.withColumn("rr", F.row_number().over(Window.partitionBy().orderBy(F.desc("rem"), F.asc("label"))))
    left = F.col("t") - F.sum("base").over(tot)
    known = known.select("label", "n_l", (F.col("base") + F.when(F.col("rr") <= left, 1).otherwise(0)).alias("quota"))
    benign = per.where(is_benign).select("label", "n_l", F.ceil(F.col("n_l") * _exact(fraction)).cast("long").alias("quota"))
    held = per.where(is_held).select("label", "n_l", F.col("n_l").cast("long").alias("quota"))
    return known.unionByName(benign).unionByName(held)


def _check_quotas(quotas: DataFrame) -> None:
    singles = quotas.where(
        (F.col("n_l") == 1) & (F.col("label") != BENIGN) & ~F.col("label").isin(*HELD_OUT_LABELS)
    ).select("label").limit(5).collect()
    if singles:
        raise ValueError("a known attack label has a single row: " + ", ".join(r["label"] for r in singles))


def quota_cuts(keys: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each label the ``quota``-th row by (hash, file_name, line_no), as ``cut``; no row for a quota of 0.

    ``keys`` has label, hash, file_name and line_no.  Rows are counted by the
    first 12 bits of their hash, then, where the quota ends, by the next 12, so
    only about one row in 16 million is ever put in order.
    """
    for bits in (RANK_BUCKET_BITS, 2 * RANK_BUCKET_BITS):
        keys = keys.withColumn("prefix", F.shiftright("hash", 64 - bits))
        counts = keys.groupBy("label", "prefix").agg(F.count("*").alias("n"))
        lower = Window.partitionBy("label").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0))).join(quotas, "label")
        ends = counts.where("before < quota and quota <= before + n")
        ends = materialize(ends.select("label", "prefix", (F.col("quota") - F.col("before")).alias("quota")), "quota-ends")
        keys, quotas = keys.join(ends.select("label", "prefix"), ["label", "prefix"]), ends.select("label", "quota")
    order = Window.partitionBy("label").orderBy("hash", "file_name", "line_no")
    last = keys.withColumn("rank", F.row_number().over(order)).join(quotas, "label").where("rank = quota")
    return last.select("label", F.struct("hash", "file_name", "line_no").alias("cut"))


def with_split(clean: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Every cleaned row with ``split``: of each label, the ``quota`` rows with the lowest seeded hashes go to test.

    The rows feed several passes, so they are written once to the shared
    checkpoint folder.  All but the last read only their keys, and the last
    compares each row with its label's cut, so no row with features is shuffled.
    """
    clean = materialize(clean, "split-input")
    quotas = materialize(split_quotas(clean, fraction), "quotas")
    _check_quotas(quotas)
    key = seeded_hash("split", seed).alias("hash")
    cuts = quota_cuts(clean.select("label", key, "file_name", "line_no"), quotas.select("label", "quota"))
    # written first, so that Spark sees how small it is: one row per label
    judged = clean.join(materialize(cuts, "cuts"), "label", "left")
    in_test = F.coalesce(F.struct(key, "file_name", "line_no") <= F.col("cut"), F.lit(False))
    return judged.withColumn("split", F.when(in_test, "test").otherwise("train")).select(*clean.columns, "split")


def benign_split(clean: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Benign rows with ``split``: exactly ceil(fraction * n) 'test' rows, chosen by seeded hash."""
    return with_split(clean.where(F.col("label") == BENIGN), seed, fraction)


def attack_split(clean: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Known-attack rows with ``split``, exact seeded quotas per label."""
    known = clean.where((F.col("label") != BENIGN) & ~F.col("label").isin(*HELD_OUT_LABELS))
    return with_split(known, seed, fraction)


def holdout_side(clean: DataFrame) -> DataFrame:
    return clean.withColumn("side", F.when(F.col("label").isin(*HELD_OUT_LABELS), "test").otherwise("split"))


def train_test(clean: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """All cleaned rows with ``y`` and ``split``: benign and known attacks split 80/20,
    held-out attack kinds all in test."""
    return with_split(clean, seed, fraction).withColumn("y", (F.col("label") != BENIGN).cast("int"))


def shuffled_positions(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``position`` 1..n: a seeded order independent of partitioning and of the split's order."""
    h = rows.withColumn("__h", seeded_hash("shuffle", seed))
    return ranked(h, "__h", out="position").drop("__h")


def validation_roles(positioned: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """``role`` 'validation' for positions past floor((1 - fraction) * n), else 'fit'."""
    n = positioned.groupBy().agg(F.count(F.lit(1)).alias("__n"))
    cut = F.floor(F.col("__n") * (F.lit(1) - _exact(fraction)))
    return (
        positioned.crossJoin(F.broadcast(n))
        .withColumn("role", F.when(F.col("position") > cut, "validation").otherwise("fit"))
        .drop("__n")
    )
