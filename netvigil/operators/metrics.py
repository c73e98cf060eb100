"""Evaluation metrics over a predictions table ``(label, y, score)``.

All metrics are aggregates with partial (map-side) combining; the ordered
ones (ROC curve, exact AUC) use range-partitioned running totals instead of a
global sort into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.contract import MLP_THRESHOLD
from netvigil.operators.ranking import running_totals
from netvigil.sources.tables import materialize

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
HIST_BINS = 100
AUC_BINS = 1000


def predicted(score: Column, threshold: float = MLP_THRESHOLD) -> Column:
    return (score >= F.lit(threshold)).cast("int")


def round_half_up_4(correct: Column, total: Column) -> Column:
    """correct / total rounded to 4 decimals, halves up, in exact integer arithmetic."""
    return F.floor((correct * F.lit(20000) + total) / (F.lit(2) * total)) / F.lit(10000.0)


def per_label_accuracy(pred: DataFrame, threshold: float = MLP_THRESHOLD) -> DataFrame:
    if "label" not in pred.columns:
        return pred.sparkSession.createDataFrame(
            [], "label string, total_samples bigint, correct_detected bigint, accuracy double"
        )
    ok = predicted(F.col("score"), threshold) == F.col("y")
    agg = pred.groupBy("label").agg(F.count(F.lit(1)).alias("total_samples"), F.count_if(ok).alias("correct_detected"))
    return agg.withColumn("accuracy", round_half_up_4(F.col("correct_detected"), F.col("total_samples")))


def confusion(pred: DataFrame, threshold: float = MLP_THRESHOLD) -> DataFrame:
    p = predicted(F.col("score"), threshold)
    y = F.col("y")
    agg = pred.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )

    def rate(a: str, b: str) -> Column:
        den = F.col(a) + F.col(b)
        return F.when(den == 0, F.lit(0.0)).otherwise(F.col(a) / den)

    return agg.select("tn", "fp", "fn", "tp", rate("tp", "fn").alias("tpr"), rate("fp", "tn").alias("fpr"))


def score_counts(pred: DataFrame) -> DataFrame:
    """One row per distinct score: positives and negatives at it, and the descending key."""
    per = pred.groupBy("score").agg(
        F.count_if(F.col("y") == 1).cast("long").alias("pos"),
        F.count_if(F.col("y") != 1).cast("long").alias("neg"),
        F.lit(1).cast("long").alias("one"),
    )
    return materialize(per.withColumn("desc_key", -F.col("score")))


def _class_totals(per: DataFrame) -> DataFrame:
    return per.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))


def roc_points(per: DataFrame) -> DataFrame:
    """Per distinct score (high to low): cumulative ``tps``, ``fps`` and the point index."""
    cum = running_totals(per, "desc_key", ["pos", "neg", "one"], with_next=["pos", "neg"])
    return cum.select(
        "score",
        "pos",
        "neg",
        F.col("cum_pos").alias("tps"),
        F.col("cum_neg").alias("fps"),
        F.col("cum_one").alias("k"),
        "next_pos",
        "next_neg",
        "desc_key",
    )


def roc_curve(pred: DataFrame) -> DataFrame:
    """ROC points with collinear interior points dropped and a (0, 0) start at +inf."""
    per = score_counts(pred)
    pts = materialize(roc_points(per))
    totals = _class_totals(per)
    n_pts = pts.agg(F.count(F.lit(1)).alias("n_points"))
    pts = pts.crossJoin(F.broadcast(n_pts))
    interior_flat = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    keep = (F.col("n_points") <= 2) | (F.col("k") == 1) | (F.col("k") == F.col("n_points")) | ~interior_flat
    kept = pts.where(keep).select("score", "tps", "fps", "desc_key", F.lit(1).cast("long").alias("one"))
    numbered = running_totals(kept, "desc_key", ["one"], prefix="n_")
    body = numbered.select(
        F.col("n_one").cast("int").alias("point"), F.col("score").alias("threshold"), "fps", "tps"
    )
    start = pred.sparkSession.createDataFrame([(0, float("inf"), 0, 0)], "point int, threshold double, fps long, tps long")
    curve = start.unionByName(body).crossJoin(F.broadcast(totals))
    return curve.select(
        "point",
        "threshold",
        (F.col("fps") / F.col("N")).alias("fpr"),
        (F.col("tps") / F.col("P")).alias("tpr"),
    )


def roc_auc(pred: DataFrame) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ordered right, ties half; null for one class."""
    per = score_counts(pred)
    pts = roc_points(per)
    # 2 * sum(pos * (negatives strictly below + neg / 2)) in exact integers
    totals = _class_totals(per)
    num = pts.crossJoin(F.broadcast(totals)).agg(
        F.sum(
            F.col("pos").cast("decimal(38,0)")
            * (F.lit(2) * (F.col("N") - F.col("fps")) + F.col("neg")).cast("decimal(38,0)")
        ).alias("num2"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return _auc_row(num)


def _auc_row(row: DataFrame) -> DataFrame:
    """The area from twice the number of pairs ordered right (``num2``) and the class totals ``P`` and ``N``."""
    auc = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("num2"), F.lit(0)).cast("double") / (F.lit(2.0) * F.col("P") * F.col("N"))
    )
    return row.select(auc.alias("roc_auc"))


def roc_auc_binned(pred: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """ROC AUC from counts in ``bins`` equal score bins over [0, 1] (ties inside a bin count half)."""
    b = F.least(F.greatest(F.floor(F.col("score") * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    per = pred.groupBy(b.alias("bin")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg")
    )
    # at most `bins` rows: an ordered window over them is cheap
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    ordered = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("neg_below") + F.col("neg")).cast("decimal(38,0)")
    return _auc_row(per.agg(F.sum(ordered).alias("num2"), F.sum("pos").alias("P"), F.sum("neg").alias("N")))


def score_histogram(pred: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Per true class, a ``bins``-bin density histogram over the class's own score range."""
    spark = pred.sparkSession
    # both passes read the written scores, so the classifier runs once
    pred = materialize(pred.select("y", "score"), "scores")
    rng = pred.groupBy("y").agg(F.min("score").alias("mn"), F.max("score").alias("mx"), F.count(F.lit(1)).alias("n"))
    rng = rng.select(
        "y",
        "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * step)

    # one row per class: broadcast is bounded by the number of classes
    j = pred.select("y", "score").join(F.broadcast(rng), "y")
    raw = F.floor((F.col("score") - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo"))))
    idx0 = F.least(raw, F.lit(bins - 1))
    idx1 = F.when(F.col("score") < edge(idx0), idx0 - 1).otherwise(idx0)
    idx2 = F.when((F.col("score") >= edge(idx1 + 1)) & (idx1 != bins - 1), idx1 + 1).otherwise(idx1)
    counts = j.select("y", (idx2 + 1).cast("int").alias("bin")).groupBy("y", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    out = grid.join(counts, ["y", "bin"], "left").fillna(0, ["count"])
    lower = edge(F.col("bin") - 1)
    upper = edge(F.col("bin"))
    return out.select(
        "y",
        "bin",
        lower.alias("lower"),
        upper.alias("upper"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("n") * (upper - lower))).alias("density"),
    )


def score_quantiles(pred: DataFrame, qs: tuple[float, ...] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate score percentiles per label (relative rank error 1/accuracy)."""
    agg = pred.groupBy("label").agg(F.percentile_approx("score", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(q) for q in qs])
    z = agg.select("label", F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("score"))).alias("z"))
    return z.select("label", F.col("z.q").alias("q"), F.col("z.score").alias("score"))


def metrics_document(pred: DataFrame, threshold: float = MLP_THRESHOLD) -> DataFrame:
    """One row: confusion counts, rates, exact AUC and a per-label accuracy map."""
    pred = materialize(pred.select("label", "y", "score"))
    conf = confusion(pred, threshold)
    auc = roc_auc(pred)
    per = per_label_accuracy(pred, threshold)
    # one entry per label kind: a small, bounded map
    per_map = per.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("label"),
                    F.struct("total_samples", "correct_detected", "accuracy"),
                )
            )
        ).alias("per_label")
    )
    return conf.crossJoin(auc).crossJoin(per_map)
