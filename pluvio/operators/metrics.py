"""Holdout metrics computed from (label, probability) rows with aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.ranking import exact_auc

THRESHOLD = 0.30


def f1_at_threshold(scored: DataFrame, groups: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """F1 of the rain class with an inclusive threshold: 2tp / (2tp + fp + fn), 0 if undefined."""
    pred = F.col("probability") >= F.lit(threshold)
    lab = F.col("label") == 1
    c = scored.groupBy(*groups).agg(
        F.count_if(pred & lab).alias("tp"), F.count_if(pred & ~lab).alias("fp"), F.count_if(~pred & lab).alias("fn")
    )
    den = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return c.select(*groups, F.coalesce(F.try_divide(F.lit(2.0) * F.col("tp"), den), F.lit(0.0)).alias("f1"))


def counts_by_percent(scored: DataFrame) -> DataFrame:
    """(percent, label, rows): how many rows first fail at the threshold after `percent` / 100.

    The whole percent below a probability may be one off in floating point, so its
    neighbours are compared with the probability itself.
    """
    p, floor = F.col("probability"), F.floor(F.col("probability") * 100).cast("int")
    percent = F.when(p >= (floor + 1) / 100, floor + 1).when(p < floor / 100, floor - 1).otherwise(floor)
    return scored.groupBy(percent.alias("percent"), "label").agg(F.count(F.lit(1)).alias("rows"))


def leaderboard(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per model: ROC-AUC and F1 at the threshold, 4 decimals, best AUC first.

    `scored` holds (model, label, probability) rows of the holdout.
    """
    auc = exact_auc(scored, ["model"], "probability", "label")
    f1 = f1_at_threshold(scored, ["model"], threshold)
    return (
        auc.join(f1, "model", "inner")
        .select("model", F.round("auc", 4).alias("auc"), F.round("f1", 4).alias("f1"))
        .orderBy(F.col("auc").desc(), "model")
    )


def classification_report(decided: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    `decided` holds (label, decision) rows. One aggregation yields the confusion
    counts; the report is arithmetic on that single row.
    """
    lab, pred = F.col("label") == 1, F.col("decision")
    c = decided.agg(
        F.count_if(pred & lab).alias("tp"),
        F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & lab).alias("fn"),
        F.count_if(~pred & ~lab).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = ratio(tp + tn, n)
    f1_0, f1_1 = f1(p0, r0), f1(p1, r1)

    def w(a, b):
        return ratio(a * s0.cast("double") + b * s1.cast("double"), n)

    def row(name, p, r, f, support):
        return F.struct(
            F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )
    return c.select(F.inline(rows))


def top_k(importances: DataFrame, k: int = 15) -> DataFrame:
    """The k most important features (ties by name), ranked from 1.

    The input has one row per model feature, so ranking it in one window is cheap.
    """
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return (
        importances.orderBy(F.col("importance").desc(), F.col("feature"))
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
    )
