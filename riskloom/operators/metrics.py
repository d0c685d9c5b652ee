"""Ranking metrics per split with tied scores grouped.

Rows are first collapsed to one row per (split, distinct score) with
positive and negative counts (a partial aggregate), then walked in
descending score order with the range-partitioned running sums of
:mod:`riskloom.operators.ordering`, so no split is funnelled through one task.

With cumulative positives TP and negatives FP after each score group g:

* AUC = sum_g neg_g * (TP_g - pos_g / 2) / (P * N)   (trapezoids in ROC space)
* AP  = sum_g (pos_g / P) * TP_g / (TP_g + FP_g)
* the recall curve has one point per distinct score plus a closing (null, 0, 1).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.ordering import range_tag, running_sums
from riskloom.schemas import FLAG, LABEL
from riskloom.session import materialize


def stand_in_score(score_col: str = "credit_score") -> Column:
    """A fixed arithmetic risk score: (900 - credit score) / 600 on 300-850, else 0.5."""
    s = F.col(score_col)
    return F.when(s.between(300, 850), (F.lit(900.0) - s) / F.lit(600.0)).otherwise(F.lit(0.5))


def score_groups(scored: DataFrame, score: str = "score", label: str = LABEL, group: str = FLAG) -> DataFrame:
    """(group, score, pos, neg, tp, fp, P, N) per distinct score, cumulative in descending order."""
    # One row per (split, distinct score): written once, then scanned by each pass of the running sums.
    groups = materialize(scored.groupBy(group, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum(1 - F.col(label).cast("long")).alias("neg"),
    ), "score_groups")
    cum = running_sums(
        groups, [(group, True), (score, False)], {"tp": F.col("pos"), "fp": F.col("neg")}, group_cols=[group]
    )
    totals = groups.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per split: always tiny, so broadcast.
    return cum.join(F.broadcast(totals), on=group)


def _auc_ap(groups: DataFrame, group: str) -> DataFrame:
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    auc_term = F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)
    ap_term = F.col("pos") / p * F.col("tp") / (F.col("tp") + F.col("fp"))
    return groups.groupBy(group).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(auc_term).alias("__auc"),
        F.sum(F.when(F.col("P") > 0, ap_term)).alias("__ap"),
    ).select(
        group, "rows", "positives", "negatives", "points",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__auc") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.when(F.col("positives") > 0, F.col("__ap")).alias("average_precision"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = LABEL, group: str = FLAG) -> DataFrame:
    """(group, positives, negatives, auc); auc is null when a class is absent."""
    return _auc_ap(score_groups(scored, score, label, group), group).select(group, "positives", "negatives", "auc")


PACKED_SCORES = "series int, range int, positive boolean, scores binary, counts binary"


def pack_scores(series: int, score: np.ndarray, label: np.ndarray, bounds: Sequence[float] = ()) -> pd.DataFrame:
    """Distinct scores of a series and how often they occur, by range and class, as rows of ``PACKED_SCORES``.

    ``bounds`` are the ascending lower ends of all ranges but the first.
    """
    rows = []
    for positive in (False, True):
        found, counts = np.unique(score[(label > 0) == positive], return_counts=True)
        ends = [0, *np.searchsorted(found, bounds), len(found)]
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            if end > start:
                rows.append((series, i, positive, found[start:end].tobytes(), counts[start:end].tobytes()))
    return pd.DataFrame(rows, columns=["series", "range", "positive", "scores", "counts"])


def packed_auc(packed: DataFrame) -> dict[int, float | None]:
    """AUC of every series of packed scores, None where a class is absent.

    For many series at once: scores travel as arrays, and each range of a
    series is counted in one group.
    """

    def count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for positive in (False, True):
            chosen = rows[rows["positive"] == positive]
            scores = np.frombuffer(b"".join(chosen["scores"]), float)
            order = np.argsort(scores)
            counts = np.frombuffer(b"".join(chosen["counts"]), np.int64)[order]
            found[positive] = scores[order], counts, np.concatenate([[0], np.cumsum(counts)])
        scores, counts, _ = found[True]
        others, _, up_to = found[False]
        # Twice the pairs in the right order; ties count once.
        pairs = (counts * (up_to[np.searchsorted(others, scores, "left")] + up_to[np.searchsorted(others, scores, "right")])).sum()
        return pd.DataFrame({"series": rows["series"].iloc[:1], "range": rows["range"].iloc[:1],
                             "pos": [counts.sum()], "neg": [up_to[-1]], "pairs": [pairs]})

    ranges = packed.groupBy("series", "range").applyInPandas(count_pairs, "series int, range int, pos long, neg long, pairs long")
    sums: dict[int, tuple[int, int, int]] = {}
    for r in sorted(ranges.collect()):
        pos, neg, pairs = sums.get(r["series"], (0, 0, 0))
        sums[r["series"]] = pos + r["pos"], neg + r["neg"], pairs + r["pairs"] + 2 * r["pos"] * neg
    return {series: pairs / (2 * pos * neg) if pos and neg else None for series, (pos, neg, pairs) in sums.items()}


def average_precision(scored: DataFrame, score: str = "score", label: str = LABEL, group: str = FLAG) -> DataFrame:
    return _auc_ap(score_groups(scored, score, label, group), group).select(group, "average_precision")


def recall_curve(scored: DataFrame, score: str = "score", label: str = LABEL, group: str = FLAG) -> DataFrame:
    """(group, threshold, recall, precision) per distinct score, plus a closing (null, 0, 1) per group."""
    g = score_groups(scored, score, label, group).filter(F.col("P") > 0)
    points = g.select(
        group,
        F.col(score).cast("double").alias("threshold"),
        (F.col("tp") / F.col("P").cast("double")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
    )
    closing = g.select(group).distinct().select(
        group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")
    )
    return points.unionByName(closing)


def evaluate_scores(scored: DataFrame, score: str = "score", label: str = LABEL, group: str = FLAG) -> DataFrame:
    """(group, rows, auc, average_precision, curve_points) in one table."""
    m = _auc_ap(score_groups(scored, score, label, group), group)
    return m.select(
        group, "rows", "auc", "average_precision",
        F.when(F.col("positives") > 0, F.col("points") + 1).otherwise(0).cast("long").alias("curve_points"),
    )


def approx_roc_auc(
    scored: DataFrame,
    score: str = "score",
    label: str = LABEL,
    group: str = FLAG,
    bins: int = 1000,
    relative_error: float = 1e-4,
) -> DataFrame:
    """AUC from scores grouped into at most ``bins`` equal-frequency bins.

    Bin edges are approximate quantiles of the whole score column, so each bin
    holds about 1/bins of the rows and the AUC error is bounded by the share
    of (positive, negative) pairs sharing a bin.  Counts stay exact.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = scored.approxQuantile(score, probs, relative_error)
    uniq = sorted(set(e for e in edges if e is not None))
    binned = scored.withColumn(
        "__bin", range_tag([F.col(score).cast("double")], [(e,) for e in uniq], [T.DoubleType()])
    )
    auc = roc_auc(binned, "__bin", label, group)
    return auc.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
