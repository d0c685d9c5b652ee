"""Column statistics that stay distributed: pairwise Pearson, exact quantiles.

* Pearson on pairwise-complete rows comes from moment matrices: one scan and
  one small matrix product per batch serve all pairs at once.
* Exact quantiles count each distinct value once (a partial aggregate that
  collapses repeats), then walk cumulative counts with the range-partitioned
  running sums of :mod:`riskloom.operators.ordering`.  No task ever holds a
  whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import finite_or_null
from riskloom.operators.ordering import running_sums
from riskloom.session import materialize


def finite_view(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns as doubles with null, NaN and infinities all turned into null."""
    return df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])


# Below this share of the raw sum of squares, what is left of it is rounding noise.
REL_TOL = 1e-12


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str, int, float | None]]:
    """(column_1, column_2, pairs, corr) for every pair in column order.

    ``corr`` is None when fewer than two complete pairs exist or either side
    is constant over them.  Non-finite values count as missing.

    With X the shifted values (missing set to 0) and M the presence mask of
    one Arrow batch, the pairwise-complete counts and sums are matrix
    products: N = M'M, Sx = X'M, Sxx = (X*X)'M, Sxy = X'X.  Each task emits
    p x p partial sums; a grouped sum adds them up.  Shifting by the column
    means keeps the sums of squares well conditioned.
    """
    cols = list(columns)
    if len(cols) < 2:
        return []
    p = len(cols)
    view = finite_view(df, cols).toDF(*[f"x{i}" for i in range(p)])
    means = view.agg(*[F.avg(c) for c in view.columns]).first()
    shifts = [m or 0.0 for m in means]

    def moments(batches):
        import numpy as np
        import pandas as pd

        shift = np.array(shifts, dtype="float64")
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x - shift, 0.0)
            part = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        ii, jj = np.triu_indices(p, 1)
        yield pd.DataFrame({
            "i": ii.astype("int32"), "j": jj.astype("int32"), "n": n[ii, jj],
            "sx": sx[ii, jj], "sy": sx[jj, ii], "sxx": sxx[ii, jj], "syy": sxx[jj, ii], "sxy": sxy[ii, jj],
        })

    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    sums = view.mapInPandas(moments, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]]
    ).collect()
    got = {(r["i"], r["j"]): r for r in sums}
    out = []
    for i in range(p):
        for j in range(i + 1, p):
            r = got.get((i, j))
            n = int(r["n"]) if r else 0
            if n == 0:
                out.append((cols[i], cols[j], 0, None))
                continue
            cxx = r["sxx"] - r["sx"] ** 2 / n
            cyy = r["syy"] - r["sy"] ** 2 / n
            cxy = r["sxy"] - r["sx"] * r["sy"] / n
            # Cancellation leaves rounding noise where a side is constant over the pairs.
            if cxx <= REL_TOL * r["sxx"] or cyy <= REL_TOL * r["syy"]:
                out.append((cols[i], cols[j], n, None))
                continue
            out.append((cols[i], cols[j], n, pearson_from_moments(n, cxx, cyy, cxy)))
    return out


def pearson_from_moments(n, sxx, syy, sxy):
    """Pearson r from centred moments; None when undefined."""
    if n is None or n < 2 or sxx is None or syy is None or sxy is None:
        return None
    if sxx <= 0 or syy <= 0:
        return None
    r = sxy / math.sqrt(sxx * syy)
    return max(-1.0, min(1.0, r))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position p * (n - 1)) of finite values.

    Returns column -> one value per probability (None when the column has no
    finite value).
    """
    cols = list(columns)
    long = finite_view(df, cols).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    # One row per distinct value: written once, then scanned by each pass of the running sums.
    counts = materialize(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")), "value_counts")
    cum = running_sums(counts, [("column_name", True), ("value", True)], {"cum": F.col("cnt")}, group_cols=["column_name"])
    totals = {r[0]: r[1] for r in counts.groupBy("column_name").agg(F.sum("cnt")).collect()}
    # Ranks (0-based) needed per column, then one pass to fetch the values at those ranks.
    wanted: dict[str, set[int]] = {}
    for c, n in totals.items():
        ks = set()
        for p in probabilities:
            pos = p * (n - 1)
            ks.update({math.floor(pos), math.ceil(pos)})
        wanted[c] = ks
    if not wanted:
        return {c: [None] * len(probabilities) for c in cols}
    # A value covers ranks [cum - cnt, cum - 1]; join it to the few wanted ranks of its column.
    spark = df.sparkSession
    want = spark.createDataFrame(
        [(c, k) for c, ks in wanted.items() for k in sorted(ks)], "column_name string, k long"
    ).withColumnRenamed("column_name", "__c")
    cond = (
        (F.col("column_name") == F.col("__c"))
        & ((F.col("cum") - F.col("cnt")) <= F.col("k"))
        & ((F.col("cum") - 1) >= F.col("k"))
    )
    hits = cum.join(F.broadcast(want), cond).select("column_name", "value", "cnt", "cum").distinct().collect()
    result: dict[str, list[float | None]] = {}
    for c in cols:
        n = totals.get(c)
        if not n:
            result[c] = [None] * len(probabilities)
            continue
        rows = [(h["cum"] - h["cnt"], h["cum"] - 1, h["value"]) for h in hits if h["column_name"] == c]

        def at(k: int) -> float:
            for lo, hi, v in rows:
                if lo <= k <= hi:
                    return v
            raise RuntimeError("rank not found")

        vals = []
        for p in probabilities:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = at(lo), at(hi)
            vals.append(a + (b - a) * (pos - lo))
        result[c] = vals
    return result
