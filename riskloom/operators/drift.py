"""How far newly delivered rows have moved from the rows a model was trained on.

Every feature is cut into bands, and the population stability index compares
the bands' shares.  The cuts and counts of the training rows are a small table
that is stored once and compared with every delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import running_sums
from riskloom.session import materialize

#: Shares below this count as this much, so that an empty band does not make the index infinite.
LEAST_SHARE = 0.0001


def band_profile(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], parts: int = 10, path: str | None = None) -> DataFrame:
    """Bands of training rows: ``feature, cuts, band, rows``, written to ``path`` and read back.

    A numeric feature is cut at the smallest values with at least 1/``parts``,
    2/``parts``, ... of its known values at or below them; its bands are
    numbered by the distinct cuts below a value.  Each level of a categorical
    feature is a band, and nulls are one of their own in both.
    """
    counts = materialize(_long(rows, numeric).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")), "value_counts")
    known = counts.filter("value is not null")
    below = running_sums(known, [("value", True)], {"below": F.col("rows")}, group_cols=["feature"])
    totals = known.groupBy("feature").agg(F.sum("rows").alias("total"))
    reached = [F.min(F.when(F.col("below") * parts >= F.col("total") * k, F.col("value"))) for k in range(1, parts)]
    cuts = below.join(totals, "feature").groupBy("feature").agg(F.array_distinct(F.array(*reached)).alias("cuts"))
    banded = counts.join(cuts, "feature", "left").groupBy("feature", "cuts", _band().alias("band")).agg(F.sum("rows").alias("rows"))
    levels = _long(rows, categorical, "string").groupBy("feature", F.col("value").alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    no_cuts = F.lit(None).cast("array<double>").alias("cuts")
    return materialize(banded.unionByName(levels.select("feature", no_cuts, "band", "rows")), "band_profile", path)


def stability_index(profile: DataFrame, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``feature, base_loans, new_loans, psi`` of new rows against a stored profile; null if either side is empty."""
    cuts = profile.filter("cuts is not null").select("feature", "cuts").distinct()  # one row per numeric feature
    numbers = _long(rows, numeric).join(F.broadcast(cuts), "feature", "left").select("feature", _band().alias("band"))
    levels = _long(rows, categorical, "string").withColumnRenamed("value", "band")
    new = numbers.unionByName(levels).groupBy("feature", "band").agg(F.count(F.lit(1)).alias("new"))
    base = profile.select("feature", "band", F.col("rows").alias("base"), F.lit(0).cast("long").alias("new"))
    bands = base.unionByName(new.select("feature", "band", F.lit(0).cast("long").alias("base"), "new")).groupBy("feature", "band").agg(
        F.sum("base").alias("base"), F.sum("new").alias("new")
    )
    totals = bands.groupBy("feature").agg(F.sum("base").alias("base_loans"), F.sum("new").alias("new_loans"))

    def share(part: str, whole: str) -> Column:
        return F.greatest(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(LEAST_SHARE))

    p, q = share("base", "base_loans"), share("new", "new_loans")
    index = bands.join(totals, "feature").groupBy("feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    names = profile.sparkSession.createDataFrame([(f,) for f in (*numeric, *categorical)], "feature string")
    both = names.join(totals, "feature", "left").fillna(0).join(index, "feature", "left")
    return both.select("feature", "base_loans", "new_loans", F.when((F.col("base_loans") > 0) & (F.col("new_loans") > 0), F.col("psi")).alias("psi"))


def _long(rows: DataFrame, features: Sequence[str], kind: str = "double") -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features]
    return rows.select(F.inline(F.array(*pairs).cast(f"array<struct<feature: string, value: {kind}>>")))


def _band() -> Column:
    """Number of cuts below the value."""
    return F.when(F.col("value").isNotNull(), F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).cast("string")
