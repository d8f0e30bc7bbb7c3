"""Donor profiles: mutation spectra and collapsed feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.operators.annotate import all_contexts


def donor_spectrum(rows: DataFrame) -> DataFrame:
    """Each donor's 96-class spectrum: ``(donor_id, context, count, share)``.

    ``rows`` holds every store row as ``(donor_id, context)`` with a null
    context where there is none (``annotate.with_context``)."""
    return group_spectrum(rows, "donor_id")


def group_spectrum(rows: DataFrame, by: str) -> DataFrame:
    """The pooled 96-class spectrum of every group of store rows.

    One grouped count gives both the class counts and, summed per group, the
    total that divides them (rows without a context included).  Zero
    classes come from exploding the 96 class names on the per-group totals
    (a generator, not a join), then a left join to the counts.
    """
    counts = rows.groupBy(by, "context").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(by).agg(F.sum("count").alias("_total"))
    grid = totals.select(by, "_total", F.explode(F.array(*[F.lit(c) for c in all_contexts()])).alias("context"))
    present = counts.filter(F.col("context").isNotNull())
    return grid.join(present, [by, "context"], "left").select(
        by,
        "context",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.round(F.coalesce(F.col("count"), F.lit(0)) / F.col("_total"), 6).alias("share"),
    )


def collapse_one_hot(matrix: DataFrame, by: str, column: str, how: str = "mean") -> DataFrame:
    """Mean or median per group of the one-hot columns of ``column``, long
    ``(by, feature, value)``, computed from category counts without
    materialising the 0/1 matrix.

    The mean is the category's share of all the group's rows; the median of
    n values with c ones is read from the two middle ranks.  Every feature
    in the vocabulary appears for every group.
    """
    from somatica.operators.encode import categories, one_hot_name, with_each_name

    names = categories(matrix.select(one_hot_name(column, F.col(column)).alias("feature")), "feature")
    rows = matrix.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    hits = (
        matrix.filter(F.col(column).isNotNull())
        .select(by, one_hot_name(column, F.col(column)).alias("feature"))
        .groupBy(by, "feature")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = with_each_name(rows, names, "feature")
    j = grid.join(hits, [by, "feature"], "left").withColumn("_c", F.coalesce(F.col("_c"), F.lit(0)))
    if how == "mean":
        value = F.col("_c") / F.col("_n")
    else:
        k1 = F.floor((F.col("_n") - 1) / 2)
        k2 = F.floor(F.col("_n") / 2)
        zeros = F.col("_n") - F.col("_c")
        value = ((k1 >= zeros).cast("double") + (k2 >= zeros).cast("double")) / 2
    return j.select(by, "feature", value.alias("value"))


def collapse_numeric(matrix: DataFrame, by: str, column: str, how: str = "mean") -> DataFrame:
    """Mean or exact median of a numeric column per group, nulls ignored."""
    if how == "mean":
        g = matrix.groupBy(by).agg(F.avg(column).alias("value"))
    else:
        from somatica.operators.quantiles import group_quantiles

        q = group_quantiles(matrix.select(by, F.col(column).cast("double").alias("_v")), [by], "_v", {"value": 0.5})
        g = matrix.select(by).distinct().join(q.select(by, "value"), by, "left")
    return g.select(by, F.lit(column).alias("feature"), F.col("value").cast("double").alias("value"))
