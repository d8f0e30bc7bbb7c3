"""Exact quantiles and running sums that scale past one task per group.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which fails for a continuous feature over billions of rows.  Here
values are first counted per (group, value), the counts are ordered by
Spark's range partitioning, and cumulative counts come from per-partition
totals plus a running sum inside each partition.  The quantile is then read
off the rows whose cumulative range covers the wanted rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somatica.session import cut_lineage


def global_running_sums(df: DataFrame, order: list[Column | str], weights: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``weights`` in the total order ``order``.

    Each output column ``name`` holds the sum of its weight over this row and
    every earlier row.  Only one sorted partition is ever in one window.
    """
    w = {f"_w_{k}": v.cast("double") for k, v in weights.items()}
    tagged = (
        df.withColumns(w)
        .orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    parts = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_p{c}") for c in w])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *[F.coalesce(F.sum(f"_p{c}").over(before), F.lit(0.0)).alias(f"_o{c}") for c in w])
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for name, c in zip(weights, w):
        out = out.withColumn(name, F.col(f"_o{c}") + F.sum(c).over(within))
    return out.drop("_pid", "_mid", *w, *[f"_o{c}" for c in w])


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group, nulls and NaN ignored.

    Quantile p sits at 0-based position p*(n-1) and interpolates linearly
    between the closest ranks (so p=0.5 is the usual median).  Returns one
    row per group with ``n`` and a column per entry of ``probs``.
    """
    if not keys:
        whole = df.withColumn("_all", F.lit(0))
        return group_quantiles(whole, ["_all"], value, probs).drop("_all")
    v = F.col(value)
    counted = (
        df.filter(v.isNotNull() & ~F.isnan(v.cast("double")))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    cum = global_running_sums(counted, [*keys, value], {"_cum": F.col("_w")})
    stats = cum.groupBy(*keys).agg(F.min(F.col("_cum") - F.col("_w")).alias("_base"), F.sum("_w").alias("n"))
    j = cum.join(stats, keys)
    lo = F.col("_cum") - F.col("_w") - F.col("_base")
    hi = F.col("_cum") - F.col("_base") - 1
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        i, k = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((lo <= i) & (i <= hi), v)).alias(f"_{name}_i"))
        aggs.append(F.max(F.when((lo <= k) & (k <= hi), v)).alias(f"_{name}_k"))
        aggs.append(F.first(pos - i).alias(f"_{name}_f"))
    g = j.groupBy(*keys).agg(*aggs)
    out = g.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        *[
            (F.col(f"_{n}_i") + F.col(f"_{n}_f") * (F.col(f"_{n}_k") - F.col(f"_{n}_i"))).alias(n)
            for n in probs
        ],
    )
    return out
