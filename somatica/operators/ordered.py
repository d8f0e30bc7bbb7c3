"""Order-dependent operations expressed without single-partition windows.

Text formats such as FASTA and WIG give a line its meaning through earlier
lines (a header, the lengths of the lines before it).  A window over a whole
file would put the file in one task, so these helpers work in blocks: small
per-block summaries are combined first, then each block is finished on its
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somatica.session import cut_lineage

DEFAULT_BLOCK = 1 << 16


def running_total(
    df: DataFrame,
    by: list[str],
    order: str,
    value: Column,
    name: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the earlier rows of the same ``by``
    group in ``order`` (exclusive prefix sum); ``order`` must be unique per
    group and integral.

    Per-block totals (one row per ``block`` rows) get their offsets from a
    window over that small table; rows are then summed within their block.
    """
    blk = "_blk"
    v = "_val"
    d = df.withColumn(v, value.cast("long")).withColumn(blk, F.floor(F.col(order) / block))
    totals = d.groupBy(*by, blk).agg(F.sum(v).alias("_bsum"))
    w_blocks = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, blk, F.coalesce(F.sum("_bsum").over(w_blocks), F.lit(0)).alias("_boff"))
    w_rows = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("_win", F.coalesce(F.sum(v).over(w_rows), F.lit(0)))
    return (
        within.join(offsets, [*by, blk], "inner")
        .withColumn(name, F.col("_boff") + F.col("_win"))
        .drop(blk, v, "_bsum", "_boff", "_win")
    )


def governing_marker(
    df: DataFrame,
    by: list[str],
    order: str,
    is_marker: Column,
    carry: list[str],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Attach to every row the latest earlier marker row of its group.

    Returns ``df`` plus ``_marker_order`` and the marker's ``carry`` columns
    prefixed with ``marker_`` (null before the first marker).  A marker
    governs the rows strictly between itself and the next marker.  The range
    lookup is an equi-join on (group, block) with a range predicate, so no
    nested-loop join and no per-file task is needed.
    """
    if not by:
        df = df.withColumn("_grp", F.lit(0))
        out = governing_marker(df, ["_grp"], order, is_marker, carry, block)
        return out.drop("_grp")
    marks = df.filter(is_marker).select(
        *by, F.col(order).alias("_m"), F.lit(False).alias("_end"), *[F.col(c).alias(f"marker_{c}") for c in carry]
    )
    # One end sentinel per group, just past its last row, closes the final span.
    ends = df.groupBy(*by).agg((F.max(order) + 1).alias("_m")).select(
        *by, "_m", F.lit(True).alias("_end"), *[F.lit(None).cast(t).alias(f"marker_{c}") for c, t in _types(df, carry)]
    )
    w = Window.partitionBy(*by).orderBy("_m", "_end")
    spans = (
        marks.unionByName(ends)
        .withColumn("_next", F.lead("_m").over(w))
        .filter(~F.col("_end"))
        .withColumn("_hi", F.col("_next") - 1)
        .filter(F.col("_hi") > F.col("_m"))
        .withColumn(
            "_blk",
            F.explode(F.sequence(F.floor((F.col("_m") + 1) / block), F.floor(F.col("_hi") / block))),
        )
    )
    rows = df.withColumn("_blk", F.floor(F.col(order) / block))
    cond = [rows[c] == spans[c] for c in by] + [
        rows["_blk"] == spans["_blk"],
        rows[order] > spans["_m"],
        rows[order] <= spans["_hi"],
    ]
    out = rows.join(spans, cond, "left")
    keep = [rows[c] for c in rows.columns if c != "_blk"]
    return out.select(*keep, spans["_m"].alias("_marker_order"), *[spans[f"marker_{c}"] for c in carry])


def _types(df: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    kinds = dict(df.dtypes)
    return [(c, kinds[c]) for c in cols]


def number_rows(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add consecutive ranks 1..n in the total order ``order``.

    The rows are range-partitioned and sorted by Spark, materialised once
    (so partition ids are fixed), then each row's rank is the row count of
    the earlier partitions plus its index within its own partition.  No
    window ever holds more than one partition, and the order should be total
    (break ties) for the ranks to be repeatable.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_off")
    )
