"""Overlap joins between half-open genomic intervals.

Spark has no interval join: a join on chromosome alone compares every pair
on a chromosome.  Both sides are therefore exploded over fixed-width bins and
joined on (keys, bin) with the overlap predicate.  A pair is kept only in the
bin holding the larger of the two starts, which lies inside both intervals,
so every overlapping pair is produced exactly once without a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN = 1 << 16


def _binned(df: DataFrame, start: str, end: str, size: int) -> DataFrame:
    return df.filter(F.col(end) > F.col(start)).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col(start) / size), F.floor((F.col(end) - 1) / size)))
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Every pair of a left and a right interval that share at least one base.

    Intervals are 0-based half-open ``[start, end)``; empty ones never match.
    ``on`` columns must be equal on both sides and are returned once; all
    other column names must differ between the sides.
    """
    if bin_size < 1:
        raise ValueError("bin_size must be positive")
    ls, le = left_span
    rs, re_ = right_span
    lb = _binned(left, ls, le, bin_size).alias("l")
    rb = _binned(right, rs, re_, bin_size).alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in on] + [
        F.col("l._bin") == F.col("r._bin"),
        F.col(f"l.{ls}") < F.col(f"r.{re_}"),
        F.col(f"r.{rs}") < F.col(f"l.{le}"),
        F.floor(F.greatest(F.col(f"l.{ls}"), F.col(f"r.{rs}")) / bin_size) == F.col("l._bin"),
    ]
    cols = [F.col(f"l.{k}").alias(k) for k in on]
    cols += [F.col(f"l.{c}") for c in left.columns if c not in on]
    cols += [F.col(f"r.{c}") for c in right.columns if c not in on]
    return lb.join(rb, cond, "inner").select(*cols)


def mutation_spans(ssm: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Store rows as 0-based half-open spans ``[start-1, end)``."""
    return ssm.select(
        "ssm_id",
        "chromosome",
        (F.col("start") - 1).alias("m_start0"),
        F.col("end").alias("m_end0"),
        *(extra or []),
    )
