"""Cohort selection, counts, sampling and splits."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.ids import shuffle_key, uniform
from somatica.operators.ordered import number_rows


def cohort_counts(ssm: DataFrame, consequences: DataFrame) -> DataFrame:
    """``(metric, value)``: store and consequence rows, donors, real rows and
    the truncated mean and maximum of real rows per donor."""
    real = ssm.filter(~F.col("is_simulated"))
    per_donor = real.groupBy("donor_id").agg(F.count(F.lit(1)).alias("n"))
    d = per_donor.agg(F.count(F.lit(1)).alias("donors"), F.sum("n").alias("real"), F.max("n").alias("mx"))

    def metric(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value"))

    donors = d.select(
        F.explode(
            F.array(
                metric("donors", F.col("donors")),
                metric("real_mutations", F.coalesce(F.col("real"), F.lit(0))),
                metric(
                    "mean_per_donor",
                    F.when(F.col("donors") > 0, F.floor(F.col("real") / F.col("donors"))).otherwise(F.lit(0)),
                ),
                metric("max_per_donor", F.coalesce(F.col("mx"), F.lit(0))),
            )
        ).alias("m")
    )
    rows = ssm.agg(metric("ssm_rows", F.count(F.lit(1))).alias("m"))
    cons = consequences.agg(metric("consequence_rows", F.count(F.lit(1))).alias("m"))
    return rows.unionByName(cons).unionByName(donors).select("m.metric", "m.value")


def select_cohort(ssm: DataFrame, ids: DataFrame | None = None, by: str = "donor_id", simulated: bool = False) -> DataFrame:
    """Real (or simulated) store rows, optionally limited to the ids in
    ``ids`` (one column named ``by``) through a left-semi join."""
    rows = ssm.filter(F.col("is_simulated") == F.lit(simulated))
    if ids is not None:
        rows = rows.join(ids.select(by).filter(F.col(by).isNotNull()), by, "left_semi").select(*ssm.columns)
    return rows


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniformly, repeatable by seed.

    Rows are ranked by MD5(seed, key), and the first ``n`` are the sample.
    Counts per hash prefix tell which prefixes can hold them; only those rows
    are ranked, by the distributed global ranking, so no task ever holds the
    whole sample.
    """
    if n <= 0:
        return df.limit(0)
    hashed = df.withColumn("_h", shuffle_key(seed, F.col(key)))
    prefix = F.substring("_h", 1, 4)
    counts = sorted(hashed.groupBy(prefix).count().collect())
    reached = accumulate(rows for _, rows in counts)
    last = next((p for (p, _), seen in zip(counts, reached, strict=True) if seen >= n), "ffff")
    ranked = number_rows(hashed.filter(prefix <= last), [F.col("_h"), F.col(key)], "_rank")
    return ranked.filter(F.col("_rank") <= n).drop("_h", "_rank")


def thin_rows(df: DataFrame, probability: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with ``probability``, seeded by its key."""
    if probability >= 1:
        return df
    return df.filter(uniform(seed, F.col(key)) < F.lit(probability))


def holdout_split(labelled: DataFrame, test_size: float = 0.25, seed: int = 0, key: str = "donor_id") -> DataFrame:
    """Adds ``set`` = 'train' or 'test' by a seeded per-row draw.  With
    ``test_size`` 0 every row appears in both sets."""
    if test_size <= 0:
        return labelled.withColumn("set", F.lit("train")).unionByName(labelled.withColumn("set", F.lit("test")))
    u = uniform(f"holdout:{seed}", F.col(key))
    return labelled.withColumn("set", F.when(u < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def assign_folds(labelled: DataFrame, k: int = 10, label: str = "label", key: str = "donor_id") -> DataFrame:
    """Stratified contiguous folds 1..k in ``key`` order within each label.

    Fold sizes differ by at most one, larger folds first.  Positions within
    a label come from global ranks minus the label's first rank, so no label
    is gathered into one window partition.
    """
    ranked = number_rows(labelled, [F.col(label), F.col(key)], "_r")
    stats = ranked.groupBy(label).agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    j = ranked.join(stats, label)
    i = F.col("_r") - F.col("_first")
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(r + F.floor((i - big) / q) + 1)
    return j.select(*labelled.columns, fold.cast("int").alias("fold"))
