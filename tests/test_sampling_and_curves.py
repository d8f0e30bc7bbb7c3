"""Sampling, splits and curves checked against brute-force versions."""

import math

import numpy as np
from pyspark.sql import functions as F

from somatica.operators.cohort import holdout_split, sample_rows, thin_rows
from somatica.plans import cohort, evaluation


def test_sample_is_exact_repeatable_and_partition_free(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "key")
    a = sorted(r.key for r in sample_rows(df.repartition(3), 100, 7, "key").collect())
    b = sorted(r.key for r in sample_rows(df.repartition(11), 100, 7, "key").collect())
    assert a == b and len(a) == 100 and len(set(a)) == 100
    assert sample_rows(df, 5000, 7, "key").count() == 2000


def test_thinning_and_holdout_stay_within_bounds(spark):
    df = spark.range(0, 4000).select(F.col("id").alias("line_id"), F.col("id").cast("string").alias("donor_id"))
    kept = thin_rows(df, 0.25, 3, "line_id").count()
    assert abs(kept - 1000) <= 4 * math.sqrt(1000 * 0.75) + 1
    split = holdout_split(df, 0.25, 0)
    test = split.filter(F.col("set") == "test").count()
    assert abs(test - 1000) <= 4 * math.sqrt(0.1875 * 4000) + 1
    assert split.count() == 4000
    assert holdout_split(df, 0.0, 0).count() == 8000


def test_background_mix_has_all_real_rows(spark, tables):
    from somatica.plans import inputs

    real = inputs.vcf_store_rows(spark, tables).count()
    mixed = cohort.mix_background_cohort(spark, tables)
    assert mixed.filter(~F.col("is_simulated")).count() == real
    assert mixed.select("ssm_id").distinct().count() == mixed.count()


def _interp_tpr(points, x):
    """Brute force: tpr at rate x on a fold's ROC points."""
    at = [t for f, t in points if f == x]
    if at:
        return max(at)
    left = max((p for p in points if p[0] < x), key=lambda p: (p[0], p[1]))
    right = min((p for p in points if p[0] > x), key=lambda p: (p[0], p[1]))
    left_t = max(t for f, t in points if f == left[0])
    right_t = min(t for f, t in points if f == right[0])
    return left_t + (x - left[0]) * (right_t - left_t) / (right[0] - left[0])


def test_mean_roc_matches_brute_force(spark, tables):
    roc = evaluation.roc_curve(spark, tables).collect()
    mean = {(r["class"], r.i): r for r in evaluation.mean_roc_curve(spark, tables).collect()}
    by_fold = {}
    for r in roc:
        by_fold.setdefault(r["class"], {}).setdefault(r.fold, []).append((r.fpr, r.tpr))
    for cls, folds in by_fold.items():
        grid = [i / 99 for i in range(100)]
        curves = [[_interp_tpr(pts, x) for x in grid] for pts in folds.values()]
        m = np.mean(curves, axis=0)
        m[0], m[-1] = 0.0, 1.0
        for i in (0, 17, 50, 99):
            assert abs(mean[(cls, i)].mean_tpr - m[i]) < 1e-5


def test_donor_distances_match_numpy(spark, tables):
    from somatica.plans import profiles

    spectrum = profiles.donor_spectrum(spark, tables).toPandas()
    wide = spectrum.pivot(index="donor_id", columns="context", values="share")
    values = wide.to_numpy()
    sd = values.std(axis=0)
    scaled = np.where(sd > 0, (values - values.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    z = wide.copy()
    z.loc[:, :] = scaled
    got = cohort.donor_distances(spark, tables).collect()
    assert len(got) == len(wide) * (len(wide) - 1) // 2
    for r in got[:20]:
        want = float(np.sqrt(((z.loc[r.donor_a] - z.loc[r.donor_b]) ** 2).sum()))
        assert abs(r.distance - want) < 1e-5
