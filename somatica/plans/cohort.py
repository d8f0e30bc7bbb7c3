"""Cohort, matrix, encoding and profile jobs."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators import annotate as ann
from somatica.operators import cohort as co
from somatica.operators import encode as enc
from somatica.operators.profiles import collapse_numeric, collapse_one_hot, donor_spectrum
from somatica.operators.quantiles import group_quantiles
from somatica.plans import inputs
from somatica.plans.features import Sources
from somatica.session import new_run_folder, read_table, store_table
from somatica.sources import vcf


# ---------------------------------------------------------------- cohort --


def select_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real store rows of the donors whose primary site is 'Liver'."""
    donors = read_table(spark, tables_dir, "donors").filter(F.col("primary_site") == "Liver")
    ids = donors.select(F.col("icgc_donor_id").alias("donor_id"))
    return co.select_cohort(inputs.icgc_store_rows(spark, tables_dir), ids)


def sample_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1000 store rows drawn uniformly with seed 7."""
    return co.sample_rows(inputs.icgc_store_rows(spark, tables_dir), 1000, 7, "ssm_id")


def _background(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vcf.standardize_background(read_table(spark, tables_dir, "vcf_lines"))


def thin_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Background calls thinned to about the number of real store rows."""
    bg = _background(spark, tables_dir)
    total = bg.count()
    target = inputs.vcf_store_rows(spark, tables_dir).count()
    p = 1.0 if total == 0 else min(1.0, target / total)
    return co.thin_rows(bg, p, 11, "line_id")


def mix_background_cohort(spark: SparkSession, tables_dir: str, size: str | int = "equal", seed: int = 5) -> DataFrame:
    """All real store rows plus a seeded background sample of ``size`` rows:
    an integer, 'equal' (the real row count), 'average' or 'max' (per-donor
    mean or maximum of real rows) or 'all'."""
    real = inputs.vcf_store_rows(spark, tables_dir)
    bg = vcf.background_to_store(_background(spark, tables_dir))
    if size == "all":
        return real.unionByName(bg)
    if isinstance(size, int):
        n = size
    else:
        per = real.filter(~F.col("is_simulated")).groupBy("donor_id").count()
        r = per.agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("donors"), F.max("count").alias("mx")).first()
        total, donors, mx = r["total"] or 0, r["donors"] or 0, r["mx"] or 0
        n = {"equal": total, "average": (total // donors) if donors else 0, "max": mx}[size]
    return real.unionByName(co.sample_rows(bg, int(n), seed, "ssm_id"))


def attach_donor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct donors of the store with project and primary site as label."""
    donors = read_table(spark, tables_dir, "donors").select(
        F.col("icgc_donor_id").alias("donor_id"), "project_code", F.col("primary_site").alias("label")
    )
    ids = inputs.icgc_store_rows(spark, tables_dir).select("donor_id").distinct()
    return ids.join(donors, "donor_id", "left").select("donor_id", "project_code", "label")


def _labelled(spark, tables_dir):
    return attach_donor_labels(spark, tables_dir).filter(F.col("label").isNotNull()).select("donor_id", "label")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled donors split into train and test (25%, seed 0)."""
    return co.holdout_split(_labelled(spark, tables_dir), 0.25, 0)


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified contiguous 10-fold assignment of labelled donors."""
    return co.assign_folds(_labelled(spark, tables_dir), 10)


# ---------------------------------------------------------------- matrix --


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    ssm = store_table(src.variant_store(), "matrix_store")
    context = ann.with_context(ssm, src.tiles(), inputs.CONTEXT_TILE).filter(F.col("context").isNotNull())
    impact = ann.annotate_from_table(ssm, src.consequences(), "impact")
    freq = ann.annotate_frequency(ssm)
    return (
        ssm.select("ssm_id", "donor_id")
        .join(context, "ssm_id", "left")
        .join(impact, "ssm_id", "left")
        .join(freq, "ssm_id", "left")
        .select("ssm_id", "donor_id", "context", "impact", "frequency")
    )


def mutation_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant-file store rows left-joined to context, impact (fanning out)
    and frequency."""
    return feature_matrix(spark, tables_dir)


def _collapsed(spark, tables_dir, how):
    root = new_run_folder(spark, f"matrix_{how}")
    path = f"{root}/matrix"
    feature_matrix(spark, tables_dir).write.parquet(path)
    m = spark.read.parquet(path)
    parts = [collapse_one_hot(m, "donor_id", "context", how), collapse_one_hot(m, "donor_id", "impact", how),
             collapse_numeric(m, "donor_id", "frequency", how)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("donor_id", "feature", F.round("value", 6).alias("value"))


def donor_feature_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every encoded feature per donor."""
    return _collapsed(spark, tables_dir, "mean")


def donor_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of every encoded feature per donor."""
    return _collapsed(spark, tables_dir, "median")


# -------------------------------------------------------------- encoders --


def _with_context(spark, tables_dir):
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    return ann.with_context(ssm, inputs.context_tiles(spark, tables_dir), inputs.CONTEXT_TILE)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context as 0/1 indicator columns, one long row per row and column."""
    return enc.one_hot_long(_with_context(spark, tables_dir), "context")


def binary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context as the bits of its ordinal."""
    return enc.binary_encode(_with_context(spark, tables_dir), "context")


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context as its index in the sorted vocabulary."""
    return enc.label_encode(_with_context(spark, tables_dir), "context")


def rarity_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context as the share of rows with the same context."""
    return enc.rarity_encode(_with_context(spark, tables_dir), "context")


NUMERIC_FEATURES = ["cadd", "dnase", "copy_number", "funseq2"]


def numeric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    ssm = store_table(inputs.icgc_store_rows(spark, tables_dir), "matrix_store")
    src = Sources(spark, tables_dir, stored=True)
    cadd = ann.annotate_allele_scores(ssm, src.staged()).select("ssm_id", "cadd")
    dnase = ann.interval_scores(ssm, src.track("dnase"), "max", "dnase", as_integer=True)
    cn = ann.annotate_copy_number(ssm, src.segments())
    fs = ann.annotate_position_score(ssm, src.staged(), "funseq2", True, "funseq2")
    m = ssm.select("ssm_id")
    for t in (cadd, dnase, cn, fs):
        m = m.join(t, "ssm_id", "left")
    return m


def _long(m: DataFrame, features: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return m.select("ssm_id", F.explode(arr).alias("e")).select("ssm_id", "e.feature", "e.value")


def imputed_long(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    path = f"{root}/matrix"
    numeric_matrix(spark, tables_dir).write.parquet(path)
    long = _long(spark.read.parquet(path), NUMERIC_FEATURES)
    clean = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    med = group_quantiles(clean, ["feature"], "value", {"fill": 0.5}).select("feature", "fill")
    fills = spark.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string").join(med, "feature", "left")
    fills = fills.select("feature", F.coalesce("fill", F.lit(0.0)).alias("fill"))
    fills.write.parquet(f"{root}/fill_values")
    fills = spark.read.parquet(f"{root}/fill_values")
    return clean.join(F.broadcast(fills), "feature").select(
        "ssm_id", "feature", F.coalesce("value", "fill").alias("value")
    )


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features of every store row with gaps filled by the column's
    median (exact, distributed); fill values are kept in the run folder."""
    root = new_run_folder(spark, "impute")
    return imputed_long(spark, tables_dir, root).select("ssm_id", "feature", F.round("value", 6).alias("value"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed features standardised with the population deviation; the
    means and deviations are kept in the run folder."""
    root = new_run_folder(spark, "scale")
    imp = imputed_long(spark, tables_dir, root)
    stats = imp.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        (F.min("value") == F.max("value")).alias("constant"),
    )
    stats.write.parquet(f"{root}/scaling")
    stats = spark.read.parquet(f"{root}/scaling")
    z = F.when(F.col("constant") | (F.col("sd") == 0), F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("sd"))
    return imp.join(F.broadcast(stats), "feature").select("ssm_id", "feature", F.round(z, 6).alias("value"))


# --------------------------------------------------------------- profiles --


def _spectrum(spark, tables_dir):
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    return donor_spectrum(inputs.spectrum_rows(spark, tables_dir, ssm))


def save_matrix(matrix: DataFrame, roles: dict[str, str], stages: dict[str, bool], path: str) -> None:
    """Write a matrix with each column's role in its schema metadata and the
    stage flags in the metadata of every column."""
    cols = [
        F.col(f"`{c}`").alias(c, metadata={"role": roles.get(c, "feature"), "stages": json.dumps(stages)})
        for c in matrix.columns
    ]
    matrix.select(*cols).write.mode("errorifexists").parquet(path)


def load_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str], dict[str, bool]]:
    df = spark.read.parquet(path)
    roles = {f.name: f.metadata.get("role", "feature") for f in df.schema.fields}
    stages = json.loads(df.schema.fields[0].metadata.get("stages", "{}"))
    return df, roles, stages


def save_and_reload_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the donor spectrum matrix with roles and stage flags."""
    from somatica.operators.annotate import all_contexts

    names = all_contexts()
    spectrum = _spectrum(spark, tables_dir)
    wide = spectrum.groupBy("donor_id").pivot("context", names).agg(F.first("share"))
    roles = {"donor_id": "annotation", **{n: "feature" for n in names}}
    path = f"{new_run_folder(spark, 'profiles')}/matrix"
    save_matrix(wide, roles, {"encoded": True, "collapsed": True}, path)
    df, roles, _ = load_matrix(spark, path)
    feats = [c for c in df.columns if roles[c] == "feature"]
    arr = F.array(*[F.struct(F.lit(c).alias("context"), F.col(f"`{c}`").alias("share"), F.lit(roles[c]).alias("role")) for c in feats])
    return df.select("donor_id", F.explode(arr).alias("e")).select("donor_id", "e.context", "e.share", "e.role")


def _standardised(spark, tables_dir) -> DataFrame:
    s = _spectrum(spark, tables_dir).select("donor_id", F.col("context").alias("feature"), F.col("share").alias("v"))
    stats = s.groupBy("feature").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("sd"), (F.min("v") == F.max("v")).alias("k"))
    z = F.when(F.col("k") | (F.col("sd") == 0), F.lit(0.0)).otherwise((F.col("v") - F.col("m")) / F.col("sd"))
    return s.join(F.broadcast(stats), "feature").select("donor_id", "feature", z.alias("z"))


def feature_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean distances between standardised spectrum classes over donors.

    Each task sums the squared differences of its donors' 96 values batch by
    batch, so few rows per pair of classes are shuffled, whatever the donors."""
    each = F.array_sort(F.collect_list(F.struct("feature", "z")))
    profiles = _standardised(spark, tables_dir).groupBy("donor_id").agg(each.alias("each")).select("each.z")
    names = np.array(ann.all_contexts(), dtype=object)
    first, second = np.triu_indices(len(names), 1)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = np.asarray(batch["z"].flatten()).reshape(-1, len(names))
                total = np.array([((z - z[:, k : k + 1]) ** 2).sum(axis=0) for k in range(len(names))])
                columns = [pa.array(names[first]), pa.array(names[second]), pa.array(total[first, second])]
                yield pa.RecordBatch.from_arrays(columns, ["feature_a", "feature_b", "squares"])

    summed = profiles.mapInArrow(squares, "feature_a string, feature_b string, squares double")
    return summed.groupBy("feature_a", "feature_b").agg(F.round(F.sqrt(F.sum("squares")), 6).alias("distance"))


def donor_distances(spark: SparkSession, tables_dir: str, sample: int = 500, seed: int = 3) -> DataFrame:
    """Euclidean distances between standardised profiles of a seeded sample
    of at most 500 donors (the limit of the clustering heatmap)."""
    z = _standardised(spark, tables_dir)
    donors = co.sample_rows(z.select("donor_id").distinct(), sample, seed, "donor_id")
    zs = z.join(donors, "donor_id", "left_semi")
    a = zs.select(F.col("donor_id").alias("donor_a"), "feature", F.col("z").alias("za"))
    b = zs.select(F.col("donor_id").alias("donor_b"), "feature", F.col("z").alias("zb"))
    pairs = a.join(b, "feature").filter(F.col("donor_a") < F.col("donor_b"))
    return pairs.groupBy("donor_a", "donor_b").agg(
        F.round(F.sqrt(F.sum((F.col("za") - F.col("zb")) ** 2)), 6).alias("distance")
    )
