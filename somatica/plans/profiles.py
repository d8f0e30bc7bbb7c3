"""Profile jobs: spectra, encoded matrices and donor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators.annotate import all_contexts
from somatica.operators.profiles import donor_spectrum as spectrum_of
from somatica.operators.profiles import group_spectrum
from somatica.operators.signatures import find_signatures, with_exposures
from somatica.plans import inputs
from somatica.session import new_run_folder, store_table
from somatica.sources.store import write_metadata, write_table


def annotate_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trinucleotide context of every single-base substitution of the export."""
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    return inputs.contexts(spark, tables_dir, ssm)


def donor_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donor's 96-class spectrum as shares of the donor's mutations."""
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    return spectrum_of(inputs.spectrum_rows(spark, tables_dir, ssm))


def site_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled 96-class spectrum of each primary site: every mutation of
    the site's labelled donors counts once, so hypermutated donors weigh in
    proportion to their mutations (the site-level view of the spectrum)."""
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    labels = inputs.labelled_donors(spark, tables_dir).select("donor_id", F.col("label").alias("primary_site"))
    rows = inputs.spectrum_rows(spark, tables_dir, ssm).join(labels, "donor_id", "inner")
    return group_spectrum(rows.select("primary_site", "context"), "primary_site")


def mutational_signatures(spark: SparkSession, tables_dir: str, count: int = 5, seed: int = 0) -> DataFrame:
    """The ``count`` signatures that together explain all donors' spectra best.

    Every donor's 96 counts are divided by their sum; donors without any are
    left out.  The exposures and the final error are kept in the run folder.
    """
    names = all_contexts()
    counts = donor_spectrum(spark, tables_dir).groupBy("donor_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("context", "count"))), lambda c: c["count"].cast("double")).alias("counts")
    )
    total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    shares = F.transform("counts", lambda c: c / F.col("total"))
    profiles = store_table(counts.withColumn("total", total).filter("total > 0").select("donor_id", shares.alias("shares")), "spectra")
    signatures, error = find_signatures(profiles, count, seed)
    schema = "signature int, context string, weight double"
    if signatures is None:
        return spark.createDataFrame([], schema)
    root = new_run_folder(spark, "signatures")
    write_table(with_exposures(profiles, signatures), f"{root}/exposures")
    write_metadata(spark, f"{root}/metadata", {"error": error, "signatures": count, "seed": seed})
    rows = [(k + 1, name, float(w)) for k, weights in enumerate(signatures) for name, w in zip(names, weights)]
    return spark.createDataFrame(rows, schema)
