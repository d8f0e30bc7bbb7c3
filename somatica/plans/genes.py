"""Genes that damaging mutations hit: recurrence by site and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somatica.plans import inputs
from somatica.session import read_table, store_table
from somatica.sources.vcf import consequence_table, variants_to_store

DAMAGING = ("HIGH", "MODERATE")


def mutated_genes(ssm: DataFrame, consequences: DataFrame) -> DataFrame:
    """Distinct ``(donor_id, gene_id)`` where the donor has a damaging mutation in the gene."""
    damage = consequences.filter(F.col("impact").isin(*DAMAGING) & F.col("gene_id").isNotNull()).select("mutation_id", "gene_id").distinct()
    return ssm.select("donor_id", "mutation_id").join(damage, "mutation_id").select("donor_id", "gene_id").distinct()


def _variant_file_genes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All donors of the variant files, and their mutated genes."""
    kept = store_table(inputs.vcf_kept_variants(spark, tables_dir), "kept_variants")
    ssm = variants_to_store(kept)
    return ssm.select("donor_id").distinct(), mutated_genes(ssm, consequence_table(kept))


def recurrent_genes(genes: DataFrame, donors: DataFrame) -> DataFrame:
    """How many donors of each primary site have a gene mutated.

    ``donors`` has each donor's ``primary_site``; donors without one are left
    out.  ``share`` is the part of the site's donors.
    """
    placed = donors.filter("primary_site is not null")
    sites = placed.groupBy("primary_site").agg(F.count(F.lit(1)).alias("site_donors"))
    hit = genes.join(placed, "donor_id").groupBy("primary_site", "gene_id").agg(F.count(F.lit(1)).alias("mutated_donors"))
    return hit.join(sites, "primary_site").select(
        "primary_site", "gene_id", "mutated_donors", "site_donors", F.round(F.col("mutated_donors") / F.col("site_donors"), 6).alias("share")
    )


def recurrent_genes_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene with damaging mutations, and how many donors of each primary site have one."""
    present, genes = _variant_file_genes(spark, tables_dir)
    sites = read_table(spark, tables_dir, "donors").select(F.col("icgc_donor_id").alias("donor_id"), "primary_site")
    return recurrent_genes(genes, present.join(sites, "donor_id"))


def gene_survival(genes: DataFrame, donors: DataFrame) -> DataFrame:
    """Log-rank test of donors with a gene mutated against all others, stratified by site.

    ``donors`` has ``donor_id``, ``site``, ``time`` and ``died``.  At a time
    with d deaths among n donors at risk, m of them mutated, the test expects
    d m / n deaths.  Summed over time, that is one number for each site and
    time, which every mutated donor adds; the variance also needs the donor's
    place among the gene's mutated donors.  So no gene is compared with all
    times.
    """
    at = donors.groupBy("site", "time").agg(F.count(F.lit(1)).alias("leave"), F.sum(F.col("died").cast("long")).alias("d"))
    later = Window.partitionBy("site").orderBy(F.col("time").desc())
    earlier = Window.partitionBy("site").orderBy("time")
    n, d = F.col("n"), F.col("d")
    spread = F.when(n > 1, d * (n - d) / (n - 1)).otherwise(0.0)
    sums = at.withColumn("n", F.sum("leave").over(later)).select(
        "site", "time",
        F.sum(d / n).over(earlier).alias("hazard"),
        F.sum(spread / n).over(earlier).alias("single"),
        F.sum(spread / (n * n)).over(earlier).alias("paired"),
    )
    place = F.row_number().over(Window.partitionBy("gene_id", "site").orderBy(F.col("time").desc(), "donor_id"))
    mutated = genes.join(donors, "donor_id").join(sums, ["site", "time"]).withColumn("place", place)
    tested = mutated.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("mutated_donors"),
        F.sum(F.col("died").cast("long")).alias("observed"),
        F.sum("hazard").alias("expected"),
        F.sum("single").alias("single"),
        F.sum(F.col("paired") * (2 * F.col("place") - 1)).alias("paired"),
    )
    variance = F.col("single") - F.col("paired")
    # Equal sums may differ in their last digits.
    varies = variance > 1e-12 * F.col("single")
    return tested.select(
        "gene_id", "mutated_donors", "observed", F.round("expected", 6).alias("expected"),
        F.round(F.when(varies, (F.col("observed") - F.col("expected")) ** 2 / variance), 6).alias("chi_square"),
    )


def survival_by_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether donors with a damaging mutation in a gene survive longer or shorter than others of their site."""
    present, genes = _variant_file_genes(spark, tables_dir)
    followed = read_table(spark, tables_dir, "donors").filter(
        F.col("primary_site").isNotNull() & F.col("donor_survival_time").isNotNull() & F.col("donor_vital_status").isin("deceased", "alive")
    )
    donors = followed.select(
        F.col("icgc_donor_id").alias("donor_id"), F.col("primary_site").alias("site"), F.col("donor_survival_time").alias("time"),
        (F.col("donor_vital_status") == "deceased").alias("died"),
    )
    return gene_survival(genes, donors.join(present, "donor_id", "left_semi"))
