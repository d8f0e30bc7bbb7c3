"""Populate the mutation store from exports and variant files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators.cohort import cohort_counts as counts_of
from somatica.plans import inputs
from somatica.plans.features import Sources
from somatica.session import new_run_folder, read_table
from somatica.sources import pathways as pw
from somatica.sources.icgc import export_to_store
from somatica.sources.store import write_metadata, write_mutation_store, write_table
from somatica.sources.vcf import consequence_table, variants_to_store


def export_consequences(export: DataFrame) -> DataFrame:
    """Distinct consequence lines of an export (effect, gene, transcript)."""
    return (
        export.filter(F.col("consequence_type").isNotNull())
        .select(
            F.col("icgc_mutation_id").alias("mutation_id"),
            "consequence_type",
            F.col("gene_affected").alias("gene_id"),
            F.col("transcript_affected").alias("transcript_id"),
            "aa_mutation",
        )
        .distinct()
    )


def populate_from_icgc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutation store from the somatic mutation export.

    The assembly is checked before anything is written; the store is
    written partitioned by chromosome; row counts of mutations and of the
    export's consequence lines are recorded as metadata.
    """
    export = inputs.export_rows(spark, tables_dir, check=True)
    root = new_run_folder(spark, "populate_icgc")
    store = write_mutation_store(export_to_store(export), f"{root}/ssm")
    cons = write_table(export_consequences(export), f"{root}/consequence")
    write_metadata(spark, f"{root}/metadata", {"ssm_count": store.count(), "consequence_count": cons.count()})
    return store


def populate_from_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutation store from the annotated variant files (not background ones).

    The store is written partitioned by chromosome and its row count and
    the consequence count are recorded as metadata.
    """
    kept = inputs.vcf_kept_variants(spark, tables_dir)
    root = new_run_folder(spark, "populate_vcf")
    store = write_mutation_store(variants_to_store(kept), f"{root}/ssm")
    cons = write_table(consequence_table(kept), f"{root}/consequence")
    write_metadata(spark, f"{root}/metadata", {"ssm_count": store.count(), "consequence_count": cons.count()})
    return store


def populate_consequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct consequence table of the kept variant records, written."""
    root = new_run_folder(spark, "consequences")
    return write_table(consequence_table(inputs.vcf_kept_variants(spark, tables_dir)), f"{root}/consequence")


def populate_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene, alias and pathway tables written; returns the gene-pathway table."""
    records = read_table(spark, tables_dir, "pathway_records")
    root = new_run_folder(spark, "pathways")
    write_table(pw.pathway_gene_names(records), f"{root}/kegg_gene")
    write_table(pw.pathway_gene_aliases(records), f"{root}/kegg_gene_alias")
    write_table(pw.pathway_names(records), f"{root}/kegg_pathway")
    return write_table(pw.gene_pathways(records), f"{root}/kegg_gene_pathway")


def link_cancer_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge of mutations to the cancer pathways of their genes, written."""
    root = new_run_folder(spark, "bridge")
    return write_table(Sources(spark, tables_dir).bridge(), f"{root}/kegg_cancer_gene_pathway")


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-level counts of the variant-file store, also kept as metadata."""
    kept = inputs.vcf_kept_variants(spark, tables_dir)
    counts = counts_of(variants_to_store(kept), consequence_table(kept))
    root = new_run_folder(spark, "cohort_counts")
    metrics = {r["metric"]: r["value"] for r in counts.collect()}
    write_metadata(spark, f"{root}/metadata", {f"{k}": v for k, v in metrics.items()})
    return spark.createDataFrame(sorted(metrics.items()), "metric string, value long")
