"""Shared first steps of the jobs: typed inputs derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.session import read_table
from somatica.sources.genome import genome_tiles
from somatica.sources.icgc import assert_assembly, export_to_store
from somatica.sources.vcf import (
    first_per_mutation,
    real_records,
    records_to_variants,
    variants_to_store,
)
from somatica.operators.annotate import annotate_context, with_context

# Tiles for context lookups overlap by two bases so three neighbouring bases
# always sit in one tile.
CONTEXT_TILE = 1000


def export_rows(spark: SparkSession, tables_dir: str, check: bool = True) -> DataFrame:
    export = read_table(spark, tables_dir, "somatic_mutations")
    if check:
        assert_assembly(export)
    return export


def icgc_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows (SSM) of the mutation export; fails on another assembly."""
    return export_to_store(export_rows(spark, tables_dir))


def vcf_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines of the non-background variant files, one row per line."""
    return records_to_variants(real_records(read_table(spark, tables_dir, "vcf_lines")))


def vcf_kept_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_per_mutation(vcf_variants(spark, tables_dir))


def vcf_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows (SSM) of the non-background variant files."""
    return variants_to_store(vcf_kept_variants(spark, tables_dir))


def context_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genome_tiles(read_table(spark, tables_dir, "genome_lines"), CONTEXT_TILE, overlap=2)


def contexts(spark: SparkSession, tables_dir: str, ssm: DataFrame) -> DataFrame:
    """``(ssm_id, context)`` of the given store rows."""
    return annotate_context(ssm, context_tiles(spark, tables_dir), CONTEXT_TILE)


def spectrum_rows(spark: SparkSession, tables_dir: str, ssm: DataFrame) -> DataFrame:
    """``(donor_id, context)`` for every store row, context null where none."""
    return with_context(ssm, context_tiles(spark, tables_dir), CONTEXT_TILE, keep=["donor_id"])


def labelled_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(donor_id, label)`` for donors with a primary site."""
    return (
        read_table(spark, tables_dir, "donors")
        .select(F.col("icgc_donor_id").alias("donor_id"), F.col("primary_site").alias("label"))
        .filter(F.col("label").isNotNull())
    )
