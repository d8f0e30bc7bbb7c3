"""Reader jobs: the raw tables parsed into typed shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators.annotate import all_contexts
from somatica.plans import inputs
from somatica.session import new_run_folder, read_table
from somatica.sources import pathways as pw
from somatica.sources import vcf
from somatica.sources.genome import genome_tiles as tiles_of
from somatica.sources.icgc import icgc_to_variants as variants_of
from somatica.sources.icgc import read_icgc_mutations as icgc_fields
from somatica.sources.scores import at_mutations, stage_score_tracks as stage, with_stored_order, write_staged_tracks
from somatica.sources.text import delimited_line_values, fasta_values, transform_values
from somatica.sources.tracks import read_bed_intervals as bed_of
from somatica.sources.tracks import read_copy_number_segments as segments_of
from somatica.sources.wig import expand_wig_intervals as wig_of


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vcf_lines")


def parse_vcf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine positional fields of every VCF record line of all files."""
    return vcf.parse_vcf_records(_lines(spark, tables_dir)).select(*vcf.RECORD_COLUMNS)


def extract_variant_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference allele, donor and type tags of every VCF record."""
    rec = vcf.parse_vcf_records(_lines(spark, tables_dir))
    return vcf.extract_variant_tags(rec).select("line_id", "reference_genome_allele", "donor_id", "type")


def classify_vcf_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutation class of every VCF record under the dash and length rules."""
    rec = vcf.extract_variant_tags(vcf.parse_vcf_records(_lines(spark, tables_dir)))
    return vcf.classify_records(rec).select("line_id", "dash_type", "length_type")


def read_icgc_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional fields of the mutation export; fails on another assembly."""
    return icgc_fields(read_table(spark, tables_dir, "somatic_mutations"), check=True)


def icgc_to_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export mutations in variant form with type codes and anchored indels."""
    return variants_of(inputs.export_rows(spark, tables_dir, check=True))


def read_bed_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval tracks as typed half-open intervals on standard chromosomes."""
    return bed_of(read_table(spark, tables_dir, "track_intervals"))


def expand_wig_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiggle blocks expanded to one scored interval per value."""
    return wig_of(read_table(spark, tables_dir, "wig_lines"))


def genome_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reference genome as 1000-base tiles overlapping by one base."""
    return tiles_of(read_table(spark, tables_dir, "genome_lines"), 1000, overlap=1)


def read_copy_number_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-donor copy-number segments with a non-zero mean."""
    return segments_of(read_table(spark, tables_dir, "cnv_segments"))


def staged_scores(spark: SparkSession, tables_dir: str, ssm: DataFrame | None = None) -> DataFrame:
    """One score per key; with ``ssm`` only where a mutation starts, so that
    the rest of a genome-wide track is never grouped."""
    allele = with_stored_order(read_table(spark, tables_dir, "allele_scores"))
    position = with_stored_order(read_table(spark, tables_dir, "position_scores"))
    if ssm is not None:
        allele, position = at_mutations(allele, "position", ssm), at_mutations(position, "end0", ssm)
    return stage(allele, position)


def stage_score_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score tracks with one score per key, written once position-sorted."""
    path = f"{new_run_folder(spark, 'staged_scores')}/scores"
    write_staged_tracks(staged_scores(spark, tables_dir), path)
    return spark.read.parquet(path).select("track", "chromosome", "position", "ref", "alt", "score", "phred")


def explode_consequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted ANN= effect entry of every real variant line."""
    ex = vcf.explode_consequences(inputs.vcf_variants(spark, tables_dir).select("line_id", "info"))
    return ex.select(
        "line_id", "entry_no", "consequence_type", "impact", "gene_name", "gene_id",
        "transcript_biotype", "protein_change", "cds_position",
    )


def protein_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residues, position and class change of every distinct protein change."""
    ex = explode_consequences(spark, tables_dir)
    changes = ex.select("protein_change").filter(F.col("protein_change").isNotNull()).distinct()
    return vcf.protein_change_classes(changes)


def effects_to_icgc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy EFF= annotations as export rows, one per effect."""
    return vcf.effects_to_icgc(vcf.parse_vcf_records(_lines(spark, tables_dir)))


def standardize_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated background calls as variant records."""
    return vcf.standardize_background(_lines(spark, tables_dir))


def pathway_gene_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene table of the pathway database."""
    return pw.pathway_gene_names(read_table(spark, tables_dir, "pathway_records"))


def pathway_gene_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias table of the pathway database."""
    return pw.pathway_gene_aliases(read_table(spark, tables_dir, "pathway_records"))


def pathway_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pathway table with cleaned names."""
    return pw.pathway_names(read_table(spark, tables_dir, "pathway_records"))


def load_keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence contexts that an external annotator gave for mutations.

    Two-line FASTA and tab-separated files are read alike; ids lose their
    batch, values are trimmed and set in capitals, and what is not one of the
    96 contexts is left out.  Repeated ids keep all their values.
    """
    lines = read_table(spark, tables_dir, "annotator_lines").filter(F.col("file_name").startswith("motif."))
    fasta = fasta_values(lines.filter(F.col("file_name").endswith(".fa")))
    table = delimited_line_values(lines.filter(F.col("file_name").endswith(".tsv")))
    return transform_values(
        fasta.unionByName(table),
        key_fn=lambda key: F.trim(F.split_part(key, F.lit("::"), F.lit(1))),
        value_fn=lambda value: F.upper(F.trim(value)),
        accepted=all_contexts(),
    ).select(F.col("key").alias("mutation_id"), F.col("value").alias("context"))
