"""Export jobs: sorted regions for interval tools and VCF text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.functions.genome import chromosome_rank, is_standard_chromosome, strip_chr
from somatica.functions.text import shortest_decimal
from somatica.operators.ordered import number_rows
from somatica.plans import inputs
from somatica.session import new_run_folder
from somatica.sources import exports as ex
from somatica.sources.icgc import icgc_to_variants


def export_bed_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows as position-sorted BED regions, written as text."""
    df, order = ex.bed_regions(inputs.icgc_store_rows(spark, tables_dir))
    path = f"{new_run_folder(spark, 'bed')}/regions"
    text = F.concat_ws("\t", "chrom", F.col("start0").cast("string"), F.col("end0").cast("string"), "name")
    out = ex.ranked_export(df, order, path, text)
    return out.select("rank", "chrom", "start0", "end0", "name")


def export_tabix_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows in the sorted layout of position-indexed lookups."""
    df, order = ex.tabix_regions(inputs.icgc_store_rows(spark, tables_dir))
    path = f"{new_run_folder(spark, 'tabix')}/regions"
    text = F.concat_ws("\t", *[F.col(c).cast("string") for c in ("chromosome", "start", "end", "ref", "alt", "ssm_id")])
    out = ex.ranked_export(df, order, path, text)
    return out.select("rank", "chromosome", "start", "end", "ref", "alt", "ssm_id")


def export_icgc_bed_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct mutations of the export as one-base BED regions."""
    e = inputs.export_rows(spark, tables_dir, check=False)
    chrom = F.col("chromosome")
    df = (
        e.filter(is_standard_chromosome(chrom))
        .select(chrom.alias("chromosome"), F.col("chromosome_start"), F.col("icgc_mutation_id").alias("mutation_id"))
        .distinct()
        .select(
            "chromosome",
            (F.col("chromosome_start") - 1).cast("long").alias("start0"),
            F.col("chromosome_start").cast("long").alias("end0"),
            "mutation_id",
            chromosome_rank(chrom).alias("_c"),
        )
    )
    out = number_rows(df, [F.col("_c"), F.col("start0"), F.col("mutation_id")], "rank")
    return out.select("rank", "chromosome", "start0", "end0", "mutation_id")


VCF_HEADER = ["##fileformat=VCFv4.0", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"]


def icgc_to_vcf_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as VCF 4.0 text with DONOR_ID, TYPE and REF_ALLELE tags.

    QUAL is the quality of the latest release among a mutation's lines with
    a quality (larger on ties), '.' if none has one.  Lines are numbered
    after the two header lines in genomic order and written as text.
    """
    e = inputs.export_rows(spark, tables_dir, check=True)
    e = e.withColumn("chromosome", strip_chr(F.col("chromosome"))).filter(is_standard_chromosome(F.col("chromosome")))
    v = icgc_to_variants(e)
    q = (
        e.filter(F.col("quality_score").isNotNull())
        .groupBy(F.col("icgc_donor_id").alias("donor_id"), F.col("icgc_mutation_id").alias("mutation_id"))
        .agg(F.max_by("quality_score", F.struct("data_release", "quality_score")).alias("q"))
    )
    rec = v.join(q, ["donor_id", "mutation_id"], "left")
    line = F.concat_ws(
        "\t",
        "chromosome",
        F.col("position").cast("string"),
        "mutation_id",
        "ref",
        "alt",
        shortest_decimal(F.col("q"), "."),
        F.lit("."),
        F.lit("."),
        F.concat(F.lit("DONOR_ID="), "donor_id", F.lit(";TYPE="), "type", F.lit(";REF_ALLELE="), "ref", F.lit(";")),
    )
    body = rec.select(
        chromosome_rank(F.col("chromosome")).alias("_c"), "position", "mutation_id", "donor_id", line.alias("line")
    )
    ranked = number_rows(body, [F.col("_c"), F.col("position"), F.col("mutation_id"), F.col("donor_id")], "rank")
    records = ranked.select((F.col("rank") + len(VCF_HEADER)).alias("line_no"), "line")
    header = spark.createDataFrame([(i + 1, h) for i, h in enumerate(VCF_HEADER)], "line_no long, line string")
    out = header.unionByName(records)
    path = f"{new_run_folder(spark, 'vcf_text')}/calls.vcf"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out.repartitionByRange(n, "line_no").sortWithinPartitions("line_no").select("line").write.text(path)
    return out
