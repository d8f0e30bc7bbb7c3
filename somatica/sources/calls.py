"""Call files with one column per sample, as somatic callers write them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.alleles import length_rule, mutation_end
from somatica.functions.genome import is_standard_chromosome, strip_chr
from somatica.sources.icgc import STORE_COLUMNS, store_rows

#: Fields of a record before the samples.
FIXED_FIELDS = 9


def call_file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``reference``, ``normals``, ``columns`` and ``reason``.

    The first '##reference=' and the first '#CHROM' line of a file count, and
    every '##normal_sample=' line.  Files that have only records are listed,
    too.
    """
    def first(start: str):
        return F.min_by("line", F.when(F.col("line").startswith(start), F.col("line_no")))

    def value(line):
        return F.regexp_extract(line, "^[^=]*=(.*)$", 1)

    normal = F.when(F.col("line").startswith("##normal_sample="), value(F.col("line")))
    grouped = lines.groupBy("file_name").agg(
        value(first("##reference=")).alias("reference"),
        F.collect_set(normal).alias("normals"),
        F.split(first("#CHROM"), "\t", -1).alias("columns"),
    )
    return grouped


def rejection(reference, columns, assembly: str):
    """Why a file loads nothing, or null."""
    return (
        F.when(reference.isNull(), "no_reference").when(reference != assembly, "other_assembly").when(columns.isNull(), "no_columns")
    )


def parse_call_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the given files: fixed fields, ``samples`` and ``reason`` where a line cannot be read.

    Lines with another number of fields than the '#CHROM' line are 'fields',
    those without an integer position 'bad_position'.
    """
    body = lines.filter(~F.col("line").startswith("#") & ~F.col("line").rlike(r"^\s*$"))
    known = body.join(files.select("file_name", "normals", "columns"), "file_name")
    f = known.withColumn("f", F.split("line", "\t", -1))
    position = F.when(F.get("f", F.lit(1)).rlike(r"^[0-9]+$"), F.get("f", F.lit(1)).try_cast("long"))
    reason = F.when(F.size("f") != F.size("columns"), "fields").when(position.isNull(), "bad_position")
    samples = F.zip_with(
        F.slice("columns", F.lit(FIXED_FIELDS + 1), F.greatest(F.size("columns") - FIXED_FIELDS, F.lit(0))),
        F.slice("f", F.lit(FIXED_FIELDS + 1), F.greatest(F.size("f") - FIXED_FIELDS, F.lit(0))),
        lambda name, call: F.struct(name.alias("name"), F.split_part(call, F.lit(":"), F.lit(1)).alias("genotype")),
    )
    return f.select(
        "file_name", "line_no", reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"),
        F.get("f", F.lit(0)).alias("chrom"), position.alias("start"), F.upper(F.get("f", F.lit(3))).alias("ref"),
        F.split(F.upper(F.get("f", F.lit(4))), ",").alias("alternates"), F.get("f", F.lit(6)).alias("filter"),
        F.when(reason.isNull(), F.filter(samples, lambda s: ~F.array_contains("normals", s["name"]))).alias("samples"),
    )


def calls_to_store(records: DataFrame) -> DataFrame:
    """Store rows of the alleles that each sample's genotype numbers.

    Calls that failed a filter, and alternates with other letters than
    ACGTN, are left out.  A mutation that a donor has in several files, or on
    both strands, is one row.
    """
    passed = records.filter(F.col("filter").isin("PASS", ".")).withColumn("chromosome", strip_chr(F.col("chrom")))
    each = passed.filter(is_standard_chromosome(F.col("chromosome"))).select(
        "chromosome", "start", "ref", "alternates", F.explode("samples").alias("sample")
    )
    numbers = F.explode(F.array_distinct(F.split("sample.genotype", r"[/|]")))
    alleles = each.select("chromosome", "start", "ref", "alternates", F.col("sample.name").alias("donor_id"), numbers.alias("number"))
    number = F.when(F.col("number").rlike("^[0-9]+$"), F.col("number").try_cast("int"))
    called = alleles.filter(number > 0).withColumn("alt", F.get("alternates", number - 1)).filter(F.col("alt").rlike("^[ACGTN]+$"))
    kind = length_rule(F.col("ref"), F.col("alt"))
    end = mutation_end(F.col("start"), kind, F.col("ref"))
    rows = called.select(
        F.lit(False).alias("is_simulated"),
        F.concat_ws("_", "chromosome", "start", end, "ref", "alt").alias("mutation_id"),
        "donor_id", "chromosome", "start", kind.alias("mutation_type"),
        F.col("ref").alias("reference_genome_allele"), F.col("ref").alias("mutated_from_allele"), F.col("alt").alias("mutated_to_allele"),
    )
    return store_rows(rows).select(*STORE_COLUMNS).dropDuplicates(["donor_id", "mutation_id"])
