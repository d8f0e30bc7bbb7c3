"""Somatic mutation exports (one line per mutation x donor x transcript)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.alleles import cut_allele, export_type_code, mutation_end
from somatica.functions.genome import is_standard_chromosome, strip_chr
from somatica.functions.ids import ssm_id
from somatica.functions.text import shortest_decimal

EXPECTED_ASSEMBLY = "GRCh37"

STORE_COLUMNS = [
    "ssm_id", "is_simulated", "mutation_id", "donor_id", "chromosome", "start", "end",
    "mutation_type", "reference_genome_allele", "mutated_from_allele", "mutated_to_allele",
]


class AssemblyMismatch(ValueError):
    """The export refers to another genome assembly than the store."""


#: Places, from 0, of the fields that the store takes from a line of a tab-separated export file.
EXPORT_FIELDS = {
    "icgc_mutation_id": 0, "icgc_donor_id": 1, "chromosome": 8, "chromosome_start": 9, "assembly_version": 12,
    "mutation_type": 13, "mutated_from_allele": 15, "mutated_to_allele": 16,
}
#: Lines with fewer fields were cut off.
LEAST_EXPORT_FIELDS = 18


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """The fields of each line of tab-separated export files, and ``reason`` where a line cannot be read.

    ``lines`` has ``file_name``, ``line_no`` (1-based in its file) and
    ``line``.  Each file's first line names the columns; it is left out, as
    are blank lines and those that start with '#'.  ``reason`` is 'short' or
    'bad_start', and such lines keep their text in ``line``.
    """
    body = lines.filter((F.col("line_no") > 1) & ~F.col("line").startswith("#") & ~F.col("line").rlike(r"^\s*$"))
    fields = body.select("file_name", "line_no", "line", F.split("line", "\t", -1).alias("f"))
    start = F.when(F.get("f", F.lit(9)).rlike(r"^-?[0-9]+$"), F.get("f", F.lit(9)).try_cast("long"))
    reason = F.when(F.size("f") < LEAST_EXPORT_FIELDS, "short").when(start.isNull(), "bad_start")
    named = [F.get("f", F.lit(place)).alias(name) for name, place in EXPORT_FIELDS.items() if name != "chromosome_start"]
    return fields.select(
        "file_name", "line_no", *named, start.alias("chromosome_start"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )


def assert_assembly(export: DataFrame, expected: str = EXPECTED_ASSEMBLY) -> None:
    """Fail before anything is written if any row is on another assembly.

    A single pruned, filtered scan: Spark reads only ``assembly_version`` and
    stops at the first offending row.
    """
    bad = export.select("assembly_version").filter(
        F.col("assembly_version").isNull() | (F.col("assembly_version") != expected)
    )
    if not bad.isEmpty():
        found = bad.first()[0]
        raise AssemblyMismatch(f"mutation export is on assembly {found!r}, expected {expected}")


def read_icgc_mutations(export: DataFrame, check: bool = True) -> DataFrame:
    """The export's positional fields, quality as text ('.' when missing)."""
    if check:
        assert_assembly(export)
    return export.select(
        F.col("icgc_mutation_id").alias("mutation_id"),
        F.col("icgc_donor_id").alias("donor_id"),
        "chromosome",
        F.col("chromosome_start").alias("start"),
        F.col("chromosome_end").alias("end"),
        F.col("assembly_version").alias("assembly"),
        "mutation_type",
        "reference_genome_allele",
        "mutated_from_allele",
        "mutated_to_allele",
        shortest_decimal(F.col("quality_score"), ".").alias("quality"),
    )


def _anchored(export: DataFrame, keep: list[str]) -> DataFrame:
    """Type codes, positions and anchored alleles of every export line."""
    code = export_type_code(F.col("mutation_type"))
    indel = code.isin("INS", "DEL")
    frm, to = F.col("mutated_from_allele"), F.col("mutated_to_allele")
    return export.select(
        F.col("icgc_donor_id").alias("donor_id"),
        F.col("icgc_mutation_id").alias("mutation_id"),
        "chromosome",
        F.when(indel, F.col("chromosome_start") - 1).otherwise(F.col("chromosome_start")).alias("position"),
        F.when(code == "INS", F.lit("N"))
        .when(code == "DEL", F.concat(F.lit("N"), frm))
        .otherwise(frm)
        .alias("ref"),
        F.when(code == "INS", F.concat(F.lit("N"), to))
        .when(code == "DEL", F.lit("N"))
        .otherwise(to)
        .alias("alt"),
        code.alias("type"),
        *keep,
    )


def icgc_to_variants(export: DataFrame, first_by: list[str] | None = None) -> DataFrame:
    """One variant per (donor, mutation): type codes and 'N'-anchored indels.

    Repeated lines of a mutation (one per transcript, repeats, later
    releases) collapse with a hash aggregate.  The line that comes first by
    the columns ``first_by`` wins, or else the smallest variant, so the choice
    does not depend on the order rows arrive in.
    """
    v = _anchored(export, first_by or [])
    rest = [c for c in v.columns if c not in ("donor_id", "mutation_id", *(first_by or []))]
    return (
        v.groupBy("donor_id", "mutation_id")
        .agg(F.min(F.struct(*(first_by or []), *rest)).alias("v"))
        .select("donor_id", "mutation_id", *[F.col(f"v.{c}").alias(c) for c in rest])
    )


def export_to_store(export: DataFrame, first_by: list[str] | None = None) -> DataFrame:
    """Mutation store rows (SSM) from an export, assembly already checked.

    Chromosomes lose 'chr' and only 1-22, X, Y stay; one row per donor and
    mutation; ends follow REF for MBS and DEL; alleles are cut to 200
    characters after the end is computed.
    """
    chrom = strip_chr(F.col("chromosome"))
    trimmed = export.withColumn("chromosome", chrom).filter(is_standard_chromosome(F.col("chromosome")))
    v = icgc_to_variants(trimmed, first_by)
    return store_rows(
        v.select(
            F.lit(False).alias("is_simulated"),
            "mutation_id",
            "donor_id",
            "chromosome",
            F.col("position").alias("start"),
            F.col("type").alias("mutation_type"),
            F.col("ref").alias("reference_genome_allele"),
            F.col("ref").alias("mutated_from_allele"),
            F.col("alt").alias("mutated_to_allele"),
        )
    )


def store_rows(rows: DataFrame) -> DataFrame:
    """Finish store rows: end from the uncut REF, 200-character alleles, ssm_id."""
    end = mutation_end(F.col("start"), F.col("mutation_type"), F.col("mutated_from_allele"))
    return rows.select(
        ssm_id(F.col("is_simulated"), F.col("donor_id"), F.col("mutation_id")).alias("ssm_id"),
        F.col("is_simulated").cast("boolean").alias("is_simulated"),
        "mutation_id",
        "donor_id",
        "chromosome",
        F.col("start").cast("long").alias("start"),
        end.cast("long").alias("end"),
        "mutation_type",
        cut_allele(F.col("reference_genome_allele")).alias("reference_genome_allele"),
        cut_allele(F.col("mutated_from_allele")).alias("mutated_from_allele"),
        cut_allele(F.col("mutated_to_allele")).alias("mutated_to_allele"),
    )
