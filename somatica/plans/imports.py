"""Imports of files as users have them, with a record of what was left out.

Every import writes its tables below one run folder: what was loaded, the
files that were rejected as a whole, and a quarantine of single lines with
their file, number and reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.functions.genome import is_standard_chromosome, strip_chr
from somatica.operators.annotate import all_contexts
from somatica.operators.matrix import filter_mutations
from somatica.operators.overlap import overlapping_donors
from somatica.operators.upsert import upsert_columns
from somatica.plans import inputs
from somatica.session import new_run_folder, read_table, store_table
from somatica.sources import calls, vcf
from somatica.sources.icgc import EXPECTED_ASSEMBLY, STORE_COLUMNS, export_to_store, parse_export_lines
from somatica.sources.store import write_mutation_store, write_table
from somatica.sources.text import numbered_values

log = logging.getLogger(__name__)


def write_quarantine(parsed: DataFrame, root: str) -> DataFrame:
    """Keep the lines that have a ``reason``."""
    return write_table(parsed.filter("reason is not null").select("file_name", "line_no", "reason", "line"), f"{root}/quarantine")


def load_export_files(lines: DataFrame, root: str, types: list[str] | None = None, assembly: str = EXPECTED_ASSEMBLY) -> DataFrame:
    """Write the mutation store of tab-separated export files.

    A file that has a readable line on another assembly is rejected whole.
    ``types`` chooses mutation classes (SBS, MBS, INS, DEL); by default all
    are loaded.  Of several lines of a donor's mutation the first by file,
    then line, counts.
    """
    parsed = write_table(parse_export_lines(lines), f"{root}/parsed")
    write_quarantine(parsed, root)
    readable = parsed.filter("reason is null")
    foreign = readable.filter(~F.col("assembly_version").eqNullSafe(assembly))
    rejected = write_table(
        foreign.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.min("assembly_version").alias("assembly")),
        f"{root}/rejected_files",
    )
    accepted = readable.join(rejected, "file_name", "left_anti")
    store = filter_mutations(export_to_store(accepted, ["file_name", "line_no"]), types)
    log.info("%d export files rejected", rejected.count())
    return write_mutation_store(store.select(*STORE_COLUMNS), f"{root}/ssm")


def import_export_files(spark: SparkSession, tables_dir: str, types: list[str] | None = None) -> DataFrame:
    """Load tab-separated mutation export files that are on the store's assembly."""
    return load_export_files(read_table(spark, tables_dir, "export_lines"), new_run_folder(spark, "export_files"), types)


def import_call_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load call files with one column per sample; assembly and donors come from each file's headers."""
    lines = read_table(spark, tables_dir, "call_lines")
    root = new_run_folder(spark, "call_files")
    reason = calls.rejection(F.col("reference"), F.col("columns"), EXPECTED_ASSEMBLY)
    files = write_table(calls.call_file_headers(lines).withColumn("reason", reason), f"{root}/files")
    write_table(files.filter("reason is not null").select("file_name", "reason", "reference"), f"{root}/rejected_files")
    parsed = write_table(calls.parse_call_lines(lines, files.filter("reason is null")), f"{root}/parsed")
    write_quarantine(parsed, root)
    return write_mutation_store(calls.calls_to_store(parsed.filter("reason is null")), f"{root}/ssm")


def find_duplicate_donors(spark: SparkSession, tables_dir: str, least: float = 0.5) -> DataFrame:
    """Donors of the call files that are probably one patient under two ids."""
    mutations = import_call_files(spark, tables_dir).select("donor_id", "mutation_id")
    return overlapping_donors(mutations, least)


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Every line of the variant files with its one ``outcome``.

    In this order: 'header', 'blank', 'short', 'bad_position',
    'other_chromosome', and for the rest 'stored' or 'repeat', by whether the
    line gives a donor's mutation its row in the store.
    """
    real = lines.filter(~vcf.is_background_file(F.col("file_name"))).select("line_id", "file_name", "line_no", "line")
    f = F.split("line", "\t")
    position = F.when(F.get(f, F.lit(1)).rlike(r"^[0-9]+$"), F.get(f, F.lit(1)).try_cast("long"))
    early = (
        F.when(F.col("line").startswith("#"), "header")
        .when(F.col("line").rlike(r"^\s*$"), "blank")
        .when(F.size(f) < 8, "short")
        .when(position.isNull(), "bad_position")
        .when(~is_standard_chromosome(strip_chr(F.get(f, F.lit(0)))), "other_chromosome")
    )
    judged = real.withColumn("outcome", early)
    variants = vcf.records_to_variants(vcf.parse_vcf_records(real))
    stored = vcf.first_per_mutation(variants.select("donor_id", "mutation_id", "file_name", "line_no", "line_id")).select(
        "line_id", F.lit("stored").alias("in_store")
    )
    # Lines with an early outcome have no row, so only the others need the join.
    open_lines = judged.filter("outcome is null").join(stored, "line_id", "left")
    rest = open_lines.select("file_name", "line_no", F.coalesce("in_store", F.lit("repeat")).alias("outcome"), F.lit(None).cast("string").alias("line"))
    kept = F.when(F.col("outcome").isin("short", "bad_position"), F.col("line")).alias("line")
    return judged.filter("outcome is not null").select("file_name", "line_no", "outcome", kept).unionByName(rest)


def audit_vcf_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every line of the variant files: lines per file and outcome.

    Lines that cannot be read go to a quarantine table.
    """
    outcomes = store_table(line_outcomes(read_table(spark, tables_dir, "vcf_lines")), "line_outcomes")
    unreadable = outcomes.filter(F.col("outcome").isin("short", "bad_position"))
    write_quarantine(unreadable.withColumnRenamed("outcome", "reason"), new_run_folder(spark, "vcf_audit"))
    return outcomes.groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))


#: The features that annotators deliver, with their types.
ANNOTATOR_FEATURES = {"motif": "string", "folding": "double", "network": "int"}


def annotator_values(lines: DataFrame) -> DataFrame:
    """``feature``, ``key``, ``value`` and ``reason`` of every record of annotator files.

    The file name starts with the feature.  ``motif`` holds contexts, of which
    only the 96 valid ones count; ``folding`` and ``network`` hold numbers, and
    lines without one get the ``reason`` 'not_a_number'.
    """
    feature = F.split_part("file_name", F.lit("."), F.lit(1))
    known = lines.filter(feature.isin(list(ANNOTATOR_FEATURES)))
    records = numbered_values(known).withColumn("feature", feature)
    motif = F.col("feature") == "motif"
    number = F.trim("value").try_cast("double")
    finite = F.trim("value").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") & (F.abs(number) < float("inf"))
    whole = F.round(F.trim("value").try_cast("decimal(38, 27)"), 0).try_cast("int")
    fits = F.when(F.col("feature") == "network", whole.isNotNull()).otherwise(True)
    contexts = F.upper(F.trim("value"))
    value = F.when(motif, contexts).when(F.col("feature") == "network", whole.cast("string")).otherwise(F.trim("value"))
    key = F.when(motif, F.trim(F.split_part("key", F.lit("::"), F.lit(1)))).otherwise(F.trim("key"))
    return records.filter(~motif | contexts.isin(all_contexts())).select(
        "file_name", "line_no", "feature", key.alias("key"), value.alias("value"),
        F.when(~motif & ~F.coalesce(finite & fits, F.lit(False)), "not_a_number").alias("reason"), "line",
    )


def load_annotator_features(lines: DataFrame, ssm: DataFrame, table: DataFrame | None, root: str) -> DataFrame:
    """Merge annotator files into a feature table keyed by ``ssm_id``.

    A value goes to every row of ``ssm`` with the mutation that its key names.
    For each feature the last value by file, then line, wins; keys without a
    new value keep what ``table`` has, and so do its other columns.
    """
    values = write_table(annotator_values(lines), f"{root}/parsed")
    write_quarantine(values, root)
    kept = values.filter("reason is null")
    last = kept.groupBy("key", "feature").agg(F.max_by("value", F.struct("file_name", "line_no")).alias("value"))
    names = list(ANNOTATOR_FEATURES)
    by_key = last.groupBy("key").pivot("feature", names).agg(F.first("value"))
    typed = by_key.select(F.col("key").alias("mutation_id"), *[F.col(name).cast(kind).alias(name) for name, kind in ANNOTATOR_FEATURES.items()])
    updates = ssm.select("ssm_id", "mutation_id").join(typed, "mutation_id").drop("mutation_id")
    merged = updates if table is None else upsert_columns(table, updates, "ssm_id", names)
    written = write_table(merged, f"{root}/feature_annotators")
    catalogue = [(name, "external", kind, "feature_annotators", name) for name, kind in ANNOTATOR_FEATURES.items()]
    rows = ssm.sparkSession.createDataFrame(catalogue, "feature string, processor string, type string, table string, column string")
    rows.write.parquet(f"{root}/catalogue")
    return written


def import_annotator_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load several annotators' output files into one feature table of the exported mutations."""
    ssm = inputs.icgc_store_rows(spark, tables_dir)
    root = new_run_folder(spark, "annotator_features")
    return load_annotator_features(read_table(spark, tables_dir, "annotator_lines"), ssm, None, root)
