"""Restartable ingest, feature upserts and the full database build."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.functions.genome import is_standard_chromosome, strip_chr
from somatica.functions.ids import ssm_id
from somatica.operators.annotate import annotate_frequency
from somatica.operators.upsert import upsert_column
from somatica.plans import inputs
from somatica.session import checkpoint_root, new_run_folder, read_table
from somatica.sources import vcf
from somatica.sources.icgc import export_to_store
from somatica.sources.store import write_metadata, write_mutation_store

#: A file is done once it has a row of this kind.
COMMITS = "file_name string, digest string, attempt string, committed_at timestamp"


def _committed(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """Digest and folder of each file's latest commit; none before the first."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = commits.groupBy("file_name").agg(F.max_by(F.struct("digest", "attempt"), "committed_at").alias("last"))
    return {r.file_name: (r["last"].digest, r["last"].attempt) for r in latest.collect()}


def _digests(lines: DataFrame) -> dict[str, str]:
    """A digest of each variant file's lines, by which a change is noticed."""
    real = lines.filter(~vcf.is_background_file(F.col("file_name")))
    digest = F.hex(F.bit_xor(F.xxhash64("line_no", "line"))).alias("digest")
    return {r.file_name: r.digest for r in real.groupBy("file_name").agg(digest).collect()}


def ingest_vcf_files(
    spark: SparkSession, lines: DataFrame, root: str, max_files: int | None = None, at_once: int = 100
) -> list[str]:
    """Stage the variants of each file that is new or has changed.

    Up to ``at_once`` files are read in one job, each into a folder of its
    own.  Every attempt writes to new folders and a file counts as done only
    once its commit record is appended, so a stop at any point leaves either
    a committed file or an ignored partial attempt.  Returns the files
    processed by this call.
    """
    current, done = _digests(lines), _committed(spark, root)
    pending = [name for name in sorted(current) if done.get(name, ("", ""))[0] != current[name]][:max_files]
    for first in range(0, len(pending), at_once):
        names = pending[first : first + at_once]
        attempt = f"{root}/staged/{uuid.uuid4().hex}"
        variants = vcf.records_to_variants(vcf.parse_vcf_records(lines.filter(F.col("file_name").isin(names))))
        place = F.array_position(F.array(*map(F.lit, names)), F.col("file_name")).alias("place")
        variants.select("*", place).write.mode("errorifexists").partitionBy("place").parquet(attempt)
        filled = {r[0] for r in spark.read.schema("place long").parquet(attempt).distinct().collect()}
        records = [(n, current[n], f"{attempt}/place={k}" if k in filled else "") for k, n in enumerate(names, 1)]
        committed = spark.createDataFrame(records, "file_name string, digest string, attempt string")
        committed.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return pending


def finish_vcf_store(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Deduplicate the committed variants of all files in ``lines`` globally
    (first file, then line) and write the store partitioned by chromosome.

    Files that were withdrawn since they were committed are left out.
    """
    done, current = _committed(spark, root), _digests(lines)
    folders = [attempt for name, (_, attempt) in sorted(done.items()) if name in current and attempt]
    schema = vcf.records_to_variants(vcf.parse_vcf_records(lines)).schema
    staged = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    store = vcf.variants_to_store(vcf.first_per_mutation(staged))
    return write_mutation_store(store, f"{root}/ssm_{uuid.uuid4().hex[:8]}")


def resume_vcf_ingest(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Ingest the variant files with a commit record for each, then build the store.

    A run that was stopped goes on where it was when it is called again: the
    commits are kept in ``run_folder``, by default one folder for each tables
    folder in the shared working folder.
    """
    name = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    root = run_folder or f"{checkpoint_root(spark).rstrip('/')}/somatica/vcf_ingest-{name}"
    lines = read_table(spark, tables_dir, "vcf_lines")
    ingest_vcf_files(spark, lines, root)
    return finish_vcf_store(spark, lines, root)


def reannotate_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a stored feature table with a new ``quality`` column.

    The stored table holds the recurrence of mutations released before
    2018; every export line then updates ``quality`` of its mutation, the
    latest release (larger quality on ties) winning.  A new snapshot is
    written; the old one is left as it was.
    """
    export = inputs.export_rows(spark, tables_dir, check=True)
    root = new_run_folder(spark, "upsert")
    early = export.filter(F.col("data_release") < F.lit("2018-01-01").cast("timestamp"))
    stored = annotate_frequency(export_to_store(early))
    stored.write.parquet(f"{root}/feature_quality/v0")
    stored = spark.read.parquet(f"{root}/feature_quality/v0")
    donor, mutation = F.col("icgc_donor_id"), F.col("icgc_mutation_id")
    in_store = donor.isNotNull() & mutation.isNotNull() & is_standard_chromosome(strip_chr(F.col("chromosome")))
    updates = export.filter(in_store).select(
        ssm_id(F.lit(False), donor, mutation).alias("ssm_id"), F.col("quality_score").alias("quality"), "data_release"
    )
    order = [F.col("data_release"), F.col("quality").isNotNull(), F.col("quality")]
    result = upsert_column(stored, updates, "ssm_id", "quality", order)
    result.write.parquet(f"{root}/feature_quality/v1")
    return spark.read.parquet(f"{root}/feature_quality/v1").select("ssm_id", "frequency", "quality")


def build_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a fresh store in order: mutations (export and variant files),
    consequences, pathway tables, the mutation-pathway bridge, then every
    declared feature.  Returns the feature catalogue."""
    from somatica.plans.features import DEFAULT_FEATURES, Sources, annotate, write_features
    from somatica.sources import pathways as pw
    from somatica.sources.store import write_table

    root = new_run_folder(spark, "database")
    icgc = export_to_store(inputs.export_rows(spark, tables_dir, check=True))
    src = Sources(spark, tables_dir, stored=True)
    store = write_mutation_store(icgc.unionByName(src.variant_store()), f"{root}/ssm")
    cons = write_table(vcf.consequence_table(src.variants()), f"{root}/consequence")
    records = read_table(spark, tables_dir, "pathway_records")
    write_table(pw.pathway_gene_names(records), f"{root}/kegg_gene")
    write_table(pw.pathway_gene_aliases(records), f"{root}/kegg_gene_alias")
    names = write_table(pw.pathway_names(records), f"{root}/kegg_pathway")
    gp = write_table(pw.gene_pathways(records), f"{root}/kegg_gene_pathway")
    write_table(pw.link_cancer_pathways(cons, gp, names), f"{root}/kegg_cancer_gene_pathway")
    write_metadata(spark, f"{root}/metadata", {"ssm_count": store.count(), "consequence_count": cons.count()})
    src._cache["consequences"] = cons
    catalogue = write_features(annotate(store, DEFAULT_FEATURES, src), DEFAULT_FEATURES, root)
    catalogue.write.parquet(f"{root}/catalogue")
    return spark.read.parquet(f"{root}/catalogue")
