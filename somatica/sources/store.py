"""The mutation store: written tables, metadata and feature snapshots."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.sources.icgc import STORE_COLUMNS


STORE_SCHEMA = (
    "ssm_id long, is_simulated boolean, mutation_id string, donor_id string, start long, end long, mutation_type string, "
    "reference_genome_allele string, mutated_from_allele string, mutated_to_allele string, chromosome string"
)


def write_mutation_store(ssm: DataFrame, path: str) -> DataFrame:
    """Write store rows partitioned by chromosome and read them back.

    Rows are range-partitioned by (chromosome, start) first, so every task
    writes a sorted slice of one or two chromosomes instead of every task
    writing a small file into every chromosome folder.
    """
    n = int(ssm.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        ssm.repartitionByRange(n, "chromosome", "start")
        .sortWithinPartitions("chromosome", "start", "ssm_id")
        .write.mode("errorifexists")
        .partitionBy("chromosome")
        .parquet(path)
    )
    return read_mutation_store(ssm.sparkSession, path)


def read_mutation_store(spark: SparkSession, path: str) -> DataFrame:
    """The written store; a store without rows has the same columns."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_metadata(spark: SparkSession, path: str, entries: dict[str, object]) -> DataFrame:
    """Append key -> JSON text rows to the store's metadata table."""
    rows = [(k, json.dumps(v)) for k, v in entries.items()]
    df = spark.createDataFrame(rows, "metakey string, metavalue string")
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def read_metadata(spark: SparkSession, path: str) -> dict[str, object]:
    """The latest value of every metadata key (small; read to the driver)."""
    out = {}
    for r in spark.read.parquet(path).collect():
        out[r["metakey"]] = json.loads(r["metavalue"])
    return out
