"""Sorted region exports and VCF text written from the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somatica.functions.genome import chromosome_rank
from somatica.operators.ordered import number_rows


def ranked_export(df: DataFrame, order: list[Column], path: str | None, text: Column | None = None) -> DataFrame:
    """Rank rows 1..n in genomic order and optionally write them as sorted
    tab-separated text (one file per range partition, in order)."""
    ranked = number_rows(df, order, "rank")
    if path is not None:
        line = text if text is not None else F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns])
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranked.select("rank", line.alias("value")).repartitionByRange(n, "rank").sortWithinPartitions("rank").drop(
            "rank"
        ).write.mode("errorifexists").text(path)
    return ranked


def bed_regions(ssm: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``(chrom, start0, end0, name)``: 'chr'-prefixed BED of store rows."""
    df = ssm.select(
        F.concat(F.lit("chr"), F.col("chromosome")).alias("chrom"),
        (F.col("start") - 1).cast("long").alias("start0"),
        F.col("end").cast("long").alias("end0"),
        F.col("ssm_id").cast("string").alias("name"),
        chromosome_rank(F.col("chromosome")).alias("_c"),
    )
    return df, [F.col("_c"), F.col("start0"), F.col("end0"), F.col("name")]


def tabix_regions(ssm: DataFrame) -> tuple[DataFrame, list[Column]]:
    df = ssm.select(
        "chromosome",
        "start",
        "end",
        F.col("mutated_from_allele").alias("ref"),
        F.col("mutated_to_allele").alias("alt"),
        "ssm_id",
        chromosome_rank(F.col("chromosome")).alias("_c"),
    )
    return df, [F.col("_c"), F.col("start"), F.col("end"), F.col("ssm_id")]
