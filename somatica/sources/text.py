"""Plain text files as numbered lines, and keyed value files."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somatica.session import cut_lineage


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the given text files.

    Line numbers come from per-split line counts: each split's rows are
    contiguous in its partition, so the index within the split plus the
    lines of the file's earlier splits gives the 1-based line number without
    reading any file in one task.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw)
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(blocks, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a stable ``line_id`` (hash of file name and line number)."""
    return lines.withColumn("line_id", F.xxhash64("file_name", "line_no"))


def fasta_values(lines: DataFrame) -> DataFrame:
    """``(key, value)`` from two-line ``>key`` / ``value`` records.

    Each header is paired with the line after it by an equi-join on
    (file, line number + 1); values may themselves contain '>'.
    """
    heads = lines.filter(F.col("line").startswith(">")).select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.substring("line", 2, 1 << 30).alias("key")
    )
    return heads.join(lines, ["file_name", "line_no"], "inner").select(
        F.trim("key").alias("key"), F.col("line").alias("value")
    )


def delimited_values(
    spark: SparkSession, paths: str | list[str], id_col: int = 0, value_col: int = 1, sep: str = "\t"
) -> DataFrame:
    """``(key, value)`` from two columns of a delimited file."""
    df = spark.read.csv(paths, sep=sep, header=False, comment="#")
    cols = df.columns
    return df.select(F.col(cols[id_col]).alias("key"), F.col(cols[value_col]).alias("value"))


def delimited_line_values(lines: DataFrame, id_col: int = 0, value_col: int = 1, sep: str = "\t") -> DataFrame:
    """``(key, value)`` from two columns of numbered, delimited lines.

    Lines without the value's column are left out.
    """
    parts = F.split("line", f"\\Q{sep}\\E", -1)
    return lines.select(F.get(parts, F.lit(id_col)).alias("key"), F.get(parts, F.lit(value_col)).alias("value")).filter(
        "value is not null"
    )


def numbered_values(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``file_name``, ``line_no``, ``line``, ``key`` and ``value`` of every record of annotator files.

    In ``*.fa`` files a record is a ``>key`` line and the line after it, whose
    number it gets.  In all others it is a line whose first two fields count;
    the value is null where there is none.
    """
    fasta = lines.filter(F.col("file_name").endswith(".fa"))
    heads = fasta.filter(F.col("line").startswith(">")).select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.substring("line", 2, 1 << 30).alias("key")
    )
    columns = ["file_name", "line_no", "line", "key", "value"]
    records = fasta.join(heads, ["file_name", "line_no"]).withColumn("value", F.col("line")).select(*columns)
    parts = F.split("line", f"\\Q{sep}\\E", -1)
    table = lines.filter(~F.col("file_name").endswith(".fa")).select(
        "file_name", "line_no", "line", F.get(parts, F.lit(0)).alias("key"), F.get(parts, F.lit(1)).alias("value")
    )
    return records.unionByName(table)


def transform_values(
    keyed: DataFrame,
    key_fn: Callable[[Column], Column] | None = None,
    value_fn: Callable[[Column], Column] | None = None,
    accepted: list[str] | None = None,
) -> DataFrame:
    """Apply user Column transforms to keys and values, then an allow-list.

    Transforms are ``Column -> Column`` callables (built-in functions or a
    ``pandas_udf``), so they run inside Spark's generated code or as Arrow
    batches; nothing is evaluated from strings.
    """
    k = key_fn(F.col("key")) if key_fn else F.col("key")
    v = value_fn(F.col("value")) if value_fn else F.col("value")
    out = keyed.select(k.alias("key"), v.alias("value"))
    if accepted is not None:
        out = out.filter(F.col("value").isin(accepted))
    return out


def read_vcf(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """VCF records of text files: numbered lines parsed into the nine
    positional fields (see ``sources.vcf.parse_vcf_records``)."""
    from somatica.sources.vcf import parse_vcf_records

    return parse_vcf_records(with_line_ids(read_text_lines(spark, paths)))


def read_wig(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Wiggle files expanded to scored half-open intervals."""
    from somatica.sources.wig import expand_wig_intervals

    return expand_wig_intervals(read_text_lines(spark, paths))


def read_genome(spark: SparkSession, path: str, tile: int = 1000, overlap: int = 1) -> DataFrame:
    """A FASTA genome file as position-addressable tiles."""
    from somatica.sources.genome import genome_tiles

    return genome_tiles(read_text_lines(spark, path).select("line_no", "line"), tile, overlap)


def read_bed(spark: SparkSession, paths: str | list[str], track: str, sub_track: str | None = None) -> DataFrame:
    """BED files as typed intervals of one track."""
    from somatica.sources.tracks import bed_from_text

    return bed_from_text(spark.read.text(paths), track, sub_track)
