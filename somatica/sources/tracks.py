"""Interval tracks (BED-like) and per-donor copy-number segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.genome import is_standard_chromosome, strip_chr


def read_bed_intervals(track_intervals: DataFrame) -> DataFrame:
    """Typed half-open intervals on 1-22, X, Y with 'chr' stripped.

    Empty and inverted intervals and other contigs are dropped; repeats stay.
    """
    chrom = strip_chr(F.col("chromosome"))
    return (
        track_intervals.select(
            "track",
            "sub_track",
            chrom.alias("chromosome"),
            F.col("start0").cast("long").alias("start0"),
            F.col("end0").cast("long").alias("end0"),
            "name",
            F.col("score").cast("double").alias("score"),
        )
        .filter(is_standard_chromosome(F.col("chromosome")))
        .filter(F.col("end0") > F.col("start0"))
    )


def bed_from_text(lines: DataFrame, track: str, sub_track: str | None = None) -> DataFrame:
    """Parse BED text lines (``value`` column) into the interval shape.

    Fields: chromosome, 0-based start, end, optional name and score; comment,
    ``track`` and ``browser`` lines are skipped.
    """
    body = lines.filter(~F.col("value").rlike(r"^\s*(#|track\b|browser\b|$)"))
    f = F.split(F.col("value"), "\t")
    return read_bed_intervals(
        body.select(
            F.lit(track).alias("track"),
            F.lit(sub_track).cast("string").alias("sub_track"),
            F.get(f, 0).alias("chromosome"),
            F.get(f, 1).try_cast("long").alias("start0"),
            F.get(f, 2).try_cast("long").alias("end0"),
            F.get(f, 3).alias("name"),
            F.get(f, 4).try_cast("double").alias("score"),
        ).filter(F.col("start0").isNotNull() & F.col("end0").isNotNull())
    )


def read_copy_number_segments(cnv_segments: DataFrame) -> DataFrame:
    """Per-donor segments ``[chromosome_start-1, chromosome_end)`` with their
    mean; null and zero means are dropped, repeats kept."""
    return cnv_segments.filter(
        F.col("segment_mean").isNotNull() & (F.col("segment_mean") != 0)
    ).select(
        F.col("icgc_donor_id").alias("donor_id"),
        strip_chr(F.col("chromosome")).alias("chromosome"),
        (F.col("chromosome_start") - 1).cast("long").alias("start0"),
        F.col("chromosome_end").cast("long").alias("end0"),
        F.col("segment_mean").cast("double").alias("segment_mean"),
    )


def read_copy_number_file(spark, path: str, sep: str = "\t") -> DataFrame:
    """Copy-number segments from an export text file with a header line:
    donor (field 1), segment mean (10), chromosome (12), start (13), end
    (14); null and zero means are dropped."""
    raw = spark.read.csv(path, sep=sep, header=True)
    c = raw.columns
    return read_copy_number_segments(
        raw.select(
            F.col(c[0]).alias("icgc_donor_id"),
            F.col(c[9]).try_cast("double").alias("segment_mean"),
            F.col(c[11]).alias("chromosome"),
            F.col(c[12]).try_cast("long").alias("chromosome_start"),
            F.col(c[13]).try_cast("long").alias("chromosome_end"),
        )
    )
