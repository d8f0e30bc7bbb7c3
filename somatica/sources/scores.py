"""Genome-wide score tracks: per-allele and per-position scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.genome import strip_chr


def with_stored_order(scan: DataFrame, name: str = "_order") -> DataFrame:
    """Tag each row of a file scan with its stored position (file, row).

    Must be applied directly to a ``spark.read`` result, where Spark exposes
    the hidden ``_metadata`` column.  Later "the last stored row wins" rules
    use it as a total order that does not depend on partitioning.
    """
    return scan.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def at_mutations(scores: DataFrame, position: str, ssm: DataFrame) -> DataFrame:
    """Rows of a score table whose ``position`` is the start of a mutation."""
    starts = ssm.select(F.col("chromosome").alias("_chromosome"), F.col("start").alias("_start")).distinct()
    same = (strip_chr(F.col("chromosome")) == F.col("_chromosome")) & (F.col(position) == F.col("_start"))
    return scores.join(starts, same, "left_semi")


def stage_score_tracks(allele_scores: DataFrame, position_scores: DataFrame, order: str = "_order") -> DataFrame:
    """One row per score key, the last stored row of a repeated key winning.

    Allele tracks are keyed (track, chromosome, position, ref, alt); position
    tracks (track, chromosome, position = end0, ref) with a null alt.  Both
    inputs need the ``order`` column of ``with_stored_order``.  The
    resolution is a hash aggregate with ``max_by``, partially aggregated
    before the shuffle.
    """
    allele = allele_scores.select(
        "track",
        strip_chr(F.col("chromosome")).alias("chromosome"),
        F.col("position").cast("long").alias("position"),
        "ref",
        "alt",
        F.col("raw_score").alias("score"),
        F.col("phred_score").alias("phred"),
        order,
    )
    position = position_scores.select(
        "track",
        strip_chr(F.col("chromosome")).alias("chromosome"),
        F.col("end0").cast("long").alias("position"),
        "ref",
        F.lit(None).cast("string").alias("alt"),
        F.col("score").alias("score"),
        F.lit(None).cast("double").alias("phred"),
        order,
    )
    keys = ["track", "chromosome", "position", "ref", "alt"]
    both = allele.unionByName(position)
    return both.groupBy(*keys).agg(F.max_by(F.struct("score", "phred"), order).alias("s")).select(
        *keys, F.col("s.score").alias("score"), F.col("s.phred").alias("phred")
    )


def write_staged_tracks(staged: DataFrame, path: str) -> None:
    """Persist staged scores position-sorted, one folder per track.

    Range partitioning on (track, chromosome, position) gives balanced tasks
    whose files hold disjoint sorted ranges, so later lookups prune row
    groups by min/max statistics.
    """
    n = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        staged.repartitionByRange(n, "track", "chromosome", "position")
        .sortWithinPartitions("track", "chromosome", "position", "ref", "alt")
        .write.mode("overwrite")
        .partitionBy("track")
        .parquet(path)
    )


def read_score_track(spark, path: str, columns: dict[str, int], sep: str = "\t") -> DataFrame:
    """Read a (possibly compressed) genome-wide score file as typed columns.

    ``columns`` maps output names to 0-based field numbers, e.g.
    ``{"chromosome": 0, "position": 1, "ref": 2, "alt": 3, "score": 4}``.
    Comment lines ('#') are skipped; numbers that do not parse become null.
    Gzip files do not split, so large tracks should be staged once with
    ``stage_score_tracks`` and read from Parquet afterwards.
    """
    raw = spark.read.csv(path, sep=sep, comment="#", header=False)
    numeric = {"position": "long", "start0": "long", "end0": "long", "score": "double", "phred": "double"}
    cols = []
    for name, i in columns.items():
        c = F.col(raw.columns[i])
        cols.append((c.try_cast(numeric[name]) if name in numeric else c).alias(name))
    out = raw.select(*cols)
    if "chromosome" in columns:
        out = out.withColumn("chromosome", strip_chr(F.col("chromosome")))
    return out
