"""Wiggle (WIG) signal files expanded to scored half-open intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.operators.ordered import governing_marker, running_total


def expand_wig_intervals(lines: DataFrame) -> DataFrame:
    """One ``(file_name, line_no, chromosome, start0, end0, score)`` row per
    value line of ``fixedStep`` and ``variableStep`` blocks.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  'track', '#' and
    blank lines are ignored; values before any header are dropped.  A value's
    block header is found with a block range join, and its index within a
    fixedStep block from blocked prefix counts of value lines, so a
    chromosome-sized file is still spread over many tasks.
    """
    lines = lines.withColumn("line", F.trim(F.col("line")))
    line = F.col("line")
    fixed = line.rlike(r"^fixedStep(\s|$)")
    variable = line.rlike(r"^variableStep(\s|$)")
    ignored = line.rlike(r"^(track(\s|$)|#)") | (line == "")
    header = fixed | variable
    d = lines.select("file_name", "line_no", "line").withColumns(
        {
            "is_header": header,
            "is_value": ~header & ~ignored,
            "kind": F.when(fixed, F.lit("fixed")).when(variable, F.lit("variable")),
            "chrom": F.regexp_replace(F.regexp_extract(line, r"chrom=(\S+)", 1), "^chr", ""),
            "hstart": (F.regexp_extract(line, r"start=(\d+)", 1)).try_cast("long"),
            "step": (F.regexp_extract(line, r"step=(\d+)", 1)).try_cast("long"),
            "span": F.coalesce((F.regexp_extract(line, r"span=(\d+)", 1)).try_cast("long"), F.lit(1).cast("long")),
        }
    )
    d = running_total(d, ["file_name"], "line_no", F.col("is_value").cast("int"), "values_before")
    m = governing_marker(
        d, ["file_name"], "line_no", F.col("is_header"), ["kind", "chrom", "hstart", "step", "span", "values_before"]
    )
    v = m.filter(F.col("is_value") & F.col("_marker_order").isNotNull())
    parts = F.split(F.col("line"), r"\s+")
    i = F.col("values_before") - F.col("marker_values_before")
    start0 = F.when(
        F.col("marker_kind") == "fixed", F.col("marker_hstart") - 1 + i * F.col("marker_step")
    ).otherwise(F.get(parts, 0).try_cast("long") - 1)
    score = F.when(F.col("marker_kind") == "fixed", F.col("line").try_cast("double")).otherwise(
        F.get(parts, 1).try_cast("double")
    )
    return (
        v.select(
            "file_name",
            "line_no",
            F.col("marker_chrom").alias("chromosome"),
            start0.cast("long").alias("start0"),
            (start0 + F.col("marker_span")).cast("long").alias("end0"),
            score.alias("score"),
        )
        .filter(F.col("start0").isNotNull() & F.col("score").isNotNull())
    )
