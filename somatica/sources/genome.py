"""Reference genome: FASTA lines made addressable by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.operators.ordered import governing_marker, running_total

DEFAULT_TILE = 1000


def genome_tiles(genome_lines: DataFrame, tile: int = DEFAULT_TILE, overlap: int = 1) -> DataFrame:
    """Fixed-size tiles ``(chromosome, tile_start, sequence)`` of a FASTA genome.

    ``genome_lines`` has ``line_no`` (file order) and ``line``.  A '>' line
    names a chromosome (first word, without '>' and 'chr'); the following
    lines concatenate into its sequence, case kept.  Tile k holds the 1-based
    bases ``1 + k*tile`` through ``(k+1)*tile`` plus ``overlap`` following
    bases when they exist, so a lookup of ``overlap + 1`` neighbouring bases
    never needs two tiles.

    Every line learns its chromosome from the governing header through a
    block range join and its offset from blocked prefix sums of line
    lengths; tiles are then assembled by a grouped aggregation over the few
    line pieces each tile receives.
    """
    if tile < 1 or overlap < 0:
        raise ValueError("tile must be positive and overlap non-negative")
    header = F.col("line").startswith(">")
    name = F.regexp_replace(F.regexp_extract(F.col("line"), r"^>\s*(\S*)", 1), "^chr", "")
    lines = genome_lines.select("line_no", "line").withColumn("name", F.when(header, name))
    marked = governing_marker(lines, [], "line_no", header, ["name"])
    bases = (
        marked.filter(~header & F.col("_marker_order").isNotNull())
        .select(
            F.col("marker_name").alias("chromosome"),
            F.col("_marker_order").alias("section"),
            "line_no",
            F.regexp_replace(F.col("line"), r"\s", "").alias("bases"),
        )
        .filter(F.length("bases") > 0)
    )
    placed = running_total(bases, ["section"], "line_no", F.length("bases"), "a")
    a = F.col("a")
    b = F.col("a") + F.length("bases")
    k_lo = F.greatest(F.lit(0), F.floor((a - tile - overlap) / tile) + 1)
    k_hi = F.floor((b - 1) / tile)
    pieces = placed.withColumn("k", F.explode(F.sequence(k_lo, k_hi)))
    lo = F.greatest(a, F.col("k") * tile)
    hi = F.least(b, F.col("k") * tile + tile + overlap)
    pieces = pieces.select(
        "chromosome",
        "k",
        (lo - F.col("k") * tile).alias("off"),
        F.substring(F.col("bases"), (lo - a + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    ).filter(F.length("piece") > 0)
    return pieces.groupBy("chromosome", "k").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("off", "piece"))), lambda x: x["piece"]),
            "",
        ).alias("sequence")
    ).select("chromosome", (F.col("k") * tile + 1).cast("long").alias("tile_start"), "sequence")
