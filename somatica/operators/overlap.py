"""Donors that share a large part of their mutations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.operators.ordered import number_rows
from somatica.session import cut_lineage


def overlapping_donors(mutations: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of donors that share ``least`` of the mutations of the one with fewer.

    ``mutations`` has distinct ``(donor_id, mutation_id)`` rows.  Of a donor's
    n mutations, a partner shares at least ``least`` times n, so it has one of
    the rarest others plus one.  Only these are looked up, which leaves out
    the mutations that many donors have; the pairs found are then compared in
    full.
    """
    common = mutations.groupBy("mutation_id").agg(F.count(F.lit(1)).alias("donors"))
    sizes = mutations.groupBy("donor_id").agg(F.count(F.lit(1)).alias("n"))
    # Mutations of a single donor match nothing, but still count for its size.
    shared = mutations.join(common.filter("donors > 1"), "mutation_id")
    ranked = number_rows(shared, ["donor_id", "donors", "mutation_id"], "place")
    first = ranked.groupBy("donor_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("left"))
    placed = ranked.join(first, "donor_id").join(sizes, "donor_id")
    # The bound is lowered by a trace, so that rounding loses no pair.
    needed = F.greatest(F.ceil(F.col("n") * least - 1e-9), F.lit(1))
    probes = placed.filter(F.col("place") - F.col("first") <= F.col("left") - needed).select(F.col("donor_id").alias("small"), "mutation_id", "n")
    others = shared.join(sizes, "donor_id").select(F.col("donor_id").alias("large"), "mutation_id", F.col("n").alias("m"))
    smaller = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("small") < F.col("large")))
    pairs = cut_lineage(probes.join(others, "mutation_id").filter(smaller).select("small", "large", "n", "m").distinct())
    mine = shared.select(F.col("donor_id").alias("small"), "mutation_id")
    both = pairs.join(mine, "small").join(shared.select(F.col("donor_id").alias("large"), "mutation_id"), ["large", "mutation_id"])
    counted = both.groupBy("small", "large", "n", "m").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") / F.col("n") >= least)
    first_is_small = F.col("small") < F.col("large")
    return counted.select(
        F.least("small", "large").alias("donor_a"), F.greatest("small", "large").alias("donor_b"),
        F.when(first_is_small, F.col("n")).otherwise(F.col("m")).alias("mutations_a"),
        F.when(first_is_small, F.col("m")).otherwise(F.col("n")).alias("mutations_b"),
        "shared", F.round(F.col("shared") / F.col("n"), 6).alias("share"),
    )
