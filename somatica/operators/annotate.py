"""Per-mutation annotations: joins of store rows to genomic tracks.

Every annotator takes store rows (``ssm_id``, ``chromosome``, ``start``,
``end`` and alleles; coordinates 1-based closed) and returns a narrow feature
table keyed by ``ssm_id``.  Sparse features have no row where nothing hits;
boolean features carry their declared default instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somatica.functions.genome import strip_chr
from somatica.functions.text import scrub_name
from somatica.operators.intervals import DEFAULT_BIN, mutation_spans, overlap_join

# Reference bases and their complements, for reverse-complementing contexts.
BASES = "ACGT"
COMPLEMENT = "TGCA"

# Aggregations of the scores of all intervals that overlap a mutation.
STRATEGIES = ("max", "min", "mean", "median", "sum", "count", "stdev", "variance")


def _strategy(name: str, c: Column) -> Column:
    if name == "max":
        return F.max(c)
    if name == "min":
        return F.min(c)
    if name == "mean":
        return F.avg(c)
    if name == "median":
        return F.median(c)
    if name == "sum":
        return F.sum(c)
    if name == "count":
        return F.count(c).cast("double")
    if name == "stdev":
        return F.stddev_pop(c)
    if name == "variance":
        return F.var_pop(c)
    raise ValueError(f"unknown strategy {name!r}; expected one of {STRATEGIES}")


# ---------------------------------------------------------------- context --


def all_contexts() -> list[str]:
    """The 96 trinucleotide classes L[X>Y]R with X in C, T."""
    out = []
    for x in "CT":
        for y in BASES:
            if y == x:
                continue
            for left in BASES:
                for right in BASES:
                    out.append(f"{left}[{x}>{y}]{right}")
    return sorted(out)


def with_context(
    ssm: DataFrame, tiles: DataFrame, tile: int, swap_flanks: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Store rows with a ``context`` column, null where there is none.

    Every row takes part in one left join on (chromosome, tile), so callers
    that need both the contexts and all rows (spectra, encoders) scan the
    store once.  ``tiles`` must come from ``genome_tiles(..., tile,
    overlap>=2)`` so the three bases around a mutation sit in one tile.
    References A and G are folded onto the reverse complement;
    ``swap_flanks=False`` only complements the flanks.  Only the 96 valid
    classes count as a context.
    """
    keep = keep or ["ssm_id"]
    sbs = (F.col("mutation_type") == "SBS") & (F.col("start") >= 2)
    # Rows that cannot have a context get a negative tile key that matches
    # no tile; hashing spreads them over many reducers (a shared null key
    # would send them all to one), and the store is still scanned once.
    miss = -1 - F.pmod(F.xxhash64("chromosome", "start", *keep), F.lit(1 << 16))
    rows = ssm.select(
        *keep,
        "chromosome",
        "start",
        F.when(sbs, F.upper(F.col("mutated_to_allele"))).alias("_y"),
        F.when(sbs, F.floor((F.col("start") - 2) / tile) * tile + 1).otherwise(miss).alias("tile_start"),
    )
    t = tiles.select("chromosome", "tile_start", F.upper(F.col("sequence")).alias("_seq"))
    joined = rows.join(t, ["chromosome", "tile_start"], "left")
    trio = F.substring(F.col("_seq"), (F.col("start") - F.col("tile_start")).cast("int"), 3)
    j = joined.select(*keep, "_y", trio.alias("_trio"))
    left, x, right = (F.substring("_trio", i, 1) for i in (1, 2, 3))
    y = F.col("_y")

    def comp(c: Column) -> Column:
        return F.translate(c, BASES, COMPLEMENT)

    fwd = F.concat(left, F.lit("["), x, F.lit(">"), y, F.lit("]"), right)
    if swap_flanks:
        rev = F.concat(comp(right), F.lit("["), comp(x), F.lit(">"), comp(y), F.lit("]"), comp(left))
    else:
        rev = F.concat(comp(left), F.lit("["), comp(x), F.lit(">"), comp(y), F.lit("]"), comp(right))
    valid = (
        (F.length("_trio") == 3)
        & F.col("_trio").rlike("^[ACGT]{3}$")
        & y.rlike("^[ACGT]$")
        & (y != x)
    )
    ctx = F.when(valid, F.when(x.isin("C", "T"), fwd).otherwise(rev))
    return j.select(*keep, ctx.alias("context"))


def annotate_context(ssm: DataFrame, tiles: DataFrame, tile: int, swap_flanks: bool = True) -> DataFrame:
    """``(ssm_id, context)`` of each single-base substitution with a valid
    trinucleotide context ``L[X>Y]R`` (X folded to C or T)."""
    sbs = ssm.filter((F.col("mutation_type") == "SBS") & (F.col("start") >= 2))
    return with_context(sbs, tiles, tile, swap_flanks).filter(F.col("context").isNotNull())


# -------------------------------------------------------------- frequency --


def annotate_frequency(ssm: DataFrame) -> DataFrame:
    """Number of store rows sharing each row's ``mutation_id`` (at least 1).

    A grouped count joined back rather than a window, so a hotspot mutation
    shared by a large part of the cohort is pre-aggregated map-side instead
    of landing in one window partition.
    """
    counts = ssm.groupBy("mutation_id").agg(F.count(F.lit(1)).cast("int").alias("frequency"))
    return ssm.select("ssm_id", "mutation_id").join(counts, "mutation_id", "inner").select("ssm_id", "frequency")


# -------------------------------------------------------------- intervals --


def _hits(ssm: DataFrame, intervals: DataFrame, bin_size: int, extra: list[str]) -> DataFrame:
    iv = intervals.select(
        "chromosome",
        F.col("start0").alias("i_start0"),
        F.col("end0").alias("i_end0"),
        *extra,
    )
    return overlap_join(
        mutation_spans(ssm), iv, ["chromosome"], ("m_start0", "m_end0"), ("i_start0", "i_end0"), bin_size
    )


def interval_scores(
    ssm: DataFrame,
    intervals: DataFrame,
    strategy: str = "max",
    name: str = "value",
    as_integer: bool = False,
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Aggregate of the non-null scores of the intervals overlapping each
    mutation.  Every overlapping row counts, nested or repeated; no scored
    hit, no row.  Integer features are rounded half away from zero."""
    hits = _hits(ssm, intervals.filter(F.col("score").isNotNull()), bin_size, ["score"])
    agg = _strategy(strategy, F.col("score"))
    if as_integer:
        agg = F.round(agg, 0).cast("int")
    return hits.groupBy("ssm_id").agg(agg.alias(name))


def interval_score_strategies(
    ssm: DataFrame, intervals: DataFrame, strategies=STRATEGIES, bin_size: int = DEFAULT_BIN
) -> DataFrame:
    """Long table ``(ssm_id, strategy, value)`` of several strategies in one pass."""
    hits = _hits(ssm, intervals.filter(F.col("score").isNotNull()), bin_size, ["score"])
    wide = hits.groupBy("ssm_id").agg(*[_strategy(s, F.col("score")).alias(s) for s in strategies])
    return wide.select(
        "ssm_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).cast("double").alias("value")) for s in strategies])).alias("e"),
    ).select("ssm_id", "e.strategy", F.round("e.value", 6).alias("value"))


def interval_flag(ssm: DataFrame, intervals: DataFrame, name: str, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """True when any interval overlaps the mutation, else the default false."""
    hit = _hits(ssm, intervals, bin_size, []).groupBy("ssm_id").agg(F.lit(True).alias("_hit"))
    return ssm.select("ssm_id").join(hit, "ssm_id", "left").select(
        "ssm_id", F.coalesce(F.col("_hit"), F.lit(False)).alias(name)
    )


def sub_track_column(prefix: str, sub_track: Column) -> Column:
    """Feature column of one sub-track: ``<prefix>_<scrubbed sub_track>``."""
    return F.lower(F.concat(F.lit(prefix + "_"), scrub_name(sub_track)))


def multi_track_scores(
    ssm: DataFrame,
    intervals: DataFrame,
    prefix: str,
    strategy: str = "max",
    as_integer: bool = False,
    bin_size: int = DEFAULT_BIN,
) -> DataFrame:
    """Long table ``(ssm_id, column, value)``: one column per sub-track, all
    sub-tracks handled by one join."""
    iv = intervals.filter(F.col("score").isNotNull()).withColumn(
        "column", sub_track_column(prefix, F.coalesce(F.col("sub_track"), F.lit("")))
    )
    hits = _hits(ssm, iv, bin_size, ["score", "column"])
    agg = _strategy(strategy, F.col("score"))
    if as_integer:
        agg = F.round(agg, 0).cast("int")
    return hits.groupBy("ssm_id", "column").agg(agg.alias("value"))


def multi_track_names(ssm: DataFrame, intervals: DataFrame, prefix: str, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Long table ``(ssm_id, column, value)`` of the names of the overlapping
    intervals of each sub-track, ordered by start, end and name, joined by ';'."""
    iv = intervals.filter(F.col("name").isNotNull()).withColumn(
        "column", sub_track_column(prefix, F.coalesce(F.col("sub_track"), F.lit("")))
    )
    hits = _hits(ssm, iv, bin_size, ["name", "column"])
    ordered = F.sort_array(F.collect_list(F.struct("i_start0", "i_end0", "name")))
    return hits.groupBy("ssm_id", "column").agg(
        F.array_join(F.transform(ordered, lambda s: s["name"]), ";").alias("value")
    )


def wide_by_column(long: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """Pivot a long ``(ssm_id, column, value)`` table to one column each."""
    if not columns:
        return long.select("ssm_id").distinct()
    return long.groupBy("ssm_id").pivot("column", columns).agg(F.first(value))


# ------------------------------------------------------------ copy number --


def annotate_copy_number(ssm: DataFrame, segments: DataFrame, bin_size: int = 1 << 20) -> DataFrame:
    """Unweighted mean of the segment means of the mutation's own donor that
    overlap it.  Donor, chromosome and a wide bin form the join key, so a
    hypermutated donor's rows are spread over many keys."""
    left = mutation_spans(ssm, ["donor_id"])
    right = segments.select(
        "donor_id",
        "chromosome",
        F.col("start0").alias("s_start0"),
        F.col("end0").alias("s_end0"),
        "segment_mean",
    )
    hits = overlap_join(left, right, ["donor_id", "chromosome"], ("m_start0", "m_end0"), ("s_start0", "s_end0"), bin_size)
    return hits.groupBy("ssm_id").agg(F.round(F.avg("segment_mean"), 6).alias("copy_number"))


# ---------------------------------------------------------- score tracks --


def annotate_allele_scores(ssm: DataFrame, staged: DataFrame) -> DataFrame:
    """``cadd`` (scaled), ``cadd_raw`` and ``dann`` by exact allele match.

    ``staged`` is the output of ``stage_score_tracks`` (one row per key)."""
    tracks = staged.filter(F.col("track").isin("cadd", "dann")).select(
        "track",
        "chromosome",
        F.col("position").alias("start"),
        F.upper("ref").alias("uref"),
        F.upper("alt").alias("ualt"),
        "score",
        "phred",
    )
    m = ssm.select(
        "ssm_id",
        "chromosome",
        "start",
        F.upper("mutated_from_allele").alias("uref"),
        F.upper("mutated_to_allele").alias("ualt"),
    )
    j = m.join(tracks, ["chromosome", "start", "uref", "ualt"], "inner")
    is_cadd = F.col("track") == "cadd"
    return j.groupBy("ssm_id").agg(
        F.max(F.when(is_cadd, F.col("phred"))).alias("cadd"),
        F.max(F.when(is_cadd, F.col("score"))).alias("cadd_raw"),
        F.max(F.when(F.col("track") == "dann", F.col("score"))).alias("dann"),
    )


def annotate_position_score(ssm: DataFrame, staged: DataFrame, track: str, match_ref: bool, name: str) -> DataFrame:
    """Score of the mutated base by position (and reference base when
    ``match_ref``), ignoring the alternative allele."""
    t = staged.filter(F.col("track") == track).select(
        "chromosome", F.col("position").alias("start"), F.upper("ref").alias("uref"), F.col("score").alias(name)
    )
    m = ssm.select("ssm_id", "chromosome", "start", F.upper("mutated_from_allele").alias("uref"))
    keys = ["chromosome", "start", "uref"] if match_ref else ["chromosome", "start"]
    if not match_ref:
        t = t.drop("uref")
        m = m.drop("uref")
    return m.join(t, keys, "inner").select("ssm_id", name)


def annotate_base_score(ssm: DataFrame, position_scores: DataFrame, track: str, name: str, order: str = "_order") -> DataFrame:
    """Score of the one-base interval ``[start-1, start)`` of each mutation,
    the last stored row winning when a base repeats.

    The track meets the mutations as it is; only matching rows are grouped."""
    t = position_scores.filter((F.col("track") == track) & (F.col("end0") - F.col("start0") == 1)).select(
        strip_chr(F.col("chromosome")).alias("chromosome"), F.col("end0").alias("start"), "score", order
    )
    hits = ssm.select("ssm_id", "chromosome", "start").join(t, ["chromosome", "start"], "inner")
    return hits.groupBy("ssm_id").agg(F.max_by("score", order).alias(name))


# ----------------------------------------------------- table-driven ones --


def annotate_from_table(ssm: DataFrame, source: DataFrame, column: str, accepted: list[str] | None = None) -> DataFrame:
    """Distinct ``(ssm_id, value)`` pairs through ``mutation_id``: a
    multi-valued category feature (nulls dropped, optional allow-list)."""
    vals = source.select("mutation_id", column).filter(F.col(column).isNotNull())
    if accepted is not None:
        vals = vals.filter(F.col(column).isin(accepted))
    vals = vals.distinct()
    return ssm.select("ssm_id", "mutation_id").join(vals, "mutation_id", "inner").select("ssm_id", column)


def annotate_cancer_gene(ssm: DataFrame, bridge: DataFrame, name: str = "is_cancer_gene") -> DataFrame:
    """True when the mutation has a bridge row to a cancer pathway gene."""
    hit = bridge.select("mutation_id").distinct().withColumn("_hit", F.lit(True))
    return ssm.select("ssm_id", "mutation_id").join(hit, "mutation_id", "left").select(
        "ssm_id", F.coalesce(F.col("_hit"), F.lit(False)).alias(name)
    )
