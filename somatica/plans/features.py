"""Feature declarations and the jobs that annotate the mutation store.

A feature is declared by name, processor, value type, source and strategy,
as a data team would list them in configuration.  ``annotate(ssm, specs)``
builds one narrow feature table per declaration; each processor is a plain
DataFrame transform, and user processors can be added to ``PROCESSORS``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.operators import annotate as ann
from somatica.plans import inputs
from somatica.plans.readers import staged_scores
from somatica.session import new_run_folder, read_table, store_table
from somatica.sources import pathways as pw
from somatica.sources import vcf
from somatica.sources.scores import with_stored_order
from somatica.sources.tracks import read_bed_intervals, read_copy_number_segments
from somatica.sources.wig import expand_wig_intervals


@dataclass(frozen=True)
class FeatureSpec:
    """One declared feature.

    ``processor`` names an entry of ``PROCESSORS``; ``source`` names the
    track (or table column) it reads; ``strategy`` aggregates overlapping
    intervals; ``value_type`` is integer, float, category or boolean;
    ``prefix`` names sub-track columns of multi-track features.
    """

    name: str
    processor: str
    value_type: str
    source: str | None = None
    strategy: str = "max"
    options: dict = field(default_factory=dict)


class Sources:
    """Lazily built inputs shared by the processors of one annotation run.

    With ``stored`` each input is written once, and every feature reads the
    written table instead of deriving it again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, stored: bool = False):
        self.spark = spark
        self.dir = tables_dir
        self.stored = stored
        self._cache: dict[str, DataFrame] = {}

    def get(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._cache:
            built = build()
            self._cache[key] = store_table(built, f"source_{key}") if self.stored else built
        return self._cache[key]

    def intervals(self) -> DataFrame:
        return self.get("intervals", lambda: read_bed_intervals(read_table(self.spark, self.dir, "track_intervals")))

    def track(self, name: str) -> DataFrame:
        return self.intervals().filter(F.col("track") == name)

    def staged(self) -> DataFrame:
        return self.get("staged", lambda: staged_scores(self.spark, self.dir))

    def position_scores(self) -> DataFrame:
        return self.get("position", lambda: with_stored_order(read_table(self.spark, self.dir, "position_scores")))

    def wig(self) -> DataFrame:
        return self.get("wig", lambda: expand_wig_intervals(read_table(self.spark, self.dir, "wig_lines")))

    def segments(self) -> DataFrame:
        return self.get("segments", lambda: read_copy_number_segments(read_table(self.spark, self.dir, "cnv_segments")))

    def tiles(self) -> DataFrame:
        return self.get("tiles", lambda: inputs.context_tiles(self.spark, self.dir))

    def variants(self) -> DataFrame:
        """Kept variants of the variant files.  They are always stored, as their lines are costly to read."""
        if "variants" not in self._cache:
            self._cache["variants"] = store_table(inputs.vcf_kept_variants(self.spark, self.dir), "kept_variants")
        return self._cache["variants"]

    def variant_store(self) -> DataFrame:
        """Store rows (SSM) of the kept variants."""
        return vcf.variants_to_store(self.variants())

    def consequences(self) -> DataFrame:
        return self.get("consequences", lambda: vcf.consequence_table(self.variants()))

    def bridge(self) -> DataFrame:
        def build() -> DataFrame:
            records = read_table(self.spark, self.dir, "pathway_records")
            return pw.link_cancer_pathways(self.consequences(), pw.gene_pathways(records), pw.pathway_names(records))

        return self.get("bridge", build)


Processor = Callable[[DataFrame, FeatureSpec, Sources], DataFrame]


def _context(ssm, spec, src):
    return ann.annotate_context(ssm, src.tiles(), inputs.CONTEXT_TILE).withColumnRenamed("context", spec.name)


ALLELE_COLUMNS = {("cadd", "phred"): "cadd", ("cadd", "score"): "cadd_raw", ("dann", "score"): "dann"}


def _allele(ssm, spec, src):
    pick = ALLELE_COLUMNS[(spec.source, spec.options.get("column", "score"))]
    scores = ann.annotate_allele_scores(ssm, src.staged())
    return scores.select("ssm_id", F.col(pick).alias(spec.name)).filter(F.col(spec.name).isNotNull())


def _position(ssm, spec, src):
    if spec.options.get("match_ref", True):
        return ann.annotate_position_score(ssm, src.staged(), spec.source, True, spec.name)
    return ann.annotate_base_score(ssm, src.position_scores(), spec.source, spec.name)


def _interval(ssm, spec, src):
    integer = spec.value_type == "integer"
    if spec.strategy == "none":
        return ann.interval_flag(ssm, src.track(spec.source), spec.name)
    return ann.interval_scores(ssm, src.track(spec.source), spec.strategy, spec.name, integer)


def _multi(ssm, spec, src):
    track = src.track(spec.source)
    if spec.value_type == "category":
        long = ann.multi_track_names(ssm, track, spec.name)
    else:
        long = ann.multi_track_scores(ssm, track, spec.name, spec.strategy, spec.value_type == "integer")
    column = ann.sub_track_column(spec.name, F.coalesce(F.col("sub_track"), F.lit("")))
    return ann.wide_by_column(long, sorted(r[0] for r in track.select(column).distinct().collect()))


def _wig(ssm, spec, src):
    return ann.interval_scores(ssm, src.wig(), spec.strategy, spec.name)


def _copy_number(ssm, spec, src):
    return ann.annotate_copy_number(ssm, src.segments()).withColumnRenamed("copy_number", spec.name)


def _from_table(ssm, spec, src):
    out = ann.annotate_from_table(ssm, src.consequences(), spec.source, spec.options.get("accepted"))
    return out.withColumnRenamed(spec.source, spec.name)


def _pathways(ssm, spec, src):
    return ann.annotate_from_table(ssm, src.bridge(), "pathway_name").withColumnRenamed("pathway_name", spec.name)


def _cancer_gene(ssm, spec, src):
    return ann.annotate_cancer_gene(ssm, src.bridge(), spec.name)


def _frequency(ssm, spec, src):
    return ann.annotate_frequency(ssm).withColumnRenamed("frequency", spec.name)


PROCESSORS: dict[str, Processor] = {
    "context": _context,
    "allele_score": _allele,
    "position_score": _position,
    "interval": _interval,
    "multi_track": _multi,
    "wig": _wig,
    "copy_number": _copy_number,
    "from_table": _from_table,
    "pathways": _pathways,
    "cancer_gene": _cancer_gene,
    "frequency": _frequency,
}

# Every feature the store can be annotated with, by default.
DEFAULT_FEATURES = [
    FeatureSpec("context", "context", "category"),
    FeatureSpec("cadd", "allele_score", "float", "cadd", options={"column": "phred"}),
    FeatureSpec("cadd_raw", "allele_score", "float", "cadd"),
    FeatureSpec("dann", "allele_score", "float", "dann"),
    FeatureSpec("funseq2", "position_score", "float", "funseq2"),
    FeatureSpec("phylop", "position_score", "float", "phylop", options={"match_ref": False}),
    FeatureSpec("dnase", "interval", "integer", "dnase"),
    FeatureSpec("remap", "interval", "integer", "remap"),
    FeatureSpec("targetscans", "interval", "integer", "targetscans"),
    FeatureSpec("gwas", "interval", "boolean", "gwas", strategy="none"),
    FeatureSpec("wgrna", "interval", "boolean", "wgrna", strategy="none"),
    FeatureSpec("dbsuper", "multi_track", "integer", "dbsuper"),
    FeatureSpec("encode", "multi_track", "integer", "encode"),
    FeatureSpec("rfecs", "multi_track", "float", "rfecs"),
    FeatureSpec("segmentation", "multi_track", "category", "segmentation"),
    FeatureSpec("wig_example", "wig", "float"),
    FeatureSpec("consequence_type", "from_table", "category", "consequence_type"),
    FeatureSpec("impact", "from_table", "category", "impact"),
    FeatureSpec("transcript_biotype", "from_table", "category", "transcript_biotype"),
    FeatureSpec("aa_class_change", "from_table", "category", "aa_class_change"),
    FeatureSpec("kegg_pathways", "pathways", "category"),
    FeatureSpec("kegg_cancer_gene", "cancer_gene", "boolean"),
    FeatureSpec("frequency", "frequency", "integer"),
    FeatureSpec("copy_number", "copy_number", "float"),
]


def annotate(ssm: DataFrame, specs: list[FeatureSpec], sources: Sources) -> dict[str, DataFrame]:
    """One lazy feature table per declaration, keyed by feature name."""
    out = {}
    for spec in specs:
        if spec.processor not in PROCESSORS:
            raise KeyError(f"feature {spec.name!r} names unknown processor {spec.processor!r}")
        out[spec.name] = PROCESSORS[spec.processor](ssm, spec, sources)
    return out


def write_features(tables: dict[str, DataFrame], specs: list[FeatureSpec], root: str, parallelism: int = 4) -> DataFrame:
    """Write each feature table and return the catalogue
    ``(feature, processor, type, table, column)``.

    Independent tables are submitted from a few threads so Spark can run
    their jobs side by side.
    """
    by_name = {s.name: s for s in specs}

    def write(name: str) -> list[tuple]:
        path = f"{root}/feature_{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        spec = by_name[name]
        cols = [c for c in tables[name].columns if c != "ssm_id"]
        return [(name, spec.processor, spec.value_type, f"feature_{name}", c) for c in cols]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for part in pool.map(write, list(tables)) for r in part]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "feature string, processor string, type string, table string, column string")


# ------------------------------------------------------------------- jobs --


def _icgc(spark, tables_dir):
    return inputs.icgc_store_rows(spark, tables_dir), Sources(spark, tables_dir)


def annotate_allele_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CADD scaled and raw scores and DANN raw score of every mutation."""
    ssm, _ = _icgc(spark, tables_dir)
    return ann.annotate_allele_scores(ssm, staged_scores(spark, tables_dir, ssm))


def annotate_funseq2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FunSeq2 score by position and reference base."""
    ssm, _ = _icgc(spark, tables_dir)
    return ann.annotate_position_score(ssm, staged_scores(spark, tables_dir, ssm), "funseq2", True, "funseq2")


def annotate_phylop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phyloP conservation of the mutated base."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.annotate_base_score(ssm, src.position_scores(), "phylop", "phylop")


def _max_integer(track: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        ssm, src = _icgc(spark, tables_dir)
        return ann.interval_scores(ssm, src.track(track), "max", track, as_integer=True)

    job.__name__ = f"annotate_{track}"
    job.__doc__ = f"Strongest {track} interval score over each mutation, as an integer."
    return job


annotate_dnase = _max_integer("dnase")
annotate_remap = _max_integer("remap")
annotate_targetscans = _max_integer("targetscans")


def annotate_interval_score_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aggregation strategy of overlapping dnase scores per mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.interval_score_strategies(ssm, src.track("dnase"))


def annotate_gwas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any association-study interval overlaps each mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.interval_flag(ssm, src.track("gwas"), "gwas")


def annotate_wgrna(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any small-RNA gene interval overlaps each mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.interval_flag(ssm, src.track("wgrna"), "wgrna")


def annotate_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chromatin-state names per cell-type sub-track over each mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.multi_track_names(ssm, src.track("segmentation"), "segmentation")


def annotate_encode_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell-line regulatory scores, one integer column per sub-track."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.multi_track_scores(ssm, src.track("encode"), "encode", "max", as_integer=True)


def annotate_rfecs_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tissue enhancer scores, one float column per sub-track."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.multi_track_scores(ssm, src.track("rfecs"), "rfecs", "max", as_integer=False)


def annotate_dbsuper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super-enhancer score as a one-sub-track integer feature."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.multi_track_scores(ssm, src.track("dbsuper"), "dbsuper", "max", as_integer=True)


def annotate_wig_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest wiggle signal over each mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.interval_scores(ssm, src.wig(), "max", "wig_example")


def annotate_copy_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean copy-number of the donor's own segments over each mutation."""
    ssm, src = _icgc(spark, tables_dir)
    return ann.annotate_copy_number(ssm, src.segments())


def annotate_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurrence of each mutation across donors."""
    ssm, _ = _icgc(spark, tables_dir)
    return ann.annotate_frequency(ssm)


def _vcf(spark, tables_dir):
    src = Sources(spark, tables_dir)
    return src.variant_store(), src


def _consequence_feature(column: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        ssm, src = _vcf(spark, tables_dir)
        return ann.annotate_from_table(ssm, src.consequences(), column)

    job.__name__ = f"annotate_{column}"
    job.__doc__ = f"Distinct {column} values of each mutation's consequences (multi-valued)."
    return job


annotate_consequence_type = _consequence_feature("consequence_type")
annotate_impact = _consequence_feature("impact")
annotate_transcript_biotype = _consequence_feature("transcript_biotype")
annotate_aa_class_change = _consequence_feature("aa_class_change")


def annotate_kegg_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancer pathways touched by each mutation's genes (multi-valued)."""
    ssm, src = _vcf(spark, tables_dir)
    return ann.annotate_from_table(ssm, src.bridge(), "pathway_name")


def annotate_cancer_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each mutation touches a gene of a cancer pathway."""
    ssm, src = _vcf(spark, tables_dir)
    return ann.annotate_cancer_gene(ssm, src.bridge())


def annotate_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate the store (export and variant-file rows) with every declared
    feature, write one table per feature and return the feature catalogue."""
    src = Sources(spark, tables_dir, stored=True)
    ssm = inputs.icgc_store_rows(spark, tables_dir).unionByName(src.variant_store())
    root = new_run_folder(spark, "features")
    tables = annotate(store_table(ssm, "annotated_store"), DEFAULT_FEATURES, src)
    return write_features(tables, DEFAULT_FEATURES, root)
