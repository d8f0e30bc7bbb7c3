"""Variant-call (VCF) text: records, tags, classes, effects and store rows.

Input is a DataFrame of text lines ``(line_id, file_name, line_no, line)``;
``sources.text.read_text_lines`` builds it from files.  Every function here
is stateless per line, so it also runs on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somatica.functions.alleles import dash_rule, length_rule, mutation_end
from somatica.functions.genome import is_standard_chromosome, strip_chr
from somatica.functions.protein import parse_protein_change
from somatica.functions.text import nullif_empty
from somatica.sources.icgc import STORE_COLUMNS, store_rows

PLACEHOLDER_DONOR = "DOXXXXXX"

# Effect terms kept from ANN= annotations by default.
ACCEPTED_EFFECTS = [
    "3_prime_UTR_variant",
    "5_prime_UTR_premature_start_codon_gain_variant",
    "5_prime_UTR_variant",
    "downstream_gene_variant",
    "exon_variant",
    "initiator_codon_variant",
    "intergenic_region",
    "intragenic_variant",
    "intron_variant",
    "missense_variant",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "splice_region_variant",
    "start_lost",
    "stop_gained",
    "stop_lost",
    "stop_retained_variant",
    "synonymous_variant",
    "upstream_gene_variant",
]

RECORD_COLUMNS = ["line_id", "file_name", "chrom", "pos", "id", "ref", "alt", "qual", "filter", "info", "tags"]


def _base_name(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def is_background_file(file_name: Column) -> Column:
    return _base_name(file_name).startswith("background_")


def parse_vcf_records(lines: DataFrame) -> DataFrame:
    """The positional VCF fields of every record line.

    Header ('#') and blank lines are skipped; lines with fewer than 8 tab
    fields or a non-integer POS are dropped; a missing ninth field is null
    and fields past it are ignored.  Only ID is trimmed.  ``line_no`` is kept
    next to the documented columns for ordering.
    """
    body = lines.filter(~F.col("line").startswith("#") & ~F.col("line").rlike(r"^\s*$"))
    f = F.split(F.col("line"), "\t")
    pos_text = F.get(f, 1)
    return (
        # A generated column is not pushed into the filters below, each of which would split the line again.
        body.select("line_id", "file_name", "line_no", F.explode(F.array(f)).alias("_f"))
        .filter(F.size("_f") >= 8)
        .select(
            "line_id",
            "file_name",
            F.get("_f", 0).alias("chrom"),
            F.when(F.get("_f", 1).rlike(r"^[0-9]+$"), F.get("_f", 1).try_cast("long")).alias("pos"),
            F.trim(F.get("_f", 2)).alias("id"),
            F.get("_f", 3).alias("ref"),
            F.get("_f", 4).alias("alt"),
            F.get("_f", 5).alias("qual"),
            F.get("_f", 6).alias("filter"),
            F.get("_f", 7).alias("info"),
            F.get("_f", 8).alias("tags"),
            "line_no",
        )
        .filter(F.col("pos").isNotNull())
    )


def _tag(tags: Column, key: str) -> Column:
    return nullif_empty(F.regexp_extract(tags, rf"(?:^|;){key}=([^;]+);", 1))


def extract_variant_tags(records: DataFrame) -> DataFrame:
    """Adds ``reference_genome_allele``, ``donor_id`` and ``type`` from the
    ``KEY=value;`` tags of field 9, with defaults REF, placeholder donor and
    null.  A value needs its trailing ';'."""
    tags = F.coalesce(F.col("tags"), F.lit(""))
    return records.withColumns(
        {
            "reference_genome_allele": F.coalesce(_tag(tags, "REF_ALLELE"), F.col("ref")),
            "donor_id": F.coalesce(_tag(tags, "DONOR_ID"), F.lit(PLACEHOLDER_DONOR)),
            "type": _tag(tags, "TYPE"),
        }
    )


def classify_records(tagged: DataFrame) -> DataFrame:
    """Adds ``dash_type`` and ``length_type`` (a tagged type wins in both)."""
    return tagged.withColumns(
        {
            "dash_type": dash_rule(F.col("ref"), F.col("alt"), F.col("type")),
            "length_type": length_rule(F.col("ref"), F.col("alt"), F.col("type")),
        }
    )


def records_to_variants(records: DataFrame) -> DataFrame:
    """Per-record store fields before deduplication (one row per line).

    Chromosomes lose 'chr' and only 1-22, X, Y stay; the class follows the
    dash rule; ``.`` ids become ``chromosome_start_end``.
    """
    t = extract_variant_tags(records)
    chrom = strip_chr(F.col("chrom"))
    mtype = dash_rule(F.col("ref"), F.col("alt"), F.col("type"))
    end = mutation_end(F.col("pos"), mtype, F.col("ref"))
    mid = F.when(F.col("id") == ".", F.concat_ws("_", chrom, F.col("pos").cast("string"), end.cast("string"))).otherwise(
        F.col("id")
    )
    return t.select(
        "line_id",
        "file_name",
        "line_no",
        chrom.alias("chromosome"),
        F.col("pos").alias("start"),
        end.cast("long").alias("end"),
        mid.alias("mutation_id"),
        "donor_id",
        mtype.alias("mutation_type"),
        "reference_genome_allele",
        F.col("ref").alias("mutated_from_allele"),
        F.col("alt").alias("mutated_to_allele"),
        "info",
    ).filter(is_standard_chromosome(F.col("chromosome")))


def first_per_mutation(variants: DataFrame) -> DataFrame:
    """One variant per (donor_id, mutation_id): the first by file, then line.

    A hash aggregate with ``min_by`` (partially aggregated per task) rather
    than a sort-based window.
    """
    rest = [c for c in variants.columns if c not in ("donor_id", "mutation_id")]
    return (
        variants.groupBy("donor_id", "mutation_id")
        .agg(F.min_by(F.struct(*rest), F.struct("file_name", "line_no")).alias("v"))
        .select("donor_id", "mutation_id", *[F.col(f"v.{c}").alias(c) for c in rest])
    )


def variants_to_store(kept: DataFrame, simulated: bool = False) -> DataFrame:
    rows = kept.select(
        F.lit(simulated).alias("is_simulated"),
        "mutation_id",
        "donor_id",
        "chromosome",
        "start",
        "mutation_type",
        "reference_genome_allele",
        "mutated_from_allele",
        "mutated_to_allele",
    )
    return store_rows(rows).select(*STORE_COLUMNS)


def real_records(lines: DataFrame) -> DataFrame:
    return parse_vcf_records(lines.filter(~is_background_file(F.col("file_name"))))


# ------------------------------------------------------------ annotations --


def explode_consequences(variants: DataFrame, accepted: list[str] | None = None, split_compound: bool = False) -> DataFrame:
    """One row per ``ANN=`` entry whose effect term is accepted.

    ``variants`` needs ``line_id`` and ``info``.  Fields (1-based): 2 effect,
    3 impact, 4 gene name, 5 gene id (both null for intergenic regions),
    8 biotype, 11 protein change, 13 CDS position before '/'.  Empty text is
    null.  With ``split_compound`` an ``a&b`` term yields one row per part.
    """
    accepted = ACCEPTED_EFFECTS if accepted is None else accepted
    ann = F.regexp_extract(F.col("info"), r"(?:^|;)ANN=([^;]*)", 1)
    e = variants.filter(F.col("info").rlike(r"(?:^|;)ANN=")).select(
        *[c for c in variants.columns if c != "info"],
        F.posexplode(F.split(ann, ",")).alias("_pos", "_entry"),
    )
    fields = F.split(F.col("_entry"), r"\|")
    e = e.select("*", fields.alias("_f"))
    term = nullif_empty(F.get("_f", 1))
    if split_compound:
        e = e.withColumn("_term", F.explode(F.split(term, "&")))
    else:
        e = e.withColumn("_term", term)
    intergenic = F.col("_term") == "intergenic_region"
    out = e.filter(F.col("_term").isin(accepted)).select(
        *[c for c in variants.columns if c != "info"],
        (F.col("_pos") + 1).cast("int").alias("entry_no"),
        F.col("_term").alias("consequence_type"),
        nullif_empty(F.get("_f", 2)).alias("impact"),
        F.when(~intergenic, nullif_empty(F.get("_f", 3))).alias("gene_name"),
        F.when(~intergenic, nullif_empty(F.get("_f", 4))).alias("gene_id"),
        nullif_empty(F.get("_f", 7)).alias("transcript_biotype"),
        nullif_empty(F.get("_f", 10)).alias("protein_change"),
        (nullif_empty(F.split(F.get("_f", 12), "/").getItem(0))).try_cast("long").alias("cds_position"),
    )
    return out


def protein_change_classes(changes: DataFrame, column: str = "protein_change") -> DataFrame:
    """Residues, position and residue-class change of each protein change."""
    parts = parse_protein_change(F.col(column))
    return changes.select(column, *[v.alias(k) for k, v in parts.items()])


CONSEQUENCE_COLUMNS = [
    "mutation_id", "impact", "gene_id", "gene_name", "transcript_biotype", "consequence_type",
    "cds_position", "aa_position", "aa_from_allele", "aa_to_allele", "aa_from_class",
    "aa_to_class", "aa_class_change",
]


def consequence_table(kept_variants: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Distinct consequences of the kept variants, with residue classes."""
    ex = explode_consequences(kept_variants.select("line_id", "mutation_id", "info"), accepted)
    return ex.withColumns(parse_protein_change(F.col("protein_change"))).select(*CONSEQUENCE_COLUMNS).distinct()


def effects_to_icgc(records: DataFrame) -> DataFrame:
    """One export-style row per legacy ``EFF=`` entry of ``*.eff.vcf`` lines.

    Anchored indels (same first base, different lengths) lose the anchor once
    per line: position + 1 and the rest of each allele, '-' when empty.
    """
    r = records.filter(_base_name(F.col("file_name")).endswith(".eff.vcf"))
    chrom = strip_chr(F.col("chrom"))
    r = r.withColumn("chromosome", chrom).filter(is_standard_chromosome(F.col("chromosome")))
    anchored = (F.substring("ref", 1, 1) == F.substring("alt", 1, 1)) & (F.length("ref") != F.length("alt"))

    def drop_anchor(c: str) -> Column:
        rest = F.substring(F.col(c), 2, 1 << 30)
        return F.when(anchored, F.when(rest == "", F.lit("-")).otherwise(rest)).otherwise(F.col(c))

    r = r.select(
        "line_id",
        "chromosome",
        F.when(anchored, F.col("pos") + 1).otherwise(F.col("pos")).alias("position"),
        drop_anchor("ref").alias("ref"),
        drop_anchor("alt").alias("alt"),
        F.regexp_extract(F.col("info"), r"(?:^|;)EFF=([^;]*)", 1).alias("_eff"),
    ).filter(F.col("_eff") != "")
    e = r.select("*", F.posexplode(F.split("_eff", ",")).alias("_pos", "_entry"))
    inner = F.split(F.regexp_extract(F.col("_entry"), r"^[^(]*\((.*?)\)?$", 1), r"\|")
    e = e.withColumn("_f", inner)

    def field(k: int) -> Column:
        return nullif_empty(F.get(F.col("_f"), k - 2))

    aa = field(5)
    return e.select(
        "line_id",
        (F.col("_pos") + 1).cast("int").alias("entry_no"),
        "chromosome",
        "position",
        "ref",
        "alt",
        nullif_empty(F.regexp_extract(F.col("_entry"), r"^([^(]*)", 1)).alias("effect"),
        nullif_empty(F.regexp_replace(F.split(aa, "/").getItem(0), r"^p\.", "")).alias("aa_mutation"),
        F.concat(F.coalesce(field(6), F.lit("")), F.col("ref"), F.lit(">"), F.col("alt")).alias("cds_mutation"),
        field(7).alias("gene"),
        field(10).alias("transcript"),
    )


# -------------------------------------------------------------- background --


def standardize_background(lines: DataFrame) -> DataFrame:
    """Simulated background calls as variant records.

    Placeholder donor, ids 'S' + 12 hex digits of MD5(file_name:line_no),
    'CpG;' flags removed from INFO, FILTER '.', classes by allele length.
    """
    rec = parse_vcf_records(lines.filter(is_background_file(F.col("file_name"))))
    chrom = strip_chr(F.col("chrom"))
    return rec.withColumn("chromosome", chrom).filter(is_standard_chromosome(F.col("chromosome"))).select(
        "line_id",
        "chromosome",
        F.col("pos").alias("position"),
        F.concat(
            F.lit("S"),
            F.substring(F.md5(F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))), 1, 12),
        ).alias("id"),
        "ref",
        "alt",
        F.regexp_replace(F.col("info"), "CpG;", "").alias("info"),
        F.lit(".").alias("filter"),
        F.lit(PLACEHOLDER_DONOR).alias("donor_id"),
        F.lit(True).alias("is_simulated"),
        length_rule(F.col("ref"), F.col("alt")).alias("mutation_type"),
    )


def background_to_store(background: DataFrame) -> DataFrame:
    """Standardised background rows as simulated store rows."""
    return store_rows(
        background.select(
            F.lit(True).alias("is_simulated"),
            F.col("id").alias("mutation_id"),
            "donor_id",
            "chromosome",
            F.col("position").alias("start"),
            "mutation_type",
            F.col("ref").alias("reference_genome_allele"),
            F.col("ref").alias("mutated_from_allele"),
            F.col("alt").alias("mutated_to_allele"),
        )
    ).select(*STORE_COLUMNS)
