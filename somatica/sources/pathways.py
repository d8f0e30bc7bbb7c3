"""Pathway database records turned into gene, alias and pathway tables.

Input: downloaded records ``(record_id, kind, entry, body)`` where ``kind``
is 'link' (gene entry -> 'path:<id>'), 'gene' or 'pathway' (flat-file text
with NAME and, for genes, 'Ensembl:' lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.functions.text import keep_alnum_space

# Pathway ids flagged as cancer pathways.
CANCER_PATHWAYS = [
    "hsa05200", "hsa05230", "hsa05231", "hsa05202", "hsa05206", "hsa05205",
    "hsa05204", "hsa05203", "hsa05210", "hsa05212", "hsa05214", "hsa05216",
    "hsa05221", "hsa05220", "hsa05217", "hsa05218", "hsa05211", "hsa05219",
    "hsa05215", "hsa05213", "hsa05222", "hsa05223",
]

SPECIES_SUFFIX = " - Homo sapiens (human)"

_NAME_LINE = r"(?m)^NAME[ \t]*([^\n]*)"


def links(records: DataFrame) -> DataFrame:
    """``(gene_entry, kegg_pathway_id, record_id)`` of every link record."""
    return records.filter(F.col("kind") == "link").select(
        F.col("entry").alias("gene_entry"),
        F.regexp_replace(F.trim(F.col("body")), "^path:", "").alias("kegg_pathway_id"),
        "record_id",
    )


def _first_record(records: DataFrame, kind: str) -> DataFrame:
    return (
        records.filter(F.col("kind") == kind)
        .groupBy("entry")
        .agg(F.min_by("body", "record_id").alias("body"))
    )


def linked_genes(records: DataFrame) -> DataFrame:
    """``(gene_entry, ensembl_id, gene_name, aliases)`` for every linked gene.

    Gene name: first comma item of the first NAME line, spaces removed,
    else 'NOGENE'; Ensembl id: first word after 'Ensembl: ', else 'NOID_' +
    gene name.  Text keeps only letters, digits and spaces.
    """
    genes = _first_record(records, "gene")
    entries = links(records).select("gene_entry").distinct()
    j = entries.join(genes, entries["gene_entry"] == genes["entry"], "left")
    name_line = F.regexp_extract(F.coalesce(F.col("body"), F.lit("")), _NAME_LINE, 1)
    items = F.split(name_line, ",")
    has_name = F.col("body").rlike(r"(?m)^NAME")
    raw_name = keep_alnum_space(F.regexp_replace(F.get(items, 0), " ", ""))
    gene_name = F.when(has_name & (raw_name != ""), raw_name).otherwise(F.lit("NOGENE"))
    ens = keep_alnum_space(F.regexp_extract(F.coalesce(F.col("body"), F.lit("")), r"Ensembl: (\S+)", 1))
    aliases = F.filter(
        F.transform(F.slice(items, 2, 1 << 20), lambda a: F.regexp_replace(a, "[^A-Za-z0-9]", "")),
        lambda a: a != "",
    )
    return j.select(
        "gene_entry",
        F.when(ens != "", ens).otherwise(F.concat(F.lit("NOID_"), gene_name)).alias("ensembl_id"),
        gene_name.alias("gene_name"),
        F.when(has_name, aliases).otherwise(F.array().cast("array<string>")).alias("aliases"),
    )


def pathway_gene_names(records: DataFrame) -> DataFrame:
    return linked_genes(records).select("ensembl_id", "gene_name").distinct()


def pathway_gene_aliases(records: DataFrame) -> DataFrame:
    g = linked_genes(records)
    return g.select("ensembl_id", F.explode("aliases").alias("gene_alias")).distinct()


def pathway_names(records: DataFrame) -> DataFrame:
    """``(kegg_pathway_id, pathway_name)`` of every linked pathway."""
    lk = links(records).groupBy("kegg_pathway_id").agg(F.min("record_id").alias("first_link"))
    pw = _first_record(records, "pathway").withColumnRenamed("entry", "p_entry")
    j = lk.join(pw, F.regexp_replace(pw["p_entry"], "^path:", "") == lk["kegg_pathway_id"], "left")
    has_name = F.coalesce(F.col("body").rlike(r"(?m)^NAME"), F.lit(False))
    text = F.ltrim(F.regexp_extract(F.coalesce(F.col("body"), F.lit("")), _NAME_LINE, 1))
    clean = keep_alnum_space(F.replace(text, F.lit(SPECIES_SUFFIX), F.lit("")))
    return j.select(
        "kegg_pathway_id",
        F.when(has_name, clean).otherwise(F.concat(F.lit("NOPATH"), F.col("first_link").cast("string"))).alias(
            "pathway_name"
        ),
    )


def gene_pathways(records: DataFrame) -> DataFrame:
    """Distinct ``(kegg_pathway_id, ensembl_id, is_cancer)`` links."""
    g = linked_genes(records).select("gene_entry", "ensembl_id")
    lk = links(records)
    return (
        lk.join(g, "gene_entry", "left")
        .select(
            "kegg_pathway_id",
            F.coalesce(F.col("ensembl_id"), F.lit("NOID_NOGENE")).alias("ensembl_id"),
        )
        .distinct()
        .withColumn("is_cancer", F.col("kegg_pathway_id").isin(CANCER_PATHWAYS))
    )


def link_cancer_pathways(consequences: DataFrame, gene_pathway: DataFrame, pathways: DataFrame) -> DataFrame:
    """Distinct ``(mutation_id, gene_id, kegg_pathway_id, pathway_name)`` for
    consequence genes that belong to a cancer pathway.

    The pathway tables are dimension-sized (genes x pathways) and joined
    after the consequences are reduced to distinct (mutation, gene) pairs.
    """
    mg = consequences.select("mutation_id", "gene_id").filter(F.col("gene_id").isNotNull()).distinct()
    cancer = gene_pathway.filter(F.col("is_cancer")).select(
        F.col("ensembl_id").alias("gene_id"), "kegg_pathway_id"
    ).distinct()
    return (
        mg.join(cancer, "gene_id", "inner")
        .join(pathways, "kegg_pathway_id", "left")
        .select("mutation_id", "gene_id", "kegg_pathway_id", "pathway_name")
    )
