"""Small hand-worked cases for the rules of each operator."""

import pytest
from pyspark.sql import functions as F

from somatica.functions.alleles import dash_rule, length_rule
from somatica.functions.protein import parse_protein_change
from somatica.operators import annotate as ann
from somatica.operators.cohort import assign_folds
from somatica.operators.profiles import collapse_one_hot
from somatica.sources.genome import genome_tiles
from somatica.sources.icgc import export_to_store
from somatica.sources.vcf import (
    extract_variant_tags,
    first_per_mutation,
    parse_vcf_records,
    records_to_variants,
    variants_to_store,
)
from somatica.sources.wig import expand_wig_intervals


def test_fixed_step_wig(spark):
    lines = spark.createDataFrame(
        [("a.wig", 1, "track type=wiggle_0"), ("a.wig", 2, "fixedStep chrom=chr1 start=11 step=5 span=2"),
         ("a.wig", 3, "0.5"), ("a.wig", 4, ""), ("a.wig", 5, "1.5"),
         ("a.wig", 6, "variableStep chrom=chr2"), ("a.wig", 7, "20 3.0"), ("b.wig", 1, "7.0")],
        "file_name string, line_no long, line string",
    )
    got = {(r.chromosome, r.start0, r.end0, r.score) for r in expand_wig_intervals(lines).collect()}
    assert got == {("1", 10, 12, 0.5), ("1", 15, 17, 1.5), ("2", 19, 20, 3.0)}


def test_mutation_class_rules(spark):
    df = spark.createDataFrame([("-", "AT"), ("AT", "-"), ("A", "AT")], "ref string, alt string")
    rows = df.select(dash_rule(F.col("ref"), F.col("alt")).alias("d"), length_rule(F.col("ref"), F.col("alt")).alias("l")).collect()
    assert [(r.d, r.l) for r in rows] == [("INS", "INS"), ("DEL", "DEL"), ("MBS", "INS")]


def _vcf(spark, lines):
    # The variant lines in these cases are made up for the tests.
    rows = [(i + 1, "calls.vcf", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_vcf_store_rules(spark):
    lines = _vcf(spark, [
        "#CHROM\tPOS",
        "   ",
        "chr12\t0100\t.\tA\tT\t.\t.\t.\tDONOR_ID=D1;",
        "MT\t5\t.\tA\tT\t.\t.\t.\tDONOR_ID=D1;",
        "1\t100\t.\tNAT\tN\t.\t.\t.\tTYPE=DEL;DONOR_ID=D2;",
        "1\t7\t  x1  \tA\tC\t.\t.\t.\tDONOR_ID=D3",
        "1\t7\tshort\tA\tC\t.\t.",
    ])
    store = {r.donor_id: r for r in variants_to_store(first_per_mutation(records_to_variants(parse_vcf_records(lines)))).collect()}
    assert store["D1"].chromosome == "12" and store["D1"].start == 100
    assert store["D2"].end == 102 and store["D2"].mutation_id == "1_100_102"
    # The tag without its trailing ';' is not found: placeholder donor.
    assert store["DOXXXXXX"].mutation_id == "x1"
    assert len(store) == 3


def test_tags_defaults(spark):
    lines = _vcf(spark, ["1\t5\t.\tA\tC\t.\t.\t.\t.", "1\t6\t.\tA\tC\t.\t.\t.\tREF_ALLELE=G;TYPE=SBS;"])
    rows = extract_variant_tags(parse_vcf_records(lines)).orderBy("line_id").collect()
    assert (rows[0].reference_genome_allele, rows[0].donor_id, rows[0].type) == ("A", "DOXXXXXX", None)
    assert (rows[1].reference_genome_allele, rows[1].type) == ("G", "SBS")


def test_export_anchored_indels(spark):
    # Made-up export rows: one deletion and a repeated insertion.
    cols = ("icgc_mutation_id string, icgc_donor_id string, chromosome string, chromosome_start long, "
            "mutation_type string, mutated_from_allele string, mutated_to_allele string")
    df = spark.createDataFrame(
        [("M1", "D", "1", 101, "deletion of <=200bp", "AT", "-"), ("M2", "D", "1", 101, "insertion of <=200bp", "-", "G"),
         ("M2", "D", "1", 101, "insertion of <=200bp", "-", "G")],
        cols,
    )
    got = {r.mutation_id: r for r in export_to_store(df).collect()}
    assert (got["M1"].start, got["M1"].end, got["M1"].mutated_from_allele, got["M1"].mutated_to_allele) == (100, 102, "NAT", "N")
    assert (got["M2"].start, got["M2"].end, got["M2"].mutated_from_allele, got["M2"].mutated_to_allele) == (100, 100, "N", "NG")


@pytest.mark.parametrize(
    "change,expected",
    [("p.Arg23Leu", "Positive => Aliphatic"), ("p.Ala5Val", "Unchanged"), ("p.Trp10*", "Aromatic => Stop"), ("p.Gly12fs", None)],
)
def test_protein_classes(spark, change, expected):
    df = spark.createDataFrame([(change,)], "c string")
    assert df.select(parse_protein_change(F.col("c"))["aa_class_change"]).first()[0] == expected


def test_interval_boundaries(spark):
    ssm = spark.createDataFrame([(1, "1", 10, 10)], "ssm_id long, chromosome string, start long, end long")
    iv = spark.createDataFrame(
        [("1", 0, 9, 1.0), ("1", 9, 10, 2.0), ("1", 10, 11, 3.0), ("1", 9, 9, 9.0)],
        "chromosome string, start0 long, end0 long, score double",
    )
    got = ann.interval_scores(ssm, iv, "max", "v").collect()
    assert [(r.ssm_id, r.v) for r in got] == [(1, 2.0)]


def test_context_and_reverse_complement(spark):
    genome = spark.createDataFrame([(1, ">1 test"), (2, "AGC")], "line_no long, line string")
    tiles = genome_tiles(genome, 1000, overlap=2)
    ssm = spark.createDataFrame([(1, "1", 2, "SBS", "T")], "ssm_id long, chromosome string, start long, mutation_type string, mutated_to_allele string")
    assert ann.annotate_context(ssm, tiles, 1000).first().context == "G[C>A]T"
    assert ann.annotate_context(ssm, tiles, 1000, swap_flanks=False).first().context == "T[C>A]G"


def test_one_hot_shares_and_medians(spark):
    m = spark.createDataFrame([("D", "a"), ("D", "a"), ("D", "b"), ("D", None)], "donor_id string, c string")
    mean = {r.feature: r.value for r in collapse_one_hot(m, "donor_id", "c", "mean").collect()}
    med = {r.feature: r.value for r in collapse_one_hot(m, "donor_id", "c", "median").collect()}
    assert mean == {"c|a": 0.5, "c|b": 0.25}
    assert med == {"c|a": 0.5, "c|b": 0.0}


def test_folds_in_id_order(spark):
    df = spark.createDataFrame([(f"D{i}", "L") for i in range(5)], "donor_id string, label string")
    got = [r.fold for r in assign_folds(df, 2).orderBy("donor_id").collect()]
    assert got == [1, 1, 1, 2, 2]


def test_score_track_text_reader(spark, scratch):
    from somatica.sources.scores import read_score_track

    path = f"{scratch}/scores.tsv"
    with open(path, "w") as fh:
        fh.write("#chrom\tpos\tref\talt\traw\n")
        fh.write("chr1\t10\tA\tG\t0.5\n1\t11\tC\tT\tnot-a-number\n")
    rows = read_score_track(spark, path, {"chromosome": 0, "position": 1, "ref": 2, "alt": 3, "score": 4}).collect()
    assert [(r.chromosome, r.position, r.score) for r in rows] == [("1", 10, 0.5), ("1", 11, None)]
