"""Encoders, samples and feature tables on small rows with known results."""
from somatica.operators.annotate import wide_by_column
from somatica.operators.cohort import sample_rows
from somatica.plans.features import annotate_all_features
from somatica.sources.vcf import consequence_table


def _rows(spark):
    return spark.createDataFrame([(1, "b"), (2, "A c"), (3, None), (4, "b"), (5, "d")], "ssm_id long, c string")


def test_samples_of_a_seed_are_nested(spark):
    rows = spark.range(3000).withColumnRenamed("id", "k")
    small, large = ({r.k for r in sample_rows(rows, n, 7, "k").collect()} for n in (40, 2900))
    assert (len(small), len(large)) == (40, 2900)
    assert small < large
    assert sample_rows(rows, 5000, 7, "k").count() == 3000


def test_consequences_keep_entries_without_a_protein_change(spark):
    entry = "A|missense_variant|MODERATE|G1|E1|||protein_coding||c.1|{}|5/9"
    info = "ANN=" + ",".join([entry.format("p.Gly12Asp"), entry.format(""), entry.format("")])
    kept = spark.createDataFrame([(1, "M1", info)], "line_id long, mutation_id string, info string")
    got = {(r.aa_from_allele, r.aa_position, r.aa_to_allele) for r in consequence_table(kept).collect()}
    assert got == {("G", 12, "D"), (None, None, None)}
    assert consequence_table(kept).count() == 2


def test_wide_table_without_columns_keeps_its_keys(spark):
    long = spark.createDataFrame([(1, "a", 2.0), (1, "b", 3.0)], "ssm_id long, column string, value double")
    assert [tuple(r) for r in wide_by_column(long, ["a", "b"]).collect()] == [(1, 2.0, 3.0)]
    assert [tuple(r) for r in wide_by_column(long, []).collect()] == [(1,)]


def test_catalogue_lists_the_columns_of_every_sub_track(spark, tables):
    listed = {(r.feature, r.column) for r in annotate_all_features(spark, tables).collect()}
    assert {feature for feature, _ in listed} >= {"context", "encode", "rfecs", "segmentation", "dbsuper"}
    assert all(column.startswith(f"{f}_") for f, column in listed if f in ("encode", "rfecs", "segmentation", "dbsuper"))
