"""Imports of whole files: what loads, what is rejected and what is quarantined.

All lines are made up for these tests.
"""

import glob

import pytest

from somatica.plans import imports, inputs
from somatica.session import new_run_folder

LINES = "line_id long, file_name string, line_no long, line string"


def numbered(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], LINES)


def export_line(mutation, donor, chromosome="1", start="100", assembly="GRCh37", kind="single base substitution", frm="C", to="T"):
    fields = [""] * 20
    fields[0], fields[1], fields[8], fields[9], fields[12], fields[13], fields[15], fields[16] = (
        mutation, donor, chromosome, start, assembly, kind, frm, to,
    )
    return "\t".join(fields)


def test_export_files_load_whole_or_not_at_all(spark):
    deletion = {"kind": "deletion of <=200bp", "frm": "AC", "to": "-"}
    files = {
        "a.tsv": ["header", "", "# note", export_line("M1", "D1"), export_line("M1", "D1", to="G"), "cut\toff",
                  export_line("M2", "D1", start="x"), export_line("M3", "D1", "chrX", "50", **deletion), export_line("M4", "D1", "MT")],
        "b.tsv": ["header", export_line("M5", "D2"), export_line("M6", "D2", assembly="GRCh38")],
        "c.tsv": ["header", export_line("M1", "D1", to="A"), export_line("M7", "D3", assembly="GRCh37")],
        "d.tsv": ["header", "cut\toff"],
    }
    root = new_run_folder(spark, "export_test")
    store = imports.load_export_files(numbered(spark, files), root)
    found = {(r.donor_id, r.mutation_id): (r.chromosome, r.start, r.end, r.mutation_type, r.mutated_from_allele, r.mutated_to_allele) for r in store.collect()}
    assert found == {
        ("D1", "M1"): ("1", 100, 100, "SBS", "C", "T"),
        ("D1", "M3"): ("X", 49, 51, "DEL", "NAC", "N"),
        ("D3", "M7"): ("1", 100, 100, "SBS", "C", "T"),
    }
    quarantine = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert quarantine == {("a.tsv", 6, "short"), ("a.tsv", 7, "bad_start"), ("d.tsv", 2, "short")}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/rejected_files").collect()] == [("b.tsv", 1, "GRCh38")]
    assert glob.glob(f"{root}/ssm/chromosome=X")
    only = imports.load_export_files(numbered(spark, files), new_run_folder(spark, "export_test"), types=["SBS"])
    assert sorted(only.collect()) == sorted(store.filter("mutation_type = 'SBS'").collect())
    none = imports.load_export_files(numbered(spark, {"a.tsv": ["header"]}), new_run_folder(spark, "export_test"))
    assert none.collect() == []


def test_call_files_take_donors_and_assembly_from_headers(spark, scratch):
    head = ["##reference=GRCh37", "##normal_sample=N1", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tD1\tN1\tD2"]

    def call(position, ref, alt, *genotypes, status="PASS", chromosome="chr1"):
        return "\t".join([chromosome, position, ".", ref, alt, "9", status, ".", "GT", *genotypes])

    files = {
        "a.vcf": [*head, call("10", "c", "T,*,ca", "0/1:3", "1/1", "3|2"), call("11", "AT", "A", "./.", "0/0", "1", status="."),
                  call("12", "A", "G", "0/1", "0/0", "0/1", status="low"), call(".", "A", "G", "0/1", "0/0", "0/1"), call("13", "A", "G", "0/1"), ""],
        "b.vcf": [head[0], head[2], call("10", "C", "T", "0/1", "0/0", "0/0"), call("10", "C", "T", "1/1", "0/1", "0/0", chromosome="MT")],
        "c.vcf": ["##reference=GRCh38", *head[1:], call("20", "C", "T", "0/1", "0/0", "0/0")],
        "d.vcf": [*head[1:], call("20", "C", "T", "0/1", "0/0", "0/0")],
        "e.vcf": [head[0], call("20", "C", "T", "0/1", "0/0", "0/0")],
    }
    numbered(spark, files).write.parquet(f"{scratch}/call_lines.parquet")
    found = {(r.donor_id, r.mutation_id, r.mutation_type, r.end, r.mutated_to_allele) for r in imports.import_call_files(spark, scratch).collect()}
    assert found == {
        ("D1", "1_10_10_C_T", "SBS", 10, "T"), ("D2", "1_10_10_C_CA", "INS", 10, "CA"), ("D2", "1_11_12_AT_A", "DEL", 12, "A"),
    }
    headers = imports.calls.call_file_headers(numbered(spark, files))
    reasons = {r[0]: r[1] for r in headers.select("file_name", imports.calls.rejection(headers["reference"], headers["columns"], "GRCh37")).collect()}
    assert reasons == {"a.vcf": None, "b.vcf": None, "c.vcf": "other_assembly", "d.vcf": "no_reference", "e.vcf": "no_columns"}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_every_line_has_one_outcome(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    counts = imports.audit_vcf_ingest(spark, tables_dir).collect()
    lines = {r[0]: r[1] for r in inputs.read_table(spark, tables_dir, "vcf_lines").groupBy("file_name").count().collect()}
    totals = {}
    for row in counts:
        totals[row.file_name] = totals.get(row.file_name, 0) + row["lines"]
    assert totals == {name: n for name, n in lines.items() if not name.split("/")[-1].startswith("background_")}
    assert sum(r["lines"] for r in counts if r.outcome == "stored") == inputs.vcf_store_rows(spark, tables_dir).count()


def test_outcomes_in_order_of_the_lines(spark):
    record = "{}\t{}\tM1\tC\tT\t.\t.\t.\tDONOR_ID=D1;"
    lines = ["#x", " \t", "a\tb", record.format("1", "x"), record.format("MT", "5"), record.format("chr1", "007"), record.format("1", "8")]
    outcomes = imports.line_outcomes(numbered(spark, {"a.vcf": lines, "b.vcf": [record.format("2", "1")], "background_c.vcf": ["#x"]}))
    found = {(r.file_name, r.line_no): r.outcome for r in outcomes.collect()}
    assert found == {
        ("a.vcf", 1): "header", ("a.vcf", 2): "blank", ("a.vcf", 3): "short", ("a.vcf", 4): "bad_position",
        ("a.vcf", 5): "other_chromosome", ("a.vcf", 6): "stored", ("a.vcf", 7): "repeat", ("b.vcf", 1): "repeat",
    }


def test_annotator_features_merge_and_repeat_without_change(spark):
    ssm = spark.createDataFrame([(1, "M1"), (2, "M1"), (3, "M2"), (4, "M3")], "ssm_id long, mutation_id string")
    files = {
        "motif.a.fa": [">M1::batch_0", "a[c>t]g", ">M2::batch_0", "NA"],
        "motif.b.tsv": ["M1\tT[C>A]T\tnote", "m2\tT[C>A]T"],
        "folding.a.tsv": ["M1\t-1.5", "M1 \t 2e1 ", "M1\tNaN", "M2\t", "M2"],
        "network.a.tsv": ["M1\t12.000000", "M2\t-2.5", "M2\t1e400", "M9\t4"],
    }
    first = imports.load_annotator_features(numbered(spark, files), ssm, None, (root := new_run_folder(spark, "annotators")))
    expected = [(1, "T[C>A]T", 20.0, 12), (2, "T[C>A]T", 20.0, 12), (3, None, None, -3)]
    assert sorted(map(tuple, first.collect())) == expected
    bad = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad == {("folding.a.tsv", 3), ("folding.a.tsv", 4), ("folding.a.tsv", 5), ("network.a.tsv", 3)}
    stored = first.selectExpr("ssm_id", "'kept' as other", "motif", "folding", "network")
    again = imports.load_annotator_features(numbered(spark, files), ssm, stored, new_run_folder(spark, "annotators"))
    assert sorted(map(tuple, again.collect())) == [(key, "kept", *rest) for key, *rest in expected]
