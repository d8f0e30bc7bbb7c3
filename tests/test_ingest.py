"""Restartable ingest, feature upserts and the written store."""

import pytest
from pyspark.sql import functions as F

from somatica.operators.upsert import upsert_column
from somatica.plans import ingest, inputs
from somatica.plans.features import Sources
from somatica.plans.readers import load_keyed_values
from somatica.session import new_run_folder, read_table


def _store(df):
    return sorted(tuple(r) for r in df.collect())


def test_stopped_ingest_resumes_without_loss_or_duplicates(spark, tables):
    lines = read_table(spark, tables, "vcf_lines")
    expected = _store(inputs.vcf_store_rows(spark, tables))
    root = new_run_folder(spark, "resume_test")
    first = ingest.ingest_vcf_files(spark, lines, root, max_files=1)
    assert len(first) == 1
    # A restart skips the committed file and processes the rest.
    rest = ingest.ingest_vcf_files(spark, lines, root)
    assert first[0] not in rest
    assert ingest.ingest_vcf_files(spark, lines, root) == []
    assert _store(ingest.finish_vcf_store(spark, lines, root)) == expected


def test_restarted_ingest_notices_a_changed_file(spark, tables, scratch):
    lines = read_table(spark, tables, "vcf_lines")
    changed = lines.filter("file_name like '%.ann.vcf'").agg(F.min("file_name")).first()[0]
    root = new_run_folder(spark, "changed_test")
    assert changed in ingest.ingest_vcf_files(spark, lines, root)
    shorter = lines.filter((F.col("file_name") != changed) | (F.col("line_no") < 20))
    assert ingest.ingest_vcf_files(spark, shorter, root) == [changed]
    shorter.write.parquet(f"{scratch}/vcf_lines.parquet")
    expected = _store(inputs.vcf_store_rows(spark, scratch))
    assert _store(ingest.resume_vcf_ingest(spark, scratch, root)) == expected


def test_withdrawn_files_leave_the_store(spark, tables, scratch):
    lines = read_table(spark, tables, "vcf_lines")
    root = new_run_folder(spark, "withdrawn_test")
    ingest.ingest_vcf_files(spark, lines, root)
    gone = lines.filter("file_name like '%.ann.vcf'").agg(F.min("file_name")).first()[0]
    lines.filter(F.col("file_name") != gone).write.parquet(f"{scratch}/left/vcf_lines.parquet")
    expected = _store(inputs.vcf_store_rows(spark, f"{scratch}/left"))
    assert _store(ingest.resume_vcf_ingest(spark, f"{scratch}/left", root)) == expected
    lines.limit(0).write.parquet(f"{scratch}/none/vcf_lines.parquet")
    assert _store(ingest.resume_vcf_ingest(spark, f"{scratch}/none")) == []


def test_annotator_output_is_read_from_both_formats(spark, scratch):
    # Lines made up in the two formats that annotators write.
    rows = [("motif.a.fa", ">MU1::batch_1"), ("motif.a.fa", " a[c>t]g "), ("motif.a.fa", ">MU2::batch_1"), ("motif.a.fa", "NA"),
            ("motif.b.tsv", "MU3\tT[T>A]T\tnote"), ("motif.b.tsv", "MU4"), ("folding.c.tsv", "MU5\tA[C>T]G")]
    lines = [(n, name, n, line) for n, (name, line) in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/annotator_lines.parquet")
    assert _store(load_keyed_values(spark, scratch)) == [("MU1", "A[C>T]G"), ("MU3", "T[T>A]T")]


def test_missing_working_folder_is_named():
    class Session:
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder(Session(), "job")


def test_upsert_keeps_other_columns_and_last_write(spark):
    table = spark.createDataFrame([(1, 5), (2, 7)], "ssm_id long, frequency int")
    updates = spark.createDataFrame(
        [(1, 10.0, 1), (1, 20.0, 2), (3, None, 1), (3, 4.0, 1), (1, 30.0, 2)],
        "ssm_id long, quality double, release int",
    )
    order = [F.col("release"), F.col("quality").isNotNull(), F.col("quality")]
    got = {r.ssm_id: (r.frequency, r.quality) for r in upsert_column(table, updates, "ssm_id", "quality", order).collect()}
    assert got == {1: (5, 30.0), 2: (7, None), 3: (None, 4.0)}
    again = upsert_column(upsert_column(table, updates, "ssm_id", "quality", order), updates, "ssm_id", "quality", order)
    assert {r.ssm_id: (r.frequency, r.quality) for r in again.collect()} == got


def test_store_is_partitioned_by_chromosome(spark, tables):
    from somatica.plans.populate import populate_from_icgc

    store = populate_from_icgc(spark, tables)
    files = store.inputFiles()
    assert files and all("chromosome=" in f for f in files)
    assert store.select("ssm_id").distinct().count() == store.count()


def test_variant_lines_are_read_once_for_all_features(spark, scratch):
    # The variants are made up for this test.
    info = "ANN=G|missense_variant|MODERATE|GENE1|ENSG1|transcript|T1|protein_coding|1/3|c.4A>G|p.Arg2Leu||4/9|||"
    lines = [
        (1, "a.vcf", 1, "#CHROM\tPOS"),
        (2, "a.vcf", 2, f"chr1\t10\tm1\tA\tG\t.\t.\t{info}\tDONOR_ID=D1;"),
        (3, "a.vcf", 3, f"2\tx\tm2\tA\tG\t.\t.\t{info}\tDONOR_ID=D1;"),
        (4, "a.vcf", 4, "1\t10\tm3\tA"),
    ]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    table.write.parquet(f"{scratch}/vcf_lines.parquet")
    src = Sources(spark, scratch)
    store, consequences = src.variant_store(), src.consequences()
    assert [(r.donor_id, r.mutation_id) for r in store.collect()] == [("D1", "m1")]
    assert [(r.mutation_id, r.gene_id) for r in consequences.collect()] == [("m1", "ENSG1")]
    assert not [f for df in (store, consequences) for f in df.inputFiles() if "vcf_lines" in f]
