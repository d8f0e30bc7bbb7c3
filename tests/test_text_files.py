"""Readers over real text files written to a fresh folder.

Every file written here (variant calls, signal, genome, intervals) is made
up for the tests."""

import os

from somatica.sources.text import read_bed, read_genome, read_text_lines, read_vcf, read_wig


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_line_numbers_span_files_and_splits(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        a = _write(scratch, "a.txt", [f"line {i}" for i in range(1, 301)])
        b = _write(scratch, "b.txt", [f"other {i}" for i in range(1, 51)])
        rows = read_text_lines(spark, [a, b]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    assert by_file["a.txt"] == {i: f"line {i}" for i in range(1, 301)}
    assert by_file["b.txt"] == {i: f"other {i}" for i in range(1, 51)}


def test_vcf_file(spark, scratch):
    path = _write(scratch, "calls.vcf", [
        "##fileformat=VCFv4.0",
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT",
        "chr1\t0042\t  id1 \tA\tG\t.\tPASS\tDP=3\tDONOR_ID=D1;",
        "",
        "2\t7\t.\tC\tT\t.\tPASS\tDP=1",
        "3\tbad\t.\tC\tT\t.\tPASS\tDP=1",
    ])
    rows = sorted((r.chrom, r.pos, r.id, r.tags) for r in read_vcf(spark, path).collect())
    assert rows == [("2", 7, ".", None), ("chr1", 42, "id1", "DONOR_ID=D1;")]


def test_wig_and_genome_and_bed_files(spark, scratch):
    wig = _write(scratch, "x.wig", ["track type=wiggle_0", "fixedStep chrom=chr3 start=101 step=10 span=5", "1.0", "2.0"])
    got = sorted((r.chromosome, r.start0, r.end0, r.score) for r in read_wig(spark, wig).collect())
    assert got == [("3", 100, 105, 1.0), ("3", 110, 115, 2.0)]
    fasta = _write(scratch, "g.fa", [">chr7 test", "ACGT", "TT", ">8", "GG"])
    tiles = {(r.chromosome, r.tile_start): r.sequence for r in read_genome(spark, fasta, tile=4).collect()}
    assert tiles == {("7", 1): "ACGTT", ("7", 5): "TT", ("8", 1): "GG"}
    bed = _write(scratch, "t.bed", ["track name=x", "chr1\t5\t9\tpeak\t3.5", "chrUn\t1\t2\tz\t1", "chr2\t4\t4\tempty\t1"])
    assert [(r.chromosome, r.start0, r.end0, r.name, r.score) for r in read_bed(spark, bed, "dnase").collect()] == [
        ("1", 5, 9, "peak", 3.5)
    ]
