"""Property tests: results must not depend on bin width, partitioning or
strand, and the distributed helpers must equal direct computations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from somatica.operators.intervals import overlap_join
from somatica.operators.ordered import number_rows, running_total
from somatica.operators.quantiles import group_quantiles

spans = st.lists(st.tuples(st.integers(0, 300), st.integers(0, 40)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(left=spans, right=spans, bin_size=st.sampled_from([1, 7, 64, 1 << 16]))
def test_binned_overlap_equals_naive(spark, left, right, bin_size):
    lrows = [(i, "1", s, s + w) for i, (s, w) in enumerate(left)]
    rrows = [(j, "1", s, s + w) for j, (s, w) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "a long, chromosome string, ls long, le long")
    rdf = spark.createDataFrame(rrows, "b long, chromosome string, rs long, re long")
    got = sorted((r.a, r.b) for r in overlap_join(ldf, rdf, ["chromosome"], ("ls", "le"), ("rs", "re"), bin_size).collect())
    want = sorted((i, j) for i, _, ls, le in lrows for j, _, rs, re in rrows if ls < re and rs < le and le > ls and re > rs)
    assert got == want


def test_number_rows_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    for parts in (1, 3, 11):
        ranked = number_rows(df.repartition(parts), [F.col("k")], "r").collect()
        assert sorted((r.k, r.r) for r in ranked) == [(k, k + 1) for k in range(500)]


def test_running_total_in_blocks(spark):
    rows = [("f", i, i % 3) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "file string, line long, v long")
    got = {r.line: r.before for r in running_total(df, ["file"], "line", F.col("v"), "before", block=16).collect()}
    acc = 0
    for _, line, v in rows:
        assert got[line] == acc
        acc += v


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.floats(-5, 5, allow_nan=False), min_size=1, max_size=40))
def test_group_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([("g", v) for v in values] + [("g", None)], "g string, v double")
    r = group_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "top": 1.0}).first()
    assert r.n == len(values)
    assert abs(r.q1 - np.quantile(values, 0.25)) < 1e-9
    assert abs(r.med - np.median(values)) < 1e-9
    assert r.top == max(values)
