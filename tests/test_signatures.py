"""Mutational signatures and overlapping donors, on made-up donors."""

import itertools

import numpy as np
import pytest

from somatica.operators.overlap import overlapping_donors
from somatica.operators.signatures import exposures_of, find_signatures, with_exposures


def shares_frame(spark, shares):
    rows = [(f"D{k}", [float(x) for x in row]) for k, row in enumerate(shares)]
    return spark.createDataFrame(rows, "donor_id string, shares array<double>")


def test_planted_signatures_are_recovered(spark):
    draw = np.random.default_rng(4)
    planted = draw.dirichlet(np.full(96, 0.08), 3)
    mixtures = draw.dirichlet(np.full(3, 0.4), 250)
    profiles = shares_frame(spark, mixtures @ planted)
    found, error = find_signatures(profiles, 3, seed=1)
    assert error < 1e-4
    assert np.allclose(found.sum(axis=1), 1) and found.min() >= 0
    likeness = (found @ planted.T) / np.outer(np.linalg.norm(found, axis=1), np.linalg.norm(planted, axis=1))
    assert likeness.max(axis=0).min() > 0.99
    again, same = find_signatures(profiles.repartition(7), 3, seed=1)
    assert np.array_equal(found, again) and error == same
    exposures = with_exposures(profiles, found).groupBy("donor_id").sum("exposure").collect()
    assert len(exposures) == 250 and all(row[1] == pytest.approx(1, abs=0.02) for row in exposures)


def test_few_donors_and_none(spark):
    one = shares_frame(spark, [[0.5, 0.5, 0.0]])
    found, error = find_signatures(one, 2)
    assert found.shape == (2, 3) and error < 1e-9
    assert find_signatures(one.limit(0), 2) == (None, 0.0)


def test_exposures_are_the_best_of_all_subsets():
    draw = np.random.default_rng(6)
    signatures, shares = draw.dirichlet(np.ones(8), 3), draw.dirichlet(np.ones(8), 20)
    found = ((shares - exposures_of(shares, signatures) @ signatures) ** 2).sum(axis=1)
    for row, error in zip(shares, found):
        best = (row**2).sum()
        for size in (1, 2, 3):
            for used in itertools.combinations(range(3), size):
                x, *_ = np.linalg.lstsq(signatures[list(used)].T, row, rcond=None)
                if (x >= 0).all():
                    best = min(best, ((row - x @ signatures[list(used)]) ** 2).sum())
        assert error == pytest.approx(best, abs=1e-9)


def test_overlaps_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(8)
    # "D0" has very many mutations and "M0" is everyone's; "twin" donors share nearly all.
    sets = {f"D{k}": {"M0", *(f"M{m}" for m in draw.integers(0, 60, draw.integers(1, 25)))} for k in range(40)}
    sets["D0"] = {f"M{m}" for m in range(300)}
    sets["twin"] = set(sorted(sets["D7"])[1:]) | {"own"}
    sets["single"], sets["alone"] = {"M0"}, {"M1000"}
    df = spark.createDataFrame([(d, m) for d, ms in sets.items() for m in ms], "donor_id string, mutation_id string")
    for least in (0.5, 0.8):
        expected = set()
        for a, b in itertools.combinations(sorted(sets), 2):
            shared = len(sets[a] & sets[b])
            if shared and shared / min(len(sets[a]), len(sets[b])) >= least:
                expected.add((a, b, len(sets[a]), len(sets[b]), shared, round(shared / min(len(sets[a]), len(sets[b])), 6)))
        assert {tuple(r) for r in overlapping_donors(df, least).collect()} == expected
    assert overlapping_donors(df.limit(0)).collect() == []
