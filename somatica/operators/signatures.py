"""Mutational signatures: a few spectra whose mixtures explain every donor's.

The donors' shares are factorised into non-negative signatures and exposures.
Given the signatures, each donor's exposures are found on their own, and the
signatures only need small sums over all donors, so one pass over the donors
improves both.  Starting points come from a bounded sample of donors, on which
many random starts are run side by side; all donors then refine the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Donors of the sample that the starting points are fitted on.
SAMPLE_DONORS = 5_000
#: Donors whose sums are made together; blocks depend on ids alone, so results do not depend on partitions.
BLOCK_DONORS = 20_000
STARTS = 24


def descend(gram: np.ndarray, target: np.ndarray, x: np.ndarray, sweeps: int) -> np.ndarray:
    """Lower ``|| x basis - data ||`` over non-negative rows ``x``, one column at a time.

    ``gram`` is the basis times its transpose, ``target`` the data times it.
    """
    for _ in range(sweeps):
        before = x.copy()
        for k in range(len(gram)):
            if gram[k, k] > 0:
                x[:, k] = np.maximum(0, x[:, k] + (target[:, k] - x @ gram[:, k]) / gram[k, k])
        if np.abs(x - before).max(initial=0) < 1e-12:
            break
    return x


def exposures_of(shares: np.ndarray, signatures: np.ndarray, sweeps: int = 500) -> np.ndarray:
    """Each row's best exposures to the signatures (one per row)."""
    gram, target = signatures @ signatures.T, shares @ signatures.T
    return descend(gram, target, np.full((len(shares), len(signatures)), shares.sum() / max(1, shares.size)), sweeps)


def scaled(signatures: np.ndarray) -> np.ndarray:
    """Signatures whose weights sum to 1; one that vanished becomes even."""
    total = signatures.sum(axis=1, keepdims=True)
    return np.where(total > 0, signatures / np.where(total > 0, total, 1), 1 / signatures.shape[1])


def factorise(shares: np.ndarray, count: int, seed: int, rounds: int = 1_000) -> tuple[np.ndarray, float]:
    """Signatures and squared error from one random start."""
    draw = np.random.default_rng(seed)
    # Starting near real donors avoids signatures that explain nothing.
    signatures = shares[draw.integers(0, len(shares), count)] + draw.uniform(0, 0.02, (count, shares.shape[1]))
    exposures = draw.uniform(0, 1, (len(shares), count))
    last = np.inf
    for n in range(rounds):
        exposures = descend(signatures @ signatures.T, shares @ signatures.T, exposures, 3)
        signatures = descend(exposures.T @ exposures, shares.T @ exposures, signatures.T.copy(), 3).T
        if n % 20 == 19:
            error = float(((shares - exposures @ signatures) ** 2).sum())
            if last - error <= 1e-7 * error:
                break
            last = error
    signatures = scaled(signatures)
    return signatures, float(((shares - exposures_of(shares, signatures) @ signatures) ** 2).sum())


def best_start(profiles: DataFrame, count: int, seed: int) -> np.ndarray | None:
    """The best signatures of many starts on a sample of donors; null without donors."""
    order = F.xxhash64("donor_id", F.lit(seed))
    sample = profiles.orderBy(order, "donor_id").limit(SAMPLE_DONORS).select("shares").toPandas()
    if sample.empty:
        return None
    spark = profiles.sparkSession
    shared = spark.sparkContext.broadcast(np.stack(sample["shares"].to_numpy()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in batch["id"]:
                signatures, error = factorise(shared.value, count, seed + int(start))
                yield pd.DataFrame({"id": [start], "error": [error], "weights": [signatures.ravel()]})

    found = spark.range(0, STARTS, 1, STARTS).mapInPandas(run, "id long, error double, weights array<double>")
    best = min(found.collect(), key=lambda row: (row.error, row.id))
    return np.array(best.weights).reshape(count, -1)


def find_signatures(profiles: DataFrame, count: int = 5, seed: int = 0, rounds: int = 50) -> tuple[np.ndarray | None, float]:
    """Signatures (one per row, weights summing to 1) and their squared error over all donors.

    ``profiles`` has ``donor_id`` and ``shares``, an array of equal length for
    every donor.  All donors count alike.  The same rows and seed give the
    same result.
    """
    signatures = best_start(profiles, count, seed)
    if signatures is None:
        return None, 0.0
    blocks = profiles.count() // BLOCK_DONORS + 1
    dealt = profiles.withColumn("block", F.pmod(F.xxhash64("donor_id"), F.lit(blocks))).cache()

    def passes(signatures: np.ndarray) -> tuple[np.ndarray, float]:
        def sums(block: pd.DataFrame) -> pd.DataFrame:
            shares = np.stack(block.sort_values("donor_id")["shares"].to_numpy())
            exposures = exposures_of(shares, signatures)
            error = float(((shares - exposures @ signatures) ** 2).sum())
            parts = np.concatenate([(exposures.T @ exposures).ravel(), (shares.T @ exposures).ravel()])
            return pd.DataFrame({"block": [block["block"].iloc[0]], "error": [error], "parts": [parts]})

        rows = sorted(dealt.groupBy("block").applyInPandas(sums, "block long, error double, parts array<double>").collect())
        total = np.sum([row.parts for row in rows], axis=0)
        gram, target = total[: count**2].reshape(count, count), total[count**2 :].reshape(-1, count)
        return scaled(descend(gram, target, signatures.T.copy(), 50).T), sum(row.error for row in rows)

    best, least = signatures, np.inf
    for _ in range(rounds):
        improved, error = passes(signatures)
        if error < least:
            best, gain, least = signatures, least - error, error
        if error > least or gain <= 1e-5 * least:
            break
        signatures = improved
    dealt.unpersist()
    return best, least


def with_exposures(profiles: DataFrame, signatures: np.ndarray) -> DataFrame:
    """``(donor_id, signature, exposure)`` with each donor's best exposures."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = exposures_of(np.stack(batch["shares"].to_numpy()), signatures)
                yield pd.DataFrame({
                    "donor_id": np.repeat(batch["donor_id"].to_numpy(), len(signatures)),
                    "signature": np.tile(np.arange(1, len(signatures) + 1, dtype=np.int32), len(batch)),
                    "exposure": found.ravel(),
                })

    return profiles.select("donor_id", "shares").mapInPandas(solve, "donor_id string, signature int, exposure double")
