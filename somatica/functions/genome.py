"""Chromosome naming and genomic ordering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The chromosomes the store keeps, in karyotype order.
STANDARD_CHROMOSOMES = [str(i) for i in range(1, 23)] + ["X", "Y"]


def strip_chr(c: Column) -> Column:
    """Drop one leading ``chr`` prefix, as interval and VCF files often carry it."""
    return F.regexp_replace(c, "^chr", "")


def is_standard_chromosome(c: Column) -> Column:
    """True for 1-22, X and Y (after the prefix has been stripped)."""
    return c.isin(STANDARD_CHROMOSOMES)


def chromosome_rank(c: Column) -> Column:
    """1 for chromosome 1 ... 22, 23 for X, 24 for Y; null otherwise."""
    return (
        F.when(c == "X", F.lit(23))
        .when(c == "Y", F.lit(24))
        .when(c.rlike("^([1-9]|1[0-9]|2[0-2])$"), c.cast("int"))
    )
