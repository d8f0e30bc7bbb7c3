"""Text helpers: number formatting and name scrubbing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(x: Column, missing: str | None = None) -> Column:
    """A double as its shortest round-trip decimal text (25.08 -> '25.08',
    89.0 -> '89.0'); values Java would print in scientific notation are
    written in fixed point instead, trailing zeros removed."""
    s = x.cast("string")
    fixed = F.regexp_replace(
        F.regexp_replace(F.format_string("%.17f", x), "0+$", ""), r"\.$", ".0"
    )
    out = F.when(s.contains("E"), fixed).otherwise(s)
    return out if missing is None else F.coalesce(out, F.lit(missing))


def scrub_name(c: Column) -> Column:
    """Lower-cased name with every run of non-alphanumerics replaced by '_'."""
    return F.lower(F.regexp_replace(c, "[^A-Za-z0-9]+", "_"))


def keep_alnum_space(c: Column) -> Column:
    """Keep only ASCII letters, digits and spaces."""
    return F.regexp_replace(c, "[^A-Za-z0-9 ]", "")


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)
