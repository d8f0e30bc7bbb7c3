"""Stable identifiers and seeded pseudo-random numbers.

Everything random in the library is a function of MD5 over a seed and a
stable key, so results are the same for any partitioning, any retry and in
any SQL engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_number(text: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of MD5(text) as a non-negative long."""
    if not 1 <= digits <= 15:
        raise ValueError("digits must be between 1 and 15 to fit a long")
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(digits)), 16, 10).cast("long")


def ssm_id(is_simulated: Column, donor_id: Column, mutation_id: Column) -> Column:
    """Surrogate key of one mutation occurrence.

    First 15 hex digits of MD5('<0|1>:<donor_id>:<mutation_id>') as a number.
    """
    flag = F.when(is_simulated, F.lit("1")).otherwise(F.lit("0"))
    return md5_prefix_number(F.concat_ws(":", flag, donor_id, mutation_id), 15)


def uniform(seed: int | str, *keys: Column) -> Column:
    """A repeatable draw in [0, 1) from MD5 of the seed and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return md5_prefix_number(text, 13) / F.lit(float(16**13))


def shuffle_key(seed: int | str, *keys: Column) -> Column:
    """A repeatable sort key that puts rows in a seeded random order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys]))
