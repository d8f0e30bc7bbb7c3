"""Feature-table upserts: refresh one column, keep the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_column(table: DataFrame, updates: DataFrame, key: str, column: str, order: list[Column]) -> DataFrame:
    """Insert new keys and overwrite only ``column`` for updated keys.

    Several updates of a key resolve to the greatest ``order`` (last write
    wins) with a hash aggregate; the column is added when the table lacks
    it.  A full outer join on the key merges the two sides.
    """
    dtype = dict(updates.dtypes)[column]
    if column not in table.columns:
        table = table.withColumn(column, F.lit(None).cast(dtype))
    latest = updates.groupBy(key).agg(F.max_by(F.col(column), F.struct(*order)).alias("_new")).withColumn("_hit", F.lit(True))
    j = table.join(latest, key, "full")
    others = [c for c in table.columns if c not in (key, column)]
    return j.select(
        key,
        *others,
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column)).cast(dtype).alias(column),
    )


def upsert_columns(table: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Merge several columns at once; ``updates`` has one row per key.

    New keys are inserted.  A null update leaves the stored value, and columns
    that ``updates`` lacks stay as they are.
    """
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    others = [c for c in table.columns if c != key and c not in columns]
    merged = [F.coalesce(f"_new_{c}", c).alias(c) if c in table.columns else F.col(f"_new_{c}").alias(c) for c in columns]
    return table.join(new, key, "full").select(key, *others, *merged)
