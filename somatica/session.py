"""Session helpers: shared working folders and lineage cuts.

Jobs write their outputs (mutation store, feature tables, models, sorted
exports) below the shared folder that ``spark.checkpoint.dir`` names, which
the driver and every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that the driver and all executors share "
            "when the Spark session is built; jobs keep their working tables there."
        )
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh path for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark).rstrip('/')}/somatica/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Pass at most ``rows`` rows to Python at a time in jobs that run inside, which bounds the memory of wide rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    least = min(rows, int(before)) if int(before) > 0 else rows
    spark.conf.set(name, str(least))
    try:
        yield
    finally:
        spark.conf.set(name, before)
