"""Exactly-once table sinks for ``foreachBatch``.

A micro-batch is written to its own folder ``batch=NNNNNNNNNN``, published
whole; a batch replayed after a restart finds its folder complete and adds
nothing twice.  Upsert-style results (running aggregates in
update mode) are read back as the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.storage import complete_numbers, publish_table


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch under a sink folder."""
    return f"{path.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch idempotently: a replayed batch finds its table in place."""
    publish_table(df, batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All written micro-batches with their ``batch`` number."""
    path = path.rstrip("/")
    batches = complete_numbers(spark, path, "batch")
    if not batches:
        if schema is None:
            raise ValueError(f"no batches under {path}")
        return spark.createDataFrame([], schema + ", batch long")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema + ", batch long")
    return reader.parquet(*[batch_path(path, n) for n in batches])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The newest row of every key across the written micro-batches.

    Keys are few rows per batch in update mode, so the window partitions
    hold one key's versions each, never a whole batch.
    """
    rows = read_batches(spark, path, schema)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch")
