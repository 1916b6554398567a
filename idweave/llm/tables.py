"""Intermediate tables in the cluster's shared folder.

An operator that reads an intermediate result more than once writes it as a
Parquet table first: a lost executor then re-reads files instead of
repeating the work, and the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from idweave.storage import new_work_dir, remove_own


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    ``zstd`` suits tables that hold whole texts; it takes less room for more time.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_path = path
    return table


def release(table: DataFrame) -> None:
    """Delete a table that :func:`stored` wrote in this run and nothing reads any more."""
    remove_own(table.sparkSession, table._stored_path)
