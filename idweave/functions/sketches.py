"""Approximate, bounded-memory summaries of the link feed.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Heavy endpoints use a mergeable Misra-Gries summary: every partition
  keeps at most ``k`` counters (grouped by Arrow in large blocks), the
  partition summaries are summed with a grouped aggregation and cut back to
  ``k`` counters.  Each estimate undercounts by at most ``T / (k + 1)``
  where ``T`` is the number of endpoints (Agarwal et al., "Mergeable
  Summaries", PODS 2012).
* Quantiles use ``percentile_approx`` (Greenwald-Khanna).
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000

# Endpoints that a task gathers before it adds them to its counters.
BLOCK_BYTES = 32 << 20

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id_type", T.StringType()),
        T.StructField("id_value", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def approx_distinct_by(df: DataFrame, key: str, what, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``key, name``: HyperLogLog++ estimate of distinct ``what`` per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(what, rsd).cast("double").alias(name))


def _reduce(counters: pa.Table, k: int) -> pa.Table:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest, drop non-positive."""
    if len(counters) <= k:
        return counters
    counts = counters["count"].to_numpy()
    left = counts - np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
    return counters.set_column(2, "count", pa.array(left)).filter(pa.array(left > 0))


def _partition_summary(k: int):
    keys = ["id_type", "id_value"]

    def merged(blocks: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(blocks).group_by(keys).aggregate([("count", "sum")])
        return _reduce(sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"]), k)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[pa.Table] = []
        total = size = 0
        for batch in batches:
            total += batch.num_rows
            size += batch.nbytes
            ones = pa.array(np.ones(batch.num_rows, np.int64))
            blocks.append(pa.table([*(batch.column(key) for key in keys), ones], names=[*keys, "count"]))
            if size >= BLOCK_BYTES:
                blocks, size = [merged(blocks)], 0
        if blocks:
            counters = merged(blocks)
            none = pa.array(np.zeros(len(counters), np.int64))
            yield from counters.append_column("total", none).combine_chunks().to_batches()
        # The partition's endpoint total travels on a row of its own.
        text = pa.array([None], pa.string())
        yield pa.record_batch([text, text, pa.array([0]), pa.array([total])], names=[*keys, "count", "total"])

    return summarize


def heavy_endpoints(endpoints: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Endpoints with at least ``share`` of all occurrences, in one bounded-memory pass.

    With ``k = ceil(1 / error)`` counters the merged estimates undercount by
    less than ``error * T``, so reporting estimates of at least
    ``(share - error) * T`` finds every endpoint at ``share`` and none below
    ``share - error``.  ``endpoints`` has ``id_type, id_value``.
    """
    import math

    k = math.ceil(1 / error)
    parts = endpoints.select("id_type", "id_value").mapInArrow(_partition_summary(k), _SUMMARY_SCHEMA)
    parts = parts.persist()
    total = parts.agg(F.sum("total")).first()[0] or 0
    merged = (
        parts.where(F.col("id_type").isNotNull())
        .groupBy("id_type", "id_value")
        .agg(F.sum("count").alias("count"))
    )
    # Cut the merged summary back to k counters: subtract its (k+1)-th count.
    top = merged.orderBy(F.desc("count")).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("c")
    ).first()
    cut = top["c"] if top["n"] == k + 1 else 0
    est = (F.col("count") - F.lit(cut)).alias("est")
    return merged.select("id_type", "id_value", est).where(
        F.col("est") >= F.lit((share - error) * total)
    ).select("id_type", "id_value", F.col("est").cast("double").alias("occurrences"))


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), name: str = "value") -> DataFrame:
    """One row per quantile: ``quantile, name``; 1.0 is the exact maximum."""
    qs = list(quantiles)
    agg = values.agg(
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("_q"), F.max(column).alias("_max")
    )
    rows = [F.struct(F.lit(q).cast("double").alias("quantile"), F.col("_q")[i].alias(name)) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").alias(name)))
    return agg.select(F.inline(F.array(*rows)))
