"""Approximate summaries against exact counts on skewed generated endpoints."""

import collections

from pyspark.sql import functions as F

from idweave.functions.sketches import approx_distinct_by, approx_quantiles, heavy_endpoints


def endpoints(spark):
    # 400k made-up endpoints: a long tail of 60k values plus a few hot ones.
    tail = spark.range(0, 300_000, numPartitions=8).select(
        F.lit("phone").alias("id_type"), F.concat(F.lit("p"), (F.col("id") * 7919 % 60_000).cast("string")).alias("id_value")
    )
    hot = spark.range(0, 100_000, numPartitions=4).select(
        F.lit("IMEI").alias("id_type"),
        F.when(F.col("id") < 90_000, "000000000000000")
        .when(F.col("id") < 99_000, F.concat(F.lit("h"), (F.col("id") % 9).cast("string")))
        .otherwise(F.concat(F.lit("w"), (F.col("id") % 1000).cast("string"))).alias("id_value"),
    )
    return tail.unionByName(hot)


def test_heavy_endpoints_bounds(spark):
    ends = endpoints(spark)
    exact = collections.Counter((r.id_type, r.id_value) for r in ends.collect())
    total = sum(exact.values())
    got = {(r.id_type, r.id_value): r.occurrences for r in heavy_endpoints(ends).collect()}
    for key, n in exact.items():
        if n >= 0.001 * total:
            assert key in got
        if n < 0.0009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0001 * total


def test_distinct_estimates_within_five_percent(spark):
    ends = endpoints(spark)
    exact = {r.id_type: r.n for r in ends.groupBy("id_type").agg(F.countDistinct("id_value").alias("n")).collect()}
    got = {r.id_type: r.approx for r in approx_distinct_by(ends, "id_type", F.col("id_value"), "approx").collect()}
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact.items())


def test_quantiles_and_maximum(spark):
    sizes = spark.range(1, 10_001).withColumnRenamed("id", "members")
    got = {r.quantile: r.value for r in approx_quantiles(sizes, "members").collect()}
    assert got[1.0] == 10_000
    for q in (0.5, 0.9, 0.99):
        assert abs(got[q] - q * 10_000) <= 0.01 * 10_000
