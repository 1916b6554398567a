"""The shard search with large groups at random places against plain Python."""

import random

import pytest

from idweave.llm.sharding import GroupEnds, plan_shards


def smallest_capacity(sizes, shards):
    def fits(capacity):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    low, high = max(max(sizes), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


@pytest.mark.parametrize("shares", [(0.01,), (0.1,), (0.5,), (0.05, 0.2), (0.004,) * 150])
def test_large_groups_do_not_stall_the_search(spark, monkeypatch, shares):
    passes = []
    refine = GroupEnds.refine
    monkeypatch.setattr(GroupEnds, "refine", lambda self: (passes.append(1), refine(self))[1])
    rng = random.Random(str(shares))
    sizes = [rng.randint(1, 3000) for _ in range(20_000)]
    for share in shares:
        sizes[rng.randrange(len(sizes))] = int(share * sum(sizes))
    table = spark.createDataFrame([((i - 10_000) << 48, size) for i, size in enumerate(sizes)], "key long, size long")
    plan = plan_shards(table, 16)
    assert plan.capacity == smallest_capacity(sizes, 16)
    assert len(passes) <= 20


def test_many_separate_ranges_are_refined_in_one_pass(spark):
    known = GroupEnds(spark.range(1, 80_001).selectExpr("id * 64 AS end"), 64, 80_000 * 64, 16_000)
    known.last(1, known.total)
    known.refine()
    limits = range(100, known.total, 1024)
    for limit in limits:
        known.last(limit, limit)
    known.refine()
    for limit in limits:
        low, high = known.last(limit, limit)
        assert low <= limit // 64 * 64 <= high
        assert high - low < 128
