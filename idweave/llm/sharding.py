"""Cutting a corpus into shards of near equal size.

The documents are ordered by a hash of their text, so equal texts form one
atomic group and stay together.  The order is cut into contiguous shards
whose largest size is as small as possible: the smallest feasible capacity
is found by search, each candidate checked by filling shards greedily.  A
document's shard then follows from its hash and the cut points alone, so
assigning shards moves no text.

Defined cases: a null text counts as an empty one; an empty table gives an
empty result; a group larger than an even share sets the capacity, and the
other shards are levelled around it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.tables import stored

# Group hashes are summed in this many ranges, then across ranges.
RANGE_BITS = 12
# A pass over the group ends tells this many ranges a shard apart.
PIECES_PER_SHARD = 256
# A shard's rows are numbered in this many parts.
SLOT_PARTS = 1 << 12


@dataclass(frozen=True)
class ShardPlan:
    """Cut points in the order of text hashes, and the capacity they respect."""

    last_keys: tuple[int, ...]
    capacity: int

    def shard_of(self, key: Column) -> Column:
        shard = F.lit(0)
        for last in self.last_keys:
            shard = shard + (key > F.lit(last)).cast("int")
        return shard.cast("int")


def text_key(text: Column) -> Column:
    """Order key of a text; equal texts share it."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, so that an empty text takes room too."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def group_ends(sizes: DataFrame) -> DataFrame:
    """``key, size, end``: each group's size and the running total up to it, in key order.

    ``sizes`` holds ``key, size`` rows; rows with the same key are one group.
    Totals run inside hash ranges first, then over the ranges, so no task
    sorts the whole table.
    """
    groups = sizes.groupBy("key").agg(F.sum("size").alias("size"))
    groups = groups.withColumn("range", F.shiftright("key", 64 - RANGE_BITS).cast("int"))
    inside = Window.partitionBy("range").orderBy("key")
    running = groups.withColumn("run", F.sum("size").over(inside))
    totals = groups.groupBy("range").agg(F.sum("size").alias("total"))
    before = totals.select(
        "range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("before")
    )
    return running.join(before, "range").select("key", "size", (F.col("run") + F.col("before")).alias("end"))


class GroupEnds:
    """The running totals at which groups end, as far as the driver knows them.

    All ends lie in ascending ranges, each known by its first and last end.  A
    range holds the ends in one cell of a grid whose widths are powers of two,
    so cells are nested.  A limit inside a range has bounds only; :meth:`refine`
    cuts all such ranges into smaller cells in one pass over the table.  Every
    pass at least halves the widest of them, and usually all of them manyfold,
    so a search takes a few passes whatever the sizes of the groups.
    """

    def __init__(self, ends: DataFrame, first: int, total: int, pieces: int):
        self.ends, self.total, self.pieces = ends, total, pieces
        self.lows, self.highs = [0, first], [0, total]
        self.widths = [1, 1 << total.bit_length()]
        self.asked: list[tuple[int, int]] = []

    def last(self, low: int, high: int) -> tuple[int, int]:
        """Bounds of the last end at or before a limit between ``low`` and ``high``."""
        self.asked.append((low, high))
        i, j = bisect_right(self.lows, low) - 1, bisect_right(self.lows, high) - 1
        return (self.highs[i] if low >= self.highs[i] else self.lows[i]), min(high, self.highs[j])

    def first(self, low: int, high: int) -> tuple[int, int]:
        """Bounds of the first end at or after a limit between ``low`` and ``high``."""
        low, high = max(low, 0), max(high, 0)
        self.asked.append((low, high))
        i, j = bisect_left(self.highs, low), bisect_left(self.highs, high)
        return max(low, self.lows[i]), (self.lows[j] if high <= self.lows[j] else self.highs[j])

    def refine(self) -> None:
        """Split the ranges that the questions since the last call fell into."""
        touched: set[int] = set()
        for low, high in self.asked:
            touched.update(range(bisect_left(self.highs, low), bisect_right(self.lows, high)))
        self.asked = []
        open_ranges = sorted(i for i in touched if self.lows[i] < self.highs[i])
        widest = max(self.widths[i] for i in open_ranges)
        even = sum(self.widths[i] for i in open_ranges) // self.pieces
        width = 1 << (max(min(even, widest // 2), 1).bit_length() - 1)
        split = [i for i in open_ranges if self.widths[i] > width]
        # A range is one cell of its width's grid, so the ranges of a width are one flat list of cells.
        cells: dict[int, list[int]] = {}
        for i in split:
            bits = self.widths[i].bit_length() - 1
            cells.setdefault(bits, []).append(self.lows[i] >> bits)
        inside = F.lit(False)
        for bits, chosen in cells.items():
            inside = inside | F.shiftright("end", bits).isin(chosen)
        cell = F.shiftright("end", width.bit_length() - 1)
        found = self.ends.where(inside).groupBy(cell.alias("cell")).agg(F.min("end"), F.max("end")).collect()
        gone = set(split)
        ranges = [r for i, r in enumerate(zip(self.lows, self.highs, self.widths)) if i not in gone]
        ranges = sorted(ranges + [(r[1], r[2], width) for r in found])
        self.lows, self.highs, self.widths = (list(column) for column in zip(*ranges))


def _filled(ends: GroupEnds, capacity: int, shards: int) -> tuple[int, int]:
    """Bounds of what shards of a capacity hold when they are filled greedily."""
    low = high = 0
    for _ in range(shards):
        low, high = ends.last(low + capacity, high + capacity)
    return low, high


def _smallest(low: int, high: int, fits: Callable[[int], bool]) -> int:
    """Binary search for the smallest number that fits; ``high`` does."""
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return high


def smallest_capacity(ends: GroupEnds, shards: int, largest: int) -> int:
    """The smallest capacity at which greedy filling places all groups."""
    share = -(-ends.total // shards)
    low, high = max(share, largest), share + largest
    while low < high:
        low = _smallest(low, high, lambda c: _filled(ends, c, shards)[1] >= ends.total)
        high = _smallest(low, high, lambda c: _filled(ends, c, shards)[0] >= ends.total)
        ends.asked = []
        if low < high:
            # Limits that any capacity between the two bounds can meet.
            a = b = 0
            for _ in range(shards):
                a, b = ends.last(a + low, b + high)
            ends.refine()
    return high


def level_cuts(ends: GroupEnds, shards: int, capacity: int) -> list[int]:
    """Cuts that respect the capacity, each as near an even share as it can be.

    Any cut between the latest and the earliest feasible one respects the
    capacity; the one nearest an even share keeps the last shard full too.
    """
    while True:
        earliest = [(ends.total, ends.total)]
        for _ in range(shards - 1):
            a, b = earliest[-1]
            earliest.append(ends.first(a - capacity, b - capacity))
        cuts, low, high = [], 0, 0
        for k in range(1, shards):
            share = ends.total * k // shards
            a, b = (min(start + capacity, max(share, e)) for start, e in zip((low, high), earliest[-k]))
            a, b = ends.last(a, b)
            low, high = max(low, a), max(high, b)
            cuts.append((low, high))
        if all(a == b for a, b in cuts):
            return [a for a, _ in cuts]
        ends.refine()


def plan_shards(sizes: DataFrame, shards: int) -> ShardPlan:
    """Contiguous shards with the smallest possible largest size.

    ``sizes`` holds ``key long, size long``.  Only totals, a bounded number of
    ranges and the cut points reach the driver.
    """
    table = stored(group_ends(sizes), "shard-ends")
    first, total, largest = table.agg(F.min("end"), F.max("end"), F.max("size")).first()
    if not total:
        return ShardPlan((), 0)
    ends = GroupEnds(table, first, total, PIECES_PER_SHARD * shards)
    capacity = smallest_capacity(ends, shards, largest)
    cuts = level_cuts(ends, shards, capacity)
    keys = {r["end"]: r["key"] for r in table.where(F.col("end").isin([c for c in cuts if c])).collect()}
    return ShardPlan(tuple(keys.get(c, -(1 << 63)) for c in cuts), capacity)


def assign_shards(documents: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``documents`` with a column ``shard``; a column of that name is replaced."""
    key = text_key(F.col(text))
    plan = plan_shards(documents.select(key.alias("key"), text_size(F.col(text)).alias("size")), shards)
    return documents.withColumn("shard", plan.shard_of(key))


def shard_slots(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``slot`` numbers a shard's documents from 0 without gaps.  Documents are
    counted by text and by part of a text's rows, so a text with very many
    copies is numbered by many tasks.
    """
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        text_size(F.col(text)).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        text_key(F.col(text)).alias("key"),
    )
    rows = stored(rows, "shard-rows")
    plan = plan_shards(rows.select("key", "size"), shards)
    rows = rows.withColumn("shard", plan.shard_of(F.col("key"))).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "key"), F.lit(SLOT_PARTS)).cast("int")
    )
    # Slots run through the parts of a shard; a part holds rows of many texts.
    counts = rows.groupBy("shard", "part").count()
    before = counts.select(
        "shard",
        "part",
        (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"),
    )
    inside = Window.partitionBy("shard", "part").orderBy("key", "doc_id")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(before, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
    )
