"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight.
A source can be repeated only so many times: one whose share passes that cap
is clamped there, and what it leaves is shared out again among the others,
until no share passes its cap.  Documents are then repeated whole times, and
a seeded choice of documents gets one repetition more, so that each source
lands on its target.

The seeded order of a source is cut at one point, which is all that is needed
to tell whether a document gets the extra repetition.  Texts are therefore
never shuffled, however large one source is.

Defined cases: a null source is a source of its own; a null or empty text has
size 0 and is taken as often as its source's whole repetitions (once more if
it lies before the cut); an empty table gives an empty result; if the caps
together are below the wanted total, every source ends at its cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source's documents are summed in this many ranges of the seeded order.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words in a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn.

    ``sources`` has one row per source, so the global order is over few rows.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", choice)


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with ``target``: its share of ``total``.

    Only the sums of a round reach the driver, so the number of sources does
    not matter.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = None
    clamped = F.lit(False)
    while True:
        row = sources.agg(
            F.sum(F.when(clamped, cap)).alias("used"),
            F.sum(F.when(~clamped, F.col("weight"))).alias("weight"),
            F.count(F.when(clamped, 1)).alias("n"),
        ).first()
        if not row["weight"]:
            break
        # The level only rises from round to round, so clamped sources stay clamped.
        previous, level = level, max(0.0, total - (row["used"] or 0.0)) / row["weight"]
        if previous is not None and level <= previous:
            break
        clamped = F.col("weight") * F.lit(level) > cap
    if level is None:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def plan_mixture(
    documents: DataFrame,
    weights: Sequence[float],
    epochs: float,
    max_epochs: float,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per source: ``source, source_size, weight, target, whole, last_key``.

    ``whole`` is how often each of its documents is taken, and documents whose
    :func:`order_key` is at most ``last_key`` are taken once more.  The mix
    holds ``epochs`` times the words of the corpus.
    """
    rows = stored(
        documents.select(
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            order_key(seed, F.col(doc_id), F.col(text)).alias("key"),
        ),
        "mixture-rows",
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS).cast("int"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(rotating_weights(sizes, weights), "mixture-sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * epochs
    targets = fill_targets(sources, total, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int")
    )
    extra = targets.select(
        F.col("source").alias("_source"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("extra"),
    )
    # The cut lies in the one range of the source where its running total passes the rest.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    cut = (
        ranges.withColumn("before", running - F.col("size"))
        .join(extra, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("size")))
        .select("_source", F.col("range").alias("_range"), "before", "extra")
    )
    place = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size") / 2
    keys = (
        rows.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("place", F.col("before") + place)
        .groupBy("_source")
        .agg(
            # Nothing before the cut in its range: the cut is the start of the range.
            F.coalesce(
                F.max(F.when(F.col("place") <= F.col("extra"), F.col("key"))), F.min("key") - 1
            ).alias("last_key")
        )
    )
    return (
        targets.join(keys, F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source")
        .withColumn("last_key", F.coalesce("last_key", F.lit(-(1 << 63))))
    )


def order_key(seed: int, doc_id: Column, text: Column) -> Column:
    """Place of a document in its source's seeded order."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def repetitions(
    documents: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``documents`` with ``_source_size, _target, _copies`` from a plan made with the same seed."""
    plan = plan.select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
        F.col("whole").alias("_whole"),
        F.col("last_key").alias("_last_key"),
    )
    extra = (order_key(seed, F.col(doc_id), F.col(text)) <= F.col("_last_key")).cast("int")
    return (
        documents.join(plan, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.col("_whole") + extra)
        .drop("_source", "_whole", "_last_key")
    )


def mix_sources(documents: DataFrame, weights: Sequence[float], epochs: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as many times as the mixture takes it."""
    plan = stored(plan_mixture(documents, weights, epochs, max_epochs, seed), "mixture-plan")
    taken = repetitions(documents, plan, seed).where(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
