"""Near-duplicate documents by BagMinHash, banding and exact verification.

Texts are compared as multisets of five-word runs.  Equal texts are one text
from the start.  Each text's signature is cut into bands; texts that agree in
a band share a bucket.  In a small bucket every pair is a candidate.  A large
one is never expanded into its pairs: its texts are compared with its centre,
the text that shares the most and largest buckets (of many edited copies, the
one closest to their common original), and it is cut further by the next band,
whose buckets are treated alike.  Candidates count only if their exact weighted
Jaccard similarity reaches the threshold, and linked texts form classes.

Edited copies whose original is absent have no such centre.  Large buckets whose
texts are not all in one class yet are therefore compared further, in blocks
dealt at random while that joins many classes, and then every text outside a
bucket's largest class with all others.  The classes are those of all pairs that
share a bucket; pairs that are in one class already are not looked at.

With 25 bands of 5 registers a pair at similarity 0.8 shares no band with a
probability of 5 in 100,000.

Defined cases: null and empty texts are equal to each other and form one
class; a text of fewer than five words counts as one run; documents without an
id belong to their text's class; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.bag_minhash import count_elements, signatures, weighted_jaccard
from idweave.llm.tables import stored
from idweave.llm.words import hash_words, mix64, shingles, slices
from idweave.operators.graph import edge_components

WINDOW = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
# Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 8
# Candidate texts are looked up through this many slots, a bounded broadcast.
SLOTS = 1 << 20
# Texts and bytes of text that are compared with each other at once.
BLOCK = 256
BLOCK_BYTES = 4 << 20
# Blocks are dealt anew while a round links at least one in so many texts.
WORTHWHILE = 10


def text_id(text: Column) -> Column:
    """64-bit id of a text; equal texts share it."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_bands(documents: DataFrame) -> DataFrame:
    """``doc_id, id, bands``: every document's text id and the hashes of its signature's bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                runs, owner = shingles(hash_words(part.column("text")), WINDOW)
                registers = signatures(runs, owner, part.num_rows, BANDS * ROWS)
                rows = registers.view(np.uint64).reshape(part.num_rows, BANDS, ROWS)
                hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
                for row in range(ROWS):
                    hashes = mix64(hashes ^ rows[:, :, row])
                flat = pa.array(hashes.view(np.int64).ravel())
                some = np.isfinite(registers[:, 0])
                bands = pa.FixedSizeListArray.from_arrays(flat, BANDS).cast(pa.list_(pa.int64()))
                bands = pa.compute.if_else(pa.array(some), bands, pa.scalar([], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("id"), bands], names=["doc_id", "id", "bands"]
                )

    rows = documents.select("doc_id", text_id(F.col("text")).alias("id"), "text")
    return rows.mapInArrow(run, rows.select("doc_id", "id", F.array(F.lit(0).cast("long")).alias("bands")).schema)


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b`` of buckets (``bucket, id, size, score``)."""
    centres = members.where(F.col("size") > SMALL_BUCKET).groupBy("bucket").agg(
        F.max(F.struct("score", "id"))["id"].alias("centre")
    )
    stars = members.join(centres, "bucket").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    small = members.where(F.col("size") <= SMALL_BUCKET).select("bucket", "id")
    pairs = small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "bucket").select("a", "b")
    return stars.unionByName(pairs).where("a != b")


def _members(keys: DataFrame) -> DataFrame:
    """Rows ``bucket, id`` of buckets with two or more texts, with the bucket's size."""
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return keys.join(sizes, "bucket")


def candidate_pairs(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct candidate pairs ``a < b`` of text ids (``id, bands`` with distinct ids, and their buckets)."""
    scores = members.groupBy("id").agg(F.sum("size").alias("score"))
    # A large bucket is cut by the band after its own.
    crowded = members.where(F.col("size") > SMALL_BUCKET).select("id").distinct()
    finer = texts.join(crowded, "id").select(
        "id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda i: F.xxhash64(F.get("bands", i), F.get("bands", (i + 1) % BANDS)),
            )
        ).alias("bucket"),
    )
    pairs = _bucket_pairs(members.join(scores, "id")).unionByName(_bucket_pairs(_members(finer).join(scores, "id")))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def paired_texts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, text`` of every text that occurs in a pair."""
    slot = F.pmod("id", F.lit(SLOTS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = F.broadcast(ids.select(slot.alias("slot")).distinct())
    return (
        documents.select(text_id(F.col("text")).alias("id"), "text")
        .join(wanted, slot == F.col("slot"), "left_semi")
        .join(ids.distinct(), "id", "left_semi")
        .dropDuplicates(["id"])
    )


def verified_links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``src, dst`` whose texts reach the similarity exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("left")):
                part = batch.slice(low, high - low)
                sides = []
                for side in ("left", "right"):
                    runs, owner = shingles(hash_words(part.column(side)), WINDOW)
                    sides.append(np.split(runs, np.searchsorted(owner, np.arange(1, part.num_rows))))
                alike = [weighted_jaccard(a, b) >= similarity for a, b in zip(*sides)]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_())).rename_columns(["src", "dst"])

    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a"
    )
    return both.select("a", "b", "left", "right").mapInArrow(run, "src long, dst long")


def _shared_runs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many runs each two texts share, as multisets, and how many each text has."""
    n, parts = len(texts), []
    for low, high in slices(texts):
        runs, owner = shingles(hash_words(texts.slice(low, high - low)), WINDOW)
        parts.append((runs, owner + low))
    runs, owner = (np.concatenate(column) for column in zip(*parts))
    sizes = np.bincount(owner, minlength=n)
    # The second occurrence of a run in a text is an element of its own, and so on.
    run, owner, count = count_elements(runs, owner)
    occurrence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    elements, owner = mix64(np.repeat(run, count) ^ mix64(occurrence.astype(np.uint64))), np.repeat(owner, count)
    _, column, texts_with = np.unique(elements, return_inverse=True, return_counts=True)
    common = texts_with > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.int64)
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((n, 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared, sizes


def joining_links(block: pa.Table, similarity: float) -> pa.Table:
    """Components ``src, dst`` that a block (``component, text``) joins: all its pairs are compared exactly."""
    components = block.column("component").to_numpy()
    labels = components.copy()
    shared, sizes = _shared_runs(block.column("text"))
    total = sizes[:, None] + sizes[None, :] - shared
    a, b = np.nonzero(np.triu(shared / np.maximum(total, 1) >= similarity, 1))
    links = []
    while True:
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
        if not len(a):
            break
        links.append((components[a[0]], components[b[0]]))
        labels[labels == labels[b[0]]] = labels[a[0]]
    src, dst = zip(*links) if links else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def linked_components(crowds: DataFrame, texts: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``id, component`` of the texts, after all pairs of the crowds (``bucket, id``) are settled."""

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.col(n) / BLOCK, F.col(size) / BLOCK_BYTES, F.lit(1))).cast("int")

    def dealt(n: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), n).cast("int")

    def compare(block: pa.Table) -> pa.Table:
        return joining_links(block, similarity)

    lengths = texts.select("id", F.octet_length("text").alias("bytes"))
    components = texts.select("id").join(edge_components(links), "id", "left")
    components = stored(components.select("id", F.coalesce("component", "id").alias("component")), "near-components")
    turn, worthwhile = 0, True
    while True:
        placed = crowds.join(components, "id")
        apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        placed = stored(placed.join(apart.where("low < high").select("bucket"), "bucket").join(lengths, "id"), "near-apart")
        if placed.isEmpty():
            return components
        classes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
        crowd = classes.groupBy("bucket").agg(
            F.sum("n").alias("n"), F.sum("bytes").alias("size"), F.max(F.struct("n", "bytes", "component")).alias("main")
        )
        crowd = crowd.withColumn("n_rest", F.col("n") - F.col("main.n")).withColumn("rest", F.col("size") - F.col("main.bytes"))
        crowd = crowd.select(
            "bucket", "n_rest", F.col("main.component").alias("main"), blocks("n", "size").alias("all_blocks"),
            blocks("n_rest", "rest").alias("rest_blocks"),
        ).withColumn("final", (F.col("rest_blocks") == 1) | F.lit(not worthwhile))
        placed = stored(placed.drop("bytes").join(crowd, "bucket"), "near-crowds")
        # At last, every block of the texts outside the largest class meets every block of the crowd.
        column, row = dealt(F.col("all_blocks"), turn), dealt(F.col("rest_blocks"), turn)
        as_column = F.transform(F.sequence(F.lit(0), F.col("rest_blocks") - 1), lambda r: F.struct(r.alias("row"), column.alias("column")))
        as_row = F.transform(F.sequence(F.lit(0), F.col("all_blocks") - 1), lambda c: F.struct(row.alias("row"), c.alias("column")))
        places = (
            F.when(~F.col("final"), F.array(F.struct(F.lit(0).alias("row"), column.alias("column"))))
            .when(F.col("component") == F.col("main"), as_column)
            .otherwise(F.array_union(as_column, as_row))
        )
        met = placed.select("bucket", "id", "component", F.explode(places).alias("place")).join(texts, "id")
        found = stored(met.groupBy("bucket", "place").applyInArrow(compare, "src long, dst long"), "near-joins")
        n_found = found.distinct().count()
        crowds = placed.where(~F.col("final")).select("bucket", "id")
        waiting = placed.where(~F.col("final") & (F.col("component") != F.col("main"))).select("id").distinct().count()
        worthwhile, turn = n_found * WORTHWHILE >= waiting, turn + 1
        if n_found:
            joined = edge_components(found).select(F.col("id").alias("component"), F.col("component").alias("joined"))
            components = components.join(joined, "component", "left")
            components = stored(components.select("id", F.coalesce("joined", "component").alias("component")), "near-components")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, id, class_id, class_size``: each document's text id and class.

    A class is named by its smallest document id.
    """
    rows = stored(text_bands(documents), "near-bands")
    texts = rows.groupBy("id").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    texts = stored(texts, "near-signatures")
    members = stored(_members(texts.select("id", F.explode("bands").alias("bucket"))), "near-members")
    pairs = stored(candidate_pairs(texts.select("id", "bands"), members), "near-pairs")
    paired = stored(paired_texts(documents, pairs), "near-texts")
    links = stored(verified_links(paired, pairs, similarity), "near-links")
    crowds = members.where(F.col("size") > SMALL_BUCKET).select("bucket", "id")
    components = linked_components(crowds, paired, links, similarity)
    linked = texts.select("id", "first_doc", "copies").join(components, "id", "left")
    linked = linked.withColumn("component", F.coalesce("component", "id"))
    names = linked.groupBy("component").agg(F.min("first_doc").alias("class_id"), F.sum("copies").alias("class_size"))
    classes = linked.join(names, "component").select("id", "class_id", "class_size")
    return rows.select("doc_id", "id").join(classes, "id")


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays."""
    classes = near_duplicate_classes(documents, similarity)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(F.min("id").alias("_id"))
    kept = kept.select(F.struct("_id", F.col("class_id").alias("doc_id")).alias("_kept"))
    chosen = documents.withColumn("_kept", F.struct(text_id(F.col("text")).alias("_id"), "doc_id"))
    # Struct fields compare as equal when both are null.
    return chosen.join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).select(*documents.columns)
