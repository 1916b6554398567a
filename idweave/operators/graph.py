"""Graph operators on DataFrames of long vertex ids.

A graph is a pair of DataFrames: vertices ``id, ...attributes`` and edges
``src, dst[, weight]``.  Nothing is collected to the driver; iterative
operators keep their state in durable round tables (see
:mod:`idweave.storage`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from idweave.storage import RoundStore, is_complete_table, new_work_dir, publish_table

# Safety limit on the contraction rounds of connected components.  Their number
# grows with the logarithm of the graph; reaching this limit means something is
# wrong, and the job fails rather than return partial components.
MAX_COMPONENT_ROUNDS = 100

# So few edges are finished faster by one task than by further contraction rounds.
LAST_EDGES = 100_000

# Components of up to so many edges are walked whole inside one task; larger ones in distributed rounds.
GROUP_EDGES = 1_000_000

# A start value that no label and no distance reaches.
FAR = 1 << 62

# Default number of propagation rounds of the capped mode.
DEFAULT_MAX_HOPS = 100

# Hub splitting: nodes of one root are spread over this many sub-stars.
STAR_FANOUT = 1024


def _store(spark: SparkSession, state_dir: str | None, prefix: str) -> RoundStore:
    return RoundStore(spark, state_dir or new_work_dir(spark, prefix))


def undirected_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct undirected pairs ``src < dst``; self-pairs removed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            *scope,
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        )
        .distinct()
    )


def both_directions(edges: DataFrame, scope: Sequence[str] = (), a: str = "u", b: str = "v") -> DataFrame:
    """Every undirected edge read both ways as ``(a, b)``."""
    fwd = edges.select(*scope, F.col("src").alias(a), F.col("dst").alias(b))
    rev = edges.select(*scope, F.col("dst").alias(a), F.col("src").alias(b))
    return fwd.unionByName(rev)


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted, repeat-free neighbour list of every vertex that has an edge."""
    sym = both_directions(undirected_edges(edges), a="id", b="nbr")
    return sym.groupBy("id").agg(F.sort_array(F.collect_set("nbr")).alias("neighbors"))


def build_graph(
    vertices: DataFrame,
    edges: DataFrame,
    default: dict | None = None,
) -> DataFrame:
    """Vertex table of a graph: given vertices plus edge endpoints lacking one.

    Endpoints without a vertex row get the caller's ``default`` attributes
    (null by default); vertices without edges stay.
    """
    default = default or {}
    endpoints = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )
    missing = endpoints.join(vertices.select("id"), "id", "left_anti")
    fields = [f for f in vertices.schema.fields if f.name != "id"]
    filled = missing.select(
        "id", *[F.lit(default.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
    )
    return vertices.unionByName(filled)


def graph_from(
    source: DataFrame,
    extract_edges: Callable[[DataFrame], DataFrame],
    extract_vertices: Callable[[DataFrame], DataFrame],
    default: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build ``(vertices, edges)`` from any input and two extractor functions.

    ``extract_edges`` maps the input to ``src, dst[, ...]`` and
    ``extract_vertices`` to ``id, ...attributes``; endpoints without a vertex
    row get ``default`` attributes, as in :func:`build_graph`.
    """
    edges = extract_edges(source)
    return build_graph(extract_vertices(source), edges, default), edges


def edge_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every edge with the attributes of both ends (two equi-joins on id)."""
    src = vertices.select(
        F.col("id").alias("src"),
        F.col("id_type").alias("src_type"),
        F.col("id_value").alias("src_value"),
        F.col("weight").alias("src_weight"),
    )
    dst = vertices.select(
        F.col("id").alias("dst"),
        F.col("id_type").alias("dst_type"),
        F.col("id_value").alias("dst_value"),
        F.col("weight").alias("dst_weight"),
    )
    return edges.join(src, "src").join(dst, "dst").select(
        "src", "dst", "weight", "src_type", "src_value", "src_weight", "dst_type", "dst_value", "dst_weight"
    )


def _merge_targets(edges: DataFrame, scope: Sequence[str], level: int) -> DataFrame:
    """``scope..., id, to``: the nodes that merge into a neighbour, and which one.

    Nodes are ranked by degree, near equals by chance.  Every edge points from
    its lower-ranked end to the other one.  A node merges into the first-ranked
    node it points to if that one points nowhere itself, so merges never chain.
    """

    def priority(end: str) -> Column:
        # One long holds both, so the first-ranked end is found without sorting.
        rank = F.lit(63) - F.floor(F.log2(f"{end}_degree"))
        chance = F.shiftrightunsigned(F.xxhash64(F.col(end), F.lit(level)), 7)
        return F.shiftleft(rank, 57).bitwiseOR(chance)

    degrees = both_directions(edges, scope).groupBy(*scope, "v").agg(F.count(F.lit(1)).alias("degree"))
    for end in ("src", "dst"):
        edges = edges.join(degrees.select(*scope, F.col("v").alias(end), F.col("degree").alias(f"{end}_degree")), [*scope, end])
    up = priority("dst") < priority("src")
    arcs = edges.select(
        *scope,
        F.when(up, F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.when(up, F.col("dst")).otherwise(F.col("src")).alias("to"),
        F.least(priority("src"), priority("dst")).alias("priority"),
    )
    first = arcs.where(F.col("id").isNotNull()).groupBy(*scope, "id").agg(F.min_by("to", "priority").alias("to"))
    onward = first.select(*scope, F.col("id").alias("to"), F.col("to").alias("next"))
    return first.join(onward, [*scope, "to"], "left").where(F.col("next").isNull()).select(*scope, "id", "to")


def _contracted(edges: DataFrame, merges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The distinct edges that are left between merged nodes."""
    for end in ("src", "dst"):
        moved = merges.select(*scope, F.col("id").alias(end), "to")
        edges = edges.join(moved, [*scope, end], "left").withColumn(end, F.coalesce("to", end)).drop("to")
    return undirected_edges(edges, scope)


def _rest_merged(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``scope..., id, to``: every node of a few edges with one node of its component, that node left out."""
    schema = edges.select(*scope, F.col("src").alias("id"), F.col("dst").alias("to")).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[tuple, tuple] = {}

        def top(node: tuple) -> tuple:
            while above.setdefault(node, node) != node:
                above[node] = node = above[above[node]]
            return node

        kinds = None
        for batch in batches:
            kinds = batch.schema.types
            for *inside, src, dst in zip(*(column.to_pylist() for column in batch.columns)):
                above[top((*inside, src))] = top((*inside, dst))
        rows = [(*node, top(node)[-1]) for node in list(above) if top(node) != node]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    return edges.select(*scope, "src", "dst").coalesce(1).mapInArrow(find, schema)


def edge_components(
    edges: DataFrame,
    scope: Sequence[str] = (),
    *,
    max_rounds: int = MAX_COMPONENT_ROUNDS,
    state_dir: str | None = None,
    canonical: bool = False,
    small_rest: int = 0,
) -> DataFrame:
    """``scope..., id, component`` for every node that has an edge.

    Each round merges nodes into a neighbour and keeps the edges between what
    is left, so the rounds shrink quickly, whatever the length of chains, and a
    hub takes in its leaves at once.  The merges are then
    followed back from the last round to the first.  All steps are joins and aggregations on long
    ids, so a hub of any degree is only a skewed join key that adaptive
    execution splits.  ``scope`` columns make independent graphs in one pass
    (used for per-bucket contraction).  Each round is written to the round
    store; a restarted job resumes from the last complete round and returns the
    same components.  Pass ``canonical=True`` when ``edges`` is already a stored
    table of distinct ``src < dst`` pairs, to skip rewriting it as round 0.
    Once a round leaves at most ``small_rest`` edges, one task finishes them.
    """
    spark = edges.sparkSession
    store = _store(spark, state_dir, "components")
    final = store.table("components")
    if is_complete_table(spark, final):
        return spark.read.parquet(final)

    initial = undirected_edges(edges, scope)
    resumed = store.latest(initial.schema)
    if resumed is not None:
        n, current = resumed
    elif canonical:
        # Already distinct pairs with src < dst in a durable table: start from it.
        n, current = 0, edges.select(*scope, "src", "dst")
    else:
        n, current = 0, store.save_round(0, initial)
    while (left := current.count()) and (left > small_rest or not n):
        if n >= max_rounds:
            raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")
        merges = store.materialize(f"merges={n:05d}", lambda: _merge_targets(current, scope, n))
        n += 1
        current = store.save_round(n, _contracted(current, merges, scope))
    schema = initial.select(*scope, F.col("src").alias("id"), F.col("dst").alias("to")).schema
    found = store.materialize("rest", lambda: _rest_merged(current, scope)) if left else spark.createDataFrame([], schema)
    for level in reversed(range(n)):
        merges = spark.read.schema(schema).parquet(store.table(f"merges={level:05d}"))
        later = found.select(*scope, F.col("id").alias("to"), F.col("to").alias("root"))
        moved = merges.join(later, [*scope, "to"], "left").select(*scope, "id", F.coalesce("root", "to").alias("to"))
        found = store.materialize(f"roots={level:05d}", lambda: found.unionByName(moved))
    # A component is named by its smallest id, which need not be where its nodes merged.
    names = found.groupBy(*scope, "to").agg(F.least(F.min("id"), F.col("to")).alias("component"))
    members = found.join(names, [*scope, "to"]).select(*scope, "id", "component")
    roots = names.select(*scope, F.col("to").alias("id"), "component")
    return store.materialize("components", lambda: members.unionByName(roots))


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    max_rounds: int = MAX_COMPONENT_ROUNDS,
    state_dir: str | None = None,
    canonical: bool = False,
) -> DataFrame:
    """``id, component`` for every vertex; the component is its smallest id.

    Vertices without edges form their own component.  The result does not
    depend on row order, partitioning or the number of rounds.
    """
    comp = edge_components(edges, max_rounds=max_rounds, state_dir=state_dir, canonical=canonical)
    return (
        vertices.select("id")
        .join(comp, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def contract_edges(
    edges: DataFrame, buckets: int = 2, *, state_dir: str | None = None, canonical: bool = False
) -> DataFrame:
    """Within each edge bucket (``src mod buckets``), point nodes at their local root.

    Local components use only that bucket's edges; a node's root is the
    smallest id it reaches there.  One row ``bucket, node, root`` per
    non-root node.  The components are found in rounds scoped by bucket,
    so no bucket has to fit in one task.  ``canonical`` is that of
    :func:`edge_components`.
    """
    pairs = edges if canonical else undirected_edges(edges)
    bucketed = pairs.withColumn("bucket", F.pmod("src", F.lit(buckets)).cast("int"))
    comp = edge_components(bucketed, ["bucket"], state_dir=state_dir, canonical=canonical, small_rest=LAST_EDGES)
    return comp.where(F.col("id") != F.col("component")).select(
        "bucket", F.col("id").alias("node"), F.col("component").alias("root")
    )


def rebalance_stars(pairs: DataFrame, fanout: int = STAR_FANOUT) -> DataFrame:
    """Split each root's star into at most ``fanout`` sub-stars.

    Pairs ``(node, root)`` are grouped by ``(root, node mod fanout)``; the
    smallest node ``m`` of a group takes the others as leaves and links to
    the root once.  Group minima come from a hash aggregate and a join, so a
    hub root is spread over ``fanout`` join keys instead of one sorted group.
    """
    distinct = pairs.select("node", "root").distinct().withColumn(
        "slot", F.pmod("node", F.lit(fanout))
    )
    group_min = distinct.groupBy("root", "slot").agg(F.min("node").alias("m"))
    leaves = (
        distinct.join(group_min, ["root", "slot"])
        .where(F.col("node") != F.col("m"))
        .select(F.col("node").alias("src"), F.col("m").alias("dst"))
    )
    heads = group_min.select(F.col("m").alias("src"), F.col("root").alias("dst"))
    return leaves.unionByName(heads).distinct()


def simplify_edges(
    edges: DataFrame, buckets: int = 2, *, state_dir: str | None = None, canonical: bool = False
) -> DataFrame:
    """Bucket contraction then star rebalancing: a shallow edge list with the same components.

    Its rows are distinct and every ``dst`` is smaller than its ``src``.
    """
    return rebalance_stars(contract_edges(edges, buckets, state_dir=state_dir, canonical=canonical))


def rank_labels(vertices: DataFrame) -> DataFrame:
    """Give each vertex an order-preserving long ``rank`` of its label.

    Labels ``(weight, id_value, id_type)`` are unique per vertex.  A global
    sort (range-partitioned, so distributed) followed by
    ``monotonically_increasing_id`` yields longs in label order, so
    propagation can compare longs instead of string structs.
    """
    return vertices.orderBy("weight", "id_value", "id_type").withColumn(
        "rank", F.monotonically_increasing_id()
    )


def _spread(step: int, rounds: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the least value that reaches each node within ``rounds`` hops, when every hop adds ``step``.

    Rows ``component, src, dst, value`` come sorted by component.  A node's
    own row has ``src = dst`` and its start value; all others are edges.
    """

    def walk(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        component, src, dst, value = (c.to_numpy() for c in pa.Table.from_batches(pieces).columns)
        own = src == dst
        ids, first, place = np.unique(src[own], return_index=True, return_inverse=True)
        held = np.full(len(ids), FAR)
        np.minimum.at(held, place, value[own])
        a, b = src[~own], dst[~own]
        known = np.isin(a, ids) & np.isin(b, ids)
        a, b = np.searchsorted(ids, a[known]), np.searchsorted(ids, b[known])
        giver, taker = np.concatenate([a, b]), np.concatenate([b, a])
        improved = np.full(len(ids), True)
        for _ in range(rounds):
            sends = improved[giver]
            if not sends.any():
                break
            received = held.copy()
            np.minimum.at(received, taker[sends], held[giver[sends]] + step)
            improved, held = received < held, received
        columns = [pa.array(c) for c in (component[own][first], ids, held)]
        return pa.RecordBatch.from_arrays(columns, names=["component", "id", "value"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A component may go on in the next batch, so the last one waits until another begins.
        waiting, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            component = batch.column(0).to_numpy()
            if waiting and component[-1] != last:
                cut = int(np.searchsorted(component, component[-1]))
                yield walk([*waiting, batch.slice(0, cut)])
                waiting, batch = [], batch.slice(cut)
            waiting.append(batch)
            last = component[-1]
        if waiting:
            yield walk(waiting)

    return spread


def _walk_groups(
    store: RoundStore, starts: DataFrame, edges: DataFrame, step: int, rounds: int, group_edges: int
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """``component, id, value`` after a walk through every component that fits one task, and what is left.

    ``starts`` is a stored table ``component, id, value``.  Each component is
    dealt to one task with its edges, so the rows move once, however many
    hops the walk takes.  Components of more than ``group_edges`` edges are
    returned as their own starts and edges (None if there are none).
    """
    inside = starts.select("component", F.col("id").alias("src"))
    pairs = edges.where(F.col("src") != F.col("dst"))
    within = store.materialize("within", lambda: pairs.join(inside, "src").select("component", "src", "dst"))
    sizes = within.groupBy("component").agg(F.count(F.lit(1)).alias("edges"))
    large = store.materialize("large", lambda: sizes.where(F.col("edges") > group_edges).select("component"))
    large_starts = large_edges = None
    if not large.isEmpty():
        large_starts, large_edges = (df.join(large, "component", "left_semi") for df in (starts, within))
        starts, within = (df.join(large, "component", "left_anti") for df in (starts, within))
    rows = starts.select("component", F.col("id").alias("src"), F.col("id").alias("dst"), "value").unionByName(
        within.withColumn("value", F.lit(FAR))
    )
    dealt = rows.repartition("component").sortWithinPartitions("component")
    walked = dealt.mapInArrow(_spread(step, rounds), "component long, id long, value long")
    return walked, large_starts, large_edges


def propagate_labels(
    vertices: DataFrame,
    edges: DataFrame,
    max_hops: int = DEFAULT_MAX_HOPS,
    *,
    state_dir: str | None = None,
    canonical: bool = False,
    group_edges: int = GROUP_EDGES,
) -> DataFrame:
    """After ``max_hops`` rounds each vertex holds the smallest label within that many hops.

    Labels are compared as order-preserving long ranks.  They never leave
    their component, so a component of up to ``group_edges`` edges runs all
    its rounds inside one task.  Larger ones take a distributed round per hop.
    ``canonical`` is that of :func:`edge_components`.
    Returns the vertex columns plus ``label_weight, label_value, label_type``.
    """
    spark = vertices.sparkSession
    store = _store(spark, state_dir, "labels")
    ranked = store.materialize("ranked", lambda: rank_labels(vertices))
    final = store.table(f"labels-hops={max_hops:05d}")
    if not is_complete_table(spark, final):
        comp = edge_components(edges, state_dir=store.table("components"), canonical=canonical, small_rest=LAST_EDGES)
        held = _held_labels(store, ranked.join(comp, "id"), edges, max_hops, group_edges)
        publish_table(held, final)
    # Vertices without edges have no row there and keep their own label.
    final_labels = spark.read.schema("id long, lab long").parquet(final)
    names = ranked.select(
        F.col("rank").alias("lab"),
        F.col("weight").alias("label_weight"),
        F.col("id_value").alias("label_value"),
        F.col("id_type").alias("label_type"),
    )
    labelled = ranked.join(final_labels, "id", "left").withColumn("lab", F.coalesce("lab", "rank")).drop("rank")
    return labelled.join(names, "lab").drop("lab")


def _held_labels(store: RoundStore, linked: DataFrame, edges: DataFrame, max_hops: int, group_edges: int) -> DataFrame:
    """``id, lab``: the rank each linked vertex holds after ``max_hops`` rounds."""
    members = store.materialize("members", lambda: linked.select("component", "id", F.col("rank").alias("value")))
    walked, large, large_edges = _walk_groups(store, members, edges, 0, max_hops, group_edges)
    held = walked.select("id", F.col("value").alias("lab"))
    return held if large is None else held.unionByName(_labels_by_rounds(store, large, large_edges, max_hops))


def _labels_by_rounds(store: RoundStore, members: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """``id, lab`` of components too large for one task, by a distributed round per hop.

    A vertex is settled once it holds the smallest label of its component: it
    can never improve again.  So a round sends the labels that improved in
    the round before, only along arcs into unsettled vertices, and writes only
    those vertices; the arcs are stored anew each time the unsettled ones have
    halved.  The loop stops once nothing improves; a restarted job continues
    from its last complete round.
    """
    best = members.groupBy("component").agg(F.min("value").alias("best"))
    start = store.materialize(
        "start", lambda: members.join(best, "component").select("id", F.col("value").alias("lab"), "best")
    )
    # Round n does not depend on the cap, so any stored round up to the cap
    # is a valid restart point.
    everywhere = store.materialize("arcs=00000", lambda: both_directions(edges, a="u", b="v"))
    done, state = store.latest(kind="labels", upto=max_hops) or (0, start.withColumn("improved", F.lit(True)))
    arcs = store.latest(kind="arcs", upto=done)[1] if done else everywhere
    unsettled = F.col("lab") != F.col("best")
    stored_for = None
    for hop in range(done + 1, max_hops + 1):
        improved, left = state.agg(F.count_if("improved"), F.count_if(unsettled)).first()
        if not improved or not left:
            break
        waiting = state.where(unsettled)
        if stored_for is None:
            stored_for = left
        elif 2 * left <= stored_for:
            arcs = store.save_round(hop - 1, arcs.join(waiting.select(F.col("id").alias("v")), "v", "left_semi"), "arcs")
            stored_for = left
        sent = (
            state.where("improved")
            .select(F.col("id").alias("u"), "lab")
            .join(arcs, "u")
            .groupBy(F.col("v").alias("id"))
            .agg(F.min("lab").alias("sent"))
        )
        received = waiting.join(sent, "id", "left").select(
            "id",
            F.least("lab", F.coalesce("sent", "lab")).alias("lab"),
            "best",
            F.coalesce(F.col("sent") < F.col("lab"), F.lit(False)).alias("improved"),
        )
        state = store.save_round(hop, received, "labels")
    short = state.where(unsettled).select("id", F.col("lab").alias("held"))
    return start.join(short, "id", "left").select("id", F.coalesce("held", "best").alias("lab"))


def hop_distances(
    vertices: DataFrame, edges: DataFrame, sources: DataFrame, *, state_dir: str | None = None
) -> DataFrame:
    """Breadth-first hop distance from each group's start vertex.

    ``sources`` has ``id, root``.  Returns ``id, root, distance`` for every
    vertex reached.  In an undirected graph the neighbours of the vertices at
    distance ``n`` lie at ``n - 1``, ``n`` or ``n + 1``, so each round only
    excludes the two previous frontiers instead of everything reached.  Arcs
    into reached vertices are dropped each time the unreached ones have
    halved; each frontier is a durable table.
    """
    spark = vertices.sparkSession
    store = _store(spark, state_dir, "distances")
    arcs = store.materialize("arcs=00000", lambda: both_directions(undirected_edges(edges), a="u", b="v"))
    first = sources.select("id", "root")
    previous = store.materialize("frontier=00000", lambda: first.where(F.lit(False)))
    frontier = store.materialize("frontier=00001", lambda: first)
    hop, ahead = 1, vertices.count()
    stored_for = ahead
    while True:
        size = frontier.count()
        if not size:
            break
        ahead -= size
        if ahead < stored_for and 2 * ahead <= stored_for:
            # Arcs into vertices already reached lead nowhere new.
            seen = _frontiers(store, first, hop).select(F.col("id").alias("v"))
            arcs = store.save_round(hop, arcs.join(seen, "v", "left_anti"), "arcs")
            stored_for = ahead
        nxt = (
            frontier.join(arcs, frontier["id"] == arcs["u"])
            .select(F.col("v").alias("id"), "root")
            .join(frontier.select("id"), "id", "left_anti")
            .join(previous.select("id"), "id", "left_anti")
            .distinct()
        )
        hop += 1
        previous, frontier = frontier, store.materialize(f"frontier={hop:05d}", lambda d=nxt: d)
    # Folder ``frontier=N`` holds the vertices at distance N - 1.
    return _frontiers(store, first, hop).select("id", "root", (F.col("frontier") - 1).cast("long").alias("distance"))


def _frontiers(store: RoundStore, first: DataFrame, last: int) -> DataFrame:
    """All frontiers up to number ``last``, shaped like the ``first`` one, with their number."""
    paths = [store.table(f"frontier={n:05d}") for n in range(1, last + 1)]
    schema = StructType([*first.schema.fields, StructField("frontier", IntegerType())])
    return store.spark.read.schema(schema).option("basePath", store.path).parquet(*paths)


def group_depths(
    members: DataFrame, edges: DataFrame, *, state_dir: str | None = None, group_edges: int = GROUP_EDGES
) -> DataFrame:
    """``component, depth``: the most hops from a component's start vertices to any member they reach.

    ``members`` has ``component, id, starts``.  A component of up to
    ``group_edges`` edges is measured inside one task, larger ones by
    :func:`hop_distances`.
    """
    store = _store(members.sparkSession, state_dir, "depths")
    starts = store.materialize(
        "starts", lambda: members.select("component", "id", F.when(F.col("starts"), 0).otherwise(FAR).alias("value"))
    )
    # No way is longer than the number of edges.
    walked, large, large_edges = _walk_groups(store, starts, edges, 1, group_edges, group_edges)
    reached = walked.where(F.col("value") < FAR).select("component", F.col("value").alias("distance"))
    if large is not None:
        sources = large.where(F.col("value") == 0).select("id", F.col("component").alias("root"))
        far = hop_distances(large, large_edges, sources, state_dir=store.table("distances"))
        reached = reached.unionByName(far.select(F.col("root").alias("component"), "distance"))
    return reached.groupBy("component").agg(F.max("distance").alias("depth"))
