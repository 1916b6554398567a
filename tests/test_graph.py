"""Graph operators against plain-Python statements of their rules, on the smallest tables."""

import collections

import duckdb
import pytest

from idweave.operators import graph as G
from idweave.operators.links import link_graph
from idweave.operators.profiles import build_profiles
from idweave.operators.reports import profile_counts_by_threshold
from idweave.plans import jobs
from idweave.storage import numbers_of
from tests import brute


@pytest.fixture(scope="module")
def link_rows(small_tables):
    con = duckdb.connect()
    return con.execute(
        f"SELECT left_type, left_value, right_type, right_value FROM read_parquet('{small_tables}/id_links.parquet')"
    ).fetchall()


@pytest.fixture(scope="module")
def pairs(link_rows):
    """Distinct undirected id pairs with their weights (no self pairs)."""
    w = collections.Counter()
    for lt, lv, rt, rv in link_rows:
        if None in (lt, lv, rt, rv):
            continue
        a, b = brute.vertex_id(lt, lv), brute.vertex_id(rt, rv)
        if a != b:
            w[(min(a, b), max(a, b))] += 10
    return w


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark, small_tables, pairs):
    got = {r.id: r.component for r in jobs.connected_components(spark, small_tables).collect()}
    roots = union_find(pairs)
    comp = collections.defaultdict(list)
    for x, r in roots.items():
        comp[r].append(x)
    want = {x: min(members) for members in comp.values() for x in members}
    assert {k: v for k, v in got.items() if k in want} == want
    assert all(v == k for k, v in got.items() if k not in want)


def test_components_ignore_partitioning(spark, small_tables):
    edges = jobs.aggregate_edges(spark, small_tables).where("src <> dst")
    one = {tuple(r) for r in G.edge_components(edges.repartition(1)).collect()}
    many = {tuple(r) for r in G.edge_components(edges.repartition(13, "dst")).collect()}
    assert one == many


def test_adjacency_is_symmetric(spark, small_tables, pairs):
    got = {r.id: r.neighbors for r in jobs.adjacency_lists(spark, small_tables).collect()}
    want = collections.defaultdict(set)
    for a, b in pairs:
        want[a].add(b)
        want[b].add(a)
    assert got == {k: sorted(v) for k, v in want.items()}


def test_contract_edges_follow_bucket_union_find(spark, small_tables, pairs):
    got = {(r.bucket, r.node): r.root for r in jobs.contract_edges(spark, small_tables).collect()}
    want = {}
    for bucket in (0, 1):
        roots = union_find([p for p in pairs if p[0] % 2 == bucket])
        comp = collections.defaultdict(list)
        for x, r in roots.items():
            comp[r].append(x)
        for members in comp.values():
            root = min(members)
            want.update({(bucket, x): root for x in members if x != root})
    assert got == want


def test_rebalanced_stars_keep_components(spark, small_tables):
    pairs = [(r.node, r.root) for r in jobs.contract_edges(spark, small_tables).collect()]
    out = [(r.src, r.dst) for r in jobs.rebalance_stars(spark, small_tables).collect()]
    a, b = union_find(pairs), union_find(out)
    assert set(a) == set(b)
    assert all((a[x] == a[y]) == (b[x] == b[y]) for x, y in zip(sorted(a), sorted(a)[1:]))
    heads = collections.Counter(d for s, d in out if d in {r for _, r in pairs})
    assert max(heads.values()) <= G.STAR_FANOUT


def test_rebalance_splits_a_hub(spark):
    pairs = spark.createDataFrame([(n, 0) for n in range(1, 5001)], "node long, root long")
    out = G.rebalance_stars(pairs).collect()
    at_root = [r for r in out if r.dst == 0]
    assert len(at_root) == G.STAR_FANOUT
    assert union_find([(r.src, r.dst) for r in out]) == {n: 0 for n in range(0, 5001)}


def test_simplify_keeps_components(spark, small_tables, pairs):
    trusted = [p for p, w in pairs.items() if w >= 20]
    out = [(r.src, r.dst) for r in jobs.simplify_edges(spark, small_tables).collect()]
    a, b = union_find(trusted), union_find(out)
    assert set(a) == set(b)

    def groups(m):
        by_root = collections.defaultdict(set)
        for x, r in m.items():
            by_root[r].add(x)
        return {frozenset(g) for g in by_root.values()}

    assert groups(a) == groups(b)


def test_capped_propagation_matches_rule(spark, link_rows):
    from tests.links_data import links_df

    chain = [f"id:c{i:02d}~id:c{i + 1:02d}" for i in range(12)] + ["id:c05~phone:1", "id:c00~id:c00"]
    df = links_df(spark, chain)
    from idweave.operators.links import link_graph

    v, e = link_graph(df)
    held = G.propagate_labels(v, e, 3).collect()
    got = {(r.id_type, r.id_value): (r.label_type, r.label_value) for r in held}
    weight, adj = brute.graph(df.collect())
    key = brute.label_key(weight)
    for x in weight:
        ball, frontier = {x}, {x}
        for _ in range(3):
            frontier = {y for f in frontier for y in adj[f]} - ball
            ball |= frontier
        assert got[x] == min(ball, key=key)


def test_hop_distances_are_bfs(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (2, 5), (10, 11)], "src long, dst long")
    verts = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 10, 11]], "id long")
    starts = spark.createDataFrame([(1, 1), (11, 11)], "id long, root long")
    got = {r.id: r.distance for r in G.hop_distances(verts, edges, starts).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 2, 11: 0, 10: 1}


def test_large_components_spread_labels_as_small_ones_do(spark, scratch):
    from tests.links_data import links_df

    links = links_df(spark, [f"id:c{i:02d}~id:c{i + 1:02d}" for i in range(30)] + ["phone:1~mail:x", "phone:2~phone:2"])
    vertices, edges = link_graph(links)
    small, large = (
        {tuple(r) for r in G.propagate_labels(vertices, edges, 4, state_dir=f"{scratch}/{n}", group_edges=n).collect()}
        for n in (30, 29)
    )
    assert small == large and len(small) == 34
    # Only the chain takes a table a round, and only if it is too large for one task.
    assert numbers_of(spark, f"{scratch}/30", "labels") == []
    assert numbers_of(spark, f"{scratch}/29", "labels") != []


def test_depths_of_small_and_large_components(spark):
    # A chain longer than a batch of rows, a star and a lone vertex.
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, 1000 + i) for i in range(1, 12_000)]
    edges = spark.createDataFrame(chain + star, "src long, dst long")
    members = [(0, i, i == 50) for i in range(151)] + [(1000, 1000 + i, i == 1) for i in range(12_000)] + [(500, 500, True)]
    members = spark.createDataFrame(members, "component long, id long, starts boolean")
    for group_edges in (G.GROUP_EDGES, 5000):
        depths = G.group_depths(members, edges, group_edges=group_edges)
        assert {tuple(r) for r in depths.collect()} == {(0, 100), (1000, 2), (500, 0)}


def test_threshold_sweep_matches_rule(spark, small_tables, link_rows):
    got = {r.threshold: (r.profiles, r.single_member_profiles) for r in jobs.profile_counts_by_threshold(spark, small_tables).collect()}
    for t in range(0, 101, 10):
        weight, adj = brute.graph(link_rows, t)
        comps = brute.components(weight, adj)
        assert got[t] == (len(comps), sum(1 for c in comps if len(c) == 1))


def test_build_graph_defaults_missing_vertices(spark):
    verts = spark.createDataFrame([(1, "id", "a", 10)], "id long, id_type string, id_value string, weight long")
    edges = spark.createDataFrame([(1, 2, 10)], "src long, dst long, weight long")
    out = {tuple(r) for r in G.build_graph(verts, edges, {"weight": 0}).collect()}
    assert out == {(1, "id", "a", 10), (2, None, None, 0)}


def test_graph_from_extractors(spark):
    from pyspark.sql import functions as F

    src = spark.createDataFrame([(1, 2, "a"), (2, 3, "b")], "x long, y long, tag string")
    vertices, edges = G.graph_from(
        src,
        lambda d: d.select(F.col("x").alias("src"), F.col("y").alias("dst")),
        lambda d: d.select(F.col("x").alias("id"), F.col("tag")),
        {"tag": "?"},
    )
    assert {tuple(r) for r in vertices.collect()} == {(1, "a"), (2, "b"), (3, "?")}
    assert edges.count() == 2


def test_components_of_no_edges(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert G.edge_components(edges).count() == 0
    assert G.edge_components(edges, scope=[]).columns == ["id", "component"]


def test_components_resume_after_a_stop(spark, small_tables, scratch):
    edges = jobs.aggregate_edges(spark, small_tables).where("src <> dst")
    state = f"{scratch}/cc"
    with pytest.raises(RuntimeError, match="did not converge"):
        G.edge_components(edges, max_rounds=2, state_dir=state)
    resumed = {tuple(r) for r in G.edge_components(edges, state_dir=state).collect()}
    fresh = {tuple(r) for r in G.edge_components(edges).collect()}
    assert resumed == fresh


def test_propagation_resumes_after_a_stop(spark, small_tables, scratch):
    from idweave.operators.links import link_graph

    vertices, edges = link_graph(spark.read.parquet(f"{small_tables}/id_links.parquet"))
    state = f"{scratch}/labels"

    def rows(df):
        return {tuple(r) for r in df.collect()}

    # A run stopped after two rounds, continued to three, equals a fresh three-round run.
    G.propagate_labels(vertices, edges, 2, state_dir=state).count()
    assert rows(G.propagate_labels(vertices, edges, 3, state_dir=state)) == rows(G.propagate_labels(vertices, edges, 3))
    # A smaller cap on the same folder does not reuse the longer run.
    assert rows(G.propagate_labels(vertices, edges, 1, state_dir=state)) == rows(G.propagate_labels(vertices, edges, 1))


def test_component_rounds_shrink_whatever_the_shape(spark, scratch):
    # A chain, a hub with leaves, and two hubs that share all their leaves.
    chain = spark.range(0, 400).selectExpr("id AS src", "id + 1 AS dst")
    hub = spark.range(1001, 1400).selectExpr("id AS src", "1400L AS dst")
    shared = spark.range(2000, 2300).selectExpr("id AS src", "explode(array(2300L, 2301L)) AS dst")
    found = G.edge_components(chain.union(hub).union(shared), max_rounds=16, state_dir=scratch)
    sizes = {r.component: r["count"] for r in found.groupBy("component").count().collect()}
    assert sizes == {0: 401, 1001: 400, 2000: 302}
    first, last = (spark.read.parquet(f"{scratch}/merges={n:05d}").count() for n in (0, 3))
    assert first > 800 and last < 100


def test_small_rest_is_finished_at_once(spark, scratch):
    chains = [(s, i, i + 1) for s in (0, 1) for i in range(3000) if s or i % 100]
    edges = spark.createDataFrame(chains, "scope int, src long, dst long")
    found = G.edge_components(edges, ["scope"], state_dir=scratch, small_rest=G.LAST_EDGES)
    assert numbers_of(spark, scratch, "merges") == [0]
    roots = union_find([((s, a), (s, b)) for s, a, b in chains])
    assert {tuple(r) for r in found.collect()} == {(s, x, root) for (s, x), (_, root) in roots.items()}


def test_profiles_deal_their_rows_once(spark):
    rows = [("p", "phone", "2"), ("p", "phone", "1"), ("p", "id", "u"), ("q", "id", "v")]
    profiles = build_profiles(spark.createDataFrame(rows, "one_id string, id_type string, id_value string"))
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert {r.one_id: r.id_map for r in profiles.collect()} == {"p": {"id": ["u"], "phone": ["1", "2"]}, "q": {"id": ["v"]}}


def test_thresholds_that_keep_the_same_edges_share_a_scope(spark, monkeypatch):
    scopes = []
    found = G.edge_components
    monkeypatch.setattr(G, "edge_components", lambda e, scope, **k: (scopes.append(e.select(*scope).distinct().count()), found(e, scope, **k))[1])
    edges = spark.createDataFrame([(1, 2, 10), (2, 3, 30)], "src long, dst long, weight long")
    counts = profile_counts_by_threshold(spark.range(1, 5), edges, [0, 10, 20, 30, 40])
    assert sorted(map(tuple, counts.collect())) == [(0, 2, 1), (10, 2, 1), (20, 3, 2), (30, 3, 2), (40, 4, 4)]
    assert scopes == [2]


def test_simplified_resolution_rewrites_no_edges(spark, scratch):
    from idweave.plans.resolve import resolve_links
    from tests.links_data import links_df

    links = links_df(spark, ["id:1~phone:7", "phone:7~id:2", "id:2~id:3", "id:4~phone:8"])
    found = resolve_links(links, simplify=True, state_dir=scratch).membership
    assert sorted(r["count"] for r in found.groupBy("one_id").count().collect()) == [2, 4]
    # Both searches start from tables of distinct pairs that are there already.
    for search in ("contract", "cc"):
        assert 0 not in numbers_of(spark, f"{scratch}/{search}", "round")
