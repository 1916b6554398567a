"""Bridges against removing every edge in turn."""

import random

import pytest


def reach(edges, start):
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    seen, stack = {start}, [start]
    while stack:
        for v in near.get(stack.pop(), []):
            if v not in seen:
                seen.add(v)
                stack.append(v)
    return seen


def by_removal(marks, edges):
    pairs = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    found = set()
    for a, b in pairs:
        side = reach(pairs - {(a, b)}, a)
        if b not in side:
            other = reach(pairs - {(a, b)}, b)
            found.add((a, b, sum(marks[v] for v in side), sum(marks[v] for v in other)))
    return found


def shapes(rng):
    """A chain, a cycle with tails, a hub, and random sparse graphs side by side."""
    edges = [(i, i + 1) for i in range(40)]
    edges += [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(100, 120), (120, 121), (104, 130)]
    edges += [(200, 201 + i) for i in range(60)] + [(230, 231), (250, 300)]
    for base in range(1000, 1600, 100):
        edges += [(base + rng.randrange(40), base + rng.randrange(40)) for _ in range(rng.randrange(25, 60))]
    edges += [(b, a) for a, b in edges[::7]]
    names = sorted({v for e in edges for v in e} | {9999})
    order = rng.sample(range(10**9), len(names))
    new = dict(zip(names, order))
    return [new[v] for v in names], [(new[a], new[b]) for a, b in edges]


def test_fusing_links_match_removal(spark, small_tables):
    from idweave.plans import jobs
    from tests import brute

    weight, adj = brute.graph(spark.read.parquet(f"{small_tables}/id_links.parquet").collect())
    edges = {frozenset((a, b)) for a in adj for b in adj[a]}
    want = set()
    for group in brute.components(weight, adj):
        accounts = {v for v in group if v[0] == "id"}
        inside = [tuple(e) for e in edges if next(iter(e)) in set(group)]
        key = brute.one_id(min(group, key=brute.label_key(weight)))
        # Only a tree edge of some search can be a bridge; trying those suffices.
        parent, stack = {group[0]: None}, [group[0]]
        while stack:
            v = stack.pop()
            for w in adj[v]:
                if w not in parent:
                    parent[w] = v
                    stack.append(w)
        for v, p in parent.items():
            if p is None or len(accounts) < 2:
                continue
            a, b = sorted((v, p), key=lambda x: (x[0].encode(), x[1].encode()))
            side = reach([e for e in inside if set(e) != {a, b}], a)
            here = len(accounts & side)
            if b not in side and here and here < len(accounts):
                want.add((*a, *b, key, here, len(accounts) - here))
    found = jobs.fusing_links(spark, small_tables).collect()
    assert {(r.type_a, r.value_a, r.type_b, r.value_b, r.one_id, r.accounts_a, r.accounts_b) for r in found} == want
    assert all(r.weight >= 10 for r in found)
