"""Plain-Python statements of the resolution rules, for comparison."""

import collections
import hashlib

UNIT = 10


def _ends(row):
    lt, lv, rt, rv = row[:4]
    a = (lt, lv) if lt is not None and lv is not None else None
    b = (rt, rv) if rt is not None and rv is not None else None
    return a, b


def graph(rows, threshold=0):
    weight = collections.Counter()
    pair = collections.Counter()
    for row in rows:
        a, b = _ends(row)
        for x in (a, b):
            if x:
                weight[x] += UNIT
        if a and b and a != b:
            pair[frozenset((a, b))] += UNIT
    adj = collections.defaultdict(set)
    for p, w in pair.items():
        if w >= threshold:
            a, b = tuple(p)
            adj[a].add(b)
            adj[b].add(a)
    return weight, adj


def label_key(weight):
    return lambda v: (weight[v], v[1].encode(), v[0].encode())


def components(weight, adj):
    seen, out = set(), []
    for v in weight:
        if v in seen:
            continue
        comp, stack = [v], [v]
        seen.add(v)
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    comp.append(y)
                    stack.append(y)
        out.append(comp)
    return out


def one_id(v):
    return hashlib.md5(f"{v[0]}::{v[1]}".encode()).hexdigest()


def id_map(members):
    m = collections.defaultdict(set)
    for t, v in members:
        m[t].add(v)
    return {t: sorted(vs, key=lambda s: s.encode()) for t, vs in sorted(m.items(), key=lambda kv: kv[0].encode())}


def profiles(rows, threshold=0):
    """one_id -> id_map, as resolve_identities states it."""
    weight, adj = graph(rows, threshold)
    out = {}
    for comp in components(weight, adj):
        rep = min(comp, key=label_key(weight))
        out[one_id(rep)] = id_map(comp)
    return out


def capped_profiles(rows, max_hops, threshold=0):
    """Each vertex takes the smallest label within max_hops hops."""
    weight, adj = graph(rows, threshold)
    holder = {}
    for s in sorted(weight, key=label_key(weight)):
        dist = {s: 0}
        queue = collections.deque([s])
        holder.setdefault(s, s)
        while queue:
            x = queue.popleft()
            if dist[x] == max_hops:
                continue
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    holder.setdefault(y, s)
                    queue.append(y)
    groups = collections.defaultdict(list)
    for v, s in holder.items():
        groups[s].append(v)
    return {one_id(s): id_map(vs) for s, vs in groups.items()}


def vertex_id(t, v):
    return int(hashlib.md5(f"{t}::{v}".encode()).hexdigest()[:15], 16)


def as_profiles(df):
    return {r.one_id: {k: list(v) for k, v in r.id_map.items()} for r in df.collect()}
