"""Queries without a SQL statement, against brute-force versions on the smallest tables."""

import collections
import datetime

import duckdb
import pytest

from idweave.plans import jobs
from idweave.streaming import jobs as streams
from tests import brute


@pytest.fixture(scope="module")
def rows(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT * FROM read_parquet('{small_tables}/id_links.parquet')").fetchall()


def _membership(rows):
    weight, adj = brute.graph(rows)
    out = {}
    for comp in brute.components(weight, adj):
        rep = min(comp, key=brute.label_key(weight))
        for v in comp:
            out[v] = (brute.one_id(rep), rep, comp)
    return out, adj


def test_profile_depth(spark, small_tables, rows):
    member, adj = _membership(rows)
    want = {}
    for oid, rep, comp in {m[0]: m for m in member.values()}.values():
        dist = {rep: 0}
        queue = collections.deque([rep])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
        want[oid] = (len(comp), max(dist.values()))
    got = {r.one_id: (r.members, r.depth) for r in jobs.profile_depth(spark, small_tables).collect()}
    assert got == want


def _real_day(text):
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def test_profile_activity_and_sources(spark, small_tables, rows):
    member, _ = _membership(rows)
    acts = collections.defaultdict(lambda: [0, [], set()])
    for r in rows:
        a = (r[0], r[1]) if r[0] is not None and r[1] is not None else None
        b = (r[2], r[3]) if r[2] is not None and r[3] is not None else None
        end = a or b
        if end is None:
            continue
        rec = acts[member[end][0]]
        rec[0] += 1
        day = _real_day(r[6])
        if day:
            rec[1].append(day)
        if r[8] is not None:
            rec[2].add(r[8])
    got = {r.one_id: (r.link_rows, r.first_link_date, r.last_link_date) for r in jobs.profile_activity(spark, small_tables).collect()}
    want = {
        k: (n, min(d).strftime("%Y%m%d") if d else None, max(d).strftime("%Y%m%d") if d else None)
        for k, (n, d, _) in acts.items()
    }
    assert got == want
    srcs = {r.one_id: (list(r.sources), r.n_sources) for r in jobs.profile_sources(spark, small_tables).collect()}
    assert srcs == {k: (sorted(s), len(s)) for k, (_, _, s) in acts.items()}


def test_validation_covers_every_line_once(spark, small_tables):
    ok = [r.line_id for r in jobs.validate_links(spark, small_tables).collect()]
    bad = [r.line_id for r in jobs.quarantine_link_lines(spark, small_tables).collect()]
    lines = [r.line_id for r in spark.read.parquet(f"{small_tables}/link_lines.parquet").collect()]
    assert sorted(ok + bad) == sorted(lines)


def test_approximate_counts_within_bounds(spark, small_tables, rows):
    per_type = collections.defaultdict(set)
    pairs = collections.defaultdict(set)
    for r in rows:
        ends = [(r[0], r[1]), (r[2], r[3])]
        full = [e for e in ends if None not in e]
        for e in full:
            per_type[e[0]].add(e[1])
        if len(full) == 2:
            pairs[r[8]].add(frozenset(full))
    got = {r.id_type: r.approx_identifiers for r in jobs.approx_distinct_identifiers_by_type(spark, small_tables).collect()}
    assert set(got) == set(per_type)
    assert all(abs(got[t] - len(v)) <= 0.05 * len(v) for t, v in per_type.items())
    got = {r.source: r.approx_pairs for r in jobs.approx_distinct_pairs_by_source(spark, small_tables).collect()}
    assert all(abs(got[s] - len(v)) <= 0.05 * len(v) for s, v in pairs.items())
    sizes = sorted(len(m[2]) for m in {m[0]: m for m in _membership(rows)[0].values()}.values())
    q = {r.quantile: r.members for r in jobs.approx_profile_size_quantiles(spark, small_tables).collect()}
    assert q[1.0] == sizes[-1]
    n = len(sizes)
    for p in (0.5, 0.9, 0.99):
        ranks = [i for i, s in enumerate(sizes, 1) if s == q[p]]
        assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_daily_new_identifiers_and_hourly_top(spark, small_tables, rows):
    first = {}
    hourly = collections.Counter()
    for r in rows:
        ts = r[10].astimezone(datetime.timezone.utc)
        for e in ((r[0], r[1]), (r[2], r[3])):
            if None in e:
                continue
            first[e] = min(first.get(e, ts), ts)
            hourly[(ts.replace(minute=0, second=0, microsecond=0, tzinfo=None), e)] += 1
    want = collections.Counter((ts.strftime("%Y%m%d"), e[0]) for e, ts in first.items())
    got = {(r.first_day, r.id_type): r.new_identifiers for r in streams.stream_new_identifiers_daily(spark, small_tables).collect()}
    assert got == dict(want)
    by_hour = collections.defaultdict(list)
    for (h, e), n in hourly.items():
        by_hour[h].append((-n, e[0].encode(), e[1].encode(), e, n))
    want_top = {(h, i + 1): (x[3][0], x[3][1], x[4]) for h, xs in by_hour.items() for i, x in enumerate(sorted(xs)[:10])}
    got_top = {(r.window_start, r.rank): (r.id_type, r.id_value, r.occurrences) for r in streams.stream_top_endpoints_hourly(spark, small_tables).collect()}
    assert got_top == want_top
