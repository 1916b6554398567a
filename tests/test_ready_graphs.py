"""Cleaned identifiers, ready-made graphs, households and primary identifiers against plain Python."""

import collections
import datetime

import pytest

from idweave.operators.profiles import last_link_dates, primary_identifiers
from idweave.plans import jobs
from idweave.plans.resolve import UNKNOWN_VERTEX, resolve_cleaned_identifiers, resolve_graph
from tests import brute
from tests.links_data import LINK_SCHEMA, link_rows, links_df

SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@pytest.fixture(scope="module")
def rows(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/id_links.parquet").collect()


def cleaned(row):
    out = []
    for kind, value in ((row[0], row[1]), (row[2], row[3])):
        kind = (kind or "").strip(SPACES).lower() or None
        value = (value or "").strip(SPACES) or None
        out += [kind, value.lower() if value and kind == "email" else value]
    return tuple(out)


def without_placeholders(rows, limit):
    weight, adj = brute.graph([cleaned(r) for r in rows])
    placeholders = {v: len(adj[v]) for v in weight if len(adj[v]) > limit}
    kept = {v: w for v, w in weight.items() if v not in placeholders}
    near = collections.defaultdict(set, {v: adj[v] - placeholders.keys() for v in kept})
    profiles = {
        brute.one_id(min(group, key=brute.label_key(weight))): brute.id_map(group)
        for group in brute.components(kept, near)
    }
    return profiles, placeholders


def test_cleaned_identifiers_match_brute_force(spark, small_tables, scratch, rows):
    links = spark.read.parquet(f"{small_tables}/id_links.parquet")
    found = brute.as_profiles(resolve_cleaned_identifiers(links, f"{scratch}/set-aside"))
    profiles, placeholders = without_placeholders(rows, 10)
    assert found == profiles
    written = spark.read.parquet(f"{scratch}/set-aside").collect()
    assert {(r.id_type, r.id_value): r.neighbours for r in written} == placeholders


def test_white_space_and_case_never_matter(spark, scratch):
    values = [("Email", f"{s}A.b@X.org{s}") for s in SPACES] + [("EMAIL ", "a.B@x.org"), ("\u3000email", "a.b@x.org\u200b")]
    values += [("id", " \u2003"), (" ", "x"), ("ID", "U1"), ("id", "u1")]
    rest = link_rows(["x:y~id:1"])[0][4:]
    links = spark.createDataFrame([(*v, "Phone", "7", *rest) for v in values], LINK_SCHEMA)
    found = brute.as_profiles(resolve_cleaned_identifiers(links, f"{scratch}/set-aside"))
    # A zero-width space is no white space; case still matters in account values.
    assert list(found.values()) == [{"email": ["a.b@x.org", "a.b@x.org\u200b"], "id": ["U1", "u1"], "phone": ["7"]}]


def test_unknown_ends_take_part_and_share_a_profile(spark):
    vertices = spark.createDataFrame(
        [(1, "id", "a", 30, "x"), (2, "phone", "5", 20, "y"), (9, "id", "alone", 10, None)],
        "id long, id_type string, id_value string, weight int, note string",
    )
    edges = spark.createDataFrame([(1, 100), (100, 2), (2, 1), (50, 51), (60, 60), (71, 70)], "src long, dst long")
    found = {r.one_id: (r.id_map, r.generate_date) for r in resolve_graph(vertices, edges, run_date="20261231").collect()}
    unknown = (UNKNOWN_VERTEX["id_type"], UNKNOWN_VERTEX["id_value"])
    nobody = {unknown[0]: [unknown[1]]}
    assert found == {
        brute.one_id(("phone", "5")): ({"id": ["a"], "phone": ["5"], **nobody}, "20261231"),
        brute.one_id(("id", "alone")): ({"id": ["alone"]}, "20261231"),
        brute.one_id(unknown): (nobody, "20261231"),
    }
    empty = resolve_graph(vertices.limit(0), edges.limit(0))
    assert empty.columns == ["one_id", "id_map", "generate_date"] and empty.count() == 0


def test_households_join_by_phones_alone(spark, small_tables, rows):
    weight, _ = brute.graph(rows)
    kept = {v: w for v, w in weight.items() if v[0] in ("id", "phone")}
    near = collections.defaultdict(set)
    for r in rows:
        a, b = (r[0], r[1]), (r[2], r[3])
        if {a[0], b[0]} == {"id", "phone"} and None not in (a[1], b[1]):
            near[a].add(b)
            near[b].add(a)
    want = {
        brute.one_id(min(group, key=brute.label_key(weight))): brute.id_map(group)
        for group in brute.components(kept, near)
    }
    assert brute.as_profiles(jobs.resolve_households(spark, small_tables)) == want


def real_day(text):
    if not text or len(text) != 8 or not (text.isascii() and text.isdigit()):
        return None
    try:
        datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        return text
    except ValueError:
        return None


def primary(rows):
    weight, adj = brute.graph(rows)
    seen = collections.defaultdict(str)
    for r in rows:
        for v in ((r[0], r[1]), (r[2], r[3])):
            seen[v] = max(seen[v], real_day(r[6]) or "")
    want = set()
    for group in brute.components(weight, adj):
        key = brute.one_id(min(group, key=brute.label_key(weight)))
        for kind in {v[0] for v in group}:
            same = sorted((v for v in group if v[0] == kind), key=lambda v: v[1].encode())
            best = max(same, key=lambda v: (seen[v], weight[v]))
            want.add((key, kind, best[1], seen[best] or None, len(same) - 1))
    return want


def test_primary_identifiers_match_brute_force(spark, small_tables, rows):
    assert {tuple(r) for r in jobs.profile_primary_identifiers(spark, small_tables).collect()} == primary(rows)


def test_primary_identifier_ties_and_missing_dates(spark, scratch):
    from idweave.plans.resolve import resolve_links

    days = ["20261202", "20261202", "00000101", None, "20261341", "20261201", "２０２６１２０３", "00010101"]
    specs = ["id:1~phone:9", "id:1~phone:10", "id:1~phone:3", "id:1~mail:b", "id:1~mail:a", "id:1~phone:4", "id:1~mac:q", "id:1~mac:r"]
    rows = [(*r[:6], day, *r[7:]) for r, day in zip(link_rows(specs), days)]
    links = spark.createDataFrame(rows, LINK_SCHEMA)
    res = resolve_links(links)
    found = {tuple(r) for r in primary_identifiers(res.membership, last_link_dates(res.keyed_links)).collect()}
    assert found == primary(links.collect())
    assert {(r[1], r[2]) for r in found} == {("id", "1"), ("phone", "10"), ("mail", "a"), ("mac", "r")}
