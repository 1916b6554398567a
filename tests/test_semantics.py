"""Resolution rules on small, hand-made link tables (including odd rows)."""

import pytest

from idweave import resolve_identities
from tests import brute
from tests.links_data import links_df, link_rows


def reps(spark, specs, threshold=0, **kw):
    prof = resolve_identities(links_df(spark, specs), threshold=threshold, run_date="20261231", **kw)
    return {r.one_id for r in prof.collect()}


CASES = [
    ("rarest wins", ["id:a~phone:1", "id:a~phone:1", "id:a~Email:z"], 0, [("Email", "z")]),
    ("values sort as text", ["id:a~phone:9", "id:a~phone:10"], 0, [("phone", "10")]),
    ("filtered vertices stay", ["id:a~phone:1"], 20, [("id", "a"), ("phone", "1")]),
    ("reversed links add up", ["id:a~phone:1", "phone:1~id:a"], 20, [("phone", "1")]),
    ("tie across types", ["id:7~phone:7"], 0, [("id", "7")]),
    ("missing value", ["id:a~phone:NULL", "id:b~phone:NULL"], 0, [("id", "a"), ("id", "b")]),
    ("case matters", ["Email:x~id:a", "email:x~id:b"], 0, [("id", "a"), ("id", "b")]),
    ("self-link", ["id:a~id:a"], 0, [("id", "a")]),
    ("cycle", ["id:a~id:b", "id:b~id:c", "id:c~id:a"], 0, [("id", "a")]),
]


@pytest.mark.parametrize("name,specs,threshold,expected", CASES, ids=[c[0] for c in CASES])
def test_representatives(spark, name, specs, threshold, expected):
    assert reps(spark, specs, threshold) == {brute.one_id(v) for v in expected}


@pytest.mark.parametrize("name,specs,threshold,expected", CASES, ids=[c[0] for c in CASES])
def test_simplified_runs_agree(spark, name, specs, threshold, expected):
    assert reps(spark, specs, threshold, simplify=True) == {brute.one_id(v) for v in expected}


def test_odd_rows_match_the_rules(spark):
    specs = [
        "id:u1~phone:555",
        "phone:555~id:u1",
        "id:u1~id:u1",
        "Email:A@X~id:u2",
        "email:a@x~id:u2",
        "phone :555~id:u3",
        "id:a::b~phone:1",
        "id:u4~phone:NULL",
        "IMEI:000000000000000~phone:555",
        "IMEI:000000000000000~phone:777",
        "IMEI:000000000000000~phone:777",
        "Name:José~id:u5",
        "Name:José~id:u6",
    ]
    got = brute.as_profiles(resolve_identities(links_df(spark, specs), run_date="20261231"))
    assert got == brute.profiles(links_df(spark, specs).collect())


def test_capped_chain_splits(spark):
    # A path of 15 vertices with a 10-hop cap: 11 members under the first, 4 under the last.
    chain = [f"id:v{i:02d}~id:v{i + 1:02d}" for i in range(14)]
    df = links_df(spark, chain)
    capped = brute.as_profiles(resolve_identities(df, max_hops=10, run_date="20261231"))
    sizes = sorted(sum(len(v) for v in m.values()) for m in capped.values())
    assert sizes == [4, 11]
    assert capped == brute.capped_profiles(df.collect(), 10)
    full = brute.as_profiles(resolve_identities(df, run_date="20261231"))
    assert list(full) == [brute.one_id(("id", "v00"))]


def test_hub_is_one_profile(spark):
    specs = [f"id:hub~phone:{i:05d}" for i in range(3000)]
    got = brute.as_profiles(resolve_identities(links_df(spark, specs), simplify=True, run_date="20261231"))
    assert len(got) == 1
    (only,) = got.values()
    assert len(only["phone"]) == 3000 and only["id"] == ["hub"]


def test_empty_input_has_profile_schema(spark):
    df = spark.createDataFrame(link_rows([]), links_df(spark, ["id:a~id:b"]).schema)
    prof = resolve_identities(df, run_date="20261231")
    assert prof.count() == 0
    assert [f.name for f in prof.schema.fields] == ["one_id", "id_map", "generate_date"]


def test_generate_date_is_stamped(spark):
    prof = resolve_identities(links_df(spark, ["id:a~phone:1"]), run_date="20261130")
    assert {r.generate_date for r in prof.collect()} == {"20261130"}


def test_row_order_and_direction_do_not_matter(spark):
    specs = ["id:a~phone:1", "phone:2~id:a", "Email:m~phone:2", "id:b~Email:m", "id:c~phone:9"]
    flipped = [s.split("~")[1] + "~" + s.split("~")[0] for s in reversed(specs)]
    one = brute.as_profiles(resolve_identities(links_df(spark, specs), run_date="20261231"))
    two = brute.as_profiles(
        resolve_identities(links_df(spark, flipped).repartition(5), run_date="20261231")
    )
    assert one == two == brute.profiles(links_df(spark, specs).collect())


def test_vertex_id_collision_fails(spark):
    # 'a::b' + 'c' and 'a' + 'b::c' share the key text a::b::c.
    rows = link_rows(["id:x~id:y"])
    first = ("a::b", "c") + rows[0][2:]
    second = ("a", "b::c") + rows[0][2:]
    df = spark.createDataFrame([first, second], links_df(spark, ["id:x~id:y"]).schema)
    with pytest.raises(ValueError, match="collision"):
        resolve_identities(df, run_date="20261231").collect()
