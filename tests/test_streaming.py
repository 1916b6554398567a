"""Streaming jobs: any batch split gives the full result; restarts add nothing."""

import collections
from pathlib import Path

import duckdb
import pytest

from idweave.streaming import jobs as streams
from idweave.streaming.incremental import IncrementalResolver
from tests import brute


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    """Every file is a micro-batch of its own, so that streams see several."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def feed(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/id_links.parquet")


def test_incremental_batches_equal_full_resolution(spark, feed, scratch):
    parts = feed.randomSplit([0.5, 0.3, 0.2], seed=7)
    resolver = IncrementalResolver(spark, f"{scratch}/state", "20261231")
    for bid, part in enumerate(parts):
        resolver(part, bid)
    resolver(parts[2], 2)  # a replayed batch changes nothing
    got = brute.as_profiles(resolver.profiles())
    assert got == brute.profiles(feed.collect())


def test_state_parts_are_not_cut_into_small_files(spark, feed, small_tables, scratch):
    prior = spark.read.parquet(f"{small_tables}/prior_mapping.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        IncrementalResolver(spark, f"{scratch}/state", "20261231", prior)(feed, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in ("members", "profiles", "mapping"):
        files = collections.Counter(file.parent.name for file in Path(scratch, "state", name).rglob("*.parquet"))
        assert files and max(files.values()) == 1


@pytest.fixture(scope="module")
def multi_file_tables(spark, small_tables):
    """The link table as a folder of several files, so streams see several micro-batches."""
    import tempfile

    out = tempfile.mkdtemp(prefix="idweave-feed-")
    spark.read.parquet(f"{small_tables}/id_links.parquet").repartition(4).write.parquet(f"{out}/id_links.parquet")
    spark.read.parquet(f"{small_tables}/link_lines.parquet").repartition(3).write.parquet(
        f"{out}/link_lines.parquet"
    )
    return out


def _exact(small_tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW id_links AS SELECT * FROM read_parquet('{small_tables}/id_links.parquet')")
    return con.execute(sql).fetchall()


def test_vertex_weights_stream_survives_restart(spark, multi_file_tables, small_tables):
    first = {(r.id_type, r.id_value): r.weight for r in streams.stream_vertex_weights(spark, multi_file_tables).collect()}
    again = {(r.id_type, r.id_value): r.weight for r in streams.stream_vertex_weights(spark, multi_file_tables).collect()}
    want = dict(((t, v), w) for t, v, w in _exact(small_tables, """
        SELECT t, v, 10 * count(*) FROM (SELECT left_type t, left_value v FROM id_links UNION ALL
        SELECT right_type, right_value FROM id_links) WHERE t IS NOT NULL AND v IS NOT NULL GROUP BY t, v"""))
    assert first == again == want


def test_dedupe_stream_keeps_each_row_once(spark, multi_file_tables, small_tables):
    got = collections.Counter(map(tuple, streams.stream_dedupe_link_rows(spark, multi_file_tables).collect()))
    assert max(got.values()) == 1
    assert len(got) == _exact(small_tables, "SELECT count(*) FROM (SELECT DISTINCT * FROM id_links)")[0][0]


def test_hourly_volume_stream(spark, multi_file_tables, small_tables):
    got = {
        (r.window_start.isoformat(), r.source): (r.rows, r.late_rows)
        for r in streams.stream_link_volume_hourly(spark, multi_file_tables).collect()
    }
    sql = """
        SELECT date_trunc('hour', ingested_at), source, count(*),
               count(*) FILTER (WHERE regexp_matches(link_date, '^[0-9]{8}$')
                 AND date_diff('day', CAST(try_strptime(link_date, '%Y%m%d') AS DATE),
                               CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) >= 2)
        FROM id_links GROUP BY ALL"""
    want = {(h.replace(tzinfo=None).isoformat(), s): (n, late) for h, s, n, late in _exact(small_tables, sql)}
    assert got == want


def test_resolve_stream_equals_batch(spark, multi_file_tables, small_tables):
    got = brute.as_profiles(streams.stream_resolve_identities(spark, multi_file_tables))
    assert got == brute.profiles(spark.read.parquet(f"{small_tables}/id_links.parquet").collect())


def test_stream_reads_only_files_that_arrived_since(spark, small_tables):
    import tempfile

    from idweave.plans import jobs

    out = tempfile.mkdtemp(prefix="idweave-feed-")
    halves = spark.read.parquet(f"{small_tables}/id_links.parquet").randomSplit([0.6, 0.4], seed=5)
    halves[0].coalesce(1).write.parquet(f"{out}/id_links.parquet")
    first = {tuple(r) for r in streams.stream_vertex_weights(spark, out).collect()}
    work = streams._work(spark, out, "id_links", "vertex-weights")
    halves[1].coalesce(1).write.mode("append").parquet(f"{out}/id_links.parquet")
    second = {tuple(r) for r in streams.stream_vertex_weights(spark, out).collect()}
    assert streams._work(spark, out, "id_links", "vertex-weights") == work
    assert second == {tuple(r) for r in jobs.aggregate_vertices(spark, out).collect()} != first


def test_colliding_identifiers_stop_the_resolver(spark, scratch):
    from tests.links_data import LINK_SCHEMA, link_rows

    def link(kind, value):
        row = link_rows(["x:y~id:1"])[0]
        return spark.createDataFrame([(kind, value, *row[2:])], LINK_SCHEMA)

    resolver = IncrementalResolver(spark, f"{scratch}/state", "20261231")
    resolver(link("a::b", "c"), 0)
    with pytest.raises(ValueError, match="vertex id"):
        resolver(link("a", "b::c"), 1)


def test_small_batches_rewrite_only_the_parts_they_touch(spark, scratch):
    from tests.links_data import links_df

    many = [f"id:u{i}~phone:{i}" for i in range(400)]
    prior = spark.createDataFrame(
        [("old", "phone", "7", "20261130"), ("old", "phone", "none", "20261130")],
        "one_id string, id_type string, id_value string, generate_date string",
    )
    resolver = IncrementalResolver(spark, scratch, "20261231", prior)
    batches = [many, ["id:u3~phone:4"], ["id:new~mail:x"]]
    before = {}
    for number, specs in enumerate(batches):
        resolver(links_df(spark, specs), number)
        versions = resolver.versions()
        if number:
            # At most two components before, one after, and four identifiers.
            for name, most in (("members", 3), ("profiles", 3), ("mapping", 4)):
                changed = {p for p in versions[name] | before[name] if versions[name].get(p) != before[name].get(p)}
                assert 0 < len(changed) <= most
        before = versions
        want = brute.profiles([tuple(r) for r in links_df(spark, sum(batches[: number + 1], [])).collect()])
        assert brute.as_profiles(resolver.profiles()) == want
    found = {(r.id_type, r.id_value): r.one_id for r in resolver.mapping().collect()}
    assert found.pop(("phone", "none")) == "old"
    assert found == {(t, v): key for key, ids in want.items() for t, vs in ids.items() for v in vs}


def test_small_files_share_a_micro_batch(spark, multi_file_tables, monkeypatch, scratch):
    from idweave.storage import list_children

    monkeypatch.undo()
    monkeypatch.setattr(streams, "shared_dir", lambda spark: scratch)
    streams.stream_vertex_weights(spark, multi_file_tables)
    work = streams._work(spark, multi_file_tables, "id_links", "vertex-weights")
    assert [n for n in list_children(spark, f"{work}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_top_endpoints_stream_sums_all_batches(spark, multi_file_tables, small_tables):
    want = _exact(small_tables, """
        WITH ends AS (SELECT date_trunc('hour', ingested_at) h, left_type t, left_value v FROM id_links UNION ALL
                      SELECT date_trunc('hour', ingested_at), right_type, right_value FROM id_links)
        SELECT h, row_number() OVER (PARTITION BY h ORDER BY count(*) DESC, t, v) AS place, t, v, count(*)
        FROM ends WHERE t IS NOT NULL AND v IS NOT NULL GROUP BY h, t, v QUALIFY place <= 10""")
    want = {(h.replace(tzinfo=None), *rest) for h, *rest in want}
    for _ in range(2):  # the second run finds nothing new
        assert {tuple(r) for r in streams.stream_top_endpoints_hourly(spark, multi_file_tables).collect()} == want
