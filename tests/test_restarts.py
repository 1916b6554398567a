"""Jobs that stopped while writing a table give the undisturbed result when run again."""

import shutil

import pytest

from idweave.operators import graph as G
from idweave.operators.links import link_graph
from idweave.plans.resolve import resolve_identities
from idweave.storage import DONE_MARKER, DRAFTS, complete_numbers, publish_table
from idweave.streaming.incremental import IncrementalResolver
from idweave.streaming.sinks import read_batches, write_batch
from tests import brute
from tests.links_data import links_df

LINKS = ["id:1~phone:7", "phone:7~id:2", "id:3~phone:8", "id:2~mail:x", "mail:x~id:4", "id:5~id:5"]


def leave_drafts(spark, folder, names, complete):
    """What a run leaves that stops between writing a table and renaming it."""
    df = spark.createDataFrame([(1, 2)], "src long, dst long")
    for name in names:
        for draft in (f"{folder}/{DRAFTS}/{name}-0a", f"{folder}/{name}.tmp-0a"):
            df.write.parquet(draft)
            if not complete:
                shutil.move(f"{draft}/{DONE_MARKER}", f"{draft}/_started")


@pytest.mark.parametrize("complete", [True, False])
def test_drafts_are_passed_over(spark, scratch, complete):
    links = links_df(spark, LINKS)
    vertices, edges = link_graph(links)

    leave_drafts(spark, f"{scratch}/cc", ["round=00002"], complete)
    found = {tuple(r) for r in G.edge_components(edges, state_dir=f"{scratch}/cc").collect()}
    assert found == {tuple(r) for r in G.edge_components(edges).collect()}

    leave_drafts(spark, f"{scratch}/labels", ["labels=00001", "arcs=00001"], complete)
    held = {tuple(r) for r in G.propagate_labels(vertices, edges, 2, state_dir=f"{scratch}/labels").collect()}
    assert held == {tuple(r) for r in G.propagate_labels(vertices, edges, 2).collect()}

    leave_drafts(spark, f"{scratch}/all", ["graph", "membership"], complete)
    leave_drafts(spark, f"{scratch}/all/cc", ["round=00001"], complete)
    profiles = resolve_identities(links, run_date="20261231", state_dir=f"{scratch}/all")
    assert brute.as_profiles(profiles) == brute.profiles(links.collect())

    leave_drafts(spark, f"{scratch}/out", ["batch=0000000001"], complete)
    write_batch(links.select("source"), f"{scratch}/out", 0)
    assert read_batches(spark, f"{scratch}/out", "source string").count() == len(LINKS)

    leave_drafts(spark, f"{scratch}/state/members", ["v=0000000003"], complete)
    resolver = IncrementalResolver(spark, f"{scratch}/state", "20261231")
    resolver(links, 5)
    assert brute.as_profiles(resolver.profiles()) == brute.profiles(links.collect())


def test_only_whole_numbered_tables_count(spark, scratch):
    df = spark.range(3)
    publish_table(df, f"{scratch}/round=00004")
    df.write.parquet(f"{scratch}/round=00007.tmp-1")
    df.write.parquet(f"{scratch}/round=x")
    assert complete_numbers(spark, scratch, "round") == [4]
    assert complete_numbers(spark, f"{scratch}/nothing", "round") == []
