"""Incremental identity resolution, one micro-batch (or delivery) at a time.

The state is a few tables under one folder, each cut into parts:

* ``members``: every identifier with its summed weight and its component
  (named by the smallest vertex id in it), cut by a hash of the component;
* ``profiles``: one row per component with its ``one_id`` and ``id_map``, cut
  the same way;
* optionally ``mapping``: a standing identifier-to-``one_id`` table that each
  batch merges into, cut by a hash of the identifier.

Edges are never removed at threshold 0, so components only merge: a batch's
new links are mapped to the components of their endpoints, and connected
components over those component pairs (a graph far smaller than the
identifier graph) give the merges.  Only the parts that hold a changed
component or identifier are written again.  A record, written last, names the
version of every part, so a batch replayed after a stop finds the state before
it and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions import one_id_of
from idweave.operators.graph import LAST_EDGES, edge_components
from idweave.operators.links import assert_no_id_collisions, graph_rows, split_graph_rows
from idweave.operators.mapping import latest_entries
from idweave.operators.profiles import build_profiles, elect_representatives
from idweave.storage import RoundStore, complete_numbers, numbers_of, publish_table

MEMBERS_SCHEMA = "id long, id_type string, id_value string, weight long, component long"
PROFILES_SCHEMA = "component long, one_id string, id_map map<string,array<string>>"
MAPPING_SCHEMA = "one_id string, id_type string, id_value string, generate_date string"
RECORD_SCHEMA = "versions map<string,map<int,long>>"

# Parts of each state table.
PARTS = 64


def _part(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


class IncrementalResolver:
    """Keeps profiles current as links arrive; usable as a ``foreachBatch`` function."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        run_date: str,
        prior_mapping: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = state_dir.rstrip("/")
        self.run_date = run_date
        self.prior_mapping = prior_mapping

    # -- versions ---------------------------------------------------------
    def versions(self, below: int | None = None) -> dict[str, dict[int, int]]:
        """Per state table, the batch that last wrote each part; empty before the first batch."""
        numbers = [n for n in complete_numbers(self.spark, self.path, "record") if below is None or n < below]
        if not numbers:
            return {}
        return self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/record={numbers[-1]:010d}").first()["versions"]

    def _read(self, name: str, schema: str, versions: dict[str, dict[int, int]]) -> DataFrame:
        """A state table with the column ``part``."""
        paths = [f"{self.path}/{name}/v={v:010d}/part={part}" for part, v in versions.get(name, {}).items()]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, part int")
        reader = self.spark.read.schema(f"{schema}, v long, part int").option("basePath", f"{self.path}/{name}")
        return reader.parquet(*paths).drop("v")

    def _write(self, name: str, rows: DataFrame, parts: list[int], batch_id: int, versions: dict) -> None:
        """Replace ``parts`` of a state table by ``rows`` (with ``part``); notes it in ``versions``.

        Rows are dealt by part first, or every task would write a small file
        into every part.  A large part is still shared among several tasks.
        """
        folder = f"{self.path}/{name}/v={batch_id:010d}"
        publish_table(rows.hint("rebalance", "part"), folder, ["part"])
        kept = {part: v for part, v in versions.get(name, {}).items() if part not in parts}
        written = numbers_of(self.spark, folder, "part")
        versions[name] = kept | dict.fromkeys(written, batch_id)

    # -- state ------------------------------------------------------------
    def members(self) -> DataFrame:
        return self._read("members", MEMBERS_SCHEMA, self.versions()).drop("part")

    def profiles(self) -> DataFrame:
        """Current profiles: ``one_id, id_map, generate_date``."""
        prof = self._read("profiles", PROFILES_SCHEMA, self.versions())
        return prof.select("one_id", "id_map", F.lit(self.run_date).alias("generate_date"))

    def mapping(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return latest_entries(self.prior_mapping).select("one_id", "id_type", "id_value", "generate_date")
        return self._read("mapping", MAPPING_SCHEMA, versions).drop("part")

    # -- one batch --------------------------------------------------------
    def __call__(self, links: DataFrame, batch_id: int) -> None:
        self.apply(links, batch_id)

    def apply(self, links: DataFrame, batch_id: int) -> None:
        if batch_id in complete_numbers(self.spark, self.path, "record"):
            return
        versions = self.versions(below=batch_id)
        store = RoundStore(self.spark, f"{self.path}/work/v={batch_id:010d}")
        old = self._read("members", MEMBERS_SCHEMA, versions)
        # The batch is read and hashed once, for its identifiers and its pairs.
        seen, pairs = split_graph_rows(store.materialize("graph", lambda: graph_rows(links), partition_by=["kind"]))
        known = old.select("id", "component", F.struct("id_type", "id_value").alias("known"))
        # A new identifier starts as its own component.
        delta = store.materialize(
            "delta", lambda: seen.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        )
        # Two identifiers with one vertex id would merge their groups.
        same_id = delta.select("id", "id_type", "id_value").unionByName(delta.where("known IS NOT NULL").select("id", "known.*"))
        assert_no_id_collisions(same_id.distinct())

        comp_of = delta.select("id", "component")
        comp_pairs = (
            pairs.select("src", "dst")
            .join(comp_of.withColumnRenamed("id", "src").withColumnRenamed("component", "a"), "src")
            .join(comp_of.withColumnRenamed("id", "dst").withColumnRenamed("component", "b"), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        renames = edge_components(comp_pairs, state_dir=store.table("merges"), small_rest=LAST_EDGES).select(
            F.col("id").alias("component"), F.col("component").alias("new_component")
        )
        # Every component that the batch changes, with its name afterwards.
        changed = comp_of.select("component").distinct().join(renames, "component", "left")
        changed = store.materialize(
            "changed", lambda: changed.withColumn("new_component", F.coalesce("new_component", "component"))
        )
        names = changed.select(F.explode(F.array("component", "new_component")).alias("component"))
        parts = [r[0] for r in names.select(_part("component")).distinct().collect()]

        touched = old.where(F.col("part").isin(parts)).drop("part")
        merged = (
            touched.unionByName(delta.drop("known"))
            .groupBy("id", "id_type", "id_value", "component")
            .agg(F.sum("weight").cast("long").alias("weight"))
            .join(changed, "component", "left")
            .withColumn("component", F.coalesce("new_component", "component"))
        )
        columns = ["id", "id_type", "id_value", "weight", "component"]
        self._write("members", merged.select(*columns, _part("component").alias("part")), parts, batch_id, versions)
        members = self._read("members", MEMBERS_SCHEMA, versions).where(F.col("part").isin(parts)).drop("part")

        current = changed.select(F.col("new_component").alias("component")).distinct()
        changed_members = members.join(current, "component", "left_semi")
        reps = elect_representatives(changed_members).withColumn("one_id", one_id_of("rep_type", "rep_value"))
        keyed_members = changed_members.join(reps.select("component", "one_id"), "component")
        rebuilt = build_profiles(keyed_members.select("one_id", "id_type", "id_value")).join(
            reps.select("component", "one_id"), "one_id"
        )
        profiles = self._read("profiles", PROFILES_SCHEMA, versions).where(F.col("part").isin(parts))
        kept = profiles.join(changed.select("component"), "component", "left_anti")
        columns = ["component", "one_id", "id_map"]
        rows = kept.select(*columns).unionByName(rebuilt.select(*columns)).withColumn("part", _part("component"))
        self._write("profiles", rows, parts, batch_id, versions)

        if self.prior_mapping is not None:
            self._merge_mapping(keyed_members, batch_id, versions)
        publish_table(self.spark.createDataFrame([(versions,)], RECORD_SCHEMA), f"{self.path}/record={batch_id:010d}")

    def _merge_mapping(self, keyed_members: DataFrame, batch_id: int, versions: dict) -> None:
        """Give the changed members' identifiers their current ``one_id``."""
        columns = ["one_id", "id_type", "id_value", "generate_date"]
        part = _part("id_type", "id_value").alias("part")
        fresh = keyed_members.withColumn("generate_date", F.lit(self.run_date)).select(*columns, part)
        if "mapping" in versions:
            parts = [r[0] for r in fresh.select("part").distinct().collect()]
            base = self._read("mapping", MAPPING_SCHEMA, versions).where(F.col("part").isin(parts))
        else:
            parts = list(range(PARTS))
            base = latest_entries(self.prior_mapping).select(*columns, part)
        kept = base.join(fresh.select("id_type", "id_value"), ["id_type", "id_value"], "left_anti")
        self._write("mapping", kept.select(*columns, "part").unionByName(fresh), parts, batch_id, versions)
