"""Identity resolution: links in, one profile per connected group out.

Vertex and edge tables are materialized once in the run's working folder;
connected components then iterate on long ids only; the representative of
each component is elected once at the end.  Passing ``max_hops`` instead
reproduces capped label propagation, where members more than ``max_hops``
hops from their group's best label split off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import one_id_of
from idweave.operators.cleaning import MAX_NEIGHBOURS, clean_endpoints, find_placeholders, without_vertices
from idweave.operators.graph import (
    LAST_EDGES,
    build_graph,
    edge_components,
    propagate_labels,
    simplify_edges,
)
from idweave.operators.links import (
    UNIT_WEIGHT,
    assert_no_id_collisions,
    assign_vertex_ids,
    graph_rows,
    normalize_links,
    split_graph_rows,
)
from idweave.operators.profiles import (
    build_profiles,
    elect_representatives,
    stamp_generate_date,
)
from idweave.storage import RoundStore, new_work_dir

# Buckets of the optional edge-simplification pre-pass.
DEFAULT_SIMPLIFY_BUCKETS = 2


# Attributes of an edge's end that no vertex row describes.  The spelling is
# part of the hashed identifier, so it must not change.
UNKNOWN_VERTEX = {"id_type": "unkownIdType", "id_value": "unkownIdValue", "weight": 2147483647}


@dataclass
class Resolution:
    """Intermediate tables of one resolution run."""

    vertices: DataFrame  # id, id_type, id_value, weight
    edges: DataFrame  # src < dst, weight (kept edges only)
    membership: DataFrame  # id, id_type, id_value, weight, one_id; component, or the label if hops are capped
    representatives: DataFrame  # one_id, rep_type, rep_value, rep_weight
    keyed_links: DataFrame  # normalized links with left_id, right_id

    @property
    def mapping(self) -> DataFrame:
        """The narrow identifier-to-profile table: ``one_id, id_type, id_value``."""
        return self.membership.select("one_id", "id_type", "id_value")


def group_vertices(
    vertices: DataFrame, edges: DataFrame, store: RoundStore, *, canonical: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(membership, representatives)``: the vertices with their group's ``component`` and ``one_id``, and who gave it.

    The membership is a stored table, and the representatives are rows of it.
    Pass ``canonical=True`` when ``edges`` is a stored table of distinct
    ``src < dst`` pairs.
    """
    comp = edge_components(edges, state_dir=store.table("cc"), canonical=canonical, small_rest=LAST_EDGES)
    members = vertices.join(comp, "id", "left").withColumn("component", F.coalesce("component", "id"))
    reps = elect_representatives(members).select("component", one_id_of("rep_type", "rep_value").alias("one_id"))
    membership = store.materialize("membership", lambda: members.join(reps, "component"))
    representatives = membership.where(F.col("one_id") == one_id_of("id_type", "id_value")).select(
        "one_id",
        F.col("id_type").alias("rep_type"),
        F.col("id_value").alias("rep_value"),
        F.col("weight").alias("rep_weight"),
    )
    return membership, representatives


def resolve_graph(
    vertices: DataFrame,
    edges: DataFrame,
    default: dict = UNKNOWN_VERTEX,
    run_date: str | None = None,
    *,
    state_dir: str | None = None,
) -> DataFrame:
    """Profiles of a ready-made graph: ``one_id, id_map, generate_date``.

    ``vertices`` has ``id long, id_type, id_value, weight`` and ``edges`` has
    ``src long, dst long``; other columns are passed over.  An end of an edge
    without a vertex row takes the ``default`` attributes and then takes part
    like any vertex.  Groups whose representatives are the same identifier
    share their ``one_id`` and form one profile.
    """
    spark = vertices.sparkSession
    store = RoundStore(spark, state_dir or new_work_dir(spark, "resolve-graph"))
    described = vertices.select("id", "id_type", "id_value", F.col("weight").cast("long").alias("weight"))
    complete = store.materialize("vertices", lambda: build_graph(described, edges, default))
    membership, _ = group_vertices(complete, edges, store)
    return stamp_generate_date(build_profiles(membership), run_date)


def resolve_cleaned_identifiers(
    links: DataFrame,
    placeholders_path: str,
    max_neighbours: int = MAX_NEIGHBOURS,
    run_date: str | None = None,
    *,
    state_dir: str | None = None,
) -> DataFrame:
    """Profiles of links whose identifiers are cleaned first, without placeholders.

    Spelling variants of an identifier become one (see
    :func:`~idweave.operators.cleaning.clean_endpoints`).  Identifiers with
    more than ``max_neighbours`` distinct neighbours are written to
    ``placeholders_path`` with their counts and appear in no profile; the
    others stay, alone if they lose every edge.
    """
    spark = links.sparkSession
    store = RoundStore(spark, state_dir or new_work_dir(spark, "resolve-cleaned"))
    rows = store.materialize("graph", lambda: graph_rows(clean_endpoints(links)), partition_by=["kind"])
    vertices, edges = split_graph_rows(rows)
    assert_no_id_collisions(vertices)
    placeholders = store.materialize("placeholders", lambda: find_placeholders(vertices, edges, max_neighbours))
    placeholders.write.mode("overwrite").parquet(placeholders_path)
    kept, kept_edges = without_vertices(vertices, edges, placeholders)
    membership, _ = group_vertices(kept, kept_edges, store)
    return stamp_generate_date(build_profiles(membership), run_date)


def resolve_links(
    links: DataFrame,
    threshold: float = 0,
    simplify: bool = False,
    max_hops: int | None = None,
    *,
    state_dir: str | None = None,
    unit_weight: int = UNIT_WEIGHT,
    buckets: int = DEFAULT_SIMPLIFY_BUCKETS,
    check_ids: bool = True,
) -> Resolution:
    """Run resolution up to the identifier-to-``one_id`` mapping.

    ``state_dir`` names a durable folder for this run's tables; calling again
    with the same folder and input resumes where a stopped run left off.
    Without it a fresh folder under ``spark.checkpoint.dir`` is used.
    """
    spark = links.sparkSession
    store = RoundStore(spark, state_dir or new_work_dir(spark, "resolve"))
    # One scan of the links gives vertex and edge weights, stored by kind.
    rows = store.materialize("graph", lambda: graph_rows(links, unit_weight), partition_by=["kind"])
    vertices, edges = split_graph_rows(rows, threshold)
    if check_ids:
        assert_no_id_collisions(vertices)

    if simplify:
        def stars() -> DataFrame:
            found = simplify_edges(edges, buckets, state_dir=store.table("contract"), canonical=True)
            return found.select(F.col("dst").alias("src"), F.col("src").alias("dst"))

        work_edges = store.materialize("simplified", stars)
    else:
        work_edges = edges

    if max_hops is None:
        membership, reps = group_vertices(vertices, work_edges, store, canonical=True)
    else:
        def labelled() -> DataFrame:
            held = propagate_labels(vertices, work_edges, max_hops, state_dir=store.table("labels"), canonical=True)
            return held.withColumn("one_id", one_id_of("label_type", "label_value"))

        membership = store.materialize("membership", labelled)
        reps = membership.select(
            "one_id",
            F.col("label_type").alias("rep_type"),
            F.col("label_value").alias("rep_value"),
            F.col("label_weight").alias("rep_weight"),
        ).distinct()
    keyed = assign_vertex_ids(normalize_links(links, unit_weight))
    return Resolution(vertices, edges, membership, reps, keyed)


def resolve_identities(
    links: DataFrame,
    threshold: float = 0,
    simplify: bool = False,
    max_hops: int | None = None,
    run_date: str | None = None,
    *,
    state_dir: str | None = None,
    unit_weight: int = UNIT_WEIGHT,
    buckets: int = DEFAULT_SIMPLIFY_BUCKETS,
) -> DataFrame:
    """Links in, profiles out: ``one_id, id_map, generate_date``.

    * Vertices are distinct ``(id_type, id_value)`` endpoints, compared
      exactly; weight = ``unit_weight`` x occurrences (a self-link counts twice).
    * Edges join distinct vertices; weight = ``unit_weight`` x rows in either
      direction; kept when ``weight >= threshold``.  The threshold never
      removes a vertex: one that loses all edges is a one-member profile.
    * The representative is the smallest ``(weight, id_value, id_type)``:
      the rarest identifier.  One more observation can change it, so a
      ``one_id`` is not stable across different inputs.
    * ``one_id`` = MD5 hex of ``rep_type || '::' || rep_value``.

    Fails if two distinct identifiers share a vertex id, or if components do
    not converge within the safety round limit.
    """
    res = resolve_links(
        links,
        threshold,
        simplify,
        max_hops,
        state_dir=state_dir,
        unit_weight=unit_weight,
        buckets=buckets,
    )
    return stamp_generate_date(build_profiles(res.mapping), run_date)
