"""From link rows to weighted vertices and edges.

A link row says two identifiers were seen together.  An endpoint is a
vertex only when both its type and its value are present; types and values
are compared exactly (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import vertex_id

# Weight of one observation: a vertex weighs 10 per endpoint occurrence and an
# edge 10 per link row, so a threshold of 20 means "seen at least twice".
UNIT_WEIGHT = 10

# The eleven columns of a delivered link row, in delivery order.
LINK_COLUMNS = [
    "left_type",
    "left_value",
    "right_type",
    "right_value",
    "tags",
    "extra",
    "link_date",
    "link_group",
    "source",
    "file_name",
    "ingested_at",
]


def normalize_links(links: DataFrame, unit_weight: int = UNIT_WEIGHT) -> DataFrame:
    """Keep the fields the jobs use and attach unit weights.

    One row per input row (repeats kept); tags, extra, link_group and the
    ingestion columns are not carried.
    """
    w = F.lit(unit_weight).cast("long")
    return links.select(
        "left_type",
        "left_value",
        w.alias("left_weight"),
        "right_type",
        "right_value",
        w.alias("right_weight"),
        "link_date",
        "source",
        w.alias("link_weight"),
    )


def assign_vertex_ids(normalized: DataFrame) -> DataFrame:
    """Add ``left_id`` and ``right_id``, null where the endpoint is incomplete."""
    return normalized.withColumn("left_id", vertex_id("left_type", "left_value")).withColumn(
        "right_id", vertex_id("right_type", "right_value")
    )


def canonicalize_edges(keyed: DataFrame) -> DataFrame:
    """One undirected row per link with two vertex endpoints: ``src <= dst``.

    Incomplete links are filtered before ordering because ``least`` and
    ``greatest`` skip nulls.
    """
    return keyed.where(F.col("left_id").isNotNull() & F.col("right_id").isNotNull()).select(
        F.least("left_id", "right_id").alias("src"),
        F.greatest("left_id", "right_id").alias("dst"),
        "link_weight",
    )


def aggregate_edges(canonical: DataFrame) -> DataFrame:
    """Merge repeated and reversed links into one weighted edge per pair.

    A plain ``groupBy`` on two longs: Spark combines map-side, so a pair seen
    millions of times ships one partial sum per task.
    """
    return canonical.groupBy("src", "dst").agg(F.sum("link_weight").cast("long").alias("weight"))


def filter_edges(edges: DataFrame, threshold: float = 0) -> DataFrame:
    """Keep edges whose summed weight reaches ``threshold`` (inclusive)."""
    return edges.where(F.col("weight") >= F.lit(threshold))


def explode_endpoints(keyed: DataFrame) -> DataFrame:
    """One row per complete endpoint of every link, in a single scan."""
    left = F.struct(
        F.col("left_id").alias("id"),
        F.col("left_type").alias("id_type"),
        F.col("left_value").alias("id_value"),
        F.col("left_weight").alias("weight"),
    )
    right = F.struct(
        F.col("right_id").alias("id"),
        F.col("right_type").alias("id_type"),
        F.col("right_value").alias("id_value"),
        F.col("right_weight").alias("weight"),
    )
    return keyed.select(F.inline(F.array(left, right))).where(F.col("id").isNotNull())


def aggregate_vertices(endpoints: DataFrame) -> DataFrame:
    """One row per distinct identifier with its summed weight."""
    return endpoints.groupBy("id", "id_type", "id_value").agg(
        F.sum("weight").cast("long").alias("weight")
    )


def vertex_id_collisions(vertices: DataFrame) -> DataFrame:
    """Vertices whose numeric id is shared with another distinct identifier.

    Any row here means two identifiers would silently merge, so resolution
    must stop.  Keys such as type ``a::b`` value ``c`` and type ``a`` value
    ``b::c`` share their key text and always collide.
    """
    shared = vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return vertices.join(shared.select("id"), "id", "left_semi").select("id", "id_type", "id_value")


def assert_no_id_collisions(vertices: DataFrame) -> None:
    """Raise if two distinct identifiers received the same vertex id."""
    # Only the ids are moved to tell; the identifiers follow if some do clash.
    if vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).isEmpty():
        return
    clash = vertex_id_collisions(vertices).limit(10).collect()
    if clash:
        shown = ", ".join(f"{r.id_type}::{r.id_value} -> {r.id}" for r in clash)
        raise ValueError(f"vertex id collision; refusing to merge identifiers: {shown}")


def link_graph(links: DataFrame, threshold: float = 0, unit_weight: int = UNIT_WEIGHT):
    """Vertices and kept edges of a link table.

    Returns ``(vertices, edges)``: vertices ``id, id_type, id_value, weight``
    from all links (the threshold changes no vertex), and edges
    ``src < dst, weight`` with ``weight >= threshold``; self-pairs connect
    nothing and are left out.  Both come from one aggregation of one scan, so
    a query using both reads the links once.
    """
    return split_graph_rows(graph_rows(links, unit_weight), threshold)


def encode_id_types(vertices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each vertex type by its compact code (null when unknown)."""
    codes = dictionary.select("id_type", F.col("type_code").cast("int"))
    return vertices.join(codes, "id_type", "left").select("id", "id_value", "type_code")


def decode_id_types(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Restore type names from codes: the inverse of :func:`encode_id_types`."""
    names = dictionary.select(F.col("type_code").cast("int"), "id_type")
    return encoded.join(names, "type_code", "left").select("id", "id_type", "id_value")


def dedupe_link_rows(links: DataFrame) -> DataFrame:
    """Collapse exact re-deliveries: one row per distinct row and its copy count.

    All eleven columns take part; grouping treats nulls as equal.
    """
    return links.groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def graph_rows(links: DataFrame, unit_weight: int = UNIT_WEIGHT) -> DataFrame:
    """Vertex and edge weights of a link table in one scan and one aggregation.

    Every link row yields its complete endpoints (``kind = 'v'``: ``a`` = id,
    with type and value) and, when both ends are complete, its undirected
    pair (``kind = 'e'``: ``a`` = src, ``b`` = dst).  One grouped sum gives
    both tables, so the links are read and hashed once.  Columns:
    ``kind, a, b, id_type, id_value, weight``.
    """
    keyed = assign_vertex_ids(normalize_links(links, unit_weight))
    no_id = F.lit(None).cast("long")
    no_text = F.lit(None).cast("string")

    def vertex(side: str):
        return F.struct(
            F.when(F.col(f"{side}_id").isNotNull(), F.lit("v")).alias("kind"),
            no_id.alias("a"),
            no_id.alias("b"),
            F.col(f"{side}_type").alias("id_type"),
            F.col(f"{side}_value").alias("id_value"),
            F.col(f"{side}_weight").alias("weight"),
        )

    both = F.col("left_id").isNotNull() & F.col("right_id").isNotNull()
    edge = F.struct(
        F.when(both, F.lit("e")).alias("kind"),
        F.least("left_id", "right_id").alias("a"),
        F.greatest("left_id", "right_id").alias("b"),
        no_text.alias("id_type"),
        no_text.alias("id_value"),
        F.col("link_weight").alias("weight"),
    )
    rows = keyed.select(F.inline(F.array(vertex("left"), vertex("right"), edge))).where(F.col("kind").isNotNull())
    summed = rows.groupBy("kind", "a", "b", "id_type", "id_value").agg(F.sum("weight").cast("long").alias("weight"))
    # A vertex is known by its type and value; its id need not travel with them.
    return summed.withColumn("a", F.coalesce("a", vertex_id("id_type", "id_value")))


def split_graph_rows(rows: DataFrame, threshold: float = 0) -> tuple[DataFrame, DataFrame]:
    """``(vertices, kept edges)`` from :func:`graph_rows` output."""
    vertices = rows.where(F.col("kind") == "v").select(
        F.col("a").alias("id"), "id_type", "id_value", "weight"
    )
    edges = rows.where(
        (F.col("kind") == "e") & (F.col("a") != F.col("b")) & (F.col("weight") >= F.lit(threshold))
    ).select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
    return vertices, edges
