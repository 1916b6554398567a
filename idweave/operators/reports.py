"""Monitoring and quality reports over links, the graph and resolved profiles.

Every report is a grouped aggregation or a bounded top-k, so it scales with
the data; none collects a group to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import calendar_day, is_calendar_day, utc_date, utc_day_text
from idweave.operators.graph import both_directions, undirected_edges
from idweave.operators.links import LINK_COLUMNS

# Thresholds of the profile-count sweep: 0, 10, ..., 100 weight units.
SWEEP_THRESHOLDS = list(range(0, 101, 10))

# Links observed this many days or more before they arrived count as late.
LATE_AFTER_DAYS = 2

# Size of the "largest" and "hub" top lists.
TOP_N = 100


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; only the ``n`` kept
    rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, id_type, id_value, weight, degree``: distinct neighbours over kept edges."""
    sym = both_directions(undirected_edges(edges), a="id", b="nbr")
    deg = sym.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return vertices.join(deg, "id", "left").withColumn(
        "degree", F.coalesce("degree", F.lit(0)).cast("long")
    )


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of vertices per degree (distinct neighbours over kept edges), zero included."""
    deg = vertex_degrees(vertices, edges)
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def hub_identifiers(vertices: DataFrame, edges: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` vertices with the most distinct neighbours (ties by type, then value)."""
    deg = vertex_degrees(vertices, edges)
    top = _ranked_top(deg, [F.desc("degree"), F.asc("id_type"), F.asc("id_value")], n)
    return top.select("rank", "id_type", "id_value", "degree", "weight")


def edge_weight_distribution(edges: DataFrame) -> DataFrame:
    """Number of distinct vertex pairs per edge weight, self pairs left out."""
    pairs = edges.where(F.col("src") != F.col("dst"))
    return pairs.groupBy("weight").agg(F.count(F.lit(1)).alias("edges"))


def stranded_identifiers(vertices: DataFrame, edges: DataFrame, threshold: float = 20) -> DataFrame:
    """Vertices with a link at threshold 0 but none at ``threshold``."""
    real = edges.where(F.col("src") != F.col("dst"))

    def touched(e: DataFrame) -> DataFrame:
        return e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()

    linked = touched(real)
    kept = touched(real.where(F.col("weight") >= threshold))
    stranded = linked.join(kept, "id", "left_anti")
    return vertices.join(stranded, "id", "left_semi").select("id_type", "id_value", "weight")


def values_shared_across_types(vertices: DataFrame) -> DataFrame:
    """Values held by vertices of two or more types, with those types sorted."""
    per_value = vertices.groupBy("id_value").agg(F.sort_array(F.collect_set("id_type")).alias("types"))
    return per_value.withColumn("n_types", F.size("types").cast("long")).where(F.col("n_types") >= 2)


def id_type_variants(links: DataFrame) -> DataFrame:
    """Type spellings that differ only in case or surrounding white space."""
    types = links.select(F.col("left_type").alias("t")).unionByName(
        links.select(F.col("right_type").alias("t"))
    ).where(F.col("t").isNotNull())
    folded = F.lower(F.regexp_replace("t", r"^\s+|\s+$", ""))
    per_spelling = types.groupBy(folded.alias("folded_type"), "t").agg(F.count(F.lit(1)).alias("n"))
    out = per_spelling.groupBy("folded_type").agg(
        F.sort_array(F.collect_list("t")).alias("spellings"),
        F.sum("n").cast("long").alias("occurrences"),
    )
    return out.where(F.size("spellings") >= 2)


def link_type_pairs(keyed: DataFrame) -> DataFrame:
    """Per unordered type pair: link rows and distinct vertex pairs."""
    both = keyed.where(F.col("left_id").isNotNull() & F.col("right_id").isNotNull())
    pairs = both.select(
        F.least("left_type", "right_type").alias("type_a"),
        F.greatest("left_type", "right_type").alias("type_b"),
        F.least("left_id", "right_id").alias("src"),
        F.greatest("left_id", "right_id").alias("dst"),
    )
    per_pair = pairs.groupBy("type_a", "type_b", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("type_a", "type_b").agg(
        F.sum("n").cast("long").alias("links"), F.count(F.lit(1)).alias("distinct_pairs")
    )


def identifier_first_last_seen(links: DataFrame) -> DataFrame:
    """Per identifier: first and last ingestion time and endpoint occurrences."""
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("left_type").alias("id_type"), F.col("left_value").alias("id_value")),
                F.struct(F.col("right_type").alias("id_type"), F.col("right_value").alias("id_value")),
            )
        ),
        "ingested_at",
    ).where(F.col("id_type").isNotNull() & F.col("id_value").isNotNull())
    return ends.groupBy("id_type", "id_value").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def _lag_days(links: DataFrame) -> DataFrame:
    observed = calendar_day("link_date")
    return links.withColumn("_lag", F.datediff(utc_date("ingested_at"), observed)).withColumn(
        "_undated", observed.isNull()
    )


def late_link_report(links: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source and UTC arrival day: rows, late rows, undated rows and the largest lag."""
    lagged = _lag_days(links).withColumn("arrival_day", utc_day_text("ingested_at"))
    late = F.col("_lag") >= late_after_days
    return lagged.groupBy("source", "arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("_undated"), 1).otherwise(0)).cast("long").alias("undated_rows"),
        F.max(F.when(late, F.col("_lag"))).cast("int").alias("max_lag_days"),
    )


def link_quality_report(links: DataFrame) -> DataFrame:
    """Per source: rows, missing endpoints, self-links, undated and repeated rows.

    Exact copies are grouped first (one shuffle, combined map-side); the
    per-source counts then come from the much smaller distinct-row table.
    """
    ends = ["left_type", "left_value", "right_type", "right_value"]
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in ends])
    self_link = (
        F.col("left_type").isNotNull()
        & F.col("left_value").isNotNull()
        & (F.col("left_type") == F.col("right_type"))
        & (F.col("left_value") == F.col("right_value"))
    )
    distinct_rows = links.groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return distinct_rows.groupBy("source").agg(
        F.sum(c).cast("long").alias("rows"),
        F.sum(c * missing).cast("long").alias("missing_endpoint_rows"),
        F.sum(F.when(self_link, c).otherwise(0)).cast("long").alias("self_link_rows"),
        F.sum(F.when(is_calendar_day("link_date"), 0).otherwise(c)).cast("long").alias("undated_rows"),
        F.sum(c - 1).cast("long").alias("repeated_rows"),
    )


def profile_sizes(membership: DataFrame) -> DataFrame:
    """``one_id, members``."""
    return membership.groupBy("one_id").agg(F.count(F.lit(1)).alias("members"))


def profile_size_distribution(membership: DataFrame) -> DataFrame:
    """Number of profiles per member count."""
    return profile_sizes(membership).groupBy("members").agg(F.count(F.lit(1)).alias("profiles"))


def largest_profiles(membership: DataFrame, representatives: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` profiles by members (ties by ``one_id``) with their representative."""
    top = _ranked_top(profile_sizes(membership), [F.desc("members"), F.asc("one_id")], n)
    reps = representatives.select("one_id", "rep_type", "rep_value")
    return top.join(reps, "one_id").select("rank", "one_id", "members", "rep_type", "rep_value")


def profile_type_counts(membership: DataFrame) -> DataFrame:
    """Distinct identifiers per profile and exact type."""
    return membership.groupBy("one_id", "id_type").agg(F.count(F.lit(1)).alias("n_values"))


def multi_account_profiles(membership: DataFrame, account_type: str = "id") -> DataFrame:
    """Profiles with at least two vertices of ``account_type``, with account and member counts."""
    per = membership.groupBy("one_id").agg(
        F.sum(F.when(F.col("id_type") == account_type, 1).otherwise(0)).cast("long").alias("accounts"),
        F.count(F.lit(1)).alias("members"),
    )
    return per.where(F.col("accounts") >= 2)


def profile_type_signatures(membership: DataFrame) -> DataFrame:
    """Profiles counted by their sorted set of types (a handful per profile)."""
    types = membership.select("one_id", "id_type").distinct()
    sig = types.groupBy("one_id").agg(
        F.array_join(F.sort_array(F.collect_list("id_type")), ",").alias("signature")
    )
    return sig.groupBy("signature").agg(F.count(F.lit(1)).alias("profiles"))


def rows_by_profile(keyed: DataFrame, membership: DataFrame) -> DataFrame:
    """Link rows with the ``one_id`` of their vertex endpoints.

    Both endpoints of a row lie in one profile, so the row is keyed by either
    present endpoint.  A hot identifier is only a skewed join key, which
    adaptive execution splits.
    """
    ids = membership.select(F.col("id").alias("_vid"), "one_id")
    rows = keyed.withColumn("_vid", F.coalesce("left_id", "right_id")).where(F.col("_vid").isNotNull())
    return rows.join(ids, "_vid").drop("_vid")


def profile_activity(keyed: DataFrame, membership: DataFrame) -> DataFrame:
    """Link rows and first/last real observation day per profile."""
    rows = rows_by_profile(keyed, membership).withColumn("_day", calendar_day("link_date"))
    agg = rows.groupBy("one_id").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
    )
    return agg.select(
        "one_id",
        "link_rows",
        F.date_format("_first", "yyyyMMdd").alias("first_link_date"),
        F.date_format("_last", "yyyyMMdd").alias("last_link_date"),
    )


def profile_sources(keyed: DataFrame, membership: DataFrame) -> DataFrame:
    """Sorted distinct non-null sources of each profile's link rows, and their number."""
    rows = rows_by_profile(keyed, membership).select("one_id", "source").distinct()
    agg = rows.groupBy("one_id").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    return agg.withColumn("n_sources", F.size("sources").cast("long"))


def profile_depth(membership: DataFrame, edges: DataFrame) -> DataFrame:
    """Most hops from each profile's representative to any of its members."""
    from idweave.functions import one_id_of
    from idweave.operators.graph import group_depths

    members = membership.select("component", "id", (F.col("one_id") == one_id_of("id_type", "id_value")).alias("starts"))
    sizes = membership.groupBy("one_id", "component").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(group_depths(members, edges), "component").select(
        "one_id", "members", F.col("depth").cast("long").alias("depth")
    )


def profile_counts_by_threshold(vertices: DataFrame, edges: DataFrame, thresholds: list[int]) -> DataFrame:
    """Profiles and one-member profiles at every threshold, in one component run.

    An edge of weight ``w`` takes part at each threshold ``t <= w``; the
    threshold becomes a scope column, so one run finds the components of all
    thresholds together.  Thresholds that keep the same edges share a scope.
    Vertices are the same at every threshold, so
    ``profiles = vertices - linked vertices + components of linked vertices``.
    """
    from idweave.operators.graph import LAST_EDGES, edge_components
    from idweave.storage import RoundStore, new_work_dir

    spark = vertices.sparkSession
    store = RoundStore(spark, new_work_dir(spark, "threshold-sweep"))
    pairs = store.materialize("pairs", lambda: edges.select("src", "dst", "weight"))
    # A higher threshold keeps a subset, so equal counts mean equal edges.
    kept = pairs.agg(*[F.count_if(F.col("weight") >= int(t)) for t in thresholds]).first()
    scope_of = {int(t): int(thresholds[kept.index(n)]) for t, n in zip(thresholds, kept)}
    levels = F.array(*[F.lit(t) for t in sorted(set(scope_of.values()))])
    scoped = pairs.where(F.col("src") != F.col("dst")).select(
        F.explode(F.filter(levels, lambda t: t <= F.col("weight"))).alias("scope"), "src", "dst"
    )
    comp = edge_components(scoped, scope=["scope"], state_dir=store.table("components"), small_rest=LAST_EDGES)
    per = comp.groupBy("scope").agg(
        F.count(F.lit(1)).alias("linked"),
        F.sum(F.when(F.col("id") == F.col("component"), 1).otherwise(0)).alias("groups"),
    )
    n = vertices.count()
    grid = spark.createDataFrame(list(scope_of.items()), "threshold int, scope int")
    out = grid.join(per, "scope", "left").fillna(0, ["linked", "groups"])
    return out.select(
        F.col("threshold").cast("int"),
        (F.lit(n) - F.col("linked") + F.col("groups")).cast("long").alias("profiles"),
        (F.lit(n) - F.col("linked")).cast("long").alias("single_member_profiles"),
    )
