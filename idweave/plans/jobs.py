"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding
``id_links.parquet``, ``link_lines.parquet``, ``prior_mapping.parquet`` and
``id_types.parquet``, and returns a DataFrame.  Resolution runs are keyed by
their input files and parameters, so several reports over the same links
share one resolution, and a stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.sketches import approx_distinct_by, approx_quantiles, heavy_endpoints
from idweave.operators import bridges as B
from idweave.operators import graph as G
from idweave.operators import links as L
from idweave.operators import mapping as M
from idweave.operators import profiles as P
from idweave.operators import reports as R
from idweave.plans.refresh import combine_deliveries, refresh_identities
from idweave.plans.resolve import UNKNOWN_VERTEX, Resolution, resolve_graph, resolve_links
from idweave.plans.resolve import resolve_cleaned_identifiers as resolve_cleaned
from idweave.sources import links as S
from idweave.storage import keyed_work_dir, new_work_dir

# Threshold that trusts only pairs seen at least twice.
TRUSTED_THRESHOLD = 20

# Fixed run days of the mapping-maintenance jobs.
UPSERT_RUN_DATE = "20261231"
PUBLISH_RUN_DATE = "20261130"
STAMP_RUN_DATE = "20261231"

# Identifier type that names an account.
ACCOUNT_TYPE = "id"

# Buckets of the contraction and simplification jobs.
CONTRACT_BUCKETS = 2


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables, name))


def links_of(spark: SparkSession, tables: str) -> DataFrame:
    """The delivered link rows of a folder of tables."""
    return read_table(spark, tables, "id_links")


def resolution(
    spark: SparkSession,
    tables: str,
    threshold: float = 0,
    simplify: bool = False,
    max_hops: int | None = None,
    buckets: int = CONTRACT_BUCKETS,
) -> Resolution:
    """Resolution of a folder's links in a work folder named by their files and the parameters."""
    state = keyed_work_dir(spark, "resolve", [table_path(tables, "id_links")], threshold, simplify, max_hops, buckets)
    return resolve_links(links_of(spark, tables), threshold, simplify, max_hops, state_dir=state, buckets=buckets)


def _profiles(res: Resolution, run_date: str | None = None) -> DataFrame:
    return P.stamp_generate_date(P.build_profiles(res.mapping), run_date)


def _keyed(spark, tables) -> DataFrame:
    return L.assign_vertex_ids(L.normalize_links(links_of(spark, tables)))


def _graph(spark, tables, threshold: float = 0):
    return L.link_graph(links_of(spark, tables), threshold)


# Link operators ------------------------------------------------------------


def normalize_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link rows with the fields the jobs use and unit weights (10) on both endpoints and the link."""
    return L.normalize_links(links_of(spark, tables))


def assign_vertex_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized links with 60-bit vertex ids for both endpoints (null where incomplete)."""
    return _keyed(spark, tables)


def canonicalize_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One undirected row per link with two vertex endpoints: src <= dst, link weight 10."""
    return L.canonicalize_edges(_keyed(spark, tables))


def aggregate_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One weighted edge per vertex pair: 10 x its links in either direction (self pairs included)."""
    return L.aggregate_edges(L.canonicalize_edges(_keyed(spark, tables)))


def filter_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Edges seen in at least two links (weight >= 20): the trusted pairs."""
    return L.filter_edges(aggregate_edges(spark, tables), TRUSTED_THRESHOLD)


def explode_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """One row per complete endpoint of every link: the raw material of vertex weights."""
    return L.explode_endpoints(_keyed(spark, tables))


def aggregate_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct identifier with its weight, 10 x its endpoint occurrences."""
    return L.aggregate_vertices(L.explode_endpoints(_keyed(spark, tables)))


def vertex_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct identifiers sharing a vertex id; resolution must stop if any exist."""
    return L.vertex_id_collisions(aggregate_vertices(spark, tables))


def encode_id_types(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices with their type replaced by the dictionary's compact code (null when unknown)."""
    return L.encode_id_types(aggregate_vertices(spark, tables), read_table(spark, tables, "id_types"))


def decode_id_types(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded vertices with type names restored from the dictionary."""
    return L.decode_id_types(encode_id_types(spark, tables), read_table(spark, tables, "id_types"))


def dedupe_link_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct delivered link row with the number of copies that arrived."""
    return L.dedupe_link_rows(links_of(spark, tables))


# Graph operators -----------------------------------------------------------


def _pairs(spark, tables) -> DataFrame:
    return aggregate_edges(spark, tables).where(F.col("src") != F.col("dst"))


def adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted, repeat-free neighbour ids of every identifier that has a link."""
    return G.adjacency_lists(_pairs(spark, tables))


def edge_triplets(spark: SparkSession, tables: str) -> DataFrame:
    """Every linked pair with both endpoints' types, values and weights."""
    return G.edge_triplets(aggregate_vertices(spark, tables), _pairs(spark, tables))


def _components(res: Resolution) -> DataFrame:
    # Components are named by their smallest vertex id.
    members = res.membership.select("id", "one_id")
    names = members.groupBy("one_id").agg(F.min("id").alias("component"))
    return members.join(names, "one_id")


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every identifier's component, named by the smallest vertex id in it."""
    return _components(resolution(spark, tables)).select("id", "component")


def elect_representatives(spark: SparkSession, tables: str) -> DataFrame:
    """Each component's representative: lowest weight, then smallest value, then smallest type."""
    res = resolution(spark, tables)
    comp = _components(res).select("one_id", "component").distinct()
    return res.representatives.join(comp, "one_id").select(
        "component", "rep_type", "rep_value", "rep_weight"
    )


def contract_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Links contracted within two buckets: every non-root node with its bucket-local root."""
    return G.contract_edges(_pairs(spark, tables), CONTRACT_BUCKETS)


def rebalance_stars(spark: SparkSession, tables: str) -> DataFrame:
    """Contracted pairs rewired into sub-stars of at most 1024 per root."""
    return G.rebalance_stars(contract_edges(spark, tables))


def simplify_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Trusted edges (weight >= 20) contracted and rebalanced: a shallow edge list, same components."""
    kept = L.filter_edges(_pairs(spark, tables), TRUSTED_THRESHOLD)
    return G.simplify_edges(kept, CONTRACT_BUCKETS)


def propagate_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each identifier with the best label within 100 hops, as capped propagation leaves it."""
    res = resolution(spark, tables, max_hops=G.DEFAULT_MAX_HOPS)
    return res.membership.select("id", "id_type", "id_value", "label_weight", "label_value", "label_type")


# Profiles ------------------------------------------------------------------


def assign_one_id(spark: SparkSession, tables: str) -> DataFrame:
    """The narrow mapping: every identifier with the one_id of its group."""
    return resolution(spark, tables).mapping


def build_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of the standing mapping: one row per one_id with its identifiers by type."""
    return P.build_profiles(read_table(spark, tables, "prior_mapping"))


def stamp_generate_date(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of the standing mapping stamped with a fixed run day."""
    return P.stamp_generate_date(build_profiles(spark, tables), STAMP_RUN_DATE)


def resolve_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of all links at threshold 0, stamped with today's date."""
    return _profiles(resolution(spark, tables))


def resolve_identities_simplified(spark: SparkSession, tables: str) -> DataFrame:
    """The same profiles, computed over edges simplified into shallow stars first."""
    return _profiles(resolution(spark, tables, simplify=True))


def resolve_identities_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles that trust only pairs seen at least twice (threshold 20)."""
    return _profiles(resolution(spark, tables, threshold=TRUSTED_THRESHOLD))


def resolve_identities_capped(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles as capped propagation gives them: labels spread at most 100 hops."""
    return _profiles(resolution(spark, tables, max_hops=G.DEFAULT_MAX_HOPS))


def resolve_identities_capped_simplified(spark: SparkSession, tables: str) -> DataFrame:
    """Capped propagation (100 rounds) over simplified edges."""
    res = resolution(spark, tables, simplify=True, max_hops=G.DEFAULT_MAX_HOPS)
    return _profiles(res)


def resolve_identities_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles after collapsing exact re-deliveries, so re-sent files do not move representatives."""
    distinct = L.dedupe_link_rows(links_of(spark, tables)).drop("copies")
    state = keyed_work_dir(spark, "resolve-dedup", [table_path(tables, "id_links")])
    return _profiles(resolve_links(distinct, state_dir=state))


def resolve_combined_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles over the parsed links plus the newer raw lines that pass validation."""
    accepted, _ = S.validate_link_lines(read_table(spark, tables, "link_lines"))
    combined = combine_deliveries(links_of(spark, tables), accepted)
    state = keyed_work_dir(spark, "resolve-combined", [table_path(tables, n) for n in ("id_links", "link_lines")])
    return _profiles(resolve_links(combined, state_dir=state))


def resolve_cleaned_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of cleaned identifiers; placeholders go to a table of their own."""
    state = keyed_work_dir(spark, "resolve-cleaned", [table_path(tables, "id_links")])
    out = new_work_dir(spark, "placeholders")
    return resolve_cleaned(links_of(spark, tables), out, run_date=STAMP_RUN_DATE, state_dir=state)


def _accounts_and_phones(links: DataFrame) -> DataFrame:
    vertices = L.aggregate_vertices(L.explode_endpoints(L.assign_vertex_ids(L.normalize_links(links))))
    return vertices.where(F.col("id_type").isin("id", "phone"))


def _account_phone_pairs(links: DataFrame) -> DataFrame:
    kinds = F.array_sort(F.array("left_type", "right_type"))
    pairs = links.where(kinds == F.array(F.lit("id"), F.lit("phone")))
    return L.canonicalize_edges(L.assign_vertex_ids(L.normalize_links(pairs))).select("src", "dst").distinct()


def resolve_households(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts grouped by the phone numbers they share, whatever else links them."""
    vertices, edges = G.graph_from(
        links_of(spark, tables), _account_phone_pairs, _accounts_and_phones, default=UNKNOWN_VERTEX
    )
    state = keyed_work_dir(spark, "households", [table_path(tables, "id_links")])
    return resolve_graph(vertices, edges, run_date=STAMP_RUN_DATE, state_dir=state)


def fusing_links(spark: SparkSession, tables: str) -> DataFrame:
    """Single links that alone hold different accounts together in one profile."""
    res = resolution(spark, tables)
    state = keyed_work_dir(spark, "fusing-links", [table_path(tables, "id_links")])
    return B.fusing_links(res.membership, res.edges, ACCOUNT_TYPE, state_dir=state)


def profile_primary_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """For every profile and type, the most recently seen identifier and the number of others."""
    res = resolution(spark, tables)
    return P.primary_identifiers(res.membership, P.last_link_dates(res.keyed_links))


def daily_identity_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The standing mapping after a daily run over parsed links and newly delivered lines."""
    state = keyed_work_dir(spark, "resolve-combined", [table_path(tables, n) for n in ("id_links", "link_lines")])
    published = refresh_identities(
        links_of(spark, tables),
        read_table(spark, tables, "link_lines"),
        _prior(spark, tables),
        new_work_dir(spark, "identities"),
        UPSERT_RUN_DATE,
        state_dir=state,
    )
    return published.read("mapping")


# Sources and sinks ---------------------------------------------------------


def validate_links(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted link lines as typed rows; the rejected ones are written to a quarantine table beside them."""
    out = new_work_dir(spark, "validated")
    S.write_validated_lines(read_table(spark, tables, "link_lines"), f"{out}/accepted", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/accepted")


def quarantine_link_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected link lines with the first check each fails, read back from the quarantine table."""
    out = new_work_dir(spark, "validated")
    S.write_validated_lines(read_table(spark, tables, "link_lines"), f"{out}/accepted", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def write_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles written to a fresh folder as Parquet (map kept) and read back."""
    out = new_work_dir(spark, "profiles")
    profiles = resolve_identities(spark, tables)
    S.write_profiles(profiles, out)
    return S.read_profiles(spark, out)


def write_profiles_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles exported as CSV with a header, id_map as JSON text, and read back."""
    out = new_work_dir(spark, "profiles-csv")
    S.write_profiles_csv(resolve_identities(spark, tables), out)
    return S.read_profiles_csv(spark, out)


# Standing mapping ----------------------------------------------------------


def _prior(spark, tables) -> DataFrame:
    return read_table(spark, tables, "prior_mapping")


def upsert_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """The standing mapping with today's mapping merged in by identifier."""
    return M.upsert_mapping(assign_one_id(spark, tables), _prior(spark, tables), UPSERT_RUN_DATE)


def mapping_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers that are new, retired or moved compared with the standing mapping."""
    return M.mapping_changes(assign_one_id(spark, tables), _prior(spark, tables))


def profile_merges_and_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Today's profiles that merge several old ones, and old ones that fall apart."""
    return M.profile_merges_and_splits(assign_one_id(spark, tables), _prior(spark, tables))


def lookup_prior_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Every identifier of the standing mapping with today's one_id and profile size."""
    res = resolution(spark, tables)
    return M.lookup_identifiers(_prior(spark, tables), res.membership)


def conflicting_prior_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers the standing mapping files under more than one one_id."""
    return M.conflicting_prior_mappings(_prior(spark, tables))


def reconcile_prior_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """one_ids of the standing mapping joined transitively through shared identifiers."""
    return M.reconcile_prior_mapping(_prior(spark, tables))


# Reports -------------------------------------------------------------------


def stranded_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers that have links but lose all of them at threshold 20."""
    vertices, edges = _graph(spark, tables)
    return R.stranded_identifiers(vertices, edges, TRUSTED_THRESHOLD)


def edge_weight_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of vertex pairs per edge weight: evidence for choosing a threshold."""
    return R.edge_weight_distribution(aggregate_edges(spark, tables))


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of identifiers per count of distinct neighbours, zero included."""
    vertices, edges = _graph(spark, tables)
    return R.degree_distribution(vertices, edges)


def hub_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 identifiers with the most distinct neighbours."""
    vertices, edges = _graph(spark, tables)
    return R.hub_identifiers(vertices, edges)


def values_shared_across_types(spark: SparkSession, tables: str) -> DataFrame:
    """Values that occur under two or more identifier types."""
    return R.values_shared_across_types(aggregate_vertices(spark, tables))


def id_type_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Type spellings that differ only in case or surrounding white space."""
    return R.id_type_variants(links_of(spark, tables))


def link_type_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Links and distinct vertex pairs per unordered pair of identifier types."""
    return R.link_type_pairs(_keyed(spark, tables))


def identifier_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First and last arrival time and occurrence count of every identifier."""
    return R.identifier_first_last_seen(links_of(spark, tables))


def late_link_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source and arrival day: rows, late rows (observed two or more days earlier), undated rows."""
    return R.late_link_report(links_of(spark, tables))


def link_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: rows, missing endpoints, self-links, undated and exactly repeated rows."""
    return R.link_quality_report(links_of(spark, tables))


def _res(spark, tables) -> Resolution:
    return resolution(spark, tables)


def profile_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of profiles per member count."""
    return R.profile_size_distribution(_res(spark, tables).membership)


def largest_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 largest profiles with their representative."""
    res = _res(spark, tables)
    return R.largest_profiles(res.membership, res.representatives)


def profile_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct identifiers per profile and type."""
    return R.profile_type_counts(_res(spark, tables).membership)


def multi_account_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles holding two or more accounts (type 'id')."""
    return R.multi_account_profiles(_res(spark, tables).membership)


def profile_type_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Number of profiles per sorted set of identifier types."""
    return R.profile_type_signatures(_res(spark, tables).membership)


def profile_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Most hops from each profile's representative to any member."""
    res = _res(spark, tables)
    return R.profile_depth(res.membership, res.edges)


def profile_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Link rows and first/last real observation day per profile."""
    res = _res(spark, tables)
    return R.profile_activity(res.keyed_links, res.membership)


def profile_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct source tables that contributed links to each profile."""
    res = _res(spark, tables)
    return R.profile_sources(res.keyed_links, res.membership)


def profile_counts_by_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles and one-member profiles at thresholds 0, 10, ..., 100."""
    vertices, _ = _graph(spark, tables)
    return R.profile_counts_by_threshold(vertices, _pairs(spark, tables), R.SWEEP_THRESHOLDS)


def approx_distinct_identifiers_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct identifiers per type."""
    ends = explode_endpoints(spark, tables)
    return approx_distinct_by(ends, "id_type", F.col("id"), "approx_identifiers")


def approx_distinct_pairs_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct unordered vertex pairs per source."""
    keyed = _keyed(spark, tables).where(F.col("left_id").isNotNull() & F.col("right_id").isNotNull())
    pair = F.struct(F.least("left_id", "right_id"), F.greatest("left_id", "right_id"))
    return approx_distinct_by(keyed, "source", pair, "approx_pairs")


def approx_heavy_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers with at least 0.1% of all endpoint occurrences, from bounded-memory summaries."""
    return heavy_endpoints(explode_endpoints(spark, tables))


def approx_profile_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of profile sizes."""
    sizes = R.profile_sizes(_res(spark, tables).membership)
    return approx_quantiles(sizes, "members", name="members").withColumn(
        "members", F.col("members").cast("long")
    )


def incremental_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """The id_links delivery resolved against the standing mapping alone."""
    return M.incremental_resolution(links_of(spark, tables), _prior(spark, tables), P.today_text())


def stable_one_id_carryover(spark: SparkSession, tables: str) -> DataFrame:
    """Today's profiles, keeping earlier one_ids where most members carried them."""
    today = assign_one_id(spark, tables)
    keys = M.stable_one_ids(today, _prior(spark, tables))
    relabelled = today.join(keys.withColumnRenamed("one_id", "stable_one_id"), today["one_id"] == keys["today_one_id"])
    mapping = relabelled.select(F.col("stable_one_id").alias("one_id"), "id_type", "id_value")
    carried = keys.select(F.col("one_id"), "carried", F.col("today_one_id").alias("fresh_one_id"))
    return P.stamp_generate_date(P.build_profiles(mapping)).join(carried, "one_id")
