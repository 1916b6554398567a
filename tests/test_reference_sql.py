"""Each job against its DuckDB statement, on the smallest tables."""

import pytest

from idweave.plans import jobs
from idweave.plans import reference_sql as Q
from tests.sqlcheck import duck, duck_rows, spark_rows

PAIRS = [
    ("normalize_links", Q.NORMALIZED_LINKS),
    ("assign_vertex_ids", Q.KEYED_LINKS),
    ("canonicalize_edges", Q.CANONICAL_EDGES),
    ("aggregate_edges", Q.EDGE_WEIGHTS),
    ("filter_edges", Q.TRUSTED_EDGES),
    ("explode_endpoints", Q.ENDPOINTS),
    ("aggregate_vertices", Q.VERTEX_WEIGHTS),
    ("vertex_id_collisions", Q.SHARED_VERTEX_IDS),
    ("encode_id_types", Q.ENCODED_TYPES),
    ("decode_id_types", Q.DECODED_TYPES),
    ("dedupe_link_rows", Q.DISTINCT_LINK_ROWS),
    ("adjacency_lists", Q.NEIGHBOUR_LISTS),
    ("edge_triplets", Q.TRIPLETS),
    ("build_profiles", Q.PRIOR_PROFILES),
    ("stamp_generate_date", Q.STAMPED_PRIOR_PROFILES),
    ("conflicting_prior_mappings", Q.MULTI_FILED_IDENTIFIERS),
    ("edge_weight_distribution", Q.PAIR_WEIGHT_COUNTS),
    ("degree_distribution", Q.DEGREE_COUNTS),
    ("hub_identifiers", Q.TOP_HUBS),
    ("stranded_identifiers", Q.STRANDED),
    ("values_shared_across_types", Q.SHARED_VALUES),
    ("id_type_variants", Q.TYPE_SPELLINGS),
    ("link_type_pairs", Q.TYPE_PAIR_COUNTS),
    ("identifier_first_last_seen", Q.FIRST_LAST_SEEN),
    ("late_link_report", Q.LATE_ARRIVALS),
    ("link_quality_report", Q.SOURCE_QUALITY),
    ("validate_links", Q.ACCEPTED_LINES),
    ("quarantine_link_lines", Q.REJECTED_LINES),
    ("assign_one_id", Q.IDENTIFIER_ONE_IDS),
    ("resolve_identities", Q.RESOLVED_PROFILES),
    ("resolve_identities_simplified", Q.RESOLVED_PROFILES),
    ("profile_size_distribution", Q.PROFILE_SIZE_COUNTS),
    ("largest_profiles", Q.TOP_PROFILES),
    ("profile_type_counts", Q.PROFILE_TYPE_VALUE_COUNTS),
    ("multi_account_profiles", Q.MULTI_ACCOUNT),
    ("profile_type_signatures", Q.TYPE_SIGNATURE_COUNTS),
    ("connected_components", Q.COMPONENT_IDS),
    ("elect_representatives", Q.COMPONENT_REPRESENTATIVES),
    ("upsert_mapping", Q.MERGED_MAPPING),
    ("mapping_changes", Q.MAPPING_STATUS),
    ("lookup_prior_identifiers", Q.PRIOR_IDENTIFIER_LOOKUP),
]


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, small_tables, con, name, sql):
    df = getattr(jobs, name)(spark, small_tables)
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert got == want, f"{name}: {len(got - want)} rows only in Spark, {len(want - got)} only in SQL"
