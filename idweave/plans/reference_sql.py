"""DuckDB SQL stating what the jobs in :mod:`idweave.plans.jobs` return.

The tables are views named ``id_links``, ``link_lines``, ``prior_mapping``
and ``id_types``.  The tests run each statement next to its job on the same
tables and compare the rows.  Resolution is stated with a recursive
reachability query, which is quadratic in component size and so suits
small tables only.
"""

# Vertex id: the first 15 hex digits of the MD5 of type || '::' || value.
_VID = "CAST(('0x' || substr(md5({t} || '::' || {v}), 1, 15)) AS BIGINT)"


def _vid(t: str, v: str) -> str:
    return _VID.format(t=t, v=v)


KEYED_LINKS = f"""
SELECT left_type, left_value, CAST(10 AS BIGINT) AS left_weight,
       right_type, right_value, CAST(10 AS BIGINT) AS right_weight,
       link_date, source, CAST(10 AS BIGINT) AS link_weight,
       {_vid('left_type', 'left_value')} AS left_id,
       {_vid('right_type', 'right_value')} AS right_id
FROM id_links"""

NORMALIZED_LINKS = """
SELECT left_type, left_value, CAST(10 AS BIGINT) AS left_weight,
       right_type, right_value, CAST(10 AS BIGINT) AS right_weight,
       link_date, source, CAST(10 AS BIGINT) AS link_weight
FROM id_links"""

CANONICAL_EDGES = f"""
SELECT least(left_id, right_id) AS src, greatest(left_id, right_id) AS dst, link_weight
FROM ({KEYED_LINKS}) WHERE left_id IS NOT NULL AND right_id IS NOT NULL"""

EDGE_WEIGHTS = f"""
SELECT src, dst, CAST(sum(link_weight) AS BIGINT) AS weight FROM ({CANONICAL_EDGES}) GROUP BY src, dst"""

TRUSTED_EDGES = f"SELECT * FROM ({EDGE_WEIGHTS}) WHERE weight >= 20"

ENDPOINTS = f"""
SELECT left_id AS id, left_type AS id_type, left_value AS id_value, left_weight AS weight
FROM ({KEYED_LINKS}) WHERE left_id IS NOT NULL
UNION ALL
SELECT right_id, right_type, right_value, right_weight FROM ({KEYED_LINKS}) WHERE right_id IS NOT NULL"""

VERTEX_WEIGHTS = f"""
SELECT id, id_type, id_value, CAST(sum(weight) AS BIGINT) AS weight FROM ({ENDPOINTS})
GROUP BY id, id_type, id_value"""

SHARED_VERTEX_IDS = f"""
WITH v AS ({VERTEX_WEIGHTS})
SELECT id, id_type, id_value FROM v WHERE id IN (SELECT id FROM v GROUP BY id HAVING count(*) > 1)"""

ENCODED_TYPES = f"""
SELECT v.id, v.id_value, CAST(t.type_code AS INTEGER) AS type_code
FROM ({VERTEX_WEIGHTS}) v LEFT JOIN id_types t ON t.id_type = v.id_type"""

DECODED_TYPES = f"""
SELECT e.id, t.id_type, e.id_value
FROM ({ENCODED_TYPES}) e LEFT JOIN id_types t ON CAST(t.type_code AS INTEGER) = e.type_code"""

DISTINCT_LINK_ROWS = """
SELECT left_type, left_value, right_type, right_value, tags, extra, link_date, link_group, source,
       file_name, ingested_at, count(*) AS copies
FROM id_links GROUP BY ALL"""

LINKED_PAIRS = f"SELECT * FROM ({EDGE_WEIGHTS}) WHERE src <> dst"

NEIGHBOUR_LISTS = f"""
WITH p AS ({LINKED_PAIRS}), s AS (SELECT src AS id, dst AS nbr FROM p UNION ALL SELECT dst, src FROM p)
SELECT id, list_sort(list(DISTINCT nbr)) AS neighbors FROM s GROUP BY id"""

TRIPLETS = f"""
WITH v AS ({VERTEX_WEIGHTS})
SELECT p.src, p.dst, p.weight, a.id_type AS src_type, a.id_value AS src_value, a.weight AS src_weight,
       b.id_type AS dst_type, b.id_value AS dst_value, b.weight AS dst_weight
FROM ({LINKED_PAIRS}) p JOIN v a ON a.id = p.src JOIN v b ON b.id = p.dst"""

PRIOR_PROFILES = """
WITH t AS (
  SELECT one_id, id_type, list_sort(list(DISTINCT id_value)) AS vals FROM prior_mapping GROUP BY one_id, id_type)
SELECT one_id, map_from_entries(list({'k': id_type, 'v': vals} ORDER BY id_type)) AS id_map
FROM t GROUP BY one_id"""

STAMPED_PRIOR_PROFILES = f"SELECT one_id, id_map, '20261231' AS generate_date FROM ({PRIOR_PROFILES})"

MULTI_FILED_IDENTIFIERS = """
SELECT id_type, id_value, list_sort(list(DISTINCT one_id)) AS one_ids,
       CAST(count(DISTINCT one_id) AS BIGINT) AS n_one_ids
FROM prior_mapping GROUP BY id_type, id_value HAVING count(DISTINCT one_id) >= 2"""

PAIR_WEIGHT_COUNTS = f"SELECT weight, count(*) AS edges FROM ({LINKED_PAIRS}) GROUP BY weight"

_DEGREES = f"""
WITH p AS ({LINKED_PAIRS}), s AS (SELECT src AS id FROM p UNION ALL SELECT dst FROM p),
d AS (SELECT id, count(*) AS degree FROM s GROUP BY id)
SELECT v.id, v.id_type, v.id_value, v.weight, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree
FROM ({VERTEX_WEIGHTS}) v LEFT JOIN d USING (id)"""

DEGREE_COUNTS = f"SELECT degree, count(*) AS vertices FROM ({_DEGREES}) GROUP BY degree"

TOP_HUBS = f"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id_type, id_value) AS INTEGER) AS rank,
       id_type, id_value, degree, weight
FROM ({_DEGREES}) ORDER BY degree DESC, id_type, id_value LIMIT 100"""

STRANDED = f"""
WITH p AS ({LINKED_PAIRS}),
a AS (SELECT src AS id FROM p UNION SELECT dst FROM p),
b AS (SELECT src AS id FROM p WHERE weight >= 20 UNION SELECT dst FROM p WHERE weight >= 20)
SELECT v.id_type, v.id_value, v.weight FROM ({VERTEX_WEIGHTS}) v
WHERE v.id IN (SELECT id FROM a) AND v.id NOT IN (SELECT id FROM b)"""

SHARED_VALUES = f"""
SELECT id_value, list_sort(list(DISTINCT id_type)) AS types, CAST(count(DISTINCT id_type) AS BIGINT) AS n_types
FROM ({VERTEX_WEIGHTS}) GROUP BY id_value HAVING count(DISTINCT id_type) >= 2"""

TYPE_SPELLINGS = """
WITH t AS (SELECT left_type AS t FROM id_links WHERE left_type IS NOT NULL
           UNION ALL SELECT right_type FROM id_links WHERE right_type IS NOT NULL)
SELECT lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS folded_type,
       list_sort(list(DISTINCT t)) AS spellings, CAST(count(*) AS BIGINT) AS occurrences
FROM t GROUP BY 1 HAVING count(DISTINCT t) >= 2"""

TYPE_PAIR_COUNTS = f"""
WITH k AS ({KEYED_LINKS})
SELECT least(left_type, right_type) AS type_a, greatest(left_type, right_type) AS type_b,
       CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT (least(left_id, right_id), greatest(left_id, right_id))) AS BIGINT) AS distinct_pairs
FROM k WHERE left_id IS NOT NULL AND right_id IS NOT NULL GROUP BY 1, 2"""

FIRST_LAST_SEEN = """
WITH e AS (SELECT left_type AS id_type, left_value AS id_value, ingested_at FROM id_links
           UNION ALL SELECT right_type, right_value, ingested_at FROM id_links)
SELECT id_type, id_value, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       CAST(count(*) AS BIGINT) AS occurrences
FROM e WHERE id_type IS NOT NULL AND id_value IS NOT NULL GROUP BY id_type, id_value"""

_OBSERVED_DAY = (
    "CASE WHEN regexp_matches(link_date, '^[0-9]{8}$') "
    "THEN CAST(try_strptime(link_date, '%Y%m%d') AS DATE) END"
)

LATE_ARRIVALS = f"""
WITH r AS (
  SELECT source, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrival, {_OBSERVED_DAY} AS observed
  FROM id_links),
l AS (SELECT *, date_diff('day', observed, arrival) AS lag FROM r)
SELECT source, strftime(arrival, '%Y%m%d') AS arrival_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag >= 2) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE observed IS NULL) AS BIGINT) AS undated_rows,
       CAST(max(lag) FILTER (WHERE lag >= 2) AS INTEGER) AS max_lag_days
FROM l GROUP BY source, arrival"""

SOURCE_QUALITY = f"""
WITH d AS (
  SELECT left_type, left_value, right_type, right_value, link_date, source, count(*) AS copies
  FROM id_links GROUP BY left_type, left_value, right_type, right_value, tags, extra, link_date,
                         link_group, source, file_name, ingested_at)
SELECT source, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(coalesce(sum(copies) FILTER (WHERE left_type IS NULL OR left_value IS NULL OR right_type IS NULL
                           OR right_value IS NULL), 0) AS BIGINT) AS missing_endpoint_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE left_type IS NOT NULL AND left_value IS NOT NULL
                           AND left_type = right_type AND left_value = right_value), 0) AS BIGINT) AS self_link_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE ({_OBSERVED_DAY}) IS NULL), 0) AS BIGINT) AS undated_rows,
  CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM d GROUP BY source"""

_CHECKED_LINES = """
WITH c AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS text FROM link_lines),
s AS (SELECT *, string_split(text, ';') AS f FROM c),
r AS (
  SELECT *, CASE
      WHEN regexp_matches(text, '^\\s*$') THEN 'blank'
      WHEN len(f) <> 9 THEN 'field_count'
      WHEN regexp_matches(f[1], '^\\s*$') OR regexp_matches(f[2], '^\\s*$')
        OR regexp_matches(f[3], '^\\s*$') OR regexp_matches(f[4], '^\\s*$') THEN 'missing_endpoint'
      WHEN NOT regexp_matches(f[7], '^[0-9]{8}$') THEN 'bad_date'
    END AS reason
  FROM s)"""

ACCEPTED_LINES = (
    _CHECKED_LINES
    + """
SELECT line_id, file_name, line_no,
       nullif(f[1], '') AS left_type, nullif(f[2], '') AS left_value, nullif(f[3], '') AS right_type,
       nullif(f[4], '') AS right_value, nullif(f[5], '') AS tags, nullif(f[6], '') AS extra,
       nullif(f[7], '') AS link_date, nullif(f[8], '') AS link_group, nullif(f[9], '') AS source
FROM r WHERE reason IS NULL"""
)

REJECTED_LINES = _CHECKED_LINES + "\nSELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"

# Identifier membership at threshold 0: every vertex with the rank of its
# component's best label (weight, value, type).
_MEMBERSHIP = f"""
WITH RECURSIVE
v AS ({VERTEX_WEIGHTS}),
r AS (SELECT *, row_number() OVER (ORDER BY weight, id_value, id_type) AS n FROM v),
e AS (
  SELECT DISTINCT least(a.n, b.n) AS s, greatest(a.n, b.n) AS d
  FROM ({LINKED_PAIRS}) p JOIN r a ON a.id = p.src JOIN r b ON b.id = p.dst),
u AS (SELECT s, d FROM e UNION SELECT d, s FROM e),
reach(n, m) AS (
  SELECT n, n FROM r
  UNION
  SELECT u.d, reach.m FROM reach JOIN u ON u.s = reach.n WHERE reach.m < u.d),
c AS (SELECT n, min(m) AS m FROM reach GROUP BY n),
mem AS (
  SELECT r.id, r.id_type, r.id_value, r.weight, md5(rep.id_type || '::' || rep.id_value) AS one_id,
         rep.id_type AS rep_type, rep.id_value AS rep_value, rep.weight AS rep_weight
  FROM c JOIN r USING (n) JOIN r rep ON rep.n = c.m)"""

IDENTIFIER_ONE_IDS = _MEMBERSHIP + "\nSELECT one_id, id_type, id_value FROM mem"

RESOLVED_PROFILES = (
    _MEMBERSHIP
    + """,
t AS (SELECT one_id, id_type, list_sort(list(id_value)) AS vals FROM mem GROUP BY one_id, id_type)
SELECT one_id, map_from_entries(list({'k': id_type, 'v': vals} ORDER BY id_type)) AS id_map,
       strftime(current_date, '%Y%m%d') AS generate_date
FROM t GROUP BY one_id"""
)

PROFILE_SIZE_COUNTS = (
    _MEMBERSHIP
    + """,
s AS (SELECT one_id, count(*) AS members FROM mem GROUP BY one_id)
SELECT members, count(*) AS profiles FROM s GROUP BY members"""
)

TOP_PROFILES = (
    _MEMBERSHIP
    + """,
s AS (SELECT one_id, count(*) AS members, any_value(rep_type) AS rep_type, any_value(rep_value) AS rep_value
      FROM mem GROUP BY one_id)
SELECT CAST(row_number() OVER (ORDER BY members DESC, one_id) AS INTEGER) AS rank,
       one_id, members, rep_type, rep_value
FROM s ORDER BY members DESC, one_id LIMIT 100"""
)

PROFILE_TYPE_VALUE_COUNTS = _MEMBERSHIP + "\nSELECT one_id, id_type, count(*) AS n_values FROM mem GROUP BY one_id, id_type"

MULTI_ACCOUNT = (
    _MEMBERSHIP
    + """
SELECT one_id, CAST(count(*) FILTER (WHERE id_type = 'id') AS BIGINT) AS accounts, count(*) AS members
FROM mem GROUP BY one_id HAVING count(*) FILTER (WHERE id_type = 'id') >= 2"""
)

TYPE_SIGNATURE_COUNTS = (
    _MEMBERSHIP
    + """,
s AS (SELECT one_id, array_to_string(list_sort(list(DISTINCT id_type)), ',') AS signature FROM mem GROUP BY one_id)
SELECT signature, count(*) AS profiles FROM s GROUP BY signature"""
)

COMPONENT_IDS = (
    _MEMBERSHIP
    + """
SELECT id, min(id) OVER (PARTITION BY one_id) AS component FROM mem"""
)

COMPONENT_REPRESENTATIVES = (
    _MEMBERSHIP
    + """
SELECT min(id) AS component, any_value(rep_type) AS rep_type, any_value(rep_value) AS rep_value,
       any_value(rep_weight) AS rep_weight
FROM mem GROUP BY one_id"""
)

_PRIOR_ENTRIES = """
pr AS (
  SELECT id_type, id_value, generate_date, min(one_id) AS one_id FROM prior_mapping p
  WHERE generate_date = (SELECT max(generate_date) FROM prior_mapping q
                         WHERE q.id_type = p.id_type AND q.id_value = p.id_value)
  GROUP BY id_type, id_value, generate_date)"""

MERGED_MAPPING = (
    _MEMBERSHIP
    + ","
    + _PRIOR_ENTRIES
    + """
SELECT one_id, id_type, id_value, '20261231' AS generate_date FROM mem
UNION ALL
SELECT one_id, id_type, id_value, generate_date FROM pr
WHERE NOT EXISTS (SELECT 1 FROM mem WHERE mem.id_type = pr.id_type AND mem.id_value = pr.id_value)"""
)

MAPPING_STATUS = (
    _MEMBERSHIP
    + ","
    + _PRIOR_ENTRIES
    + """
SELECT id_type, id_value, pr.one_id AS prior_one_id, mem.one_id AS current_one_id,
       CASE WHEN pr.one_id IS NULL THEN 'new' WHEN mem.one_id IS NULL THEN 'retired' ELSE 'changed' END AS status
FROM mem FULL OUTER JOIN pr USING (id_type, id_value)
WHERE pr.one_id IS NULL OR mem.one_id IS NULL OR pr.one_id <> mem.one_id"""
)

PRIOR_IDENTIFIER_LOOKUP = (
    _MEMBERSHIP
    + """,
s AS (SELECT one_id, count(*) AS members FROM mem GROUP BY one_id),
w AS (SELECT DISTINCT id_type, id_value FROM prior_mapping)
SELECT w.id_type, w.id_value, mem.one_id AS current_one_id, s.members
FROM w LEFT JOIN mem USING (id_type, id_value) LEFT JOIN s ON s.one_id = mem.one_id"""
)
