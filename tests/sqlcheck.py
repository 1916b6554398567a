"""Run DuckDB SQL over the same Parquet tables and compare rows with Spark."""

import collections
import datetime

import duckdb

TABLES = ["id_links", "link_lines", "prior_mapping", "id_types"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(x):
    if isinstance(x, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, float):
        return round(x, 9)
    return x


def spark_rows(df):
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(norm(row[i]) for i in idx) for row in cur.fetchall())
