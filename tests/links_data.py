"""Small link tables built inside the tests.  All identifiers are made up."""

import datetime

from pyspark.sql import types as T

LINK_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in [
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
        ]
    ]
    + [T.StructField("ingested_at", T.TimestampType())]
)

BASE_TIME = datetime.datetime(2026, 12, 5, 10, 0, 0)


def end(text):
    if text is None:
        return None, None
    t, v = text.split(":", 1)
    return t, (None if v == "NULL" else v)


def link_rows(specs, source="crm.test", date="20261201"):
    """``"type:value~type:value"`` specs to eleven-column rows."""
    rows = []
    for i, spec in enumerate(specs):
        left, right = spec.split("~")
        lt, lv = end(left)
        rt, rv = end(right)
        ts = BASE_TIME + datetime.timedelta(minutes=i)
        rows.append((lt, lv, rt, rv, None, None, date, "g1", source, "f1.txt", ts))
    return rows


def links_df(spark, specs, **kw):
    return spark.createDataFrame(link_rows(specs, **kw), LINK_SCHEMA)
