"""Link files, line validation and profile sinks, on made-up files written by the tests."""

import collections

from idweave import resolve_identities
from tests.links_data import links_df

# A made-up delivery: BOM, header, CR line ends, blank and short lines, a tenth field,
# quotes and backslashes that must stay literal.
RAW = (
    "﻿id;u1;phone;555;t;{\"a\":\"1\"};20261201;g1;crm.a\r\n"
    "left_type;left_value;right_type;right_value;tags;extra;link_date;link_group;source\r\n"
    "   \r\n"
    "\r\n"
    "id;u2;phone;555\r\n"
    "id;u3;Email;\"q;x\\y;z;;20261341;g2;src;extra\r\n"
    "  ;;;;;;;;\n"
)


def _lines(spark, texts):
    rows = [(i + 1, "f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_rewritten_table_gives_new_profiles(spark, scratch):
    from idweave.plans import jobs

    path = f"{scratch}/id_links.parquet"
    links_df(spark, ["id:1~id:2"]).write.parquet(path)
    assert jobs.resolve_identities(spark, scratch).count() == 1
    links_df(spark, ["id:1~id:2", "id:3~id:4"]).write.mode("overwrite").parquet(path)
    assert jobs.resolve_identities(spark, scratch).count() == 2
