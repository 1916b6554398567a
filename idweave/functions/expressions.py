"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text placed between an identifier's type and value when it is hashed.
KEY_SEPARATOR = "::"

# A vertex id is the first 15 hex digits (60 bits) of the MD5 of the key text.
VERTEX_ID_HEX_DIGITS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(id_type: Column | str, id_value: Column | str) -> Column:
    """``type || '::' || value``; null when either part is null.

    ``concat`` (not ``concat_ws``) is used on purpose: a missing part must
    give no key rather than a key with the part left out.
    """
    return F.concat(_col(id_type), F.lit(KEY_SEPARATOR), _col(id_value))


def vertex_id(id_type: Column | str, id_value: Column | str) -> Column:
    """Non-negative 60-bit vertex id hashed from the identifier.

    Both endpoints of every link can be keyed independently, so edges and
    vertices agree without a join.  Strings are hashed as UTF-8.
    """
    hex_prefix = F.substring(F.md5(key_text(id_type, id_value)), 1, VERTEX_ID_HEX_DIGITS)
    return F.conv(hex_prefix, 16, 10).cast("long")


def one_id_of(id_type: Column | str, id_value: Column | str) -> Column:
    """Lower-case hex MD5 of the representative identifier: the profile key."""
    return F.md5(key_text(id_type, id_value))


def label(weight: Column | str, id_value: Column | str, id_type: Column | str) -> Column:
    """Orderable label of a vertex: smaller means a better representative.

    Struct fields compare left to right and strings compare by UTF-8 bytes,
    so ``min`` over this struct picks the lowest weight, then the smallest
    value, then the smallest type.
    """
    return F.struct(
        _col(weight).alias("weight"),
        _col(id_value).alias("id_value"),
        _col(id_type).alias("id_type"),
    )


def calendar_day(text: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` string, or null for anything else.

    Only strings of exactly eight ASCII digits that name a real day qualify;
    ``00000000`` and ``20261341`` give null.
    """
    c = _col(text)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_calendar_day(text: Column | str) -> Column:
    """True when ``text`` is a real calendar day written as ``yyyyMMdd``."""
    return calendar_day(text).isNotNull()


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_day_text(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as ``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")
