"""Column expressions shared by the operators."""

from idweave.functions.expressions import (
    calendar_day,
    is_calendar_day,
    key_text,
    label,
    one_id_of,
    utc_date,
    utc_day_text,
    vertex_id,
)

__all__ = [
    "calendar_day",
    "is_calendar_day",
    "key_text",
    "label",
    "one_id_of",
    "utc_date",
    "utc_day_text",
    "vertex_id",
]
