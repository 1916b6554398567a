"""From components to representatives, profile keys and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions import is_calendar_day, label, one_id_of


def elect_representatives(members: DataFrame) -> DataFrame:
    """The smallest ``(weight, id_value, id_type)`` vertex of each component.

    ``members`` has ``component, id_type, id_value, weight``.  A grouped
    ``min`` over the label struct combines map-side, so even a component
    holding a third of all vertices sends one partial row per task.
    """
    best = members.groupBy("component").agg(
        F.min(label("weight", "id_value", "id_type")).alias("rep")
    )
    return best.select(
        "component",
        F.col("rep.id_type").alias("rep_type"),
        F.col("rep.id_value").alias("rep_value"),
        F.col("rep.weight").alias("rep_weight"),
    )


def assign_one_id(members: DataFrame, representatives: DataFrame) -> DataFrame:
    """The narrow mapping: every identifier with its group's ``one_id``.

    This table scales with the identifiers, whatever the group sizes, and is
    the form to publish for very large groups.
    """
    keys = representatives.select("component", one_id_of("rep_type", "rep_value").alias("one_id"))
    return members.join(keys, "component").select("one_id", "id_type", "id_value")


def build_profiles(mapping: DataFrame) -> DataFrame:
    """One row per ``one_id``: ``id_map`` from type to its sorted distinct values.

    The rows are dealt by ``one_id`` once, which serves both aggregations: the
    values of each type, then the map of these arrays, keys ascending.
    """
    per_type = mapping.select("one_id", "id_type", "id_value").repartition("one_id").groupBy("one_id", "id_type").agg(
        F.sort_array(F.collect_set("id_value")).alias("id_values")
    )
    return per_type.groupBy("one_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("id_type", "id_values")))).alias(
            "id_map"
        )
    )


def last_link_dates(keyed_links: DataFrame) -> DataFrame:
    """``id, last_link_date``: the last real day on which each vertex was seen, if any.

    ``keyed_links`` has ``left_id, right_id, link_date``; text that names no
    day from year 1 on counts as no date.
    """
    # Text order is date order for real days; year 0 is no calendar year.
    day = F.when(is_calendar_day("link_date") & (F.col("link_date") >= "0001"), F.col("link_date"))
    seen = keyed_links.select(F.explode(F.array("left_id", "right_id")).alias("id"), day.alias("day"))
    return seen.where(F.col("id").isNotNull() & F.col("day").isNotNull()).groupBy("id").agg(
        F.max("day").alias("last_link_date")
    )


def primary_identifiers(membership: DataFrame, last_seen: DataFrame) -> DataFrame:
    """The identifier to use of each type in each profile, and how many others there are.

    That is the one seen last; without a date it comes after all dated ones.
    Ties go to the higher weight, then to the smaller value.  One grouped
    minimum over an ordered struct, so a giant profile ships one row per task.
    """
    recency = F.coalesce(F.col("last_link_date").cast("int"), F.lit(0))
    order = F.struct((-recency).alias("recency"), (-F.col("weight")).alias("weight"), "id_value", "last_link_date")
    best = (
        membership.join(last_seen, "id", "left")
        .groupBy("one_id", "id_type")
        .agg(F.min(order).alias("best"), (F.count(F.lit(1)) - 1).alias("alternatives"))
    )
    return best.select("one_id", "id_type", "best.id_value", "best.last_link_date", "alternatives")


def today_text() -> str:
    """The local date today as ``yyyyMMdd``."""
    import datetime

    return datetime.date.today().strftime("%Y%m%d")


def stamp_generate_date(profiles: DataFrame, run_date: str | None = None) -> DataFrame:
    """Add ``generate_date``: the run day as ``yyyyMMdd`` (default: today)."""
    return profiles.withColumn("generate_date", F.lit(run_date or today_text()))
