"""Streaming jobs over a folder of tables, each run until the feed is drained.

Each job reads its table as a file stream, runs with an ``availableNow``
trigger and returns its output table read back.  Checkpoint and output
folders are named after the input files and the code, so running a job
again after a stop resumes from its checkpoint: nothing is lost and
nothing is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions import is_calendar_day, utc_date, utc_day_text
from idweave.operators.links import (
    LINK_COLUMNS,
    aggregate_vertices,
    assign_vertex_ids,
    explode_endpoints,
    normalize_links,
)
from idweave.operators.profiles import today_text
from idweave.operators.reports import LATE_AFTER_DAYS
from idweave.sources.links import check_link_lines
from idweave.storage import shared_dir
from idweave.streaming.incremental import IncrementalResolver
from idweave.streaming.sinks import read_batches, read_latest, write_batch

# Arrival windows of the hourly feeds.
HOUR = "1 hour"

# Input of one micro-batch: files are taken until they reach this size.  Each
# batch has a fixed cost, so a backlog of many small files must not take one
# batch a file.
BATCH_BYTES = 1 << 30

# Size of the per-hour top list.
TOP_PER_HOUR = 10

# Run day of the streaming mapping merge.
STREAM_UPSERT_RUN_DATE = "20261231"


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A file stream over one table (a Parquet file or a folder of them)."""
    path = table_path(tables, name)
    schema = spark.read.parquet(path).schema
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(fs_path).isDirectory():
        # The file source needs a folder or a pattern: match the one file.
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def _work(spark: SparkSession, tables: str, name: str, job: str) -> str:
    """Folder of a job's checkpoint and state, named by the job and its feed.

    Files that arrive later do not change it, so the next run reads only them.
    """
    feed = hashlib.md5(table_path(tables, name).encode()).hexdigest()
    return f"{shared_dir(spark)}/idweave/stream-{job}-{feed}"


def drain(writer, checkpoint: str) -> None:
    """Run a streaming write until all available input is processed."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _log_sink(df: DataFrame, work: str, mode: str = "update") -> None:
    out = f"{work}/out"
    drain(
        df.writeStream.outputMode(mode).foreachBatch(lambda batch, bid: write_batch(batch, out, bid)),
        f"{work}/checkpoint",
    )


def _endpoints(links: DataFrame) -> DataFrame:
    keyed = assign_vertex_ids(normalize_links(links))
    return explode_endpoints(keyed)


def stream_vertex_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Running identifier weights, kept in Spark's state store across micro-batches."""
    work = _work(spark, tables, "id_links", "vertex-weights")
    links = stream_table(spark, tables, "id_links")
    _log_sink(aggregate_vertices(_endpoints(links)), work)
    schema = "id long, id_type string, id_value string, weight long"
    return read_latest(spark, f"{work}/out", ["id_type", "id_value"], schema)


def stream_dedupe_link_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First copies of link rows, appended once each to a file table.

    The state holds every row seen, so the result is exact for any arrival order.
    """
    work = _work(spark, tables, "id_links", "dedupe")
    links = stream_table(spark, tables, "id_links")
    firsts = links.dropDuplicates(LINK_COLUMNS)
    drain(firsts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*LINK_COLUMNS)


def stream_link_volume_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly arrivals per source, late observations counted; no row is dropped for lateness."""
    work = _work(spark, tables, "id_links", "volume-hourly")
    links = stream_table(spark, tables, "id_links")
    observed = F.when(is_calendar_day("link_date"), F.to_date("link_date", "yyyyMMdd"))
    late = F.datediff(utc_date("ingested_at"), observed) >= LATE_AFTER_DAYS
    agg = links.groupBy(F.window("ingested_at", HOUR).alias("w"), "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
    )
    _log_sink(agg.select(F.col("w.start").alias("window_start"), "source", "rows", "late_rows"), work)
    schema = "window_start timestamp, source string, rows long, late_rows long"
    return read_latest(spark, f"{work}/out", ["window_start", "source"], schema)


def stream_new_identifiers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers by the UTC day they were first seen, per type."""
    work = _work(spark, tables, "id_links", "new-identifiers")
    links = stream_table(spark, tables, "id_links")
    seen = (
        links.select(
            F.inline(
                F.array(
                    F.struct(F.col("left_type").alias("id_type"), F.col("left_value").alias("id_value")),
                    F.struct(F.col("right_type").alias("id_type"), F.col("right_value").alias("id_value")),
                )
            ),
            "ingested_at",
        )
        .where(F.col("id_type").isNotNull() & F.col("id_value").isNotNull())
        .groupBy("id_type", "id_value")
        .agg(F.min("ingested_at").alias("first_seen"))
    )
    _log_sink(seen, work)
    schema = "id_type string, id_value string, first_seen timestamp"
    firsts = read_latest(spark, f"{work}/out", ["id_type", "id_value"], schema)
    return firsts.groupBy(utc_day_text("first_seen").alias("first_day"), "id_type").agg(
        F.count(F.lit(1)).alias("new_identifiers")
    )


def stream_top_endpoints_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent identifiers of every arrival hour.

    Nearly every identifier of an hour is a key of its own, so each
    micro-batch stores its own counts and reading sums them: no executor holds
    the counts of all hours in memory.
    """
    from pyspark.sql import Window

    work = _work(spark, tables, "id_links", "endpoint-counts")
    links = stream_table(spark, tables, "id_links")
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("left_type").alias("id_type"), F.col("left_value").alias("id_value")),
                F.struct(F.col("right_type").alias("id_type"), F.col("right_value").alias("id_value")),
            )
        ),
        F.window("ingested_at", HOUR)["start"].alias("window_start"),
    ).where(F.col("id_type").isNotNull() & F.col("id_value").isNotNull())
    keys = ["window_start", "id_type", "id_value"]

    def count(batch: DataFrame, bid: int) -> None:
        write_batch(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")), f"{work}/out", bid)

    drain(ends.writeStream.foreachBatch(count), f"{work}/checkpoint")
    schema = "window_start timestamp, id_type string, id_value string, occurrences long"
    counts = read_batches(spark, f"{work}/out", schema).groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))
    order = Window.partitionBy("window_start").orderBy(F.desc("occurrences"), "id_type", "id_value")
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= TOP_PER_HOUR).select(
        "window_start", "rank", "id_type", "id_value", "occurrences"
    )


VALIDATED_SCHEMA = (
    "line_id long, file_name string, line_no long, left_type string, left_value string, "
    "right_type string, right_value string, tags string, extra string, link_date string, "
    "link_group string, source string"
)
QUARANTINE_SCHEMA = "line_id long, file_name string, line_no long, line string, reason string"


def validate_stream(spark: SparkSession, tables: str) -> str:
    """Validate arriving link lines into ``accepted`` and ``quarantine`` batch tables."""
    from idweave.sources.links import RAW_LINK_FIELDS

    work = _work(spark, tables, "link_lines", "validate")

    def route(batch: DataFrame, bid: int) -> None:
        checked = check_link_lines(batch).persist()
        good = checked.where(F.col("reason").isNull()).select("line_id", "file_name", "line_no", *RAW_LINK_FIELDS)
        bad = checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")
        write_batch(good, f"{work}/accepted", bid)
        write_batch(bad, f"{work}/quarantine", bid)
        checked.unpersist()

    lines = stream_table(spark, tables, "link_lines")
    drain(lines.writeStream.foreachBatch(route), f"{work}/checkpoint")
    return work


def stream_validate_link_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted link lines of the streaming validation, each line once."""
    work = validate_stream(spark, tables)
    return read_batches(spark, f"{work}/accepted", VALIDATED_SCHEMA).drop("batch")


def stream_quarantine_link_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected link lines of the streaming validation with their reasons, each line once."""
    work = validate_stream(spark, tables)
    return read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).drop("batch")


def _resolver(spark: SparkSession, tables: str, job: str, run_date: str, prior: DataFrame | None) -> IncrementalResolver:
    work = _work(spark, tables, "id_links", job)
    resolver = IncrementalResolver(spark, f"{work}/state", run_date, prior)
    links = stream_table(spark, tables, "id_links")
    drain(links.writeStream.foreachBatch(resolver), f"{work}/checkpoint")
    return resolver


def stream_resolve_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles kept current per micro-batch; equal to a full resolution once drained."""
    return _resolver(spark, tables, "resolve", today_text(), None).profiles()


def stream_upsert_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """The standing mapping, merged by identifier after every micro-batch."""
    prior = spark.read.parquet(table_path(tables, "prior_mapping"))
    return _resolver(spark, tables, "upsert", STREAM_UPSERT_RUN_DATE, prior).mapping()

