"""Web archives written and read in chunks, so no record is ever held whole.

A payload becomes rows of a chunked record table, ``row, chunk, data``.  One
pass over it carries the SHA-1 of every record from chunk to chunk, across
Arrow batches, and leaves length and digest on the record's last chunk.  That
settles which records repeat an earlier payload before anything is written:
of the records with equal payloads, the one with the largest id is a
``response``, the others are ``revisit`` records that refer to it.  The rows
then stream, in order, into archives (WARC 1.1, one gzip member a record).

Defined cases: a null payload counts as an empty one; a null id is written as
an empty name and read back as null; repeated ids and repeated rows are all
written; control characters and spaces in an address are percent-encoded, and
a record without an address takes its own name as one; an empty table gives no
archives; other columns are not written.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import stored

# Payload bytes in one row of the record table.
CHUNK_BYTES = 256 << 10
# Records are named by this prefix and their id.
NAME = "urn:record:"
COMPRESSION = 6
# Rows that a reader gathers before it hands them on.
ROWS_PER_BATCH = 4096

RECORDS = "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
CHUNKS = "record_id long, chunk long, data binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def chunk_rows(pages: DataFrame, record_id: str, address: str, payload: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``row, record_id, address, chunk, last, data``: the payloads cut into chunks.

    The chunks of a record follow each other in one partition.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(record_id).cast("long").alias("record_id"),
        F.col(address).alias("address"),
        data.alias("data"),
    )
    last = F.greatest(F.ceil(F.octet_length("data") / chunk_bytes) - 1, F.lit(0))
    cut = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk"))
    piece = F.substring("data", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
    return cut.select("row", "record_id", "address", "chunk", (F.col("chunk") == last).alias("last"), piece.alias("data"))


def with_digests(chunks: DataFrame) -> DataFrame:
    """Chunk rows with the record's ``n_bytes`` and ``digest`` on its last one.

    Needs the chunks of a record in order, one after another; only the running
    digest of the current record is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, length = hashlib.sha1(), 0
        for batch in batches:
            lengths, digests = [], []
            for data, last in zip(batch.column("data"), batch.column("last").to_pylist()):
                data = data.as_buffer()
                state.update(data)
                length += data.size
                lengths.append(length if last else None)
                digests.append(_digest_text(state.digest()) if last else None)
                if last:
                    state, length = hashlib.sha1(), 0
            columns = [*batch.columns, pa.array(lengths, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_bytes", "digest"])

    fields = "row long, record_id long, address string, chunk long, last boolean, data binary"
    return chunks.mapInArrow(run, f"{fields}, n_bytes long, digest string")


def record_heads(table: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``row, record_id, address, n_bytes, digest, revisit, refers_to`` for every record.

    Payloads shorter than ``min_revisit_bytes`` are always written out.  Each
    payload's best record is a grouped maximum, so one that very many records
    share ships one row per task.
    """
    ends = table.where("last").select("row", "record_id", "address", "n_bytes", "digest")
    best = ends.groupBy("n_bytes", "digest").agg(F.max(F.struct("record_id", "row")).alias("best"))
    revisit = (F.col("best.row") != F.col("row")) & (F.col("n_bytes") >= min_revisit_bytes)
    heads = ends.join(best, ["n_bytes", "digest"]).withColumn("revisit", revisit)
    return heads.withColumn("refers_to", F.when(F.col("revisit"), F.col("best.record_id"))).drop("best")


def _name(record_id: int | None) -> str:
    return NAME + ("" if record_id is None else str(record_id))


def _id(name: str) -> int | None:
    number = name.strip("<>").removeprefix(NAME)
    return int(number) if number else None


def _head(record: dict, date: str) -> bytes:
    """Record header and HTTP header; the payload follows if the record is a response."""
    name = _name(record["record_id"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['n_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if record["revisit"] else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["address"] or name, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{record['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if record["revisit"] else record["n_bytes"]),
    }
    if record["revisit"]:
        fields["WARC-Refers-To"] = f"<{_name(record['refers_to'])}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(
    pages: DataFrame,
    folder: str,
    record_id: str = "page_id",
    address: str = "url",
    payload: str = "html",
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: str | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` to archives under ``folder``; returns their ``path`` s.

    An archive is moved into place when it is complete, so a repeated task
    leaves one whole archive.  ``date`` is the capture time in ISO 8601 (now
    by default).
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    chunks = chunk_rows(pages, record_id, address, payload, chunk_bytes)
    table = stored(with_digests(chunks), "record-chunks", compression="zstd")
    heads = record_heads(table, min_revisit_bytes).withColumn("chunk", F.lit(-1).cast("long"))
    rows = heads.unionByName(table.select("row", "chunk", "data"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _open(folder)
        name = f"records-{TaskContext.get().partitionId():06d}.warc.gz"
        draft, member, revisit = f"{root}/draft-{uuid.uuid4().hex}", None, False
        with target.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                data = batch.column("data")
                heads = batch.drop_columns(["data"]).to_pylist()
                for i, head in enumerate(heads):
                    if head["chunk"] < 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member, revisit = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31), head["revisit"]
                        out.write(member.compress(_head(head, date)))
                    elif not revisit:
                        out.write(member.compress(data[i].as_buffer()))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        if member:
            target.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        else:
            target.delete_file(draft)

    ordered = rows.repartition("row").sortWithinPartitions("row", "chunk")
    return stored(ordered.mapInArrow(run, "path string"), "archives")


def _fields(archive: gzip.GzipFile) -> dict[str, str]:
    """The header lines up to an empty one, by lower-case name."""
    fields = {}
    while line := archive.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def archive_records(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[dict[str, str], int, Iterator[bytes]]]:
    """Header, full payload length and payload chunks of every record of an archive.

    A record's chunks are read from the archive one by one, and skipped if the
    caller does not take them.
    """
    system, inner = _open(path)
    with system.open_input_stream(inner, compression=None) as source, gzip.GzipFile(fileobj=source) as archive:
        while version := archive.readline():
            if not re.match(rb"WARC/\d", version):
                raise ValueError(f"{path} holds no record where one should start")
            fields = _fields(archive)
            start = archive.tell()
            length = int(_fields(archive)["content-length"])
            left = int(fields["content-length"]) - (archive.tell() - start)

            def chunks() -> Iterator[bytes]:
                nonlocal left
                while left:
                    data = archive.read(min(left, chunk_bytes))
                    if not data:
                        raise ValueError(f"{path} ends within a record")
                    left -= len(data)
                    yield data

            payload = chunks()
            yield fields, length, payload
            for _ in payload:
                pass
            archive.read(4)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    batch: list[tuple] = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch = []
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def _each_archive(archives: DataFrame) -> DataFrame:
    """One archive a row, dealt over as many tasks as there are archives."""
    return archives.select("path").repartition(max(archives.count(), 1), "path")


def read_records(archives: DataFrame) -> DataFrame:
    """What the archives hold: one row a record, as :data:`RECORDS` names them.

    A response's length and digest are those of the bytes read; if they differ
    from its header the job fails.
    """
    names = ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])))

    def records(paths: Iterator[str]) -> Iterator[tuple]:
        for path in paths:
            for fields, length, payload in archive_records(path):
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                refers_to = None
                if kind == "revisit":
                    refers_to = _id(fields["warc-refers-to"])
                else:
                    state, size = hashlib.sha1(), 0
                    for data in payload:
                        state.update(data)
                        size += len(data)
                    if (size, _digest_text(state.digest())) != (length, digest):
                        raise ValueError(f"{fields['warc-record-id']} in {path} is damaged")
                yield _id(fields["warc-record-id"]), length, digest, kind, refers_to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch.column("path").to_pylist())
        yield from _batches(records(paths), schema, ROWS_PER_BATCH)

    return _each_archive(archives).mapInArrow(run, RECORDS)


def read_payloads(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of all responses as chunk rows: ``record_id, chunk, data``."""
    schema = pa.schema([("record_id", pa.int64()), ("chunk", pa.int64()), ("data", pa.binary())])

    def chunks(paths: Iterator[str]) -> Iterator[tuple]:
        for path in paths:
            for fields, _, payload in archive_records(path, chunk_bytes):
                if fields["warc-type"] == "response":
                    for number, data in enumerate(payload):
                        yield _id(fields["warc-record-id"]), number, data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch.column("path").to_pylist())
        yield from _batches(chunks(paths), schema, max((16 << 20) // chunk_bytes, 1))

    return _each_archive(archives).mapInArrow(run, CHUNKS)
