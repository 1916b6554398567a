"""Token files: a corpus as token ids, one compressed frame per document.

A token file holds the documents of one range of ids in ascending order:

* the header: ``MAGIC`` and the SHA-256 of the compression dictionary;
* one Zstandard frame per document, over its ids as little-endian unsigned
  16-bit integers, all compressed with one dictionary shared by the corpus;
* the index: per document its id (and whether it is null), the end of its
  frame, and its number of ids;
* the footer: number of documents and position of the index.

The dictionary is trained on the serialised ids of a bounded sample, which is
what makes short documents small although each can be read by itself.  It is
stored once, beside the files, and a file is only read with the dictionary
whose hash it names.

Defined cases: a null or empty text has only the end id; repeated document ids
are all stored, in order of their text; an empty table gives no files.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.vocabulary import ByteLevelEncoder, per_process
from idweave.llm.words import slices

MAGIC = b"IDWTOK01"
# Id 0 ends every document.
END = b"\0\0"
HEADER = len(MAGIC) + 32
FOOTER = "<QQ"
# The dictionary is trained on at most this many documents.
DICTIONARY_SAMPLE = 2_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


@dataclass(frozen=True)
class TokenFile:
    """A written file: its place in the corpus and the ids of all files before it."""

    path: str
    number: int
    n_tokens: int
    start: int = 0


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def train_dictionary(documents: DataFrame, vocabulary: str, sample: int = DICTIONARY_SAMPLE) -> bytes:
    """Train the shared dictionary on the ids of at most ``sample`` documents.

    The sample is chosen by a hash of the document id and gathered in one
    task.  Too few or too small documents give an empty dictionary.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    rows = F.broadcast(chosen).join(documents.select("doc_id", "text"), "doc_id").repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode = per_process(vocabulary, lambda: ByteLevelEncoder(vocabulary)).encode
        frames = [encode(t or "") + END for b in batches for t in b.column("text").to_pylist()]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, sorted(frames)).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_pydict({"dictionary": [trained]})

    found = rows.mapInArrow(run, "dictionary binary").collect()
    return bytes(found[0][0]) if found else b""


def write_token_files(documents: DataFrame, vocabulary: str, folder: str) -> list[TokenFile]:
    """Encode ``documents`` (``doc_id, text``) into token files under ``folder``.

    Returns one entry per file, in document order.  A file is moved into place
    when it is complete, so a repeated task leaves one whole file.
    """
    dictionary = train_dictionary(documents, vocabulary)
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    digest = hashlib.sha256(dictionary).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode = per_process(vocabulary, lambda: ByteLevelEncoder(vocabulary)).encode
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
        number = TaskContext.get().partitionId()
        target, root = _open(folder)
        draft, path = f"{root}/draft-{uuid.uuid4().hex}", f"{root}/tokens-{number:06d}"
        ids, ends, sizes, end = [], [], [], HEADER
        with target.open_output_stream(draft) as out:
            out.write(MAGIC + digest)
            for batch in batches:
                for low, high in slices(batch.column("text")):
                    part = batch.slice(low, high - low)
                    ids.append(part.column("doc_id"))
                    for text in part.column("text").to_pylist():
                        data = encode(text or "") + END
                        frame = compress(data)
                        out.write(frame)
                        end += len(frame)
                        ends.append(end)
                        sizes.append(len(data) // 2)
            doc_ids = pa.chunked_array(ids, pa.int64()).combine_chunks()
            out.write(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            out.write(doc_ids.is_null().to_numpy(zero_copy_only=False).astype("u1").tobytes())
            out.write(np.array(ends, "<u8").tobytes() + np.array(sizes, "<u8").tobytes())
            out.write(struct.pack(FOOTER, len(ends), end))
        if ends:
            target.move(draft, path)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "number": [number], "n_tokens": [sum(sizes)]})
        else:
            target.delete_file(draft)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, "path string, number long, n_tokens long").collect()
    files, start = [], 0
    for row in sorted(written, key=lambda r: r["number"]):
        files.append(TokenFile(row["path"], row["number"], row["n_tokens"], start))
        start += row["n_tokens"]
    return files


class TokenReader:
    """Random access to the documents of one token file."""

    def __init__(self, path: str):
        import zstandard

        system, inner = _open(path)
        with system.open_input_stream(f"{inner.rsplit('/', 1)[0]}/dictionary") as source:
            dictionary = source.read()
        self.file = system.open_input_file(inner)
        if self.file.read_at(HEADER, 0) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was not written with the dictionary beside it")
        count, index = struct.unpack(FOOTER, self.file.read_at(16, self.file.size() - 16))
        source = io.BytesIO(self.file.read_at(count * 25, index))
        doc_ids = np.frombuffer(source.read(8 * count), "<i8")
        nulls = np.frombuffer(source.read(count), "u1").astype(bool)
        self.doc_ids = pa.array(doc_ids, mask=nulls)
        self.ends = np.frombuffer(source.read(8 * count), "<u8")
        self.sizes = np.frombuffer(source.read(8 * count), "<u8").astype(np.int64)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress

    def read(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``, its end id included; reads only its own frame."""
        begin = int(self.ends[place - 1]) if place else HEADER
        frame = self.file.read_at(int(self.ends[place]) - begin, begin)
        return np.frombuffer(self.decompress(frame), "<u2")


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its file."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                reader = TokenReader(path)
                sums = [zlib.crc32(reader.read(i).astype("<u4").tobytes()) for i in range(len(reader.sizes))]
                starts = start + np.cumsum(reader.sizes) - reader.sizes
                yield pa.RecordBatch.from_arrays(
                    [reader.doc_ids, pa.array(starts), pa.array(reader.sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.createDataFrame([(f.path, f.start) for f in files], "path string, start long")
    return table.repartition(len(files)).mapInArrow(run, schema)
