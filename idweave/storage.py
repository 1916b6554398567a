"""Durable working folders for iterative jobs.

Iterative jobs (connected components, label propagation) write each round
to a table in a shared folder instead of keeping a growing lineage in
memory.  The folder is the cluster's ``spark.checkpoint.dir`` unless the
caller names one, so a lost executor or a restarted job can pick the work
up from the last completed round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DONE_MARKER = "_SUCCESS"

# Tables still being written; Spark's readers pass over names that start so.
DRAFTS = "_drafts"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished."""
    return exists(spark, path.rstrip("/") + "/" + DONE_MARKER)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def _numbered(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """The entries ``<prefix>=N`` under ``path`` by their number.

    Any other entry, such as a draft left by a stopped run, is passed over.
    """
    names = [(child, *child.partition("=")) for child in list_children(spark, path)]
    return {int(n): f"{path}/{child}" for child, name, _, n in names if name == prefix and n.isascii() and n.isdigit()}


def numbers_of(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ascending numbers ``N`` of the entries ``<prefix>=N`` under ``path``."""
    return sorted(_numbered(spark, path, prefix))


def complete_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ascending numbers ``N`` of the complete tables ``<prefix>=N`` under ``path``."""
    return sorted(n for n, table in _numbered(spark, path, prefix).items() if is_complete_table(spark, table))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as a Parquet table at ``path`` unless a complete one is there.

    The table is written under ``_drafts`` beside it and renamed into place,
    so ``path`` only ever holds a whole table.  A stopped run leaves at most
    a draft there, which no reader looks at.  If another run published it
    first, that table is kept and this run's copy is removed.  Returns True
    when this call published the table.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if is_complete_table(spark, path):
        return False
    parent, _, name = path.rpartition("/")
    tmp = f"{parent}/{DRAFTS}/{name.replace('=', '-')}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(tmp)
    fs, src = _fs_and_path(spark, tmp)
    _, dst = _fs_and_path(spark, path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)
        if not is_complete_table(spark, path):
            raise RuntimeError(f"could not publish table {path}")
        return False
    return True


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir``).  Only a
    single-machine (``local``) session without one gets a fresh temporary
    folder; on a cluster a machine-local folder would be unreadable to other
    executors, so the job fails instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        jdir = sc._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured and sc.master.startswith("local"):
        # A single-machine session: every task shares this machine's disk.
        import tempfile

        configured = tempfile.mkdtemp(prefix="idweave-checkpoints-")
        sc.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a folder every "
            "executor can read for their round tables (or pass state_dir explicitly)"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/idweave/{prefix}-{uuid.uuid4().hex}"


class RoundStore:
    """Round tables of one iterative job, stored under one folder.

    Each completed round is a Parquet table ``round=NNNNN``, published whole
    (see :func:`publish_table`).  A restarted job calls :meth:`latest` to
    continue from the last complete round.  A job with several tables a round
    gives each a ``kind`` of its own.
    Rounds written by this process are released once a later round exists;
    rounds left by an earlier run are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[str, str] = {}

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _round_path(self, n: int, kind: str) -> str:
        return self.table(f"{kind}={n:05d}")

    def latest(self, schema=None, kind: str = "round", upto: int | None = None) -> tuple[int, DataFrame] | None:
        """Number and table of the last complete round, or of the last one up to ``upto``."""
        done = [n for n in complete_numbers(self.spark, self.path, kind) if upto is None or n <= upto]
        if not done:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return done[-1], reader.parquet(self._round_path(done[-1], kind))

    def save_round(self, n: int, df: DataFrame, kind: str = "round") -> DataFrame:
        path = self._round_path(n, kind)
        mine = publish_table(df, path)
        old = self._written.pop(kind, None)
        if old:
            remove_own(self.spark, old)
        if mine:
            self._written[kind] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def materialize(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Read table ``name`` if a previous run finished it, else write it."""
        path = self.table(name)
        df = build()
        publish_table(df, path, partition_by)
        # The built plan's schema also reads an empty table back correctly.
        return self.spark.read.schema(df.schema).parquet(path)


_CODE_DIGEST: str | None = None


def code_digest() -> str:
    """Digest of this package's source, so state from other code is never reused."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        import hashlib
        import pathlib

        h = hashlib.md5()
        root = pathlib.Path(__file__).resolve().parent
        for f in sorted(root.rglob("*.py")):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
        _CODE_DIGEST = h.hexdigest()
    return _CODE_DIGEST


def input_fingerprint(spark: SparkSession, paths: list[str], *params) -> str:
    """Stable digest of the files under ``paths`` (path, size, modification time) and parameters.

    Jobs name their working folder after it: a restarted job over the same
    files finds its earlier rounds and resumes, while changed input or
    parameters get a fresh folder.  The listing stays on the executors; only
    its digest reaches the driver.
    """
    import hashlib

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
        .agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor("h"))
        .first()
    )
    return hashlib.md5(repr((code_digest(), sorted(paths), tuple(files), params)).encode()).hexdigest()


def keyed_work_dir(spark: SparkSession, prefix: str, paths: list[str], *params) -> str:
    """Working folder under the shared checkpoint folder, named by input files and parameters."""
    return f"{shared_dir(spark)}/idweave/{prefix}-{input_fingerprint(spark, paths, *params)}"
