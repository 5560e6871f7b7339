"""Where jobs write, and how a batch is written exactly once.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads destroys the input. A batch job therefore writes the tables
it changes into a *new* version folder, and marks the version committed only
after all tables are written. Each attempt writes into a fresh subfolder of
its own, and the commit marker names the attempt that completed, so nothing
is ever overwritten or deleted: a rerun of a committed batch does nothing, a
rerun after a stop starts a new attempt, and readers only ever see the
committed one.

Scratch and output folders live under the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for reliable checkpoints, so that every
executor can read what another one wrote.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
ATTEMPT_PREFIX = "_attempt="
# tables of one version written at the same time
MAX_CONCURRENT_WRITES = 4


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


#: Raise by hand when results stored by earlier library versions must not be taken up again.
FORMAT = 2


def run_key(*parts: object) -> str:
    """A stable folder name for a job run over given inputs and parameters.

    The same inputs and parameters give the same key, so a rerun finds the
    version an earlier run committed, also after an update of the library.
    """
    text = json.dumps([str(p) for p in parts] + [FORMAT])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def files_digest(spark: SparkSession, paths: list[str]) -> tuple[int, str]:
    """How many files the given paths hold, and a digest of their names, sizes and modification times.

    Spark lists and hashes the files; the driver gets one row whatever their number. Contents aren't read.
    """
    present = [path for path in paths if exists(spark, path)]
    if not present:
        return 0, ""
    # settings of a session of its own: by default each large file would be a task
    listing = spark.newSession()
    listing.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 60))
    listing.conf.set("spark.sql.files.openCostInBytes", "0")
    files = listing.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), digest.cast("string")).first())


def absolute(path: str) -> str:
    """A path that means the same from any working directory; paths with a scheme already do."""
    return path if "://" in path else os.path.abspath(path)


def output_dir(spark: SparkSession, job: str, *key_parts: object) -> str:
    """Default output folder of a job run under the shared folder."""
    return os.path.join(shared_dir(spark), "stocksmith", job, run_key(job, *key_parts))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, version_dir: str) -> bool:
    return exists(spark, os.path.join(version_dir, COMMIT_MARKER))


def committed_attempt(spark: SparkSession, version_dir: str) -> str:
    """The subfolder holding the committed attempt of a version."""
    fs, hpath = _fs_and_path(spark, os.path.join(version_dir, COMMIT_MARKER))
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).strip()
    finally:
        stream.close()


def _mark_committed(spark: SparkSession, version_dir: str, attempt: str) -> None:
    fs, hpath = _fs_and_path(spark, os.path.join(version_dir, COMMIT_MARKER))
    if fs.exists(hpath):
        return
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()


def version_path(spark: SparkSession, version_dir: str, name: str) -> str:
    """Path of a table in the committed attempt of a version."""
    return os.path.join(version_dir, committed_attempt(spark, version_dir), f"{name}.parquet")


def version_has(spark: SparkSession, version_dir: str, name: str) -> bool:
    return exists(spark, version_path(spark, version_dir, name))


def write_version(
    spark: SparkSession,
    version_dir: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, list[str]] | None = None,
) -> bool:
    """Write ``tables`` into ``version_dir`` together, once.

    Returns False when the version was already committed (nothing written).
    The tables go into a new attempt subfolder, then the commit marker naming
    it is created; a stopped attempt is left behind and never read.
    """
    if is_committed(spark, version_dir):
        return False
    partition_by = partition_by or {}
    attempt = f"{ATTEMPT_PREFIX}{uuid.uuid4().hex}"

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        writer = df.write.mode("errorifexists")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(os.path.join(version_dir, attempt, f"{name}.parquet"))

    # the tables are independent Spark jobs; submitting them together lets
    # small tables fill the slots that one large table leaves idle
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_CONCURRENT_WRITES))) as pool:
        for _ in pool.map(write, tables.items()):
            pass
    _mark_committed(spark, version_dir, attempt)
    return True


APPENDED_SUFFIX = ".appended"


def write_batch(
    spark: SparkSession,
    version_dir: str,
    replaced: Mapping[str, DataFrame],
    appended: Mapping[str, DataFrame],
    extra: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Write one batch's changes as a version: a table the batch updated in
    place is written whole (``<name>.parquet``); a table it only appended to
    gets just the new rows (``<name>.appended.parquet``). Nothing else is
    copied, so a batch costs what it changes, not the size of the ledgers.
    ``extra`` holds other outputs, such as per-command results.
    """
    tables = dict(replaced)
    tables.update({f"{name}{APPENDED_SUFFIX}": df for name, df in appended.items()})
    tables.update(extra or {})
    return write_version(spark, version_dir, tables)


def read_applied(spark: SparkSession, base_dir: str, version_dirs, names, schemas) -> dict[str, DataFrame]:
    """Tables after applying committed versions, in order, to the base folder.

    For each table: a version that wrote it whole replaces what came before;
    a version that appended to it adds its rows.
    """
    from stocksmith.sources.tables import table_path

    frames = {name: spark.read.schema(schemas[name]).parquet(table_path(base_dir, name)) for name in names}
    for version in version_dirs:
        attempt = os.path.join(version, committed_attempt(spark, version))
        for name in names:
            whole = os.path.join(attempt, f"{name}.parquet")
            added = os.path.join(attempt, f"{name}{APPENDED_SUFFIX}.parquet")
            if exists(spark, whole):
                frames[name] = spark.read.schema(schemas[name]).parquet(whole)
            if exists(spark, added):
                frames[name] = frames[name].unionByName(spark.read.schema(schemas[name]).parquet(added))
    return frames


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def read_version_table(spark: SparkSession, version_dir: str, name: str) -> DataFrame:
    """A table of the committed attempt of a version."""
    return spark.read.parquet(version_path(spark, version_dir, name))


def appended_rows(spark: SparkSession, version_dir: str, name: str) -> DataFrame:
    """The rows that a committed batch appended to a table."""
    return read_version_table(spark, version_dir, f"{name}{APPENDED_SUFFIX}")
