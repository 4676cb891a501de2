"""Streaming reads of the raw tables and exactly-once batch logs.

A raw table is read as a file stream: every new Parquet file under the
table's location is a new arrival. ``max_files_per_trigger`` bounds the size
of one micro-batch.

A *batch log* is an append-only table written by ``foreachBatch``: batch
``n`` goes to its own folder ``b<n>_<attempt>``. A batch whose folder already
carries ``_SUCCESS`` is skipped when Structured Streaming replays it after a
restart, so every arrival lands exactly once; a half-written attempt has no
marker and is ignored by readers. Nothing is ever overwritten or deleted.

A long log is read from few files: :func:`compact_log` copies all batches up to one into a folder ``c<n>``, which readers
then take instead of those batches. The batches stay where they are, for readers that began earlier and for
jobs that only want what is new.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lcdesk.schemas import RAW_TABLES
from lcdesk.sources.tables import (
    _fs,
    commit_table,
    current_version,
    input_files,
    input_path,
    list_names,
    path_exists,
    publish,
    read_version,
)

_BATCH, _COMPACTED = re.compile(r"^b(\d+)_(\d+)$"), re.compile(r"^c\d+$")
# The file source forgets, and then ignores, files that are this much older than
# the newest one. Late and re-dated files must count, so it is a century.
MAX_FILE_AGE = "36500d"


def stream_input(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of its Parquet files."""
    path = input_path(root, name)
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(RAW_TABLES[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def state_generation(spark: SparkSession, root: str, names: Iterable[str], state: str) -> str:
    """Folder for the logs and checkpoints that fit the input files as they are now.

    A file stream knows files by their path and never reads a replaced one
    again. So the files' times and sizes are recorded with the state; when a known file has
    changed, the stream starts over in a new folder and reads all files once more. New files alone keep the folder.
    The files are listed and compared by Spark; the driver holds no list of them.
    """
    now = input_files(spark, root, names).select("path", "modified", "size")
    version = current_version(spark, f"{state}/_files")
    generation, news = 1, version is None
    if version is not None:
        known = read_version(spark, version).select("path", F.col("modified").alias("then"), F.col("size").alias("length"))
        replaced = (F.col("then") != F.col("modified")) | (F.col("length") != F.col("size"))
        same = F.when(F.col("then").isNull(), "new").when(replaced, "replaced")
        found = {r[0] for r in now.join(known, "path", "left").select(same).distinct().collect()}
        generation, news = version.notes["generation"] + ("replaced" in found), bool(found - {None})
    if news:
        commit_table(now, f"{state}/_files", notes={"generation": generation})
    return f"{state}/g{generation:04d}"


def stream_id(*parts: str) -> str:
    """Stable short id for a stream's checkpoint and state folders."""
    return hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:16]


def stream_checkpoint(state_root: str, name: str) -> str:
    """Checkpoint folder of one streaming query, kept inside the state it maintains.

    Progress and the tables it describes are never separated: a checkpoint
    only ever says what its own state folder already holds.
    """
    return f"{state_root.rstrip('/')}/_checkpoints/{name}"


def _batches(spark: SparkSession, log_path: str, after: int = -1) -> dict[int, str]:
    """Committed batches with a greater number than ``after``, in order."""
    done: dict[int, str] = {}
    for entry in sorted(list_names(spark, log_path)):
        m = _BATCH.match(entry)
        if m and int(m.group(1)) > after and path_exists(spark, f"{log_path}/{entry}/_SUCCESS"):
            done.setdefault(int(m.group(1)), f"{log_path}/{entry}")
    return done


def _compacted(spark: SparkSession, log_path: str) -> tuple[int, list[str]]:
    """The last batch that the newest compaction holds, and its folder; -1 and nothing without one."""
    found = [n for n in list_names(spark, log_path) if _COMPACTED.match(n)]
    return (int(max(found)[1:]), [f"{log_path}/{max(found)}"]) if found else (-1, [])


def last_batch(spark: SparkSession, log_path: str) -> int:
    """Number of the newest committed batch; -1 for an empty log."""
    upto, _ = _compacted(spark, log_path)
    return max(_batches(spark, log_path, upto), default=upto)


def compact_log(spark: SparkSession, log_path: str, schema: StructType, least: int = 50) -> bool:
    """Copy all batches so far into one folder once ``least`` of them are read apart; True when done.

    The folder appears complete or not at all, so a stop half-way changes nothing.
    """
    upto, _ = _compacted(spark, log_path)
    loose = _batches(spark, log_path, upto)
    if len(loose) < least:
        return False
    # Files of the usual size, however small the batches were.
    rows = read_log(spark, log_path, schema).hint("rebalance")
    return publish(spark, log_path, [f"c{max(loose):09d}"], lambda path: rows.write.parquet(path)) is not None


def append_batch(df: DataFrame, log_path: str, batch_id: int) -> bool:
    """Write one micro-batch to the log unless it is already there; True when written."""
    spark = df.sparkSession
    attempt = 0
    # Only this batch's own folders are looked at, however long the log is.
    while path_exists(spark, f"{log_path}/b{int(batch_id):09d}_{attempt:03d}"):
        if path_exists(spark, f"{log_path}/b{int(batch_id):09d}_{attempt:03d}/_SUCCESS"):
            return False
        attempt += 1
    df.write.mode("errorifexists").parquet(f"{log_path}/b{int(batch_id):09d}_{attempt:03d}")
    return True


def read_log(spark: SparkSession, log_path: str, schema: StructType, after: int = -1) -> DataFrame:
    """All committed batches of a log (one attempt per batch), or those after batch ``after``."""
    upto, paths = _compacted(spark, log_path) if after < 0 else (after, [])
    paths = [*paths, *_batches(spark, log_path, upto).values()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
