"""Reading inputs and writing tables.

Inputs are the raw Parquet tables under one root folder, ``<root>/<name>.parquet``.

A written table is a folder of numbered versions, ``<table>/v000001`` and so on; the highest one is current.
Nothing here changes or deletes a version. A commit works in three steps, so that any number of writers can
share a table:

1. The rows are written to a folder of the writer's own, which readers do not see.
2. A record is put beside them. It names the writer, the files of earlier versions that the new
   version goes on using, and notes such as which inputs it was built from.
3. The folder is renamed to the next version. A rename onto a folder that exists does not
   replace it, so of several writers one wins, and each sees by the record whether it did.

A load that merges rows into the current version only publishes the version after it. If another
writer was faster, the merge is done again over that writer's table, so no load is lost.
The folder must be on a file system that renames atomically, such as HDFS or a shared POSIX disk.

File-system access goes through Hadoop's ``FileSystem`` of the session, so the
same code works on a local disk and on the shared storage of a cluster.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lcdesk.schemas import RAW_TABLES

WAREHOUSE_CONF = "spark.lcdesk.warehouse"
_VERSION = re.compile(r"^v(\d+)$")
_RECORD = "_commit-"


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(input_path(root, name))


def input_files(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """``name``, ``path``, ``modified`` and ``size`` of every file of the named inputs, listed by Spark; nothing is read."""
    paths = {n: input_path(root, n) for n in names}
    present = [p for p in paths.values() if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], "name string, path string, modified long, size long")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    name = F.regexp_extract("path", rf"/({'|'.join(paths)})\.parquet(?:/|$)", 1)
    return found.select(name.alias("name"), "path", F.unix_micros("modificationTime").alias("modified"), F.col("length").alias("size"))


def input_states(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, str]:
    """For each named input a short text that changes when one of its files is added, replaced or removed."""
    names = list(names)
    file = F.xxhash64("path", "modified", "size")
    found = input_files(spark, root, names).groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(file).alias("x"), F.sum(file % 2**31).alias("s"))
    states = {r["name"]: f"{r['n']}.{r['x']}.{r['s']}" for r in found.collect()}
    return {n: states.get(n, "") for n in names}


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds written tables: ``spark.lcdesk.warehouse``, else Spark's warehouse dir."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder; on a
    cluster, where such a folder is not shared, the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.split("[")[0] == "local":
            d = tempfile.mkdtemp(prefix="lcdesk-checkpoints-")
        if not d:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _put(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


# ------------------------------------------------------------------ publishing

def publish(spark: SparkSession, folder: str, names: Iterable[str], write: Callable[[str], dict | None]) -> str | None:
    """Write a folder unseen, then give it the first of ``names`` that is free in ``folder``.

    ``write`` gets the path to write to and may return the record to keep beside the data. Returns the
    final path, or None if every name was taken.
    """
    writer = uuid.uuid4().hex
    staged = own = f"{folder.rstrip('/')}/_w-{writer}"
    record = write(staged) or {}
    _put(spark, f"{staged}/{_RECORD}{writer}", json.dumps(record, ensure_ascii=False))
    for name in names:
        final = f"{folder.rstrip('/')}/{name}"
        if path_exists(spark, final):
            continue
        fs, source = _fs(spark, staged)
        fs.rename(source, _fs(spark, final)[1])
        if path_exists(spark, f"{final}/{_RECORD}{writer}"):
            return final
        # Another writer was faster. The folder may now lie inside the other's, where readers do not see it either.
        inside = f"{final}/{own.rsplit('/', 1)[1]}"
        staged = inside if path_exists(spark, inside) else staged
    return None


# -------------------------------------------------------------------- versions

@dataclass(frozen=True)
class Version:
    """One committed version of a table. ``kept`` are files of earlier versions that belong to it too."""

    number: int
    path: str
    kept: list[str] = field(default_factory=list)
    schema: str | None = None
    ranges: dict[str, list[str | None]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def files(self, spark: SparkSession) -> list[str]:
        """Paths of all data files."""
        return self.kept + [f"{self.path}/{n}" for n in sorted(list_names(spark, self.path)) if n[0] not in "_."]


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    found = map(_VERSION.match, list_names(spark, table_path))
    return sorted(int(m.group(1)) for m in found if m)


def _version_name(number: int) -> str:
    return f"v{number:06d}"


def current_version(spark: SparkSession, table_path: str) -> Version | None:
    """The newest committed version of a table, or None."""
    return version_upto(spark, table_path, None)


def version_upto(spark: SparkSession, table_path: str, number: int | None) -> Version | None:
    """The newest committed version whose number is at most ``number``, or None."""
    for n in reversed(_versions(spark, table_path)):
        if number is not None and n > number:
            continue
        path = f"{table_path}/{_version_name(n)}"
        names = list_names(spark, path)
        records = [name for name in names if name.startswith(_RECORD)]
        if records:
            record = json.loads(_text(spark, f"{path}/{records[0]}"))
            record["kept"] = [f"{table_path}/{k}" for k in record.get("kept", [])]
            return Version(n, path, **record)
        if "_SUCCESS" in names:  # written before versions had records
            return Version(n, path)
    return None


def read_version(spark: SparkSession, version: Version, schema: StructType | None = None, files: list[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its files."""
    reader = spark.read
    if schema is not None or version.schema:
        reader = reader.schema(schema or StructType.fromJson(json.loads(version.schema)))
    return reader.parquet(*([version.path, *version.kept] if files is None else files))


def read_table(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame | None:
    """Current version of a written table, or None when it has none yet."""
    version = current_version(spark, table_path)
    return None if version is None else read_version(spark, version, schema)


def read_prefix(spark: SparkSession, version: Version, key: str, prefix: str, schema: StructType | None = None) -> DataFrame:
    """Rows of a version clustered by ``key`` whose key starts with ``prefix``.

    Files whose range of keys cannot hold such a key are not read; in the others,
    the condition reaches the scan.
    """

    def may_hold(path: str) -> bool:
        low, high = version.ranges.get(path.rsplit("/", 1)[1], (None, None))
        return low is None or (low[: len(prefix)] <= prefix <= high)

    files = version.files(spark)
    some = [f for f in files if may_hold(f)]
    return read_version(spark, version, schema, some or files[:1]).where(F.startswith(F.col(key), F.lit(prefix)))


# --------------------------------------------------------------------- commits

def _rows_written(df: DataFrame, partition_by: str | None, key: str | None, notes: dict | None, kept: dict[str, list] | None = None) -> Callable[[str], dict]:
    """How :func:`publish` writes the rows, and the record of the version. ``kept`` maps files to their ranges."""

    def write(path: str) -> dict:
        rows = df if key is None else df.repartitionByRange(key).sortWithinPartitions(key)
        rows.write.parquet(path, partitionBy=partition_by)
        ranges = {name.rsplit("/", 1)[1]: r for name, r in (kept or {}).items() if r}
        if key is not None:
            keys = df.sparkSession.read.schema(df.select(key).schema).parquet(path)
            found = keys.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
            ranges |= {r["file"]: [r["low"], r["high"]] for r in found.collect()}  # one row for each file
        return {"kept": list(kept or {}), "schema": df.schema.json(), "ranges": ranges, "notes": notes or {}}

    return write


def commit_table(df: DataFrame, table_path: str, partition_by: str | None = None, key: str | None = None, notes: dict | None = None) -> str:
    """Write ``df`` as the next version of the table and return its path.

    With ``partition_by`` each value of that column gets a folder of its own. With ``key``, a string column, the rows are
    clustered by it, so that searches and later loads can leave files alone.

    The write is a single Spark job: tasks retry on lost executors, and readers keep
    the old version until the new one is complete.
    """
    spark = df.sparkSession
    write = _rows_written(df, partition_by, key, notes)
    return publish(spark, table_path, _next_names(spark, table_path), write)


def _next_names(spark: SparkSession, table_path: str) -> Iterator[str]:
    """Names of the versions after the last one, as seen when the first is asked for."""
    last = max(_versions(spark, table_path), default=0)
    yield from map(_version_name, count(last + 1))


def written(df: DataFrame, table_path: str, key: str | None = None, notes: dict | None = None) -> DataFrame:
    """Commit ``df`` as the table's next version and return the rows as read back from it."""
    return df.sparkSession.read.schema(df.schema).parquet(commit_table(df, table_path, key=key, notes=notes))


def merge_table(
    spark: SparkSession,
    table_path: str,
    key: str,
    touched: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame | None], DataFrame],
    notes: dict | None = None,
    only_after: int | None = None,
) -> str | None:
    """Commit a change of some rows as the next version, writing only the files that hold such rows.

    ``touched`` picks the current rows that the change may alter or remove. ``merge`` gets all rows of the files they are in, or
    None if there are none, and returns what replaces them, new rows included. If another writer commits first, both are called
    again for its table, so that the result is that of one change after the other. A change that only fits one version
    names it in ``only_after``; then None is returned if that version is no longer current.
    """
    while True:
        base = current_version(spark, table_path)
        if only_after is not None and (base is None or base.number != only_after):
            return None
        old, kept, number = None, {}, max(_versions(spark, table_path), default=0) + 1
        if base is not None:
            rows = read_version(spark, base)
            hit = touched(rows.select("*", F.col("_metadata.file_name").alias("__file"))).select("__file").distinct()
            names = {r[0] for r in hit.collect()}  # no more than the table has files
            files = {f: f.rsplit("/", 1)[1] for f in base.files(spark)}
            kept = {f[len(table_path) + 1 :]: base.ranges.get(name) for f, name in files.items() if name not in names}
            if names:
                old = read_version(spark, base, files=[f for f, name in files.items() if name in names])
        done = publish(spark, table_path, [_version_name(number)], _rows_written(merge(old), None, key, notes, kept))
        if done:
            return done


def snapshot_table(df: DataFrame, snapshot_root: str, name: str, as_of: str) -> tuple[str, DataFrame]:
    """Save a dated copy under the first unused number, counting from 0.

    Copies are named ``<name>_<yyyyMMdd>_<n>``. An existing copy is never
    touched: if another writer takes a number first, the next one is used.
    Returns the path and the rows as read back from the copy.
    """
    spark = df.sparkSession
    numbered = (f"{name}_{as_of.replace('-', '')}_{n}" for n in count())
    path = publish(spark, snapshot_root, numbered, _rows_written(df, None, None, None))
    return path, spark.read.schema(df.schema).parquet(path)


def export_tsv(df: DataFrame, folder: str) -> str:
    """Write UTF-8 tab-separated text with one header row in total as the next version in ``folder``.

    Dates are written ``yyyy-MM-dd`` and nulls as empty fields. The export is
    a folder written by all tasks in parallel. Its first part holds the header
    alone, so the parts joined in name order form one file.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([tuple(df.columns)], ", ".join(f"`{c}` string" for c in df.columns)).coalesce(1)
    text = header.union(df.select(*[F.col(f"`{c}`").cast("string") for c in df.columns]))

    def write(path: str) -> None:
        text.write.csv(path, sep="\t", encoding="UTF-8", nullValue="", emptyValue="")

    return publish(spark, folder, _next_names(spark, folder), write)
