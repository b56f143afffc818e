"""Writing tables: publish-after-write, clustered writes, appends and upserts.

Parquet folders have no transactions, so this module keeps three simple rules:

- A fully replaced table is written to a new version folder and becomes
  visible only when a new marker in ``_current/`` names it, after the write
  (and any checks) finished; the latest marker wins.  Readers never see a
  half-written table.
- A partitioned table is brought up to date in place: Spark's dynamic partition
  overwrite replaces the partitions that changed, after their checks, and
  leaves the files of all others alone.
- Appends go into a ``load_id=...`` folder of their own.  Only a micro-batch that
  its stream replays replaces anything: its own earlier attempt.
- Upserts go to a keyed change log: each batch of changed rows is a
  ``batch=N`` folder; a read keeps, per key, the row of the highest batch.
  Compaction folds the log into a base snapshot named by a marker in
  ``_base/``, after which reads scan the base and only the later batches.

Marker files and folder listings go through the Hadoop FileSystem of the
path, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickvault.session import run_dir

CURRENT_POINTER = "_current"
FULL_LOADS = "_full_loads"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows range-partitioned on ``keys`` and sorted within each partition."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def sorted_table_write(df: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Write ``df`` clustered on ``keys``: range-partitioned across files and
    sorted within each, so Parquet min/max statistics skip files and row
    groups for key predicates.

    With ``partition_by`` each of its values gets a folder, and only the folders that
    ``df`` has rows for are replaced."""
    if partition_by is None:
        clustered(df, keys).write.mode("overwrite").parquet(path)
        return
    keys = [partition_by, *keys]
    (clustered(df, keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))


def publish_table(spark: SparkSession, df: DataFrame, root: str,
                  sort_keys: list[str] | None = None, check=None, partition_by: str | None = None) -> str:
    """Write a new version of the table at ``root`` and make it current.

    ``check`` (optional) is called with the written version read back; if it
    raises, no marker is added and readers keep the previous version.
    """
    version = f"{root}/v-{_stamp()}"
    if sort_keys:
        sorted_table_write(df, version, sort_keys, partition_by)
    else:
        df.write.mode("overwrite").parquet(version)
    if check is not None:
        check(spark.read.schema(df.schema).parquet(version))
    _add_marker(spark, f"{root}/{CURRENT_POINTER}", version.rsplit("/", 1)[1], version)
    return version


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder for several tables that belong together; it becomes current when the block ends without an error."""
    version = f"{root}/v-{_stamp()}"
    yield version
    _add_marker(spark, f"{root}/{CURRENT_POINTER}", version.rsplit("/", 1)[1], version)


def replace_partitions(spark: SparkSession, df: DataFrame, root: str, partition_by: str, sort_keys: list[str],
                       check=None) -> str:
    """Replace the partitions of the published table at ``root`` that ``df`` has rows for.

    ``df`` holds all rows of those partitions.  It is computed once, into a work folder;
    ``check`` sees it there, and if it raises, the table stays as it is.  A build that
    stops while Spark swaps the folders leaves no new time stamp, so that the next one
    replaces the same partitions again."""
    version, work = current_version(spark, root), f"{run_dir(spark, 'changed_partitions')}/rows"
    df.write.parquet(work)
    changed = spark.read.schema(df.schema).parquet(work)
    if check is not None:
        check(changed)
    sorted_table_write(changed, version, sort_keys, partition_by)
    _add_marker(spark, f"{root}/{CURRENT_POINTER}", f"v-{_stamp()}", version)
    return version


def _stamp() -> str:
    """A name that sorts by creation time: epoch milliseconds, then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _add_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Add a one-line marker file; markers are never rewritten or removed, and
    the one whose name sorts last is the current one."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _latest_name(spark: SparkSession, folder: str, key=None) -> str | None:
    fs, hpath = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()] if fs.exists(hpath) else []
    return max(names, key=key) if names else None


def _latest_marker(spark: SparkSession, folder: str, key=None) -> str | None:
    name = _latest_name(spark, folder, key)
    return _first_line(spark, f"{folder}/{name}") if name else None


def _first_line(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line.strip() if line else None


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the table's current version, or None before the first publish."""
    return _latest_marker(spark, f"{root}/{CURRENT_POINTER}")


def read_published(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a view that can be queried in SQL by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows of a table (the first ``n`` by ``order_by`` when given)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# ------------------------------------------------------------------ appendable tables

def create_table_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.
    Returns True when it was created; existing rows are never touched."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/load_id=init")
    return True


def raw_tables_init(spark: SparkSession, root: str, tables: dict[str, StructType]) -> dict[str, bool]:
    """Create each absent raw table ``<root>/<name>.parquet`` with its declared
    schema; existing tables and their rows are kept.  Returns which were created."""
    return {name: create_table_if_absent(spark, f"{root}/{name}.parquet", schema)
            for name, schema in tables.items()}


def table_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that a raw table's files hold."""
    return spark.read.parquet(path).drop("load_id").columns


def append_load(df: DataFrame, path: str, load_id: str) -> str:
    """Append one batch load in a folder of its own; earlier loads always stay,
    also those of the same ``load_id``."""
    target = f"{path}/load_id={load_id}-{_stamp()}"
    df.write.parquet(target)
    return target


def append_loads(df: DataFrame, path: str, load_id: Column) -> DataFrame:
    """Append many loads in one pass, each in a folder of its own; returns what was written."""
    stamp = _stamp()
    named = df.withColumn("load_id", F.concat(load_id, F.lit(f"-{stamp}")))
    named.write.mode("append").partitionBy("load_id").parquet(path)
    return read_appendable(df.sparkSession, path, df.schema, since=stamp)


def append_batch(df: DataFrame, path: str, stream: str, batch: int) -> str:
    """Append one micro-batch of a stream.

    A replayed batch has the same ``stream`` and number and replaces its earlier
    attempt; a stream on a new checkpoint has another name and adds to the table."""
    target = f"{path}/load_id=stream-{stream}-{batch:012d}"
    df.write.mode("overwrite").parquet(target)
    return target


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream's checkpoint; it survives restarts."""
    return json.loads(_first_line(spark, f"{checkpoint}/metadata"))["id"]


def first_batch(spark: SparkSession, root: str, stream: str) -> int:
    """Change-log number of a stream's batch 0: behind all that the log held when the stream began."""
    marker = f"{root}/_streams/{stream}"
    if not path_exists(spark, marker):
        _add_marker(spark, f"{root}/_streams", stream, str(latest_batch(spark, root) + 1))
    return int(_first_line(spark, marker))


def last_full_load(spark: SparkSession, path: str) -> str:
    """Time stamp of the load that stands for all before it, or "" without one."""
    return _latest_marker(spark, f"{path}/{FULL_LOADS}") or ""


def published_stamp(spark: SparkSession, root: str) -> str | None:
    """When the table was last published or brought up to date; it sorts among the time stamps of loads."""
    name = _latest_name(spark, f"{root}/{CURRENT_POINTER}")
    return name.removeprefix("v-") if name else None


def read_appendable(spark: SparkSession, path: str, schema: StructType, since: str = "") -> DataFrame:
    """All loads of an appendable table since its last full load, with the declared columns only.

    ``since`` also leaves out the batch loads begun before that time stamp."""
    declared = StructType([*schema.fields, StructField("load_id", StringType())])
    loads = spark.read.schema(declared).option("basePath", path).parquet(path)
    if since := max(since, last_full_load(spark, path)):
        loads = loads.filter(F.right("load_id", F.lit(len(since))) >= since)
    return loads.select(*schema.fieldNames())


def replace_loads(df: DataFrame, path: str, load_id: str) -> str:
    """Write a full load that stands for all earlier ones, which readers skip once it is complete."""
    target = append_load(df, path, load_id)
    stamp = target[-len(_stamp()):]
    _add_marker(df.sparkSession, f"{path}/{FULL_LOADS}", stamp, stamp)
    return target


# ------------------------------------------------------------------ raw tables

REWRITTEN = "_rewritten"


def _rewritten(spark: SparkSession, path: str) -> tuple[list[str], set[str]]:
    """The folder that stands for the loads of a raw table's last rewrite, and the names of those loads."""
    name = _latest_name(spark, f"{path}/{REWRITTEN}/_done")
    if name is None:
        return [], set()
    covered = spark.read.parquet(f"{path}/{REWRITTEN}/_loads/{name}")
    return [f"{path}/{REWRITTEN}/{name}"], {r[0] for r in covered.collect()}


def _loads(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.getFileStatus(hpath).isDirectory() else []
    return [name for name in names if not name.startswith(("_", "."))]


def read_raw(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a raw table: those of its last rewrite and of the loads made since."""
    base, covered = _rewritten(spark, path)
    paths = [*base, *(f"{path}/{name}" for name in _loads(spark, path) if name not in covered)] if base else [path]
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def rewrite_raw(spark: SparkSession, path: str, schema: StructType, keys: list[str], change=lambda rows: rows) -> None:
    """Rewrite a raw table clustered on ``keys``, with its rows changed by ``change``.

    Readers see the new files once all are complete.  The loads they stand for stay where
    they are, since streams may still read them; a load that is being written meanwhile
    is left for the next rewrite."""
    base, covered = _rewritten(spark, path)
    fs, hpath = _fs(spark, path)
    jvm, stamp = spark.sparkContext._jvm, _stamp()
    complete = {name for name in _loads(spark, path) if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))}
    rows = spark.read.schema(schema).parquet(*base, *(f"{path}/{name}" for name in sorted(complete - covered)))
    sorted_table_write(change(rows.select(*schema.fieldNames())), f"{path}/{REWRITTEN}/{stamp}", keys)
    names = spark.createDataFrame([(name,) for name in sorted(complete | covered)], "load string")
    names.coalesce(1).write.parquet(f"{path}/{REWRITTEN}/_loads/{stamp}")
    _add_marker(spark, f"{path}/{REWRITTEN}/_done", stamp, stamp)


# ------------------------------------------------------------------ keyed change log

def write_changes(df: DataFrame, root: str, batch: int) -> None:
    """Record changed rows (full new values per key) as batch ``batch``."""
    df.write.mode("overwrite").parquet(_batch_folder(root, batch))


def _batch_folder(root: str, batch: int) -> str:
    return f"{root}/batch={batch:012d}"


BASE_POINTER = "_base"


def compacted_base(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The compacted base of a change log: (folder, last batch it covers)."""
    line = _latest_marker(spark, f"{root}/{BASE_POINTER}",
                          key=lambda name: (int(name.split("-", 1)[0]), name))
    if not line:
        return None
    path, batch = line.rsplit(",", 1)
    return path, int(batch)


def read_latest(spark: SparkSession, root: str, keys: list[str],
                schema: StructType, before: int | None = None) -> DataFrame:
    """Current table of a change log: per key, the row of the highest batch.

    Reads the compacted base (if any) and only the batches after it; the folders
    of older ones aren't even listed.  ``before`` also leaves
    out the batches from that number on, such as one that is being written."""
    values = [f.name for f in schema.fields if f.name not in keys]
    base = compacted_base(spark, root)
    log = None
    recent = [n for n in _batches(spark, root) if n > (base[1] if base else -1) and (before is None or n < before)]
    if recent:
        declared = StructType([*schema.fields, StructField("batch", LongType())])
        log = spark.read.schema(declared).option("basePath", root).parquet(*(_batch_folder(root, n) for n in recent))
    if base is not None:
        snap = (spark.read.schema(schema).parquet(base[0])
                .withColumn("batch", F.lit(base[1]).cast("long")))
        log = snap if log is None else snap.unionByName(log)
    if log is None:
        return spark.createDataFrame([], schema)
    best = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    return (log.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
            .select(*schema.fieldNames()))


def compact_changes(spark: SparkSession, root: str, keys: list[str],
                    schema: StructType) -> str | None:
    """Fold a change log into a new base snapshot covering every batch so far.

    The snapshot is written first and the base pointer moved after, so readers
    see either the old or the new base, never a partial one."""
    upto = latest_batch(spark, root)
    if upto < 0:
        return None
    current = read_latest(spark, root, keys, schema)
    path = f"{root}/_compacted-{upto:012d}-{uuid.uuid4().hex[:8]}"
    current.write.parquet(path)
    _add_marker(spark, f"{root}/{BASE_POINTER}", f"{upto:012d}-{_stamp()}", f"{path},{upto}")
    return path


def _batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all batches in a change log, from the names of their folders."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith("batch=")]


def latest_batch(spark: SparkSession, root: str) -> int:
    """Highest batch number in a change log, or -1 when it is empty."""
    return max(_batches(spark, root), default=-1)
