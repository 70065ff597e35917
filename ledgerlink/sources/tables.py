"""Stored tables on Parquet: clustered publishing, keyed upserts and reads.

Tables are date-partitioned folders, so a date filter prunes storage. An
upsert rewrites only the partitions it changes: the dates of new or different
rows and the dates the same keys held before, since a correction can move a row
to another date. Rows that are stored already, alike in every column, rewrite nothing.
The changes and the rows that stay in those partitions are staged first, then
written together with a dynamic partition overwrite; a partition left without
rows is overwritten with an empty file. Staging and a completion marker live
in a work folder named by the caller, so re-running an interrupted upsert
with the same work folder finishes it without applying anything twice. One
writer per table is assumed.

An index beside the table's partitions lists the partitions that ever held each
key, in parts by the key's hash. An upsert looks up its keys there instead of
scanning the keys of all history. Publishing a table anew removes its index,
and the next upsert builds it again.

Hashes are most of a row's bytes and hardly compress. Columns that follow from the
others (``derived``) are therefore computed where rows are written to the table, and
neither shuffled nor staged.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlink.functions.hashing import join_digest

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Parts of a table's key index.
INDEX_BUCKETS = 64
#: Writes hex digests in half the bytes that Spark's default codec needs.
CODEC = "zstd"

log = logging.getLogger(__name__)


class _Steps:
    """Logs the duration of each upsert step at INFO level."""

    def __init__(self, path: str):
        self.path = path
        self.last = time.monotonic()

    def done(self, step: str) -> None:
        now = time.monotonic()
        log.info("upsert %s: %s took %.2fs", self.path, step, now - self.last)
        self.last = now


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder with at least one data file exists at ``path``.

    Only lists files: a declared schema spares the footer read.
    """
    try:
        return len(spark.read.schema("_probe string").parquet(path).inputFiles()) > 0
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Like ``read_table`` but ``None`` when nothing is stored yet.

    The folder is listed once: the same read answers both questions.
    """
    try:
        df = read_table(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return df if df.inputFiles() else None


def _write_clustered(df: DataFrame, path: str, partition_by: str, sort_by, derived: dict[str, Column] | None, overwrite: str) -> None:
    # REBALANCE keeps each date's rows together yet lets adaptive execution
    # split a large date over several tasks and files.
    derived = derived or {}
    rows = df.drop(*derived).hint("rebalance", partition_by).sortWithinPartitions(partition_by, *sort_by)
    (
        rows.withColumns(derived).select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .option("compression", CODEC)
        .partitionBy(partition_by)
        .parquet(path)
    )


def publish_clustered(df: DataFrame, path: str, partition_by: str, sort_by=(), derived: dict[str, Column] | None = None) -> None:
    """Replace the table at ``path`` by ``df``, partitioned by ``partition_by`` and sorted by ``sort_by``.

    NULL partition values get their own partition folder. ``derived`` gives columns
    of ``df`` as expressions over its other columns.
    """
    _write_clustered(df, path, partition_by, sort_by, derived, "static")


def partition_path(path: str, column: str, value) -> str:
    """Folder of one partition value (dates as ``yyyy-MM-dd``)."""
    text = NULL_PARTITION if value is None else str(value)
    return f"{path}/{column}={text}"


def partition_filter(column: str, values: list):
    """Rows whose ``column`` is one of ``values``; a ``None`` value matches NULL."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(*present) if present else F.lit(False)
    if len(present) != len(values):
        cond = cond | F.col(column).isNull()
    return cond


def affected_partitions(spark: SparkSession, work_dir: str) -> list:
    """Partition values an upsert run under ``work_dir`` rewrote."""
    return [r[0] for r in spark.read.parquet(f"{work_dir}/affected").collect()]


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate result, so that it is computed once and its size is known."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().collect()]


def _short_hash(key: str) -> Column:
    """Eight bytes in place of a key, where two keys that share them cost time only; NULL stays NULL."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(key))


class KeyIndex:
    """Which partitions have held a key of a stored table.

    Keys are listed by a short hash, so one may list partitions of another key, too.
    Entries are only ever added, so a key may list partitions that it has left. They are
    added before the table changes, so a stop in between leaves no key unlisted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, partition_by: str):
        # Spark skips folders with a leading underscore when it reads the table itself.
        self.spark, self.entries, self.ready = spark, f"{path}/_keys/hashes", f"{path}/_keys/hashes_ready"
        self.key, self.value = key, partition_by
        self.schema = StructType([StructField("hash", LongType()), schema[partition_by], StructField("bucket", IntegerType())])

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.select(_short_hash(self.key).alias("hash"), self.value).where("hash is not null")

    def _write(self, pairs: DataFrame, mode: str) -> None:
        (
            pairs.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").sortWithinPartitions("bucket", self.value)
            .write.mode(mode).option("compression", CODEC).partitionBy("bucket").parquet(self.entries)
        )

    def bucket(self) -> Column:
        return F.pmod("hash", F.lit(INDEX_BUCKETS)).cast("int")

    def build(self, target: DataFrame) -> None:
        """List all stored keys, unless that is done already."""
        if not path_exists(self.spark, self.ready):
            self._write(self._hashed(target), "overwrite")
            self.spark.range(1).write.mode("overwrite").parquet(self.ready)

    def _entries(self, hashes: DataFrame) -> DataFrame:
        """The entries in the buckets of some hashes; no others are read."""
        buckets = [r[0] for r in hashes.select(self.bucket()).distinct().collect()]
        return self.spark.read.schema(self.schema).parquet(self.entries).where(F.col("bucket").isin(*buckets)).drop("bucket")

    def holding(self, touched: DataFrame) -> DataFrame:
        """The touched keys with each partition that may have held them."""
        asked = touched.select(self.key, _short_hash(self.key).alias("hash")).where("hash is not null")
        return self._entries(asked).join(asked, "hash").select(self.key, self.value)

    def add(self, rows: DataFrame) -> None:
        """List the keys of ``rows`` under their partitions unless they are listed there."""
        pairs = self._hashed(rows)
        new, old = pairs.alias("new"), self._entries(pairs).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("hash", self.value)]
        self._write(new.join(old, same[0] & same[1], "left_anti").distinct(), "append")


def _changed_partitions(
    target: DataFrame, change_rows: DataFrame, touched: DataFrame, holding: list, key: str, partition_by: str
) -> list:
    """Partition values whose stored rows differ from what the changes make of them.

    Only partitions that may hold a touched key are read whole. There, the rows
    replaced are compared with the changes by their number and the sum of their hashes,
    so that rows which the changes merely repeat cancel out.
    """
    columns = change_rows.columns
    # A hash skips NULLs, so it takes in where they are.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    hashed = lambda rows, sign: rows.select(partition_by, _short_hash(key).alias("_key"), row.alias("_row"), F.lit(sign).alias("_n"))
    replaced = hashed(target.where(partition_filter(partition_by, holding)), -1).join(
        touched.select(_short_hash(key).alias("_key")), "_key", "left_semi"
    )
    balance = hashed(change_rows, 1).unionByName(replaced).groupBy(partition_by).agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_row").cast("decimal(20,0)") * F.col("_n")).alias("_rows")
    )
    return _values(balance.where("_n <> 0 or _rows <> 0"), partition_by)


def upsert(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    partition_by: str,
    work_dir: str,
    changes: Callable[[DataFrame | None], tuple[DataFrame, DataFrame | None]],
    sort_by=(),
    keys_move: bool = True,
    derived: dict[str, Column] | None = None,
) -> None:
    """Replace stored rows whose ``key`` is among the changes; insert the rest.

    ``changes(target)`` receives the stored table (``None`` before the first
    write) and returns ``(change_rows, delete_keys)``; ``delete_keys`` is a
    frame with a ``key`` column or ``None``. Every stored row whose key occurs
    in either is removed and all change rows are inserted, so repeated keys
    replace and insert together, and a deleted key without change rows leaves
    no row. Nothing else is deleted. Applying the same changes again changes nothing.

    Where a key always lies in the same partition, ``keys_move=False`` spares the
    index; ``delete_keys`` then has the partition column, too. ``derived`` gives
    columns as expressions over the other ones, from which they are computed.
    """
    applied = f"{work_dir}/applied"
    changes_path = f"{work_dir}/changes"
    kept_path = f"{work_dir}/kept"
    affected_path = f"{work_dir}/affected"
    derived = derived or {}
    columns = schema.fieldNames()
    carried = StructType([f for f in schema.fields if f.name not in derived])

    steps = _Steps(path)
    if path_exists(spark, applied):
        return

    if not path_exists(spark, affected_path):
        target = read_table_or_none(spark, path, schema)
        change_rows, delete_keys = changes(target)
        change_rows = _write_and_read(change_rows.select(*carried.fieldNames()), changes_path).withColumns(derived).select(*columns)
        steps.done("changes")
        if target is None:
            affected = _values(change_rows, partition_by)
        else:
            names = [key] if keys_move else [key, partition_by]
            touched = change_rows.select(*names)
            if delete_keys is not None:
                touched = touched.unionByName(_write_and_read(delete_keys.select(*names), f"{work_dir}/deletes"))
            if keys_move:
                index = KeyIndex(spark, path, schema, key, partition_by)
                index.build(target)
                holding = _values(index.holding(touched), partition_by)
                index.add(change_rows)
            else:
                holding = _values(touched, partition_by)
            affected = _changed_partitions(target, change_rows, touched, holding, key, partition_by)
            steps.done("affected partitions")
            if affected:
                stored = target.where(partition_filter(partition_by, affected)).withColumn("_key", join_digest(key))
                kept = stored.join(touched.select(join_digest(key).alias("_key")), "_key", "left_anti")
                _write_and_read(kept.select(*carried.fieldNames()), kept_path)
        spark.createDataFrame([(v,) for v in affected], StructType([schema[partition_by]])).coalesce(
            1
        ).write.mode("overwrite").parquet(affected_path)
        steps.done("staging")
    else:
        affected = affected_partitions(spark, work_dir)

    data_schema = StructType([f for f in schema.fields if f.name != partition_by])
    if affected:
        content = read_table(spark, changes_path, carried).where(partition_filter(partition_by, affected))
        kept = read_table_or_none(spark, kept_path, carried)
        if kept is not None:
            content = content.unionByName(kept)
        present = set(_values(content, partition_by))
        emptied = [partition_path(path, partition_by, v) for v in affected if v not in present]
        if present:
            _write_clustered(content.withColumns(derived).select(*columns), path, partition_by, sort_by, derived, "dynamic")
        for folder in emptied:
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(folder)
    elif not path_exists(spark, path):
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(path)
    steps.done("overwrite")
    spark.range(1).write.mode("overwrite").parquet(applied)
    steps.done("marker")
