"""Keyed upserts on a date-partitioned Parquet table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from ledgerlink.operators import ledger
from ledgerlink.plans import build
from ledgerlink.sources import tables
from tests import rows as R

SCHEMA = StructType(
    [
        StructField("k", StringType()),
        StructField("v", IntegerType()),
        StructField("d", DateType()),
    ]
)
D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _content(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path, SCHEMA).collect())


def _upsert(spark, path, work, rows, deletes=None):
    def changes(target):
        dels = spark.createDataFrame([(k,) for k in deletes], "k string") if deletes else None
        return _frame(spark, rows), dels

    return tables.upsert(spark, path, SCHEMA, "k", "d", work, changes)


def test_first_write_replace_insert_and_move(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("b", 2, D1), ("c", 3, D2)])
    assert _content(spark, path) == [("a", 1, D1), ("b", 2, D1), ("c", 3, D2)]
    # c moves from D2 to D3 and a changes; b is untouched; d is new.
    _upsert(spark, path, f"{scratch}/w2", [("a", 10, D1), ("c", 30, D3), ("d", 4, None)])
    got = _content(spark, path)
    assert ("c", 3, D2) not in got and ("c", 30, D3) in got
    assert sorted(got, key=str) == sorted(
        [("a", 10, D1), ("b", 2, D1), ("c", 30, D3), ("d", 4, None)], key=str
    )
    assert tables.read_table(spark, path, SCHEMA).where("d = DATE'2026-03-02'").count() == 0
    assert os.path.isdir(f"{path}/d=2026-03-01")


def test_repeated_keys_replace_all_and_reapply_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("a", 2, D2), ("b", 3, D1)])
    _upsert(spark, path, f"{scratch}/w2", [("a", 5, D1), ("a", 6, D3)])
    once = _content(spark, path)
    assert sorted(once, key=str) == sorted([("a", 5, D1), ("a", 6, D3), ("b", 3, D1)], key=str)
    _upsert(spark, path, f"{scratch}/w3", [("a", 5, D1), ("a", 6, D3)])
    assert _content(spark, path) == once
    assert tables.affected_partitions(spark, f"{scratch}/w3") == []


def test_only_partitions_with_different_rows_are_rewritten(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("b", None, D2), ("c", 3, None), ("c", 3, None)])
    _upsert(spark, path, f"{scratch}/w2", [("a", 2, D1), ("b", None, D2), ("c", 3, None)])
    assert set(tables.affected_partitions(spark, f"{scratch}/w2")) == {D1, None}
    assert sorted(tuple(r) for r in tables.read_table(spark, path, SCHEMA).fillna({"v": 0}).select("k", "v").collect()) == [
        ("a", 2), ("b", 0), ("c", 3)
    ]


def test_deletes_remove_stored_rows_only(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("b", 2, D2)])
    _upsert(spark, path, f"{scratch}/w2", [("c", 3, D1)], deletes=["b"])
    assert sorted(_content(spark, path), key=str) == sorted([("a", 1, D1), ("c", 3, D1)], key=str)


def test_rerun_with_same_work_folder_applies_once(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1)])
    calls = []

    def changes(target):
        calls.append(1)
        return _frame(spark, [("a", 2, D1)]), None

    tables.upsert(spark, path, SCHEMA, "k", "d", f"{scratch}/w2", changes)
    tables.upsert(spark, path, SCHEMA, "k", "d", f"{scratch}/w2", changes)
    assert len(calls) == 1
    assert _content(spark, path) == [("a", 2, D1)]


def test_resume_after_stop_between_staging_and_overwrite(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("b", 2, D2)])

    class Stop(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stop

    # Stage the changes, then stop at the partition overwrite.
    with monkeypatch.context() as patch:
        patch.setattr(tables, "partition_path", stop)
        try:
            _upsert(spark, path, f"{scratch}/w2", [("b", 20, D1)])
        except Stop:
            pass
        else:
            raise AssertionError("the overwrite should have stopped")
    assert _content(spark, path) == [("a", 1, D1), ("b", 2, D2)]

    def must_not_run(target):
        raise AssertionError("staged changes must be reused")

    tables.upsert(spark, path, SCHEMA, "k", "d", f"{scratch}/w2", must_not_run)
    assert sorted(_content(spark, path), key=str) == sorted([("a", 1, D1), ("b", 20, D1)], key=str)
    assert tables.read_table(spark, path, SCHEMA).where("d = DATE'2026-03-02'").count() == 0


def test_index_finds_moved_keys_and_is_rebuilt_after_publishing(spark, scratch):
    path = f"{scratch}/t"
    _upsert(spark, path, f"{scratch}/w1", [("a", 1, D1), ("b", 2, D2), ("c", 3, None)])
    _upsert(spark, path, f"{scratch}/w2", [("a", 1, D3), ("c", 3, D1)])
    index = tables.KeyIndex(spark, path, SCHEMA, "k", "d")
    touched = spark.createDataFrame([("a",), ("c",), ("x",)], "k string")
    assert {tuple(r) for r in index.holding(touched).collect()} == {("a", D1), ("a", D3), ("c", None), ("c", D1)}
    tables.publish_clustered(_frame(spark, [("a", 5, D2)]), path, "d")
    assert not tables.path_exists(spark, index.ready)
    _upsert(spark, path, f"{scratch}/w3", [("a", 6, D1)])
    assert _content(spark, path) == [("a", 6, D1)]


def test_keys_that_never_move_need_no_index(spark, scratch):
    path = f"{scratch}/t"
    put = lambda work, rows, gone=(): tables.upsert(
        spark, path, SCHEMA, "k", "d", f"{scratch}/{work}",
        lambda target: (_frame(spark, rows), spark.createDataFrame(list(gone), "k string, d date")), keys_move=False,
    )
    put("w1", [("a", 1, D1), ("b", 2, D2), ("c", 3, D2)])
    put("w2", [("a", 4, D1)], [("b", D2)])
    assert _content(spark, path) == [("a", 4, D1), ("c", 3, D2)]
    assert not os.path.exists(f"{path}/_keys")


def test_derived_columns_are_stored_but_not_staged(spark, scratch):
    path = f"{scratch}/t"
    derived = {"v": F.length("k")}
    put = lambda work, rows, gone=(): tables.upsert(
        spark, path, SCHEMA, "k", "d", f"{scratch}/{work}",
        lambda target: (_frame(spark, rows), spark.createDataFrame(list(gone), "k string")), derived=derived,
    )
    put("w1", [("a", 1, D1), ("bb", 2, D1), ("ccc", 3, D2), ("dddd", 4, D2)])
    put("w2", [("a", 1, D2), ("ccc", 3, D2)], [("dddd",)])
    assert _content(spark, path) == [("a", 1, D2), ("bb", 2, D1), ("ccc", 3, D2)]
    assert set(tables.affected_partitions(spark, f"{scratch}/w2")) == {D1, D2}
    for part in ("changes", "kept"):
        assert "v" not in spark.read.parquet(f"{scratch}/w2/{part}").columns
    assert "k" not in spark.read.parquet(tables.KeyIndex(spark, path, SCHEMA, "k", "d").entries).columns


def test_fact_hashes_match_the_fact(spark):
    fact = build.fact_from_raw(R.settlements(spark, {"event_id": " e1 ", "fee_amount": None}, {"event_id": "e2"}), R.merchants(spark))
    assert fact.count() == 2
    assert fact.exceptAll(fact.withColumns(ledger.fact_hashes())).count() == 0
