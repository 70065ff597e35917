"""Physical plans: no Python in the hot path, no cartesian products, pushed filters."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from ledgerlink.operators import controls
from ledgerlink.plans import jobs, warehouse
from ledgerlink.schemas import FACT
from ledgerlink.session import configure
from ledgerlink.sources import tables
from tests import rows as R


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_tieout_plan_is_jvm_only_and_has_no_cartesian(spark, data_root):
    plan = _plan(jobs.merchant_payable_tieout(spark, str(data_root / "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "WindowGroupLimit" in plan


def test_landing_cut_is_pushed_to_the_scan(spark, data_root):
    raw = jobs._settlements(spark, str(data_root / "sf0.001"))
    cut = warehouse.landed_before(raw, "source_updated_at", dt.datetime(2026, 4, 10))
    plan = _plan(cut)
    assert "PushedFilters: [IsNotNull(source_updated_at), LessThan(source_updated_at," in plan


def test_unused_columns_are_pruned(spark, data_root):
    summary = _plan(jobs.run_summary(spark, str(data_root / "sf0.001")))
    assert "sha2" not in summary
    counts = _plan(jobs.load_extracts(spark, str(data_root / "sf0.001")))
    assert counts.count("ReadSchema: struct<>") == 3


def test_only_tied_versions_are_copied_for_distinct_counts(spark, data_root):
    plan = _plan(jobs.version_order_ties(spark, str(data_root / "sf0.001")))
    steps = plan[plan.index("\n(1) "):]
    assert "_tied" in steps[:steps.index(") Expand")]


def test_repeated_long_hashes_are_found_by_digest(spark):
    keys = spark.createDataFrame([("a" * 64,), ("a" * 64,), ("b" * 64,), (None,), (None,)], "key string")
    found = controls.contract_results(keys, "keys", unique=("key",), hashes=("key",))
    assert found.first().failures == 1
    fact = spark.createDataFrame([], FACT)
    assert "unhex(sha2(cast(settlement_event_key" in _plan(controls.fact_contract(fact))


def test_tasks_take_small_shares_of_files_and_shuffles(spark):
    configure(spark)
    for size in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        assert spark.conf.get(size) == "32MB"


def test_retraction_finds_its_events_without_ranking_versions_again(spark, scratch, monkeypatch):
    later = R.T0 + dt.timedelta(days=1)
    versions = R.settlements(
        spark,
        {"event_id": "settled", "status": "PENDING"}, {"event_id": "settled", "source_updated_at": later},
        {"event_id": "undone"}, {"event_id": "undone", "status": None, "source_updated_at": later},
        {"event_id": "kept"},
    )
    wh = warehouse.Warehouse(scratch)
    warehouse.refresh_fact(spark, versions.where("status = 'FINAL'"), R.merchants(spark), wh, "first")
    plans, upsert = [], tables.upsert

    def watched(*args, **options):
        *before, changes = args

        def seen(target):
            rows, deletes = changes(target)
            plans.append(_plan(deletes))
            return rows, deletes

        upsert(*before, seen, **options)

    monkeypatch.setattr(tables, "upsert", watched)
    fact = warehouse.refresh_fact(spark, versions, R.merchants(spark), wh, "second", retract=True)
    assert sorted(r.event_id for r in fact.collect()) == ["kept", "settled"]
    assert "Window" not in plans[0]
