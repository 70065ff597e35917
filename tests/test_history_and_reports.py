"""Entity history, as-of attribution, run differences and rolling anomalies."""

from __future__ import annotations

import datetime as dt
import statistics

from ledgerlink.operators import analysis, evidence, history
from ledgerlink.operators.staging import standardize_merchants, standardize_settlements
from ledgerlink.plans import build
from tests import rows as R

T = R.T0


def test_entity_history_and_as_of_attribution(spark):
    moved = T + dt.timedelta(days=10)
    merchants = R.merchants(
        spark,
        {"merchant_id": "m1", "legal_entity": "ENT_A", "onboarded_at": T - dt.timedelta(days=100),
         "updated_at": T - dt.timedelta(days=50)},
        {"merchant_id": "m1", "legal_entity": "ENT_A", "merchant_name": "Renamed",
         "updated_at": T - dt.timedelta(days=20)},
        {"merchant_id": "m1", "legal_entity": "ENT_B", "updated_at": moved},
        {"merchant_id": "m1", "legal_entity": "ENT_B", "updated_at": moved},
        {"merchant_id": "m1", "legal_entity": "ENT_C", "updated_at": None},
    )
    hist = history.entity_history(standardize_merchants(merchants))
    ranges = sorted((r.legal_entity, r.valid_from, r.valid_to, r.is_current_record) for r in hist.collect())
    assert ranges == [
        ("ENT_A", T - dt.timedelta(days=100), moved, False),
        ("ENT_B", moved, None, True),
    ]
    moves = history.merchant_entity_moves(hist).collect()
    assert [(m.from_entity, m.to_entity, m.moved_at) for m in moves] == [("ENT_A", "ENT_B", moved)]

    events = R.settlements(
        spark,
        {"event_id": "before", "event_ts": moved - dt.timedelta(seconds=1)},
        {"event_id": "at", "event_ts": moved},
        {"event_id": "ancient", "event_ts": T - dt.timedelta(days=200)},
        {"event_id": "stranger", "merchant_id": "m9"},
    )
    final = build.staged_settlements(events)
    as_of = {r.event_id: r.legal_entity for r in history.attach_entity_as_of(final, hist).collect()}
    assert as_of == {"before": "ENT_A", "at": "ENT_B", "ancient": None, "stranger": None}
    current = {r.event_id: r.legal_entity for r in build.fact_from_raw(events, merchants).collect()}
    assert current["before"] == "ENT_B"

    fact = build.fact_from_raw(events, merchants)
    impact = analysis.entity_restatement_impact(fact, history.attach_entity_as_of(final, hist))
    by_entity = {r.legal_entity: (r.current_events, r.as_of_events) for r in impact.collect()}
    assert by_entity[("ENT_A")] == (0, 1)


def test_diff_runs(spark):
    cols = "tieout_key string, evidence_hash string"
    before = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k3", "c"), ("k4", "d"), ("k4", "e")], cols)
    after = spark.createDataFrame([("k1", "a"), ("k2", "x"), ("k5", "f"), ("k4", "e"), ("k4", "d")], cols)
    got = {r.tieout_key: (r.change_type, r.before_hashes, r.after_hashes)
           for r in evidence.diff_runs(before, after).collect()}
    assert got == {
        "k2": ("CHANGED", ["b"], ["x"]),
        "k3": ("REMOVED", ["c"], []),
        "k5": ("ADDED", [], ["f"]),
    }


def test_rolling_anomaly_matches_brute_force(spark):
    start = dt.date(2026, 2, 1)
    pcts = [10, 12, 11, 9, 10, 40, 10, 11, None, 12, 60, 10, 10, 10, 80]
    daily = [(start + dt.timedelta(days=i), float(p)) for i, p in enumerate(pcts) if p is not None]
    df = spark.createDataFrame(daily, "posting_date date, exception_pct double")
    got = {r.posting_date: (r.baseline_days, round(r.baseline_mean, 9)) for r in
           analysis.rolling_exception_rate_anomaly(df).collect()}
    want = {}
    for d, p in daily:
        base = [q for e, q in daily if d - dt.timedelta(days=7) <= e <= d - dt.timedelta(days=1)]
        if len(base) >= 2 and p > statistics.mean(base) + 2 * statistics.stdev(base):
            want[d] = (len(base), round(statistics.mean(base), 9))
    assert got == want and want


def test_version_order_ties_and_retractions(spark):
    raw = R.settlements(
        spark,
        {"event_id": "tie", "net_amount": 1, "status": "FINAL"},
        {"event_id": "tie", "net_amount": 2, "status": "FINAL"},
        {"event_id": "tie", "net_amount": 2, "status": "FINAL"},
        {"event_id": "clean", "net_amount": 1},
        {"event_id": "gone", "status": "FINAL", "source_updated_at": T},
        {"event_id": "gone", "status": None, "source_updated_at": T + dt.timedelta(hours=1)},
    )
    std = standardize_settlements(raw)
    ties = analysis.version_order_ties(std).collect()
    assert [(t.event_id, t.tied_versions, t.differing_columns) for t in ties] == [
        ("tie", 2, ["net_amount"])
    ]
    retracted = analysis.retracted_final_events(std, build.staged_settlements(raw)).collect()
    assert [(r.event_id, r.latest_status, r.last_final_updated_at) for r in retracted] == [
        ("gone", None, T)
    ]
