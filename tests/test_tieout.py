"""Tie-out statuses, priorities and one-sided cells on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlink.operators import controls, evidence
from ledgerlink.plans import build
from tests import rows as R

D = R.D0
T = R.T0


def _tieout(spark, events, lines, merchants=None):
    return build.tieout_from_raw(
        R.settlements(spark, *events), R.journal(spark, *lines), merchants or R.merchants(spark)
    )


def _cells(df):
    return {(r.posting_date, r.legal_entity, r.currency): r for r in df.collect()}


def test_statuses_and_priorities(spark):
    day = [D + dt.timedelta(days=i) for i in range(6)]
    ts = [T + dt.timedelta(days=i) for i in range(6)]
    events = [
        {"event_id": "match", "event_ts": ts[0], "net_amount": 50},
        {"event_id": "med", "event_ts": ts[1], "net_amount": "100.00"},
        {"event_id": "high", "event_ts": ts[2], "net_amount": "200.00"},
        {"event_id": "s_only_a", "event_ts": ts[3], "net_amount": 10},
        {"event_id": "s_only_b", "event_ts": ts[3], "event_type": "REVERSED", "net_amount": 10},
    ]
    lines = [
        {"je_id": "j0", "posting_date": day[0], "credit": 50},
        {"je_id": "j1", "posting_date": day[1], "credit": "0.01"},
        {"je_id": "j2", "posting_date": day[2], "credit": "100.00"},
        {"je_id": "j4", "posting_date": day[4], "debit": 30, "credit": 0},
        {"je_id": "j5", "posting_date": day[5], "account": 4000, "credit": 999},
    ]
    cells = _cells(_tieout(spark, events, lines))

    def key(i):
        return (day[i], "ENT_A", "USD")

    assert cells[key(0)].reconciliation_status == "MATCHED"
    assert cells[key(0)].investigation_priority == "LOW"
    assert cells[key(1)].reconciliation_status == "AMOUNT_VARIANCE"
    assert cells[key(1)].absolute_variance == Decimal("99.99")
    assert cells[key(1)].investigation_priority == "MEDIUM"
    assert cells[key(2)].absolute_variance == Decimal("100.00")
    assert cells[key(2)].investigation_priority == "HIGH"
    assert cells[key(2)].variance_pct_of_gl == 1.0
    netted = cells[key(3)]
    assert (netted.reconciliation_status, netted.variance_status, netted.investigation_priority) == (
        "SETTLEMENT_ONLY", "PASS", "HIGH",
    )
    assert netted.variance_pct_of_gl is None
    gl_only = cells[key(4)]
    assert (gl_only.reconciliation_status, gl_only.gl_net, gl_only.variance) == (
        "GL_ONLY", Decimal("-30.00"), Decimal("30.00"),
    )
    assert gl_only.variance_direction == "SETTLEMENT_GREATER_THAN_GL"
    assert key(5) not in cells
    assert len(cells) == 5


def test_null_grain_parts_never_match(spark):
    events = [{"event_id": "a", "currency": None}, {"event_id": "b", "merchant_id": "nobody"}]
    lines = [{"je_id": "j", "currency": None}]
    rows = _tieout(spark, events, lines).collect()
    null_currency = [r for r in rows if r.currency is None]
    assert len(null_currency) == 2
    assert {r.reconciliation_status for r in null_currency} == {"SETTLEMENT_ONLY", "GL_ONLY"}
    assert len({r.tieout_key for r in null_currency}) == 1
    orphan = [r for r in rows if r.legal_entity is None]
    assert [r.reconciliation_status for r in orphan] == ["SETTLEMENT_ONLY"]
    dup = controls.duplicate_grain_rows(_tieout(spark, events, lines)).collect()
    assert [(r.currency, r.row_count) for r in dup] == [(None, 2)]


def test_spellings_split_rows_but_share_a_key(spark):
    events = [{"event_id": "a"}]
    lines = [{"je_id": "j", "entity": "ent_a "}]
    rows = _tieout(spark, events, lines).collect()
    assert len(rows) == 2
    assert len({r.tieout_key for r in rows}) == 1
    assert len({r.evidence_hash for r in rows}) == 2


def test_uncounted_amounts_are_counted_not_summed(spark):
    events = [{"event_id": "a", "net_amount": 5}, {"event_id": "b", "event_type": "MYSTERY"}]
    lines = [{"je_id": "j1", "credit": 5}, {"je_id": "j2", "debit": None}]
    (row,) = _tieout(spark, events, lines).collect()
    assert (row.settlement_event_count, row.settlement_net) == (2, Decimal("5.00"))
    assert (row.gl_entry_count, row.gl_net) == (2, Decimal("5.00"))
    assert row.reconciliation_status == "MATCHED"


def test_controls_pass_on_clean_and_fire_on_planted_faults(spark):
    events = [{"event_id": "a", "net_amount": "1000.01"}, {"event_id": "b", "event_ts": T + dt.timedelta(days=1)}]
    lines = [{"je_id": "j1", "credit": 0}, {"je_id": "j2", "posting_date": D + dt.timedelta(days=1)}]
    tieout = _tieout(spark, events, lines)
    assert controls.check_status_consistency(tieout).count() == 0
    assert [r.absolute_variance for r in controls.check_material_variance(tieout).collect()] == [
        Decimal("1000.01")
    ]
    assert controls.check_material_variance(tieout, threshold="1000.01").count() == 0
    assert controls.check_exception_rate(tieout).count() == 0
    (alert,) = controls.check_exception_rate(tieout, max_pct=49).collect()
    assert (alert.total_rows, alert.exception_rows, alert.exception_pct, alert.threshold_pct) == (
        2, 1, 50.0, 49,
    )
    broken = tieout.withColumn("variance_status", tieout.variance_status.substr(1, 2))
    assert controls.check_status_consistency(broken).count() == 2
    results = {
        (r.check_name, r.column_name): r for r in controls.tieout_contract(broken).collect()
    }
    assert len(results) == 32
    assert results[("valid_reconciliation_status", None)].status == "fail"
    assert results[("accepted_values", "variance_status")].failures == 2
    assert results[("no_material_variance", None)].status == "warn"
    assert results[("unique", "tieout_key")].status == "pass"


def test_empty_tieout_evidence(spark):
    empty = _tieout(spark, [{"event_id": "a"}], []).limit(0)
    summary = evidence.run_summary(empty).first()
    assert tuple(summary) == (0, 0, 0, 0, 0, 0)
    assert evidence.output_fingerprint(empty).first()[0] == (
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    )
    assert tuple(evidence.replay_fingerprint(empty).first()) == (0, None)
    assert controls.check_exception_rate(empty).count() == 0


def test_digest_ignores_row_order_and_partitioning(spark):
    events = [{"event_id": f"e{i}", "event_ts": T + dt.timedelta(days=i % 5), "currency": c}
              for i in range(20) for c in ("USD", "EUR") if i % 3]
    tieout = _tieout(spark, events, [{"je_id": "j"}])
    a = evidence.output_fingerprint(tieout).first()[0]
    b = evidence.output_fingerprint(tieout.repartition(4).orderBy("evidence_hash")).first()[0]
    assert a == b
