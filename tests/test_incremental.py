"""Fact and tie-out refreshes, certification protection and the run log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlink.plans import warehouse
from ledgerlink.schemas import CONTROL_RESULTS, FACT, JOURNAL_LINES, RUN_LOG, TIEOUT
from ledgerlink.sources import tables
from tests import rows as R

T = R.T0


def _wh(scratch):
    return warehouse.Warehouse(f"{scratch}/wh")


def test_empty_fact_takes_everything_then_lookback_bounds(spark, scratch):
    wh = _wh(scratch)
    w = T + dt.timedelta(days=10)
    first = R.settlements(
        spark,
        {"event_id": "old", "source_updated_at": T},
        {"event_id": "top", "source_updated_at": w, "event_ts": w},
    )
    fact = warehouse.refresh_fact(spark, first, R.merchants(spark), wh, "r1")
    assert fact.count() == 2
    bound = w - dt.timedelta(days=2)
    later = first.unionByName(
        R.settlements(
            spark,
            {"event_id": "on_bound", "source_updated_at": bound, "net_amount": 7},
            {"event_id": "before_bound", "source_updated_at": bound - dt.timedelta(microseconds=1)},
            {"event_id": "top", "source_updated_at": w + dt.timedelta(hours=1), "status": "PENDING"},
        )
    )
    fact = warehouse.refresh_fact(spark, later, R.merchants(spark), wh, "r2")
    assert sorted(r.event_id for r in fact.collect()) == ["old", "on_bound", "top"]
    fact = warehouse.refresh_fact(spark, later, R.merchants(spark), wh, "r3", retract=True)
    assert sorted(r.event_id for r in fact.collect()) == ["old", "on_bound"]


def test_tieout_window_is_inclusive_and_keeps_older_dates(spark, scratch):
    wh = _wh(scratch)
    as_of = dt.date(2026, 3, 20)
    cutoff = as_of - dt.timedelta(days=16)
    ts_in = dt.datetime.combine(cutoff, dt.time(12))
    ts_out = ts_in - dt.timedelta(days=1)
    s1 = R.settlements(
        spark,
        {"event_id": "in", "event_ts": ts_in, "net_amount": 10},
        {"event_id": "out", "event_ts": ts_out, "net_amount": 10},
    )
    warehouse.full_build(spark, s1, R.journal(spark, {"je_id": "x", "account": 4000}),
                         R.merchants(spark), wh, "run-1")
    s2 = s1.unionByName(
        R.settlements(
            spark,
            {"event_id": "in", "event_ts": ts_in, "net_amount": 20,
             "source_updated_at": T + dt.timedelta(days=30)},
            {"event_id": "out", "event_ts": ts_out, "net_amount": 20,
             "source_updated_at": T + dt.timedelta(days=30)},
        )
    )
    tieout = warehouse.incremental_run(
        spark, s2, R.journal(spark, {"je_id": "x", "account": 4000}), R.merchants(spark),
        wh, "run-2", as_of,
    )
    nets = {r.posting_date: r.settlement_net for r in tieout.collect()}
    assert nets == {cutoff: Decimal("20.00"), ts_out.date(): Decimal("10.00")}
    fact = {r.event_id: r.net_amount for r in tables.read_table(spark, wh.fact, FACT).collect()}
    assert fact == {"in": Decimal("20.00"), "out": Decimal("20.00")}
    log = tables.read_table(spark, wh.run_log, RUN_LOG).collect()
    assert sorted(r.run_id for r in log) == ["run-1", "run-2"]
    warehouse.incremental_run(
        spark, s2, R.journal(spark, {"je_id": "x", "account": 4000}), R.merchants(spark),
        wh, "run-2", as_of,
    )
    assert tables.read_table(spark, wh.run_log, RUN_LOG).count() == 2


def test_late_corrections_and_controls_on_request(spark, scratch):
    wh = _wh(scratch)
    first = R.settlements(spark, {"event_id": "old"}, {"event_id": "same", "event_ts": T + dt.timedelta(days=1)})
    journal = R.journal(spark, {"je_id": "j"})
    warehouse.full_build(spark, first, journal, R.merchants(spark), wh, "run-1")
    late = {"event_id": "old", "net_amount": 25, "source_updated_at": T + dt.timedelta(days=40)}
    checked = []

    def controls(fact, tieout):
        checked.append((fact.count(), tieout.count()))
        return spark.createDataFrame([], CONTROL_RESULTS)

    tieout = warehouse.incremental_run(
        spark, first.unionByName(R.settlements(spark, late)), journal, R.merchants(spark), wh, "run-2",
        R.D0 + dt.timedelta(days=40), control_results=controls, late_corrections=True,
    )
    assert checked == [(2, 2)]
    cells = {r.posting_date: (r.settlement_net, r.gl_net, r.variance) for r in tieout.collect()}
    assert cells[R.D0] == (Decimal("25.00"), Decimal("10.00"), Decimal("15.00"))
    assert tables.affected_partitions(spark, wh.work("run-2", "late")) == [R.D0]


def test_late_journal_entries_alone_reach_older_dates(spark, scratch):
    wh = _wh(scratch)
    day = lambda n: R.D0 + dt.timedelta(days=n)
    events = R.settlements(spark, *[{"event_id": f"e{n}", "event_ts": T + dt.timedelta(days=n)} for n in range(4)])
    first = R.journal(spark, *[{"je_id": f"j{n}", "posting_date": day(n)} for n in range(3)])
    warehouse.full_build(spark, events, first, R.merchants(spark), wh, "run-1")
    created = T + dt.timedelta(days=40)
    late = R.journal(
        spark,
        {"je_id": "new", "posting_date": day(0), "credit": 5, "created_at": created},
        {"je_id": "j1", "posting_date": day(3), "created_at": created},  # moved from day 1
    )
    tieout = warehouse.incremental_run(
        spark, events, first.unionByName(late), R.merchants(spark), wh, "run-2", day(40), late_corrections=True,
    )
    nets = {r.posting_date: r.gl_net for r in tieout.collect()}
    assert nets == {day(0): Decimal("15.00"), day(1): Decimal("0.00"), day(2): Decimal("10.00"), day(3): Decimal("10.00")}
    assert sorted(tables.affected_partitions(spark, wh.work("run-2", "late"))) == [day(0), day(1), day(3)]


def test_a_moved_posting_leaves_no_cell_behind(spark, scratch):
    wh = _wh(scratch)
    day = lambda n: R.D0 + dt.timedelta(days=n)
    events = R.settlements(spark, {"event_id": "e", "event_ts": T + dt.timedelta(days=5)})
    first = R.journal(spark, {"je_id": "moves", "posting_date": day(1)}, {"je_id": "undated", "posting_date": day(2)}, {"je_id": "stays", "posting_date": day(3)})
    warehouse.full_build(spark, events, first, R.merchants(spark), wh, "run-1")
    approved = spark.createDataFrame([(day(3), "ENT_A", "x", T)], "posting_date date, legal_entity string, approved_by string, approved_at timestamp_ntz")
    settled = spark.createDataFrame([(day(3), "ENT_A", "USD", "TIMING", T)], "posting_date date, legal_entity string, currency string, resolution_code string, resolved_at timestamp_ntz")
    warehouse.certify(spark, wh, approved, settled, "certify")
    created = T + dt.timedelta(days=40)
    late = R.journal(
        spark,
        {"je_id": "moves", "posting_date": day(2), "created_at": created},
        {"je_id": "undated", "posting_date": None, "created_at": created},
        {"je_id": "stays", "posting_date": day(3), "credit": 99, "created_at": created},  # certified on 10
    )
    journal = first.unionByName(late)
    run = lambda run_id: warehouse.incremental_run(spark, events, journal, R.merchants(spark), wh, run_id, day(40), late_corrections=True)
    cells = sorted(((r.posting_date, r.gl_net, r.certification_status) for r in run("run-2").collect()), key=str)
    assert cells == sorted([(day(2), 10, "PROVISIONAL"), (None, 10, "PROVISIONAL"), (day(3), 10, "FINAL"), (day(5), 0, "PROVISIONAL")], key=str)
    again = run("run-3")
    assert sorted(((r.posting_date, r.gl_net, r.certification_status) for r in again.collect()), key=str) == cells
    assert not tables.path_exists(spark, wh.work("run-3", "late"))


def test_undated_journal_versions_never_outrank_dated_ones(spark, scratch):
    wh = _wh(scratch)
    warehouse.refresh_journal(spark, R.journal(spark, {"je_id": "a", "credit": 1}), wh, "r1")
    more = R.journal(spark, {"je_id": "a", "credit": 2, "created_at": None}, {"je_id": "b", "credit": 3, "created_at": None})
    warehouse.refresh_journal(spark, more, wh, "r2")
    lines = tables.read_table(spark, wh.journal, JOURNAL_LINES).collect()
    assert {r.je_id: r.credit_amount for r in lines} == {"a": 1, "b": 3}


def test_other_spellings_are_kept_beside_certified_cells(spark, scratch):
    wh = _wh(scratch)
    warehouse.refresh_fact(spark, R.settlements(spark, {"event_id": "e1"}), R.merchants(spark), wh, "f1")
    journal = R.journal(spark, {"je_id": "j1"})
    warehouse.refresh_tieout(spark, journal, wh, "t1", as_of=R.D0)
    approve = lambda *names: spark.createDataFrame([(R.D0, n, "x", T) for n in names], "posting_date date, legal_entity string, approved_by string, approved_at timestamp_ntz")
    nothing = spark.createDataFrame([], "posting_date date, legal_entity string, currency string, resolution_code string, resolved_at timestamp_ntz")
    settled = lambda entity: spark.createDataFrame([(R.D0, entity, "USD", "TIMING", T)], nothing.schema)
    warehouse.certify(spark, wh, approve("ENT_A"), nothing, "c1")

    more = journal.unionByName(R.journal(spark, {"je_id": "j2", "entity": "ent_a ", "credit": 5000}))
    rows = warehouse.refresh_tieout(spark, more, wh, "t2", as_of=R.D0).collect()
    assert len({r.tieout_key for r in rows}) == 1
    found = {r.legal_entity: (r.gl_net, r.certification_status) for r in rows}
    other = next(name for name in found if name != "ENT_A")
    assert found == {"ENT_A": (Decimal("10.00"), "FINAL"), other: (Decimal("5000.00"), "PROVISIONAL")}

    rows = warehouse.certify(spark, wh, approve(other), settled(other), "c2").collect()
    assert {r.legal_entity: r.certification_status for r in rows} == {"ENT_A": "FINAL", other: "FINAL"}


def test_certified_cells_survive_refreshes(spark, scratch):
    wh = _wh(scratch)
    d = R.D0
    s1 = R.settlements(spark, {"event_id": "a", "net_amount": 10})
    j1 = R.journal(spark, {"je_id": "j", "credit": 10})
    warehouse.full_build(spark, s1, j1, R.merchants(spark), wh, "run-1")
    approvals = spark.createDataFrame(
        [(d, "ENT_A", "controller", T)], "posting_date date, legal_entity string, "
        "approved_by string, approved_at timestamp_ntz",
    )
    resolutions = spark.createDataFrame(
        [], "resolution_id string, posting_date date, legal_entity string, currency string, "
        "resolution_code string, resolved_by string, resolved_at timestamp_ntz, note string",
    )
    certified = warehouse.certify(spark, wh, approvals, resolutions, "certify-1").collect()
    assert [r.certification_status for r in certified] == ["FINAL"]
    s2 = s1.unionByName(
        R.settlements(spark, {"event_id": "b", "net_amount": 5, "source_updated_at": T + dt.timedelta(days=1)})
    )
    warehouse.refresh_fact(spark, s2, R.merchants(spark), wh, "run-2")
    (row,) = warehouse.refresh_tieout(spark, j1, wh, "run-2", as_of=d).collect()
    assert (row.certification_status, row.settlement_net) == ("FINAL", Decimal("10.00"))
    assert tables.read_table(spark, wh.fact, FACT).count() == 2
    assert tables.read_table(spark, wh.tieout, TIEOUT).count() == 1

    more = j1.unionByName(R.journal(spark, {"je_id": "k", "currency": "EUR", "credit": 3}))
    rows = warehouse.full_build(spark, s2, more, R.merchants(spark), wh, "run-3").collect()
    found = {r.currency: (r.certification_status, r.settlement_net, r.gl_net) for r in rows}
    assert len(rows) == 2 and found["USD"] == ("FINAL", Decimal("10.00"), Decimal("10.00"))
    assert found["EUR"][0] == "PROVISIONAL" and found["EUR"][2] == Decimal("3.00")


def test_resolution_settles_a_variance_only_when_latest(spark, scratch):
    from ledgerlink.operators.certification import certify_periods
    from ledgerlink.plans import build

    d = R.D0
    tieout = build.tieout_from_raw(
        R.settlements(spark, {"event_id": "a", "net_amount": 10}, {"event_id": "b", "currency": "EUR"}),
        R.journal(spark, {"je_id": "j", "credit": 9}, {"je_id": "k", "currency": "EUR", "credit": 1}),
        R.merchants(spark),
    )
    approvals = spark.createDataFrame(
        [(d, "ENT_A", None, T), (d, "ENT_A", "again", T)],
        "posting_date date, legal_entity string, approved_by string, approved_at timestamp_ntz",
    )
    later = T + dt.timedelta(days=1)
    resolutions = spark.createDataFrame(
        [("r1", d, "ENT_A", "USD", "TIMING", "a", T, None),
         ("r2", d, "ENT_A", "USD", "REOPENED", "a", later, None),
         ("r3", d, "ENT_A", "EUR", "REOPENED", "a", T, None),
         ("r4", d, "ENT_A", "EUR", "WRITE_OFF", "a", later, None)],
        "resolution_id string, posting_date date, legal_entity string, currency string, "
        "resolution_code string, resolved_by string, resolved_at timestamp_ntz, note string",
    )
    got = {r.currency: r.certification_status for r in certify_periods(tieout, approvals, resolutions).collect()}
    assert got == {"USD": "PROVISIONAL", "EUR": "FINAL"}
