"""Daily replay: every day runs, and a resumed replay ends the same."""

from __future__ import annotations

import datetime as dt

from ledgerlink.plans import build, replay, warehouse
from ledgerlink.schemas import FACT, TIEOUT
from ledgerlink.sources import tables
from tests import rows as R

DAY = dt.date(2026, 3, 1)


def _at(days: int, hours: int = 12) -> dt.datetime:
    return dt.datetime.combine(DAY + dt.timedelta(days=days), dt.time(hours))


def _inputs(spark):
    events = R.settlements(
        spark,
        {"event_id": "a", "event_ts": _at(0), "source_updated_at": _at(0), "net_amount": 10},
        {"event_id": "b", "event_ts": _at(0), "source_updated_at": _at(0), "status": "PENDING"},
        {"event_id": "b", "event_ts": _at(0), "source_updated_at": _at(3), "net_amount": 4},
        {"event_id": "a", "event_ts": _at(0), "source_updated_at": _at(3), "status": "PENDING"},
        {"event_id": "c", "event_ts": _at(3), "source_updated_at": _at(3), "net_amount": 7},
        {"event_id": "d", "event_ts": _at(3), "source_updated_at": None},
    )
    lines = R.journal(
        spark,
        {"je_id": "j1", "posting_date": DAY, "created_at": _at(0, 20), "credit": 10},
        {"je_id": "j2", "posting_date": DAY + dt.timedelta(days=3), "created_at": _at(5, 20), "credit": 7},
    )
    return events, lines, R.merchants(spark)


def _rows(spark, wh):
    return sorted(tuple(r) for r in tables.read_table(spark, wh.tieout, TIEOUT).collect())


def test_replay_equals_refreshing_every_day(spark, scratch):
    s, j, m = _inputs(spark)
    end = DAY + dt.timedelta(days=6)
    replayed = warehouse.Warehouse(f"{scratch}/replayed")
    replay.replay_daily(spark, s, j, m, replayed, DAY, end)

    by_hand = warehouse.Warehouse(f"{scratch}/by_hand")
    day = DAY
    while day <= end:
        cut = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        run = f"day-{day}"
        warehouse.refresh_fact(
            spark, warehouse.landed_before(s, "source_updated_at", cut), m, by_hand, run, read_back=False
        )
        warehouse.refresh_tieout(
            spark, warehouse.landed_before(j, "created_at", cut), by_hand, run, as_of=day, read_back=False
        )
        day += dt.timedelta(days=1)
    assert _rows(spark, replayed) == _rows(spark, by_hand)
    # The event revised to PENDING keeps its earlier fact row: merges never delete.
    assert {r.posting_date: r.settlement_net for r in tables.read_table(spark, replayed.tieout, TIEOUT).collect()}[DAY] == 14


def test_resumed_replay_ends_like_a_full_one(spark, scratch):
    s, j, m = _inputs(spark)
    end = DAY + dt.timedelta(days=6)
    full = warehouse.Warehouse(f"{scratch}/full")
    replay.replay_daily(spark, s, j, m, full, DAY, end)

    resumed = warehouse.Warehouse(f"{scratch}/resumed")
    replay.replay_daily(spark, s, j, m, resumed, DAY, DAY + dt.timedelta(days=3))
    replay.replay_daily(spark, s, j, m, resumed, DAY, end)
    assert _rows(spark, resumed) == _rows(spark, full)


def test_replay_stopped_within_a_day_takes_that_day_up_again(spark, scratch):
    s, j, m = _inputs(spark)
    end, stop = DAY + dt.timedelta(days=6), DAY + dt.timedelta(days=3)
    full = warehouse.Warehouse(f"{scratch}/full")
    replay.replay_daily(spark, s, j, m, full, DAY, end)

    stopped = warehouse.Warehouse(f"{scratch}/stopped")
    first = replay.Replay(spark, s, j, m, stopped, DAY)
    first.run(stop - dt.timedelta(days=1))
    first.store_fact_days(stop, stop)  # and no tie-out: the run ends here
    second = replay.Replay(spark, s, j, m, stopped, DAY)
    assert second.last_completed() == stop - dt.timedelta(days=1)
    before = {p for p in second._stored(second.tieout_days, replay.TIEOUT_DAYS).inputFiles()}
    second.run(end)
    assert second.last_completed() == end
    assert before <= set(second._stored(second.tieout_days, replay.TIEOUT_DAYS).inputFiles())  # completed days stay as they were
    assert _rows(spark, stopped) == _rows(spark, full)
    fact, tieout = second.after(stop)
    assert {r.event_id for r in fact.collect()} == {"a", "b", "c"} and tieout.count() == 2


def test_idle_first_day_takes_what_landed_before(spark, scratch):
    s, j, m = _inputs(spark)
    idle = DAY + dt.timedelta(days=1)
    wh = warehouse.Warehouse(f"{scratch}/idle")
    (row,) = replay.replay_daily(spark, s, j, m, wh, idle, idle).collect()
    assert (row.posting_date, row.settlement_net, row.gl_net) == (DAY, 10, 10)


def test_days_before_any_landing_store_empty_tables(spark, scratch):
    s, j, m = _inputs(spark)
    wh = warehouse.Warehouse(f"{scratch}/early")
    (row,) = replay.replay_daily(spark, s, j, m, wh, DAY - dt.timedelta(days=1), DAY).collect()
    assert row.posting_date == DAY


def test_days_are_stored_without_hashes_and_the_published_fact_has_them(spark, scratch):
    s, j, m = _inputs(spark)
    wh = warehouse.Warehouse(f"{scratch}/hashes")
    run = replay.Replay(spark, s, j, m, wh, DAY)
    run.run(DAY + dt.timedelta(days=6))
    assert not {"source_record_fingerprint", "settlement_event_key", "record_hash"} & set(spark.read.parquet(run.fact_days).columns)
    unrevised = lambda fact: sorted(tuple(r) for r in fact.select(*FACT.fieldNames()).where("event_id in ('b', 'c')").collect())
    assert unrevised(tables.read_table(spark, wh.fact, FACT)) == unrevised(build.fact_from_raw(s, m))


def test_ids_that_share_a_key_replace_each_other(spark, scratch):
    _, j, m = _inputs(spark)
    s = R.settlements(
        spark,
        {"event_id": "a", "event_ts": _at(0), "source_updated_at": _at(0), "net_amount": 10},
        {"event_id": " A ", "event_ts": _at(0), "source_updated_at": _at(2), "net_amount": 3},
    )
    wh = warehouse.Warehouse(f"{scratch}/shared")
    replay.replay_daily(spark, s, j, m, wh, DAY, DAY + dt.timedelta(days=3))
    assert [r.event_id for r in tables.read_table(spark, wh.fact, FACT).collect()] == [" A "]


def test_later_days_read_only_versions_that_landed_on_them(spark, scratch):
    s, j, m = _inputs(spark)
    run = replay.Replay(spark, s, j, m, warehouse.Warehouse(f"{scratch}/later"), DAY)
    later = run._landed_from(DAY + dt.timedelta(days=1))
    assert sorted(r.event_id for r in later.collect()) == ["a", "b", "c"]
    assert run._landed_from(DAY).count() == s.count()
