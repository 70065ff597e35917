"""Stored tables of one deployment and the jobs that maintain them.

* ``full_build``      - first run: fact and tie-out from all versions, controls, run log.
* ``refresh_fact``    - upsert final events changed within a look-back of the
  fact's newest change time (optionally removing retracted events).
* ``refresh_journal`` - keep the latest version of every journal line stored, so
  that no run deduplicates the whole journal.
* ``refresh_tieout``  - recompute a trailing window of posting dates (or chosen
  dates) and upsert those cells; certified cells are left alone.
* ``correct_late_dates`` - replace older dates that late corrections changed.
* ``incremental_run`` - fact refresh, tie-out refresh and run log, restart-safe.
* ``certify``         - mark closed cells FINAL in the stored tie-out.
* ``archive_certified`` - add newly certified cells to a lasting archive.

Every step that writes takes a ``run_id``; its staging lives under
``<root>/_work/<run_id>``, so re-running a stopped run with the same id
finishes it and never logs it twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlink.functions.hashing import row_hash
from ledgerlink.operators import certification, ledger, reconcile, staging
from ledgerlink.plans import build
from ledgerlink.schemas import ARCHIVE, CONTROL_RESULTS, FACT, GRAIN, JOURNAL_LINES, RUN_LOG as RUN_LOG_SCHEMA, TIEOUT
from ledgerlink.session import configure
from ledgerlink.sources import runlog, tables

MODEL_NAME = "merchant_payable_tieout"
FACT_LOOKBACK_DAYS = 2
JOURNAL_LOOKBACK_DAYS = 16
TIEOUT_WINDOW_DAYS = 16


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored tables."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/settlement_fact"

    @property
    def journal(self) -> str:
        return f"{self.root}/journal_lines"

    @property
    def tieout(self) -> str:
        return f"{self.root}/merchant_payable_tieout"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def controls(self) -> str:
        return f"{self.root}/control_results"

    @property
    def archive(self) -> str:
        return f"{self.root}/certified_archive"

    def work(self, run_id: str, step: str) -> str:
        return f"{self.root}/_work/{run_id}/{step}"


def landed_before(raw: DataFrame, change_column: str, before: dt.datetime) -> DataFrame:
    """The versions of an extract that had landed by ``before``.

    Rows without a change time never land. The filter is pushed to the scan.
    """
    return raw.where(F.col(change_column) < F.lit(before).cast("timestamp_ntz"))


def store_fact(spark: SparkSession, wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the stored fact, partitioned by accounting date."""
    tables.publish_clustered(fact.select(*FACT.fieldNames()), wh.fact, "accounting_date", derived=ledger.fact_hashes())
    return tables.read_table(spark, wh.fact, FACT)


def store_journal(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the stored journal lines, partitioned by posting date."""
    tables.publish_clustered(lines.select(*JOURNAL_LINES.fieldNames()), wh.journal, "posting_date")
    return tables.read_table(spark, wh.journal, JOURNAL_LINES)


def store_tieout(spark: SparkSession, wh: Warehouse, tieout: DataFrame) -> DataFrame:
    """Overwrite the stored tie-out, partitioned by date and sorted by the grain."""
    tables.publish_clustered(
        tieout.select(*TIEOUT.fieldNames()), wh.tieout, "posting_date", ("legal_entity", "currency")
    )
    return tables.read_table(spark, wh.tieout, TIEOUT)


def log_run(
    spark: SparkSession,
    wh: Warehouse,
    tieout: DataFrame,
    run_id: str,
    started_at: dt.datetime,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Append this run's evidence row unless the run is already logged."""
    row = runlog.run_log_row(
        tieout,
        run_id,
        model_name,
        started_at,
        runlog.utc_now(),
        target_name="spark",
        target_schema=wh.root,
        model_relation=wh.tieout,
    )
    return runlog.append_run_log(spark, wh.run_log, row)


def full_build(
    spark: SparkSession,
    settlements: DataFrame,
    journal: DataFrame,
    merchants: DataFrame,
    wh: Warehouse,
    run_id: str,
    control_results=None,
) -> DataFrame:
    """First run: store the fact and the tie-out, run the controls, log the run.

    Repeated over stored tables, it rebuilds all but the certified cells.
    ``control_results(fact, tieout)`` returns the control result table for
    the stored tables; it is written beside them. Control failures are
    reported there and never stop the build. Returns the stored tie-out.
    """
    configure(spark)
    started = runlog.utc_now()
    fact = store_fact(spark, wh, build.fact_from_raw(settlements, merchants))
    lines = store_journal(spark, wh, build.staged_journal(journal))
    rows = reconcile.tieout_from_sides(fact, ledger.payable_entries(lines)).select(*TIEOUT.fieldNames())
    certified = _certified_cells(spark, wh, run_id)
    if certified is not None:
        fresh = rows.alias("new").join(certified.alias("old"), _same_cell(), "left_anti")
        rows = fresh.unionByName(certified)
    tieout = store_tieout(spark, wh, rows)
    if control_results is not None:
        _store_controls(control_results(fact, tieout), wh, run_id)
    log_run(spark, wh, tieout, run_id, started)
    return tieout


def _store_controls(results: DataFrame, wh: Warehouse, run_id: str) -> None:
    results = results.select(*CONTROL_RESULTS.fieldNames())
    results.repartition(1).write.mode("overwrite").parquet(f"{wh.controls}/run_id={run_id}")


def refresh_fact(
    spark: SparkSession,
    settlements: DataFrame,
    merchants: DataFrame,
    wh: Warehouse,
    run_id: str,
    lookback_days: int = FACT_LOOKBACK_DAYS,
    retract: bool = False,
    read_back: bool = True,
) -> DataFrame | None:
    """Upsert final events changed since the stored fact's watermark.

    The watermark W is the fact's greatest ``source_updated_at``; events whose
    latest version changed at or after ``W - lookback_days`` are rebuilt and
    upserted. An empty or missing fact takes everything. The bound is applied
    to raw versions before deduplication: the change time leads the version
    order, so an event has its latest version after the bound exactly when it
    has any version after it. With ``retract`` the events whose latest
    version in that range is not FINAL are removed from the fact. Returns the
    stored fact unless ``read_back`` is false.
    """
    configure(spark)
    staged_merchants = build.staged_merchants(merchants)

    def changes(target):
        recent = settlements
        if target is not None:
            watermark = target.agg(F.max("source_updated_at")).first()[0]
            if watermark is not None:
                bound = watermark - dt.timedelta(days=lookback_days)
                recent = settlements.where(
                    F.col("source_updated_at") >= F.lit(bound).cast("timestamp_ntz")
                )
        latest = build.staged_settlements(recent)
        fact = ledger.settlement_fact(
            ledger.signed_settlement_events(ledger.final_events(latest), staged_merchants)
        )
        deletes = None
        if retract:
            # Any version that isn't FINAL lists its event, which spares a second search for the
            # latest ones: where the latest is FINAL, it is among the rows that replace the event's.
            deletes = staging.standardize_settlements(recent).where(
                F.col("status").isNull() | (F.col("status") != ledger.FINAL_STATUS)
            ).select("event_id").distinct().select(row_hash("event_id").alias("settlement_event_key"))
        return fact, deletes

    tables.upsert(
        spark, wh.fact, FACT, "settlement_event_key", "accounting_date",
        wh.work(run_id, "fact"), changes, derived=ledger.fact_hashes(),
    )
    return tables.read_table(spark, wh.fact, FACT) if read_back else None


def refresh_journal(
    spark: SparkSession, journal: DataFrame, wh: Warehouse, run_id: str, lookback_days: int = JOURNAL_LOOKBACK_DAYS
) -> None:
    """Bring the stored journal lines up to date with an extract.

    Only versions created within ``lookback_days`` of the newest stored one are
    read, and those without a creation time, which any dated version outranks.
    An extract that delivers versions later than that needs a longer look-back.
    """

    def changes(target):
        newest = None if target is None else target.agg(F.max("created_at")).first()[0]
        recent = journal
        if newest is not None:
            bound = F.lit(newest - dt.timedelta(days=lookback_days)).cast("timestamp_ntz")
            recent = journal.where((F.col("created_at") >= bound) | F.col("created_at").isNull())
        lines = build.staged_journal(recent)
        if newest is not None:
            undated = lines.where("created_at is null")
            dated = target.where("created_at is not null").join(undated.select("je_id"), "je_id", "left_semi")
            lines = lines.where("created_at is not null").unionByName(undated.join(dated.select("je_id"), "je_id", "left_anti"))
        return lines, None

    tables.upsert(
        spark, wh.journal, JOURNAL_LINES, "je_id", "posting_date", wh.work(run_id, "journal"), changes
    )


def _certified_cells(spark: SparkSession, wh: Warehouse, run_id: str) -> DataFrame | None:
    """The stored FINAL rows, copied aside so that the tie-out can be overwritten.

    A run stopped while it overwrote the table finds them in its earlier copy.
    """
    copy = wh.work(run_id, "certified")
    stored = tables.read_table_or_none(spark, wh.tieout, TIEOUT)
    if stored is not None:
        stored.where(F.col("certification_status") == "FINAL").write.mode("append").parquet(copy)
    kept = tables.read_table_or_none(spark, copy, TIEOUT)
    return None if kept is None else kept.dropDuplicates(list(GRAIN))


def _same_cell() -> Column:
    return reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in GRAIN])


def _beside_final(rows: DataFrame, target: DataFrame, every: bool = False) -> DataFrame:
    """New rows of cells that aren't FINAL, with the stored FINAL rows that share their keys, or with every one.

    An upsert replaces all rows of a key, so the FINAL ones go along unchanged.
    """
    final = target.where(F.col("certification_status") == "FINAL")
    if final.isEmpty():
        return rows
    fresh = rows.alias("new").join(final.alias("old"), _same_cell(), "left_anti")
    kept = final if every else final.join(fresh.select("tieout_key").distinct(), "tieout_key", "left_semi")
    return fresh.unionByName(kept)


def refresh_tieout(
    spark: SparkSession,
    journal: DataFrame,
    wh: Warehouse,
    run_id: str,
    as_of: dt.date | None = None,
    window_days: int = TIEOUT_WINDOW_DAYS,
    dates: list[dt.date | None] | None = None,
    read_back: bool = True,
) -> DataFrame | None:
    """Recompute tie-out cells for a window of dates and upsert them.

    The window is every posting date on or after ``as_of - window_days``
    (inclusive, no upper bound), or exactly ``dates`` for a backfill. Both
    sides are read from the stored fact and journal lines, which ``journal``
    brings up to date first, with the same date filter, which prunes their
    partitions. FINAL (certified) rows stay as they are; other spellings of the
    same entity share their key and are recomputed beside them.
    """
    configure(spark)
    refresh_journal(spark, journal, wh, run_id)
    cutoff = None if as_of is None else as_of - dt.timedelta(days=window_days)
    _recompute(spark, wh, wh.work(run_id, "tieout"), _dates_from(cutoff) if dates is None else _dates_in(dates))
    return tables.read_table(spark, wh.tieout, TIEOUT) if read_back else None


def _dates_from(cutoff: dt.date) -> Callable[[str], Column]:
    return lambda column: F.col(column) >= F.lit(cutoff)


def _dates_in(dates: list[dt.date | None]) -> Callable[[str], Column]:
    return lambda column: tables.partition_filter(column, dates)


def _recompute(
    spark: SparkSession, wh: Warehouse, work_dir: str, chosen: Callable[[str], Column], replace: bool = False
) -> None:
    """Upsert the cells of the chosen dates from the stored fact and journal lines.

    With ``replace`` the stored cells of these dates that aren't FINAL go, also
    where nothing takes their place.
    """

    def changes(target):
        fact = tables.read_table(spark, wh.fact, FACT).where(chosen("accounting_date"))
        lines = tables.read_table(spark, wh.journal, JOURNAL_LINES).where(chosen("posting_date"))
        rows = reconcile.tieout_from_sides(fact, ledger.payable_entries(lines))
        if target is None:
            return rows, None
        stored = target.where(chosen("posting_date"))
        return _beside_final(rows, stored, every=replace), stored.select("tieout_key", "posting_date") if replace else None

    tables.upsert(
        spark, wh.tieout, TIEOUT, "tieout_key", "posting_date", work_dir, changes,
        ("legal_entity", "currency"), keys_move=False,
    )


def correct_late_dates(spark: SparkSession, wh: Warehouse, run_id: str, cutoff: dt.date | None = None) -> DataFrame:
    """Replace the tie-out of older dates that a run's corrections changed.

    These are the dates before ``cutoff`` (all, if there is none), and the missing date, on which the run
    with this id changed the stored fact or journal lines: where a corrected row lies now,
    and where it lay before. All their cells that aren't FINAL are replaced, so the
    old cell of a moved posting disappears, and running this again changes nothing.
    """
    changed = {day for step in ("fact", "journal") for day in tables.affected_partitions(spark, wh.work(run_id, step))}
    late = [day for day in changed if day is None or cutoff is None or day < cutoff]
    if late:
        _recompute(spark, wh, wh.work(run_id, "late"), _dates_in(late), replace=True)
    return tables.read_table(spark, wh.tieout, TIEOUT)


def incremental_run(
    spark: SparkSession,
    settlements: DataFrame,
    journal: DataFrame,
    merchants: DataFrame,
    wh: Warehouse,
    run_id: str,
    as_of: dt.date,
    retract: bool = False,
    control_results=None,
    late_corrections: bool = False,
) -> DataFrame:
    """Refresh the fact, then the tie-out window, run the controls, log the whole tie-out.

    ``control_results`` is as in ``full_build``. With ``late_corrections`` the
    dates before the window are replaced too on which this run changed the fact
    or the journal lines.
    """
    started = runlog.utc_now()
    fact = refresh_fact(spark, settlements, merchants, wh, run_id, retract=retract)
    tieout = refresh_tieout(spark, journal, wh, run_id, as_of)
    if late_corrections:
        tieout = correct_late_dates(spark, wh, run_id, as_of - dt.timedelta(days=TIEOUT_WINDOW_DAYS))
    if control_results is not None:
        _store_controls(control_results(fact, tieout), wh, run_id)
    log_run(spark, wh, tieout, run_id, started)
    return tieout


def backfill(
    spark: SparkSession, journal: DataFrame, wh: Warehouse, run_id: str, dates: list[dt.date]
) -> DataFrame:
    """Recompute chosen posting dates outside the routine window."""
    return refresh_tieout(spark, journal, wh, run_id, dates=dates)


def certify(
    spark: SparkSession,
    wh: Warehouse,
    approvals: DataFrame,
    resolutions: DataFrame,
    run_id: str,
) -> DataFrame:
    """Write certification status into the stored tie-out.

    Only keys with a row whose status changes are rewritten, and all rows of
    such a key are written together, so a key shared by two spellings keeps
    both rows.
    """

    def changes(target):
        certified = certification.certify_periods(target, approvals, resolutions)
        new, old = certified.alias("new"), target.where(F.col("certification_status") == "FINAL").alias("old")
        moved = new.where(F.col("certification_status") == "FINAL").join(old, _same_cell(), "left_anti")
        keys = moved.select("tieout_key").distinct()
        return _beside_final(certified.join(keys, "tieout_key", "left_semi"), target), None

    tables.upsert(
        spark, wh.tieout, TIEOUT, "tieout_key", "posting_date",
        wh.work(run_id, "certify"), changes, ("legal_entity", "currency"), keys_move=False,
    )
    return tables.read_table(spark, wh.tieout, TIEOUT)


def archive_certified(spark: SparkSession, wh: Warehouse, certified: DataFrame, run_id: str) -> DataFrame:
    """Add certified cells to the archive unless they are in it; archived rows are never altered.

    Each run writes a folder of its own. A stopped run writes it again, a
    completed one does nothing when repeated. Returns the whole archive.
    """
    done = wh.work(run_id, "archived")
    if not tables.path_exists(spark, done):
        new = certified.select(*ARCHIVE.fieldNames())
        if tables.path_exists(spark, wh.archive):
            earlier = spark.read.schema(StructType([*ARCHIVE.fields, StructField("run_id", StringType())])).parquet(wh.archive).where(F.col("run_id") != run_id)
            new = new.alias("new").join(earlier.alias("old"), _same_cell(), "left_anti")
        new.write.mode("overwrite").parquet(f"{wh.archive}/run_id={run_id}")
        spark.range(1).write.mode("overwrite").parquet(done)
    return tables.read_table(spark, wh.archive, ARCHIVE)
