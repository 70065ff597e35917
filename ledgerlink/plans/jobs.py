"""Job entry points over a landing folder.

Each function takes a session and the folder where the extracts land (one
``<table>.parquet`` per table) and returns the result as a DataFrame. Jobs
that store tables write them under a fresh folder inside the shared
checkpoint folder and return the stored result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import accounting, analysis, certification, controls, evidence, followup, history, landing, ledger, reconcile, staging
from ledgerlink.plans import build, warehouse
from ledgerlink.session import configure, new_run_dir, shared_dir
from ledgerlink.sources import extracts


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return extracts.read_landed(configure(spark), source_dir, name)


def _settlements(spark, source_dir):
    return _raw(spark, source_dir, "settlement_events")


def _journal(spark, source_dir):
    return _raw(spark, source_dir, "journal_entries")


def _merchants(spark, source_dir):
    return _raw(spark, source_dir, "merchants")


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement fact from the landed extracts."""
    return build.fact_from_raw(_settlements(spark, source_dir), _merchants(spark, source_dir))


def entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant payable entries from the landed journal."""
    return build.entries_from_raw(_journal(spark, source_dir))


def tieout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 29-column tie-out from the landed extracts."""
    return build.tieout_from_raw(
        _settlements(spark, source_dir), _journal(spark, source_dir), _merchants(spark, source_dir)
    )


# --- extracts and staging ---------------------------------------------------


def load_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each extract as read with its declared schema."""
    return extracts.load_extracts(configure(spark), source_dir)


def standardize_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw settlement version, cast and normalized."""
    return staging.standardize_settlements(_settlements(spark, source_dir))


def standardize_journal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw journal line version, cast and normalized."""
    return staging.standardize_journal(_journal(spark, source_dir))


def standardize_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw merchant version, cast and normalized."""
    return staging.standardize_merchants(_merchants(spark, source_dir))


def settlement_row_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every standardized settlement version with its source fingerprint."""
    return staging.fingerprint_rows(
        staging.standardize_settlements(_settlements(spark, source_dir)),
        staging.SETTLEMENT_FINGERPRINT_COLUMNS,
    )


def stage_settlement_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each settlement event."""
    return build.staged_settlements(_settlements(spark, source_dir))


def stage_journal_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each journal line."""
    return build.staged_journal(_journal(spark, source_dir))


def stage_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each merchant."""
    return build.staged_merchants(_merchants(spark, source_dir))


# --- accounting rules -------------------------------------------------------


def final_settlement_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose latest version is FINAL."""
    return ledger.final_events(build.staged_settlements(_settlements(spark, source_dir)))


def attach_current_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final events with the merchant's current entity and accounting date."""
    final = final_settlement_events(spark, source_dir)
    merchants = build.staged_merchants(_merchants(spark, source_dir))
    return ledger.attach_entity(final, merchants).select(
        "event_id", "merchant_id", "legal_entity", "accounting_date", "event_ts"
    )


def sign_settlement_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final events with their signed net amount."""
    return ledger.sign_amounts(final_settlement_events(spark, source_dir)).select(
        "event_id", "event_type", "net_amount", "signed_net_amount"
    )


def signed_settlement_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed, entity-attributed final events."""
    return build.signed_events(_settlements(spark, source_dir), _merchants(spark, source_dir))


def settlement_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per final event with its surrogate key and change hash."""
    return fact(spark, source_dir)


def merchant_payable_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest payable-account journal lines netted as credit minus debit."""
    return entries(spark, source_dir)


# --- reconciliation ---------------------------------------------------------


def settlement_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed final settlement totals per grain."""
    return reconcile.settlement_totals(fact(spark, source_dir))


def gl_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant payable posting totals per grain."""
    return reconcile.gl_totals(entries(spark, source_dir))


def align_tieout_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides' totals per grain, one-sided cells kept."""
    return reconcile.align_sides(
        reconcile.settlement_totals(fact(spark, source_dir)),
        reconcile.gl_totals(entries(spark, source_dir)),
    )


def classify_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned cells with variance and both statuses."""
    return reconcile.classify_variance(align_tieout_sides(spark, source_dir))


def triage_variances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified cells with investigation flag, priority and hint."""
    return reconcile.triage(classify_variance(spark, source_dir))


def merchant_payable_tieout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tie-out of final settlements to merchant payable postings."""
    return tieout(spark, source_dir)


def tieout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hundred tie-out cells in grain order."""
    return reconcile.tieout_report(tieout(spark, source_dir))


# --- evidence ---------------------------------------------------------------


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of tie-out cells by reconciliation outcome."""
    return evidence.run_summary(tieout(spark, source_dir))


def output_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 digest of the whole tie-out."""
    return evidence.output_fingerprint(tieout(spark, source_dir))


def replay_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and MD5 digest of the tie-out."""
    return evidence.replay_fingerprint(tieout(spark, source_dir))


def per_date_digest_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and digest of the tie-out per posting date."""
    return evidence.per_date_digest(tieout(spark, source_dir))


def idempotency_replay_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two independent builds, the second over reshuffled inputs, compared."""
    first = tieout(spark, source_dir)

    def reshuffled(name: str) -> DataFrame:
        # Round-robin repartitioning changes both partitioning and row order
        # with one shuffle, and Spark keeps it deterministic on task retries.
        df = _raw(spark, source_dir, name)
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)

    second = build.tieout_from_raw(
        reshuffled("settlement_events"), reshuffled("journal_entries"), reshuffled("merchants")
    )
    return evidence.compare_replays(first, second)


# --- controls ---------------------------------------------------------------


def null_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw settlement versions with a NULL required column, one row per column."""
    return controls.null_required_columns(_settlements(spark, source_dir))


def duplicate_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal and merchant ids repeated in the raw extracts."""
    return controls.duplicate_key_values(
        [
            ("journal_entries", _journal(spark, source_dir), "je_id"),
            ("merchants", _merchants(spark, source_dir), "merchant_id"),
        ]
    )


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw settlement codes outside their accepted lists."""
    return controls.unaccepted_values(_settlements(spark, source_dir))


def duplicate_grain_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain combinations with more than one tie-out row."""
    return controls.duplicate_grain_rows(tieout(spark, source_dir))


def status_consistency_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tie-out rows whose statuses contradict their variance and flags."""
    return controls.check_status_consistency(tieout(spark, source_dir))


def material_variances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tie-out cells with an absolute variance above 1000."""
    return controls.check_material_variance(tieout(spark, source_dir))


def exception_rate_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row when more than half of the tie-out cells are exceptions."""
    return controls.check_exception_rate(tieout(spark, source_dir))


FRESHNESS_AS_OF = dt.datetime(2026, 7, 31)


def _freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> DataFrame:
    return controls.check_freshness(
        [
            ("settlement_events", _settlements(spark, source_dir), "source_updated_at"),
            ("journal_entries", _journal(spark, source_dir), "created_at"),
            ("merchants", _merchants(spark, source_dir), "updated_at"),
        ],
        as_of,
    )


def source_freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of each raw source against the check date."""
    return _freshness(spark, source_dir, FRESHNESS_AS_OF)


def materiality_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tie-out cells above their entity and currency's threshold."""
    return controls.check_materiality_by_entity(
        tieout(spark, source_dir), _raw(spark, source_dir, "materiality_thresholds")
    )


def source_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw source contract, one result per check."""
    return controls.source_contract(
        _settlements(spark, source_dir), _journal(spark, source_dir), _merchants(spark, source_dir)
    )


def staging_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging contract, one result per check."""
    return controls.staging_contract(
        build.staged_settlements(_settlements(spark, source_dir)),
        build.staged_journal(_journal(spark, source_dir)),
        build.staged_merchants(_merchants(spark, source_dir)),
    )


def fact_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement fact contract, one result per check."""
    return controls.fact_contract(fact(spark, source_dir))


def tieout_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tie-out contract with the custom reconciliation controls."""
    return controls.tieout_contract(tieout(spark, source_dir))


def control_results(
    spark: SparkSession, source_dir: str, fact_df: DataFrame, tieout_df: DataFrame,
    as_of: dt.datetime = FRESHNESS_AS_OF,
) -> DataFrame:
    """Every declared control over sources, staging, fact and tie-out."""
    s, j, m = _settlements(spark, source_dir), _journal(spark, source_dir), _merchants(spark, source_dir)
    return (
        controls.source_contract(s, j, m)
        .unionByName(
            controls.staging_contract(
                build.staged_settlements(s), build.staged_journal(j), build.staged_merchants(m)
            )
        )
        .unionByName(controls.fact_contract(fact_df))
        .unionByName(controls.tieout_contract(tieout_df))
        .unionByName(controls.freshness_results(_freshness(spark, source_dir, as_of)))
    )


def control_results_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All data controls folded into one result table.

    The fact and the tie-out feed several checks each; they are checkpointed
    once into the shared checkpoint folder so that every check reads them
    instead of rebuilding them from the extracts.
    """
    shared_dir(spark)
    stored_fact = fact(spark, source_dir).checkpoint()
    stored_tieout = reconcile.tieout_from_sides(stored_fact, entries(spark, source_dir)).checkpoint()
    return control_results(spark, source_dir, stored_fact, stored_tieout)


# --- history ----------------------------------------------------------------


def current_entity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each merchant's current entity as one open range."""
    return history.current_entity_history(build.staged_merchants(_merchants(spark, source_dir)))


def _entity_history(spark, source_dir):
    return history.entity_history(staging.standardize_merchants(_merchants(spark, source_dir)))


def entity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 legal entity ranges per merchant."""
    return _entity_history(spark, source_dir)


def _as_of_events(spark, source_dir):
    return history.attach_entity_as_of(
        final_settlement_events(spark, source_dir), _entity_history(spark, source_dir)
    )


def attach_entity_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final events with the entity their merchant had at event time."""
    return _as_of_events(spark, source_dir)


def merchant_entity_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants' entity moves with old and new entity and time."""
    return history.merchant_entity_moves(_entity_history(spark, source_dir))


def fact_by_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact keyed on (settlement_id, event_type, event_ts)."""
    return ledger.fact_by_business_key(
        staging.standardize_settlements(_settlements(spark, source_dir)),
        build.staged_merchants(_merchants(spark, source_dir)),
    )


def entity_restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per grain, current versus as-of entity attribution of settlement totals."""
    return analysis.entity_restatement_impact(fact(spark, source_dir), _as_of_events(spark, source_dir))


# --- analysis ---------------------------------------------------------------


def daily_exception_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception share of tie-out cells per posting date."""
    return analysis.daily_exception_rate(tieout(spark, source_dir))


def rolling_exception_rate_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting dates whose exception rate is anomalous against the week before."""
    return analysis.rolling_exception_rate_anomaly(daily_exception_rate(spark, source_dir))


def close_status_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily close summary per posting date and legal entity."""
    return analysis.close_status_by_entity(tieout(spark, source_dir))


def exception_merchant_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants behind each settlement-side exception."""
    return analysis.exception_merchant_drilldown(tieout(spark, source_dir), fact(spark, source_dir))


def pending_settlement_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events still pending in their latest version."""
    return analysis.pending_settlement_backlog(
        build.staged_settlements(_settlements(spark, source_dir)),
        build.staged_merchants(_merchants(spark, source_dir)),
    )


def orphan_settlement_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final activity that cannot be attributed to a legal entity."""
    return analysis.orphan_settlement_merchants(
        fact(spark, source_dir), build.staged_merchants(_merchants(spark, source_dir))
    )


def entity_spelling_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity names spelled more than one way."""
    return analysis.entity_spelling_collisions(
        build.staged_merchants(_merchants(spark, source_dir)),
        build.staged_journal(_journal(spark, source_dir)),
    )


def uncounted_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells counting rows whose amounts cannot be summed."""
    return analysis.uncounted_amounts(fact(spark, source_dir), entries(spark, source_dir))


def lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival lateness of final events per accounting date."""
    return analysis.lateness_profile(fact(spark, source_dir))


def approx_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per accounting date."""
    return analysis.approx_lateness_quantiles(fact(spark, source_dir))


def approx_daily_distinct_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct merchants per accounting date and entity."""
    return analysis.approx_daily_distinct_merchants(fact(spark, source_dir))


def version_order_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose latest versions tie on the source's own order."""
    return analysis.version_order_ties(staging.standardize_settlements(_settlements(spark, source_dir)))


def retracted_final_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events once FINAL whose latest version is no longer FINAL."""
    s = _settlements(spark, source_dir)
    return analysis.retracted_final_events(
        staging.standardize_settlements(s), build.staged_settlements(s)
    )


# --- follow-up of exceptions ------------------------------------------------

# The days over which the landed extracts are followed, and the day on which open items are aged.
FIRST_DAY, LAST_DAY, CLOSE_DAY = dt.date(2026, 2, 1), dt.date(2026, 6, 30), dt.date(2026, 4, 30)


def timing_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exceptions that cancel each other within two weeks."""
    return followup.timing_differences(tieout(spark, source_dir))


def _counted_by_day(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """Signed events and payable lines, each with the days on which it counted."""
    settled = landing.settlements_by_day(
        staging.standardize_settlements(_settlements(spark, source_dir)),
        build.staged_merchants(_merchants(spark, source_dir)), start, end,
    )
    posted = landing.entries_by_day(staging.standardize_journal(_journal(spark, source_dir)), start, end)
    return settled, posted


def exception_ageing(
    spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY
) -> DataFrame:
    """When every cell that ever was an exception was one."""
    return followup.exception_ageing(*_counted_by_day(spark, source_dir, start, end), end)


def unresolved_exceptions(spark: SparkSession, source_dir: str, as_of: dt.date = CLOSE_DAY) -> DataFrame:
    """Exceptions that still lack a settled resolution, with their age."""
    return followup.unresolved_exceptions(
        tieout(spark, source_dir), _raw(spark, source_dir, "period_approvals"),
        _raw(spark, source_dir, "variance_resolutions"), as_of,
    )


def merchant_exception_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants ranked by the exceptions that they contributed to."""
    return followup.merchant_exception_history(fact(spark, source_dir), tieout(spark, source_dir))


def payable_balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant payable balances of both sides, day by day."""
    return followup.payable_balance_rollforward(tieout(spark, source_dir))


def raw_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every raw settlement and ledger row went, with the amounts, by currency."""
    shared_dir(spark)
    s, j = _settlements(spark, source_dir), _journal(spark, source_dir)
    events, lines = fact(spark, source_dir).checkpoint(), entries(spark, source_dir).checkpoint()
    rows = reconcile.tieout_from_sides(events, lines)
    signed = lambda df: ledger.sign_amounts(df).withColumnRenamed("signed_net_amount", "amount")
    netted = lambda df: df.withColumn("amount", F.col("credit_amount") - F.col("debit_amount"))
    settled = accounting.row_accounting(
        "SETTLEMENT", signed(staging.standardize_settlements(s)), signed(build.staged_settlements(s)),
        events.select(F.col("accounting_date").alias("posting_date"), "legal_entity", "currency", F.col("signed_net_amount").alias("amount")),
        rows, "settlement_event_count",
    )
    posted = accounting.row_accounting(
        "GL", netted(staging.standardize_journal(j)), netted(build.staged_journal(j)),
        lines.withColumnRenamed("gl_net_amount", "amount"), rows, "gl_entry_count",
    )
    return settled.unionByName(posted)


# --- stored tables ----------------------------------------------------------


def new_warehouse(spark: SparkSession, label: str) -> warehouse.Warehouse:
    """A fresh warehouse folder inside the shared checkpoint folder."""
    return warehouse.Warehouse(new_run_dir(spark, label))


def build_and_log(
    spark: SparkSession, source_dir: str, wh: warehouse.Warehouse, run_id: str
) -> DataFrame:
    """Full build of the landed extracts into ``wh``, with controls and run log."""
    s, j, m = _settlements(spark, source_dir), _journal(spark, source_dir), _merchants(spark, source_dir)
    return warehouse.full_build(
        spark, s, j, m, wh, run_id,
        control_results=lambda f, t: control_results(spark, source_dir, f, t),
    )


def refresh_and_log(
    spark: SparkSession, source_dir: str, wh: warehouse.Warehouse, run_id: str, as_of: dt.date
) -> DataFrame:
    """Daily run after the first build: refresh, late corrections, controls and run log."""
    s, j, m = _settlements(spark, source_dir), _journal(spark, source_dir), _merchants(spark, source_dir)
    return warehouse.incremental_run(
        spark, s, j, m, wh, run_id, as_of, late_corrections=True,
        control_results=lambda f, t: control_results(spark, source_dir, f, t),
    )


def tieout_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """First daily run: store fact and tie-out, run controls, log; the stored tie-out."""
    wh = new_warehouse(spark, "full-build")
    return build_and_log(spark, source_dir, wh, run_id=wh.root.rsplit("/", 1)[-1])


def settlement_fact_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact from all versions, stored by accounting date and read back."""
    wh = new_warehouse(spark, "fact-build")
    return warehouse.store_fact(spark, wh, fact(spark, source_dir))


def publish_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by accounting date and the tie-out by grain; the tie-out read back."""
    wh = new_warehouse(spark, "publish")
    stored_fact = warehouse.store_fact(spark, wh, fact(spark, source_dir))
    return warehouse.store_tieout(
        spark, wh, reconcile.tieout_from_sides(stored_fact, entries(spark, source_dir))
    )


def certify_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the tie-out and certify closed cells in it; the stored tie-out."""
    wh = new_warehouse(spark, "certify")
    warehouse.store_tieout(spark, wh, tieout(spark, source_dir))
    return warehouse.certify(
        spark,
        wh,
        _raw(spark, source_dir, "period_approvals"),
        _raw(spark, source_dir, "variance_resolutions"),
        run_id="certify",
    )


def certified_evidence_archive(
    spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY
) -> DataFrame:
    """Archive every cell certified on any of these days, with its evidence of that day; the stored archive."""
    cells = landing.cells_by_day(*_counted_by_day(spark, source_dir, start, end), end)
    certified = certification.first_certified(
        cells, _raw(spark, source_dir, "period_approvals"), _raw(spark, source_dir, "variance_resolutions")
    )
    return warehouse.archive_certified(spark, new_warehouse(spark, "archive"), certified, run_id="archive")
