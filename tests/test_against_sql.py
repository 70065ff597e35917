"""Every query with a SQL statement of its result agrees with DuckDB on real tables."""

from __future__ import annotations

import pytest

from ledgerlink.plans import jobs
from ledgerlink.plans import reference_sql as ref
from tests.compare import assert_same, duck

CASES = [
    ("load_extracts", jobs.load_extracts, ref.LOAD_EXTRACTS, ()),
    ("standardize_settlements", jobs.standardize_settlements, ref.STANDARDIZE_SETTLEMENTS, ()),
    ("standardize_journal", jobs.standardize_journal, ref.STANDARDIZE_JOURNAL, ()),
    ("standardize_merchants", jobs.standardize_merchants, ref.STANDARDIZE_MERCHANTS, ()),
    ("stage_settlement_events", jobs.stage_settlement_events, ref.STAGE_SETTLEMENT_EVENTS, ()),
    ("stage_journal_entries", jobs.stage_journal_entries, ref.STAGE_JOURNAL_ENTRIES, ()),
    ("stage_merchants", jobs.stage_merchants, ref.STAGE_MERCHANTS, ()),
    ("final_settlement_events", jobs.final_settlement_events, ref.FINAL_SETTLEMENT_EVENTS, ()),
    ("attach_current_entity", jobs.attach_current_entity, ref.ATTACH_CURRENT_ENTITY, ()),
    ("sign_settlement_amounts", jobs.sign_settlement_amounts, ref.SIGN_SETTLEMENT_AMOUNTS, ()),
    ("signed_settlement_events", jobs.signed_settlement_events, ref.SIGNED_SETTLEMENT_EVENTS, ()),
    ("settlement_fact", jobs.settlement_fact, ref.SETTLEMENT_FACT, ()),
    ("merchant_payable_entries", jobs.merchant_payable_entries, ref.MERCHANT_PAYABLE_ENTRIES, ()),
    ("settlement_daily_totals", jobs.settlement_daily_totals, ref.SETTLEMENT_DAILY_TOTALS, ()),
    ("gl_daily_totals", jobs.gl_daily_totals, ref.GL_DAILY_TOTALS, ()),
    ("run_summary", jobs.run_summary, ref.RUN_SUMMARY, ()),
    ("output_fingerprint", jobs.output_fingerprint, ref.OUTPUT_FINGERPRINT, ()),
    ("replay_fingerprint", jobs.replay_fingerprint, ref.REPLAY_FINGERPRINT, ()),
    ("per_date_digest_fingerprint", jobs.per_date_digest_fingerprint, ref.PER_DATE_DIGEST_FINGERPRINT, ()),
    ("duplicate_grain_rows", jobs.duplicate_grain_rows, ref.DUPLICATE_GRAIN_ROWS, ()),
    ("status_consistency_violations", jobs.status_consistency_violations, ref.STATUS_CONSISTENCY_VIOLATIONS, ()),
    ("material_variances", jobs.material_variances, ref.MATERIAL_VARIANCES, ()),
    ("exception_rate_alert", jobs.exception_rate_alert, ref.EXCEPTION_RATE_ALERT, ()),
    ("materiality_by_entity", jobs.materiality_by_entity, ref.MATERIALITY_BY_ENTITY, ()),
    ("daily_exception_rate", jobs.daily_exception_rate, ref.DAILY_EXCEPTION_RATE, ()),
    ("rolling_exception_rate_anomaly", jobs.rolling_exception_rate_anomaly, ref.ROLLING_EXCEPTION_RATE_ANOMALY, ()),
    ("close_status_by_entity", jobs.close_status_by_entity, ref.CLOSE_STATUS_BY_ENTITY, ()),
    ("exception_merchant_drilldown", jobs.exception_merchant_drilldown, ref.EXCEPTION_MERCHANT_DRILLDOWN, ()),
    ("pending_settlement_backlog", jobs.pending_settlement_backlog, ref.PENDING_SETTLEMENT_BACKLOG, ()),
    ("orphan_settlement_merchants", jobs.orphan_settlement_merchants, ref.ORPHAN_SETTLEMENT_MERCHANTS, ()),
    ("entity_spelling_collisions", jobs.entity_spelling_collisions, ref.ENTITY_SPELLING_COLLISIONS, ()),
    ("uncounted_amounts", jobs.uncounted_amounts, ref.UNCOUNTED_AMOUNTS, ()),
    ("lateness_profile", jobs.lateness_profile, ref.LATENESS_PROFILE, ()),
    ("null_required_columns", jobs.null_required_columns, ref.NULL_REQUIRED_COLUMNS, ()),
    ("duplicate_key_values", jobs.duplicate_key_values, ref.DUPLICATE_KEY_VALUES, ()),
    ("unaccepted_values", jobs.unaccepted_values, ref.UNACCEPTED_VALUES, ()),
    ("source_freshness_check", jobs.source_freshness_check, ref.SOURCE_FRESHNESS_CHECK, ()),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = data_root / request.param
    if not folder.exists():
        folder = data_root.parent / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    con = duck(folder)
    tieout = jobs.merchant_payable_tieout(spark, str(folder)).toArrow()
    con.register("tieout_rows", tieout)
    con.execute("create table tieout as select * from tieout_rows")
    return folder, con


@pytest.mark.parametrize("name,job,sql,exclude", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, exclude):
    folder, con = tables
    assert_same(job(spark, str(folder)), con, sql, exclude=exclude)


MORE_CASES = [
    ("entity_history", jobs.entity_history, ref.ENTITY_HISTORY),
    ("current_entity_history", jobs.current_entity_history, ref.CURRENT_ENTITY_HISTORY),
    ("attach_entity_as_of", jobs.attach_entity_as_of, ref.ATTACH_ENTITY_AS_OF),
    ("merchant_entity_moves", jobs.merchant_entity_moves, ref.MERCHANT_ENTITY_MOVES),
    ("entity_restatement_impact", jobs.entity_restatement_impact, ref.ENTITY_RESTATEMENT_IMPACT),
    ("retracted_final_events", jobs.retracted_final_events, ref.RETRACTED_FINAL_EVENTS),
    ("version_order_ties", jobs.version_order_ties, ref.VERSION_ORDER_TIES),
    ("fact_by_business_key", jobs.fact_by_business_key, ref.FACT_BY_BUSINESS_KEY),
    ("certify_periods", jobs.certify_periods, ref.CERTIFY_PERIODS),
    ("tieout_report", jobs.tieout_report, ref.TIEOUT_REPORT),
    ("source_contract_checks", jobs.source_contract_checks, ref.SOURCE_CONTRACT_CHECKS),
    ("staging_contract_checks", jobs.staging_contract_checks, ref.STAGING_CONTRACT_CHECKS),
    ("fact_contract_checks", jobs.fact_contract_checks, ref.FACT_CONTRACT_CHECKS),
    ("tieout_contract_checks", jobs.tieout_contract_checks, ref.TIEOUT_CONTRACT_CHECKS),
    ("control_results_summary", jobs.control_results_summary, ref.CONTROL_RESULTS_SUMMARY),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_matches_sql(spark, tables, name, job, sql):
    folder, con = tables
    assert_same(job(spark, str(folder)), con, sql)
