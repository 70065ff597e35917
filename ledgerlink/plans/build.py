"""Composition of the steps from raw extracts to the fact and the tie-out.

Every function returns a lazy DataFrame; nothing runs until a write or an
action, so Catalyst sees the whole plan, prunes unused columns (such as hashes
nobody reads) down to the scan, and reuses shuffles across the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlink.operators import ledger, reconcile, staging


def staged_settlements(raw_settlements: DataFrame) -> DataFrame:
    """Latest standardized, fingerprinted version of each settlement event."""
    return staging.stage_settlement_events(staging.standardize_settlements(raw_settlements))


def staged_journal(raw_journal: DataFrame) -> DataFrame:
    """Latest standardized, fingerprinted version of each journal line."""
    return staging.stage_journal_entries(staging.standardize_journal(raw_journal))


def staged_merchants(raw_merchants: DataFrame) -> DataFrame:
    """Latest standardized, fingerprinted version of each merchant."""
    return staging.stage_merchants(staging.standardize_merchants(raw_merchants))


def signed_events(raw_settlements: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """Signed, entity-attributed final events from the raw extracts."""
    final = ledger.final_events(staged_settlements(raw_settlements))
    return ledger.signed_settlement_events(final, staged_merchants(raw_merchants))


def fact_from_raw(raw_settlements: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """The settlement fact built from all raw versions."""
    return ledger.settlement_fact(signed_events(raw_settlements, raw_merchants))


def entries_from_raw(raw_journal: DataFrame, account: int = ledger.PAYABLE_ACCOUNT) -> DataFrame:
    """Merchant payable entries from the raw journal extract."""
    return ledger.payable_entries(staged_journal(raw_journal), account)


def tieout_from_raw(
    raw_settlements: DataFrame,
    raw_journal: DataFrame,
    raw_merchants: DataFrame,
    high_at=100,
    hints: dict | None = None,
) -> DataFrame:
    """The full tie-out from the three raw extracts."""
    return reconcile.tieout_from_sides(
        fact_from_raw(raw_settlements, raw_merchants),
        entries_from_raw(raw_journal),
        high_at,
        hints,
    )
