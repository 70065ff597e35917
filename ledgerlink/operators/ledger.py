"""Accounting rules: final events, entity attribution, signs and the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.hashing import row_hash
from ledgerlink.functions.rules import (
    NEGATED_TYPES,
    SETTLEMENT_VERSION_ORDER,
    SIGN_KEEPING_TYPES,
    signed_amount,
    version_order,
)
from ledgerlink.operators.staging import SETTLEMENT_FINGERPRINT_COLUMNS, fingerprint_rows, latest_version
from ledgerlink.schemas import MONEY

PAYABLE_ACCOUNT = 2100
FINAL_STATUS = "FINAL"

SIGNED_EVENT_COLUMNS = (
    "event_id", "settlement_id", "merchant_id", "legal_entity", "event_type",
    "event_ts", "accounting_date", "gross_amount", "fee_amount", "net_amount",
    "signed_net_amount", "currency", "status", "source_updated_at",
    "source_record_fingerprint", "source_relation",
)
RECORD_HASH_COLUMNS = (
    "event_id", "settlement_id", "merchant_id", "legal_entity", "accounting_date",
    "currency", "event_type", "net_amount", "signed_net_amount", "source_updated_at",
)
FACT_COLUMNS = SIGNED_EVENT_COLUMNS + ("settlement_event_key", "record_hash")
# The columns that ``fact_hashes`` computes.
FACT_HASHES = ("source_record_fingerprint", "settlement_event_key", "record_hash")
PAYABLE_COLUMNS = (
    "je_id", "posting_date", "legal_entity", "currency", "account", "debit_amount",
    "credit_amount", "gl_net_amount", "memo", "created_at",
    "source_record_fingerprint", "source_relation",
)


def final_events(staged: DataFrame, status: str = FINAL_STATUS) -> DataFrame:
    """Events whose latest version has exactly the given status."""
    return staged.where(F.col("status") == F.lit(status))


def attach_entity(events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant's current ``legal_entity`` and the ``accounting_date``.

    ``merchants`` holds one row per merchant (its latest version), so the left
    join never multiplies events; an unknown or NULL merchant gives a NULL
    entity. Adaptive execution broadcasts the merchant side when it is small
    at run time and otherwise splits a hot merchant's partition.
    """
    entities = merchants.select("merchant_id", "legal_entity")
    return events.join(entities, "merchant_id", "left").withColumn(
        "accounting_date", F.col("event_date")
    )


def sign_amounts(
    events: DataFrame, keep=SIGN_KEEPING_TYPES, negate=NEGATED_TYPES
) -> DataFrame:
    """Add ``signed_net_amount`` under the accounting sign rule."""
    return events.withColumn(
        "signed_net_amount", signed_amount("event_type", "net_amount", keep, negate)
    )


def signed_settlement_events(final: DataFrame, merchants: DataFrame) -> DataFrame:
    """Signed, entity-attributed final events that feed the fact."""
    return sign_amounts(attach_entity(final, merchants)).select(*SIGNED_EVENT_COLUMNS)


def settlement_fact(signed: DataFrame, beside=()) -> DataFrame:
    """One row per final event with a surrogate key and a change hash, and the columns named in ``beside``."""
    return (
        signed.select(*SIGNED_EVENT_COLUMNS, *beside)
        .withColumn("settlement_event_key", row_hash("event_id"))
        .withColumn("record_hash", row_hash(*RECORD_HASH_COLUMNS))
    )


def fact_hashes() -> dict[str, Column]:
    """The fact's key and hashes as expressions over its other columns."""
    utc = {"event_ts_utc": "event_ts", "source_updated_at_utc": "source_updated_at"}
    return {
        "source_record_fingerprint": row_hash(*[utc.get(c, c) for c in SETTLEMENT_FINGERPRINT_COLUMNS]),
        "settlement_event_key": row_hash("event_id"),
        "record_hash": row_hash(*RECORD_HASH_COLUMNS),
    }


def net_payable(journal: DataFrame, account: int = PAYABLE_ACCOUNT) -> DataFrame:
    """Journal lines on one account with ``gl_net_amount``, credit minus debit."""
    return journal.where(F.col("account") == F.lit(account)).withColumn(
        "gl_net_amount", (F.col("credit_amount") - F.col("debit_amount")).cast(MONEY)
    )


def payable_entries(journal: DataFrame, account: int = PAYABLE_ACCOUNT) -> DataFrame:
    """Latest journal lines on one account, netted as credit minus debit."""
    return net_payable(journal, account).select(*PAYABLE_COLUMNS)


def fact_by_business_key(
    standardized: DataFrame,
    merchants: DataFrame,
    key_columns=("settlement_id", "event_type", "event_ts"),
    fingerprint_columns=None,
) -> DataFrame:
    """The fact keyed on a business key, for sources with unstable event ids.

    Versions are grouped by ``key_columns`` (NULL parts group together); the
    first under the settlement version order, then ``event_id``, wins and must
    be final. ``settlement_event_key`` is the row hash of the key columns.
    """
    order = version_order(SETTLEMENT_VERSION_ORDER) + [F.col("event_id").asc_nulls_last()]
    latest = latest_version(standardized, list(key_columns), order)
    latest = fingerprint_rows(latest, fingerprint_columns or SETTLEMENT_FINGERPRINT_COLUMNS)
    signed = signed_settlement_events(final_events(latest), merchants)
    return (
        signed.withColumn("settlement_event_key", row_hash(*key_columns))
        .withColumn("record_hash", row_hash(*RECORD_HASH_COLUMNS))
        .select(*FACT_COLUMNS)
    )
