"""Accounting sign rule and version orders of the change-data-capture extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlink.schemas import MONEY

# Event types whose net amount keeps its own sign.
SIGN_KEEPING_TYPES = ("SETTLED", "ADJUSTED")
# Event types whose net amount always reduces the payable.
NEGATED_TYPES = ("REVERSED", "CHARGEBACK")


def signed_amount(
    event_type="event_type",
    net_amount="net_amount",
    keep=SIGN_KEEPING_TYPES,
    negate=NEGATED_TYPES,
) -> Column:
    """Net amount with the accounting sign; NULL for any other event type.

    Codes compare exactly, so a padded code is an other type. There is no
    fallback branch on purpose: an unknown type is counted but not summed.
    """
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    n = F.col(net_amount) if isinstance(net_amount, str) else net_amount
    return (
        F.when(t.isin(*keep), n)
        .when(t.isin(*negate), -F.abs(n))
        .cast(MONEY)
    )


def _key(name: str, descending: bool) -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def version_order(spec) -> list[Column]:
    """Sort keys from ``[(column, descending), ...]``, NULLs last throughout."""
    return [_key(name, desc) for name, desc in spec]


# Version orders: the first version under each order is the latest. The
# leading keys are the change time and the source's own tie-breaks; the
# remaining business columns make the order total, so the pick never depends
# on partitioning.
SETTLEMENT_VERSION_ORDER = (
    ("source_updated_at", True),
    ("settlement_id", False),
    ("merchant_id", False),
    ("event_ts", True),
    ("event_type", False),
    ("gross_amount", False),
    ("fee_amount", False),
    ("net_amount", False),
    ("currency", False),
    ("status", False),
)
# The source's own four keys, without the total tie-break.
SETTLEMENT_SOURCE_ORDER = SETTLEMENT_VERSION_ORDER[:4]

JOURNAL_VERSION_ORDER = (
    ("created_at", True),
    ("posting_date", True),
    ("account", False),
    ("legal_entity", False),
    ("currency", False),
    ("debit_amount", False),
    ("credit_amount", False),
    ("memo", False),
)

MERCHANT_VERSION_ORDER = (
    ("updated_at", True),
    ("legal_entity", False),
    ("merchant_name", False),
    ("country", False),
    ("onboarded_at", False),
)
