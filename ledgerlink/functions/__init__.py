"""Column expressions shared by the jobs."""

from ledgerlink.functions.hashing import NULL_MARKER, hash_text, row_hash
from ledgerlink.functions.rules import (
    NEGATED_TYPES,
    SIGN_KEEPING_TYPES,
    signed_amount,
    version_order,
)

__all__ = [
    "NULL_MARKER",
    "hash_text",
    "row_hash",
    "NEGATED_TYPES",
    "SIGN_KEEPING_TYPES",
    "signed_amount",
    "version_order",
]
