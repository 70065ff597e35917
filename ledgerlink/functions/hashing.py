"""The row hash used for keys, fingerprints and evidence.

A row hash converts each listed value to text, upper-cases it, strips spaces
at both ends, writes NULL as a marker, joins the parts with ``|`` in the listed
order and takes the lower-case hex SHA-256. Text forms follow Spark's casts to
string: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` with the
fraction only when nonzero and without trailing zeros, decimals with exactly
their scale, booleans ``true``/``false``. The hash therefore depends on column
types, so callers fix types before hashing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a NULL value; added after upper-casing, so no real value
# can produce it.
NULL_MARKER = "_evidence_hash_null_"

SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_text(c) -> Column:
    """Text of one value as it enters a row hash, NULL kept as NULL."""
    return F.trim(F.upper(_col(c).cast("string")))


def join_digest(c) -> Column:
    """Sixteen bytes that identify a text, for joins that would otherwise shuffle long keys; NULL stays NULL."""
    return F.substring(F.unhex(F.sha2(_col(c), 256)), 1, 16)


def row_hash(*columns) -> Column:
    """Lower-case hex SHA-256 of the normalized, ``|``-joined column texts."""
    parts = [F.coalesce(hash_text(c), F.lit(NULL_MARKER)) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)
