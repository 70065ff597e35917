"""Where every raw row went: repeated, replaced, left out, without an amount, or in a tie-out cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.schemas import GRAIN, TOTAL


def _weighed(rows: DataFrame, outcome: str, weight: Column) -> DataFrame:
    """Numbers and amounts of rows by currency, each times its weight; a negative weight takes rows away."""
    weighed = rows.select("currency", weight.cast("long").alias("n"), F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"))
    return weighed.groupBy("currency", F.lit(outcome).alias("outcome")).agg(
        F.sum("n").alias("row_count"), F.sum(F.col("amount") * F.col("n")).cast(TOTAL).alias("amount_total")
    )


def row_accounting(
    source: str, versions: DataFrame, latest: DataFrame, counted: DataFrame, tieout: DataFrame, side_count: str
) -> DataFrame:
    """Rows and amounts of one source by currency and outcome.

    ``versions`` holds all raw rows, ``latest`` the version kept per key and
    ``counted`` those of them that enter the tie-out, with the cell's columns; each has an ``amount``.
    ``side_count`` names the tie-out column with this source's number of rows.

    Each set lies within the one before, so what a step leaves out is the
    difference of their sums. No raw row has to find its own successor, and a
    key with very many versions never gathers in one task.
    """
    copies = versions.groupBy(*versions.columns).agg(F.count(F.lit(1)).alias("copies"))
    cells = tieout.where(F.col(side_count) > 0).select(*GRAIN, "reconciliation_status").alias("t")
    grouped = counted.groupBy(*GRAIN, F.col("amount").isNull().alias("uncounted")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    same_cell = reduce(Column.__and__, [F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}")) for c in GRAIN])
    placed = grouped.alias("c").join(cells, same_cell).select(
        "c.currency", "n", "amount", F.when(F.col("uncounted"), "UNCOUNTED").otherwise(F.col("reconciliation_status")).alias("outcome")
    )
    in_cells = placed.groupBy("currency", "outcome").agg(F.sum("n").alias("row_count"), F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("amount_total"))
    parts = [
        _weighed(copies, "REPEATED", F.col("copies") - 1),
        _weighed(copies, "SUPERSEDED", F.lit(1)),
        _weighed(latest, "SUPERSEDED", F.lit(-1)),
        _weighed(latest, "EXCLUDED", F.lit(1)),
        _weighed(counted, "EXCLUDED", F.lit(-1)),
        in_cells,
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy(F.lit(source).alias("source"), "currency", "outcome")
        .agg(F.sum("row_count").cast("long").alias("row_count"), F.sum("amount_total").cast(TOTAL).alias("amount_total"))
        .where("row_count > 0")
    )
