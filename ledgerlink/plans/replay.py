"""Replay of past days: what the daily refreshes would have stored, day by day.

Each day's fact refresh upserts the final events that landed on it, and each
day's tie-out refresh recomputes a trailing window of posting dates. Neither
needs the day before to have finished first: the days on which each version was
the latest say what every refresh reads. So a replay computes all its days
together, and stores for every day the rows that its refreshes upserted. The
tables after any day are the last rows stored for each key up to that day.

The fact's key and hashes follow from its other columns, so the days are stored
without them and they are computed again when the tables are published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlink.functions.hashing import hash_text
from ledgerlink.operators import landing, ledger, reconcile, staging
from ledgerlink.plans import build
from ledgerlink.plans.warehouse import TIEOUT_WINDOW_DAYS, Warehouse, store_fact, store_tieout
from ledgerlink.schemas import FACT, TIEOUT
from ledgerlink.session import configure
from ledgerlink.sources import tables

DAY = StructField("refresh_day", DateType())
FACT_DAYS = StructType([*[f for f in FACT.fields if f.name not in ledger.FACT_HASHES], DAY])
TIEOUT_DAYS = StructType([*TIEOUT.fields, DAY])


def _event_key() -> Column:
    """Groups rows as ``settlement_event_key`` does, which is the hash of this text."""
    return hash_text("event_id")


class Replay:
    """A replay from ``start`` on, kept under a warehouse's root.

    ``merchants`` are as they are now, for every day. Rows without a change
    time never land.
    """

    def __init__(
        self, spark: SparkSession, settlements: DataFrame, journal: DataFrame, merchants: DataFrame,
        wh: Warehouse, start: dt.date, window_days: int = TIEOUT_WINDOW_DAYS,
    ):
        self.spark = configure(spark)
        self.settlements = staging.standardize_settlements(settlements)
        self.journal = staging.standardize_journal(journal)
        self.merchants = build.staged_merchants(merchants)
        self.wh, self.start, self.window_days = wh, start, window_days
        self.fact_days, self.tieout_days, self.completed = (f"{wh.root}/replay/{x}" for x in ("fact", "tieout", "completed"))

    def last_completed(self) -> dt.date | None:
        """The last day whose fact and tie-out are both stored."""
        found = tables.read_table_or_none(self.spark, self.completed, StructType([DAY]))
        return None if found is None else found.agg(F.max("refresh_day")).first()[0]

    def _store(self, rows: DataFrame, path: str, first: dt.date, end: dt.date) -> None:
        """Replace the stored rows of the days from ``first`` to ``end``."""
        chosen = rows.where(F.col("refresh_day").between(F.lit(first), F.lit(end)))
        (
            chosen.hint("rebalance", "refresh_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", tables.CODEC)
            .partitionBy("refresh_day")
            .parquet(path)
        )

    def _landed_from(self, first: dt.date) -> DataFrame:
        """The versions that the fact refreshes from ``first`` on take: earlier ones count for the replay's first day only."""
        if first <= self.start:
            return self.settlements
        return self.settlements.where(F.col("source_updated_at") >= F.lit(first).cast("timestamp_ntz"))

    def store_fact_days(self, first: dt.date, end: dt.date) -> None:
        """Store what the fact refresh of each day upserts: the final events whose latest version landed on it."""
        daily = landing.settlements_by_day(self._landed_from(first), self.merchants, self.start, end)
        stamped = staging.fingerprint_rows(daily, staging.SETTLEMENT_FINGERPRINT_COLUMNS)
        rows = ledger.settlement_fact(stamped, beside=("first_day",)).withColumnRenamed("first_day", "refresh_day")
        self._store(rows.select(*FACT_DAYS.fieldNames()), self.fact_days, first, end)

    def store_tieout_days(self, first: dt.date, end: dt.date) -> None:
        """Store what the tie-out refresh of each day upserts: its window, from the stored fact and the journal."""
        fact = self._stored(self.fact_days, FACT_DAYS).where(F.col("refresh_day") <= F.lit(end))
        # An event keeps its row until another final version replaces it: refreshes never delete.
        following = F.lead("refresh_day").over(Window.partitionBy(_event_key()).orderBy("refresh_day"))
        fact = fact.withColumn("last_day", F.coalesce(F.date_sub(following, 1), F.lit(end))).withColumnRenamed("refresh_day", "first_day")
        entries = landing.entries_by_day(self.journal, self.start, end)
        in_window = lambda rows, date: self._on_each_day(rows, date, first, end)
        rows = reconcile.tieout_from_sides(
            in_window(fact, "accounting_date"), in_window(entries, "posting_date"), beside=("refresh_day",)
        )
        self._store(rows.select(*TIEOUT_DAYS.fieldNames()), self.tieout_days, first, end)

    def _on_each_day(self, rows: DataFrame, date: str, first: dt.date, end: dt.date) -> DataFrame:
        """Each row once for every day on which it counted and whose window reached its date."""
        begins = F.greatest("first_day", F.lit(first))
        ends = F.least("last_day", F.date_add(date, self.window_days), F.lit(end))
        return rows.where(F.col(date).isNotNull() & (begins <= ends)).withColumn("refresh_day", F.explode(F.sequence(begins, ends)))

    def _stored(self, path: str, schema: StructType) -> DataFrame:
        found = tables.read_table_or_none(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def after(self, day: dt.date) -> tuple[DataFrame, DataFrame]:
        """The fact and the tie-out as they were stored after a completed day."""
        last: Callable[[DataFrame, str | Column], DataFrame] = lambda rows, key: (
            rows.where(F.col("refresh_day") <= F.lit(day))
            .withColumn("_age", F.rank().over(Window.partitionBy(key).orderBy(F.desc("refresh_day"))))
            .where("_age = 1")
            .drop("_age", "refresh_day")
        )
        fact = last(self._stored(self.fact_days, FACT_DAYS), _event_key())
        return (
            fact.withColumns(ledger.fact_hashes()).select(*FACT.fieldNames()),
            last(self._stored(self.tieout_days, TIEOUT_DAYS), "tieout_key"),
        )

    def run(self, end: dt.date) -> DataFrame:
        """Replay every day up to ``end`` that is not completed, and publish the tables as they are then.

        A run that stopped anywhere is taken up after the last completed day:
        the days after it are stored again from their start, and no other.
        """
        done = self.last_completed()
        first = self.start if done is None else done + dt.timedelta(days=1)
        if first <= end:
            self.store_fact_days(first, end)
            self.store_tieout_days(first, end)
            days = self.spark.range((end - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("refresh_day"))
            days.coalesce(1).write.mode("append").parquet(self.completed)
        fact, tieout = self.after(end)
        store_fact(self.spark, self.wh, fact)
        return store_tieout(self.spark, self.wh, tieout)


def replay_daily(
    spark: SparkSession, settlements: DataFrame, journal: DataFrame, merchants: DataFrame,
    wh: Warehouse, start: dt.date, end: dt.date,
) -> DataFrame:
    """Replay the daily refreshes from ``start`` to ``end``, beginning with empty tables; the stored tie-out."""
    return Replay(spark, settlements, journal, merchants, wh, start).run(end)
