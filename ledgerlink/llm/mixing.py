"""Mixing sources to target weights by capped water-filling.

A mix as large as the whole corpus is shared among the sources by weight. A
source can't give more than ``max_epochs`` times its size: it is clamped there,
and what it can't give is shared again among the others by weight, until no
target is too high. A source's documents are then taken a whole number of
times, and a seeded part of them once more, until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table, store

MAX_EPOCHS = 3
SEED = 20_240_601
#: Weights of the sources in name order, over and over.
WEIGHTS = (5, 2, 1)
#: Draws have 63 bits; their first bits name the bin that is summed first.
BIN_BITS = 14

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(*identity: str | Column, seed: int = SEED) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each row; equal rows draw alike."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 1)


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Weights for the distinct values of ``source``: in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``; targets sum to the total size.

    The driver holds four sums a round, never the sources.
    """
    most = F.col("source_size") * max_epochs
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = (total or 0) / (weight or 1), -1
    while True:
        full = most <= F.col("weight") * level
        n, given, free = sources.agg(F.count_if(full), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == clamped or not free:
            break
        level, clamped = (total - given) / free, n
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def plan_mix(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source that tells ``take`` how often each of its rows is taken.

    ``docs`` has ``source``, ``size`` and ``draw``; ``weights`` has ``source``
    and ``weight``. NULL is a source like others. A source's taken words differ
    from its target by half of one document at most (more only where rows draw
    alike because they are equal).
    """
    same = _same
    bins = store(docs.groupBy("source", F.shiftright("draw", 63 - BIN_BITS).alias("bin")).agg(F.sum("size").alias("size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.alias("s").join(weights.alias("w"), same("s", "w")).select("s.source", "source_size", "weight")
    plan = water_fill(store(sources, "mix-sources"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", epochs).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")
    plan = store(plan, "mix-plan")

    # Which rows are taken once more: those with the least draws. First find the bin where the target is met, then the row.
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    summed = bins.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last = summed.alias("b").join(plan.alias("p"), same("b", "p")).filter("before <= rest and rest < before + size").select("b.source", "bin", "before", "rest")
    rows = docs.alias("d").join(last.alias("l"), same("d", "l") & (F.shiftright("draw", 63 - BIN_BITS) == F.col("bin")))
    up_to = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("d.source", "draw", "size", "bin", "rest", "before").withColumn("so_far", F.col("before") + F.coalesce(F.sum("size").over(up_to), F.lit(0)))
    taken = F.max(F.when(F.col("so_far") + F.col("size") / 2 <= F.col("rest"), F.col("draw")))
    border = rows.groupBy("source", "bin").agg(taken.alias("border"))
    border = border.select("source", F.coalesce("border", F.shiftleft(F.col("bin").cast("long"), 63 - BIN_BITS) - 1).alias("border"))
    return store(plan.alias("p").join(border.alias("b"), same("p", "b"), "left").select("p.*", F.coalesce("border", F.lit(-1)).alias("border")), "mix-borders")


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, the number of times the mix takes a row.

    ``docs`` has ``source`` and ``draw`` beside any others. Only the plan moves,
    as long as Spark finds it small enough to broadcast.
    """
    repeats = F.col("whole") + F.when(F.col("draw") <= F.col("border"), 1).otherwise(0)
    return docs.alias("d").join(plan.alias("p"), _same("d", "p")).select("d.*", "source_size", "target", repeats.cast("long").alias("repeats"))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` as ``take`` returns them, by their own plan.

    Rows of size 0 may be taken or not. An empty table gives an empty result.
    """
    return take(docs, plan_mix(docs, weights, max_epochs))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, source_dir, "documents")
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw("doc_id", "text").alias("draw")), "mix-sizes")
    return mix(sized, rotating_weights(sized)).select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")
