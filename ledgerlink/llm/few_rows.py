"""Joining whole texts with a table that concerns only some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits (8 MB) that mark the keys looked for, so that other texts aren't shuffled.
KEY_BITS = 1 << 26


def mark(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``maybe``: true for every row whose ``row_key`` is among the keys, and for few others.

    The keys are marked in ``KEY_BITS`` bits, so what is broadcast has that size at
    most. With more keys than bits most rows are marked, which costs time but loses none.
    """
    place = F.pmod("row_key", F.lit(KEY_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    chosen = keys.select(bucket, bit.alias("_bit")).repartition("_bucket")  # keys are smaller to shuffle than half-filled marks
    marks = chosen.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    joined = rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left")
    return joined.withColumn("maybe", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_marks")


def join_few(rows: DataFrame, row_key: Column, few: DataFrame) -> DataFrame:
    """Every row as a struct ``row``, with the matching row of ``few`` as a struct ``found``, or NULL.

    ``few`` has one row per ``row_key`` and at least one more column. Only rows that may
    match are shuffled. Columns of ``rows`` can have any names.
    """
    nested = mark(rows.select(F.struct("*").alias("row"), row_key.alias("row_key")), few)
    matches = few.select("row_key", F.struct(*[c for c in few.columns if c != "row_key"]).alias("found"))
    met = nested.filter("maybe").join(matches, "row_key", "left").select("row", "found")
    return met.unionByName(nested.filter("not maybe").select("row", F.lit(None).cast(met.schema["found"].dataType).alias("found")))
