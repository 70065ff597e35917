"""Similarity join of documents on word shingles, with PartEnum signatures.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Sets of similar size that reach it differ in few shingles.
So the domain of shingles is cut into parts, enough of them that at least one
part holds one difference or none. Each part is cut into three, and each two of
the three give a signature: similar sets share one at least.

Sets that share signatures form candidate families. Their members are compared
exactly, in blocks of bounded size, and the links give components. Documents
with equal sets count as one throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm import words as w
from ledgerlink.llm.components import components
from ledgerlink.llm.few_rows import mark
from ledgerlink.llm.storage import read_table, store

SHINGLE_WORDS = 5
PERCENT = 80
#: Before signatures are made, sets whose shingles hardly occur elsewhere are put
#: aside. That is judged by about so many shingles of a set, chosen by hash: of
#: a linked set, four in five or more occur elsewhere; one in three suffices.
#: The chance that a linked set fails is below 1e-12.
PROBES, SHARED = 64, 1 / 3
#: Sets compared with each other in one task.
BLOCK = 2000
#: Sets with fewer shingles also have their least hashes as signatures where two thirds of a part are empty.
SMALL = 64
U = w.U


def document_sets(batch_text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each document; A-Z count as a-z."""
    data, offsets = w.text_bytes(batch_text)
    for lo, hi in w.document_groups(offsets):
        found, ends = w.shingles(w.find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], fold_case=True), size)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(found[a:b])


def set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([np.add.reduce(w.mix(shingles + U(1)), dtype=U), np.add.reduce(w.mix(shingles ^ U(0xA5A5A5A5A5A5A5A5)), dtype=U)], U).tobytes()


def _profiles(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in document_sets(batch.column(2), size):
                place = w.mix(s + U(7)).astype(np.float64) / 2.0**64 * max(len(s), 1)
                near = place < PROBES
                rows.append((len(s), set_id(s), s[near].view(np.int64), place[near] < PROBES * percent / 100))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_())]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["id", "row_key", "n_shingles", "set_id", "probes", "counted"])

    return run


def _sets(size: int):
    """Shingle sets of the chosen documents; a row whose text isn't the chosen one is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), ([], [], [])
            for name, wanted, s in zip(ids, batch.column(1).to_pylist(), document_sets(batch.column(2), size), strict=True):
                if set_id(s) == wanted:
                    for column, value in zip(rows, (name, len(s), s.tobytes()), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.binary())], names=["node", "n", "shingles"])

    return run


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set for the two size bands that it can have partners in."""
    n, ratio = len(shingles), 100 / percent
    band = int(np.floor(np.log(n) / np.log(ratio) + 1e-9))
    out = []
    for pair in (band - 1, band):  # sets of bands ``pair`` and ``pair + 1`` meet here
        largest = ratio ** (pair + 2)
        differences = int(2 * largest * (100 - percent) / (100 + percent) + 1e-9)
        if differences == 0:
            continue
        parts = differences // 2 + 1
        at = (w.mix(shingles + U(1000 + pair)) % U(3 * parts)).astype(np.int64)
        order = np.argsort(at)
        at = at[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        sums = np.zeros(3 * parts, U)
        sums[at[first]] = np.add.reduceat(w.mix(shingles[order] ^ U(pair + 5)), first)
        sums = sums.reshape(parts, 3)
        for a, b in ((0, 1), (0, 2), (1, 2)):
            filled = (sums[:, a] != 0) | (sums[:, b] != 0)
            name = w.mix(np.arange(parts, dtype=U) * U(64) + U(pair * 4096 * 4096 + 16 * a + b + 1 if pair >= 0 else a + 4 * b))
            out.append(w.mix(sums[:, a] + w.mix(sums[:, b] + name))[filled])
            if n < SMALL and not filled.all():
                least = np.sort(w.mix(shingles ^ U(99)))[: n - -(-n * percent // 100) + 1]
                out.append(w.mix(least + U(pair + 11)))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, U)


def _signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(np.frombuffer(s, U), percent) for s in batch.column(1).to_pylist()]
            if found:
                nodes = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)], names=["signature", "node"])

    return run


def linked_roots(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set it is linked with, directly or through others; two sets of sides 1 aren't compared, nor two of sides 2."""
    n = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
    order = np.argsort(elements, kind="stable")
    owner = owner[order]
    begins = np.flatnonzero(np.diff(elements[order], prepend=elements[order][:1] ^ U(1)))
    lengths = np.diff(np.append(begins, len(owner)))
    group = np.empty(len(owner), np.int64)
    group[order] = np.repeat(np.arange(len(begins)), lengths)
    ends, root = np.cumsum(n), np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(sets)):
        mine = group[ends[i] - n[i] : ends[i]]
        mine = mine[lengths[mine] > 1]
        if not len(mine):
            continue
        size = lengths[mine]
        places = np.repeat(begins[mine] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        links = 100 * common >= percent * (n[i] + n - common)
        links[: i + 1] = False
        if sides[i]:
            links &= sides != sides[i]
        for j in np.flatnonzero(links):
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    return np.array([top(i) for i in range(len(sets))])


def _compare(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").reset_index(drop=True)
        root = linked_roots([np.frombuffer(s, U) for s in rows["shingles"]], rows["side"].to_numpy(), percent)
        linked = root != np.arange(len(rows))
        return pd.DataFrame({"a": rows["node"][linked], "b": rows["node"].to_numpy()[root[linked]]})

    return run


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that join all linked sets."""
    signed = sets.select("node", "shingles").mapInArrow(_signatures(percent), "signature long, node long")
    same = signed.withColumn("first", F.min("node").over(Window.partitionBy("signature"))).filter("node <> first")
    families = components(same.select(F.col("node").alias("a"), F.col("first").alias("b")))
    sizes = families.groupBy("root").agg(F.count("*").alias("members"))
    members = store(families.join(sizes, "root"), "families")

    # Small families share a block; each two blocks of a large family meet in one task.
    small = members.filter(F.col("members") <= BLOCK)
    bins = max(1, small.count() // BLOCK)
    whole = small.select("node", F.lit(0).cast("long").alias("family"), F.pmod(F.xxhash64("root"), F.lit(bins)).alias("i"), F.lit(-1).cast("long").alias("j"), F.lit(0).alias("side"))
    blocks = F.ceil(F.col("members") / BLOCK)
    large = members.filter(F.col("members") > BLOCK).select("node", F.col("root").alias("family"), blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("own"))
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    large = large.select("node", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), side.alias("side"))
    cells = whole.unionByName(large).join(sets.select("node", "shingles"), "node")
    return cells.groupBy("family", "i", "j").applyInPandas(_compare(percent), "a long, b long")


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``row_key``, ``n_shingles``, ``component_id`` (the smallest id reachable by links), ``component``.

    Sets are linked when 100 * intersection >= percent * union. Texts with fewer
    than ``size`` words have their whole word sequence as one shingle. Empty and
    NULL texts have no shingle and no links: their component is their own id.
    Rows without an id never name a component unless it has no other rows.
    ``component`` is made from the shingle sets, so it tells components apart even
    if ids are repeated or missing; it is NULL for texts without a shingle.
    ``row_key`` is a hash of id and text, by which the result can be joined to the rows.
    """
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text).alias("row_key"), F.col(text).cast("string").alias("text"))
    profiles = store(keyed.mapInArrow(_profiles(size, percent), "id long, row_key long, n_shingles long, set_id binary, probes array<long>, counted array<boolean>"), "profiles")
    one = F.min_by(F.struct("row_key", "probes", "counted"), "row_key").alias("one")
    classes = profiles.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"), one)
    classes = store(classes.select("set_id", F.xxhash64("set_id").alias("node"), "first_id", "one.*"), "classes")

    probes = classes.select("node", F.explode(F.arrays_zip("probes", "counted")).alias("p")).select("node", "p.probes", "p.counted")
    each = Window.partitionBy("probes")
    shared = (F.min("node").over(each) != F.max("node").over(each)).alias("shared")
    seen = probes.select("node", "counted", shared).filter("counted").groupBy("node").agg(F.avg(F.col("shared").cast("int")).alias("share"))
    chosen = classes.join(seen.filter(F.col("share") >= SHARED), "node", "left_semi").select("node", "set_id", "row_key")
    # The chosen rows grow with the corpus, so they are never broadcast. Equal rows give equal sets twice, which does no harm.
    chosen = store(chosen, "chosen")
    texts = mark(keyed, chosen).filter("maybe").join(chosen.hint("merge"), "row_key").select("node", "set_id", "text")
    sets = store(texts.mapInArrow(_sets(size), "node long, n long, shingles binary"), "sets")

    grouped = components(_links(sets, percent))
    named = classes.join(grouped, "node").select("node", "root", "first_id")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = named.join(least, "root").select("node", "root", "component_id")
    known = classes.join(linked, "node", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("root", "node").alias("component"))
    out = profiles.join(store(known, "components"), "set_id", "left")
    return out.select("id", "row_key", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "component")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies of every document: three-word shingles, similarity 0.9."""
    found = similar_components(read_table(spark, source_dir, "documents"), size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
