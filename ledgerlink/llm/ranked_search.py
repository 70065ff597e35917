"""Ranked lexical search with no random access (NRA).

Documents are counted once into postings of the terms that the items ask for.
Each task then searches its own blocks of documents. In a block, every term has
a list of documents by falling score share. An item reads its lists from the top
at the same pace. What a document has collected so far is its least possible score;
adding what the unread parts of the lists could still give makes the greatest. Reading
stops when every document that could be among the best has its final score. The
k-th best score of the blocks before lets a task stop earlier in the next ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table, store
from ledgerlink.llm.words import document_groups, text_bytes

#: Documents that are searched at once, and entries that each list gives in the first step.
BLOCK, FIRST_READ = 16_384, 64
#: Characters of items whose terms one pass over the documents looks up.
ITEM_CHARS = 1 << 24
TEXT_BYTES = 1 << 23
NO_ID = np.iinfo(np.int64).max
#: Terms are runs of letters and digits; all characters beyond ASCII count as letters, and only A-Z are lower-cased.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_FOLD[65:91] += 32


def terms_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """All terms of a text column in order, and the row that each belongs to."""
    data, offsets = text_bytes(column)
    folded = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_FOLD[data]))
    lists = pc.split_pattern(folded, " ")
    words, rows = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    filled = pc.not_equal(words, "")
    return rows[filled.to_numpy(zero_copy_only=False)], words.filter(filled)


def count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document: doc_id, n_terms, and the places in ``terms`` of those that it holds, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            for lo, hi in document_groups(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), TEXT_BYTES):
                rows, words = terms_of(batch["text"].slice(lo, hi - lo))
                places = pc.index_in(words, terms)
                asked = places.is_valid().to_numpy(zero_copy_only=False)
                keys, times = np.unique(rows[asked] * len(terms) + places.drop_null().to_numpy(), return_counts=True)
                ends = np.searchsorted(keys, np.arange(hi - lo + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((keys % max(len(terms), 1), pa.int32()), (times, pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, hi - lo), pa.array(np.bincount(rows, minlength=hi - lo)), *lists], names=["doc_id", "n_terms", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


@dataclass(frozen=True)
class Corpus:
    """Counts over all documents: those with a term, all their terms, and each asked term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def shares(self, place: np.ndarray, times: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What each posting adds to a document's score, in whole numbers."""
        length = 50 * n_terms.astype(object) * self.documents if 50 * int(n_terms.max(initial=0)) * self.documents >= 2**63 else 50 * n_terms * self.documents
        norm = 50 + (length // self.terms).astype(np.int64)
        return self.weights[place] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def measure(counts: DataFrame, n_asked: int) -> Corpus:
    total = counts.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(n_asked, np.int64)
    for place, n in counts.select(F.explode("terms").alias("place")).groupBy("place").count().collect():
        holding[place] = n
    return Corpus(total[0], total[1], np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * int(n) + 1))) for n in holding], np.int64))


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], n_rows: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and final scores of all that may be among the k best and reach ``least``.

    Each list holds rows and what they get there, by falling share. Rows whose
    scores equal the k-th best are all returned, so that ties can be settled.
    """
    lower, seen = np.zeros(n_rows, np.int64), np.zeros((len(lists), n_rows))
    read, step = 0, FIRST_READ
    while True:
        for i, (rows, shares) in enumerate(lists):
            some = rows[read : read + step]
            lower[some] += shares[read : read + step]
            seen[i, some] = 1
        read += step
        step *= 2
        # The next share of each list bounds what a row not seen in it can still get.
        unread = np.array([shares[read] if read < len(shares) else 0 for _, shares in lists], float)
        missing = unread.sum() - unread @ seen
        if n_rows > k:
            least = max(least, int(np.partition(lower, n_rows - k)[n_rows - k]))
        possible = lower + missing >= max(least, 1)
        if not (missing[possible] > 0).any():
            found = np.flatnonzero(possible)
            return found, lower[found]


def _search_tasks(counts: DataFrame, items: list[np.ndarray], corpus: Corpus, k: int, size: int) -> DataFrame:
    """The best documents of each task for each item: item (its place), doc_id, score."""

    def block(batches: list[pa.RecordBatch], best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        lists = table["terms"].combine_chunks()
        place, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
        rows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        shares = corpus.shares(place, times, table["n_terms"].to_numpy()[rows])
        order = np.lexsort((-shares, place))
        rows, shares, starts = rows[order], shares[order], np.searchsorted(place[order], np.arange(len(corpus.weights) + 1))
        for i, terms in enumerate(items):
            own = [(rows[starts[t] : starts[t + 1]], shares[starts[t] : starts[t + 1]]) for t in terms if starts[t] < starts[t + 1]]
            if not own:
                continue
            old_ids, old = best[i]
            found, scores = resolve(own, len(ids), k, int(old[-1]) if len(old) == k else 0)
            all_ids, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old, scores])
            first = np.lexsort((all_ids, -scores))[:k]
            best[i] = all_ids[first], scores[first]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                held.append(batch.slice(at, size))
                if sum(x.num_rows for x in held) >= size:
                    block(held, best)
                    held = []
        if held:
            block(held, best)
        ids = np.concatenate([x for x, _ in best]) if best else np.zeros(0, np.int64)
        scores = np.concatenate([x for _, x in best]) if best else np.zeros(0, np.int64)
        item = np.repeat(np.arange(len(best), dtype=np.int32), [len(x) for x, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["item", "doc_id", "score"])

    return counts.mapInArrow(search, "item int, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block: int = BLOCK) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. NULL and empty texts have no terms. Rows that
    share an ``item_id`` are one item with the terms of all. Each row of
    ``docs`` is a document, also when ids repeat; one without an id comes last among equal
    scores. Many items are looked up in several passes of bounded size, and each task
    searches about ``block`` documents at once.
    """
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    found = None
    for i in range(passes):
        some = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        row, words = terms_of(some["text"])
        terms = pc.unique(words)
        held: dict = {}
        names = some["item_id"].to_pylist()
        for r, place in zip(row.tolist(), pc.index_in(words, terms).to_numpy().tolist(), strict=True):
            held.setdefault(names[r], set()).add(place)
        counts = store(count_terms(docs, terms), "term-counts")
        best = _search_tasks(counts, [np.array(sorted(x)) for x in held.values()], measure(counts, len(terms)), k, block)
        ids = docs.sparkSession.createDataFrame([(n, name) for n, name in enumerate(held)], f"item int, item_id {dict(asked.dtypes)['item_id']}")
        named = best.join(ids, "item").select("item_id", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
