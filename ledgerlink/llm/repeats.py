"""Removal of byte strings that repeat anywhere in the documents, by prefix doubling.

Every position is ranked by the string that starts there: fingerprints of 1
byte, then of 2, 4, 8 and so on, each made of two of the last. Spark then sorts
positions by the ranks of 64-byte strings. Those that are unique leave; no string
that contains them repeats. The others go on to the full length, where a string
that occurs twice is removed.

To sort few positions, each full-length string is represented by the 64-byte
string in it with the least rank: equal strings have equal representatives at
equal places. At the full length, strings that start within 32 positions share
one row, with the bytes they all cover as its rank and the differing bytes beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm import words as w
from ledgerlink.llm.few_rows import join_few, mark
from ledgerlink.llm.storage import read_table, store

LENGTH = 200
#: The length of the first sorting, and positions that share a row at the last.
FIRST, RUN = 64, 32
#: Positions ranked at once; longer texts are handled part by part.
PART = 1 << 18
U = w.U
_BYTES = w.mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the string of ``length`` bytes from each position on, by doubling."""
    rank, size = _BYTES[data], 1
    while size < length:
        step = min(size, length - size)
        rank = w.mix(rank[: len(rank) - step] * U(0x9E3779B97F4A7C15) + rank[step:])
        size += step
    return rank


def representatives(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions whose strings share a representative: its rank, its position, first and last position."""
    out = [[], [], [], []]
    inside = np.zeros(len(data) + 1, bool)  # positions where a string of full length starts
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= length:
            inside[a : b - length + 1] = True
    span = length - FIRST + 1
    for lo in range(0, len(data), PART):
        part = data[lo : lo + PART + length - 1]
        if len(part) < length:
            break
        rank = ranks(part, FIRST)
        # The high bits hold the rank, the low bits the place, so that ties go to the first.
        least = (rank & ~U((1 << 20) - 1)) | np.arange(len(rank), dtype=U)
        size = 1
        while size < span:
            step = min(size, span - size)
            least = np.minimum(least[: len(least) - step], least[step:])
            size += step
        starts = np.flatnonzero(inside[lo : lo + len(least)])
        if not len(starts):
            continue
        at = (least[starts] & U((1 << 20) - 1)).astype(np.int64)
        new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        last = np.append(new[1:], len(starts)) - 1
        for column, values in zip(out, (rank[at[new]], lo + at[new], lo + starts[new], lo + starts[last]), strict=True):
            column.append(values)
    return tuple(np.concatenate(c) if c else np.zeros(0, np.int64) for c in out)


def _known_repeats(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an equal one among them, and the first row of each such group."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    group = np.cumsum(new) - 1
    many = np.bincount(group, minlength=0)[group] > 1
    sure = np.zeros(len(order), bool)
    sure[order] = many
    return sure, order[new & many]


def _first_sorting(length: int):
    """Rows (rank, row_key, run, sure); a run packs its first position, its length and the place of its representative.

    Ranks that occur more than once in a group of documents are sure to repeat.
    One row without a run then tells the others, so a frequent string isn't gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = w.text_bytes(batch.column(1))
            keys = batch.column(0).to_numpy()
            for lo, hi in w.document_groups(offsets):
                base = offsets[lo]
                rank, at, first, last = representatives(data[base : offsets[hi]], offsets[lo : hi + 1] - base, length)
                if len(rank):
                    doc = lo + np.searchsorted(offsets[lo : hi + 1] - base, first, "right") - 1
                    packed = (first + base - offsets[doc] << 16) | (at - first << 8) | (last - first)
                    sure, heralds = _known_repeats(rank)
                    none = np.zeros(len(heralds), np.int64)
                    rank, keys_, packed, sure = (np.concatenate(c) for c in ((rank, rank[heralds]), (keys[doc], none), (packed, none - 1), (sure, none > 0)))
                    yield pa.RecordBatch.from_arrays([pa.array(rank.view(np.int64)), pa.array(keys_), pa.array(packed), pa.array(sure)], names=["rank", "row_key", "run", "sure"])

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of equal numbers of bytes as a binary column."""
    n, width = rows.shape
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, (n + 1) * width, width, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _last_sorting(length: int):
    """Rows (rank, edges, row_key, start, live, sure) for the runs that are left.

    Row ``start`` stands for the strings from ``start + i``, i < RUN, of which
    ``live`` has a bit each. ``rank`` is that of the bytes they all cover. Rows with
    an equal one in the same text are ``sure``, as are copies in a batch of texts.
    """
    common = length - RUN + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple] = []
            for key, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                packed = np.array(runs, np.int64)
                first, shift, size = packed >> 16, packed >> 8 & 255, packed & 255
                # Strings are grouped by their distance to the representative, which is alike in all copies.
                low, high = (shift - size) // RUN, shift // RUN
                number = high - low + 1
                group = np.repeat(high, number) - (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number))
                first, shift, size = (np.repeat(x, number) for x in (first, shift, size))
                start = first + shift - (group * RUN + RUN - 1)
                bit = start[:, None] + np.arange(RUN) - first[:, None]
                live = ((bit >= 0) & (bit <= size[:, None])) @ (1 << np.arange(RUN, dtype=np.int64))
                for lo in range(0, len(start), PART // 16):
                    s = start[lo : lo + PART // 16]
                    a, b = max(int(s.min()), 0), min(int(s.max()) + length + RUN, len(data))
                    rank = ranks(data[a:b], common)[s + RUN - 1 - a]
                    around = np.concatenate([np.arange(RUN - 1), np.arange(length, length + RUN - 1)])
                    places = s[:, None] + around
                    edges = np.where((places >= 0) & (places < len(data)), data[np.clip(places, 0, len(data) - 1)], 0).astype(np.uint8)
                    held.append((rank, edges, np.full(len(s), key), s, live[lo : lo + PART // 16]))
                    if sum(len(h[0]) for h in held) >= PART // 16:
                        yield told(held)
                        held = []
            if held:
                yield told(held)

    def told(held: list[tuple]) -> pa.RecordBatch:
        rank, edges, key, start, live = (np.concatenate(c) for c in zip(*held, strict=True))
        name = np.zeros(len(rank), U)
        for column in edges.T:
            name = w.mix(name * U(0x9E3779B97F4A7C15) + _BYTES[column])
        sure, heralds = _known_repeats(rank, name, live)
        add = lambda values, more: np.concatenate([values, more])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(add(rank, rank[heralds]).view(np.int64)), _binary(add(edges, edges[heralds])), pa.array(add(key, key[heralds])),
                pa.array(add(start, start[heralds])), pa.array(add(live, live[heralds])), pa.array(add(sure, np.zeros(len(heralds), bool))),
            ],
            names=["rank", "edges", "row_key", "start", "live", "sure"],
        )

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by rank, the strings that occur twice: (row_key, start, found).

    Kept between batches are the distinct strings of the last rank only. A first
    occurrence is reported when the second one comes.
    """
    held = {"string": np.zeros(0, U), "key": np.zeros(0, np.int64), "start": np.zeros(0, np.int64), "bit": np.zeros(0, np.int64), "told": np.zeros(0, bool)}
    held_rank = None
    for batch in batches:
        sure = batch.column(5)
        known = batch.filter(sure)
        if known.num_rows:
            yield pa.RecordBatch.from_arrays([known.column(i) for i in (2, 3, 4)], names=["row_key", "start", "found"])
        batch = batch.filter(pc.invert(sure))
        rank, key, start, live = (batch.column(i).to_numpy() for i in (0, 2, 3, 4))
        if not len(rank):
            continue
        edges = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(rank), 2 * (RUN - 1))
        again = np.zeros(len(rank), bool)
        again[1:] = rank[1:] == rank[:-1]
        again[:-1] |= again[1:]
        again |= (rank == held_rank) | (rank == rank[-1])
        rows = np.flatnonzero(again)
        strings = np.empty((len(rows), RUN), U)
        left = np.zeros(len(rows), U)
        for i in range(RUN - 1, -1, -1):
            strings[:, i] = left
            if i:
                left = w.mix(left + _BYTES[edges[rows, i - 1]])
        right = rank[rows].view(U)
        for i in range(RUN):
            strings[:, i] = w.mix(strings[:, i] * U(0x9E3779B97F4A7C15) + right)
            if i < RUN - 1:
                right = w.mix(right + _BYTES[edges[rows, RUN - 1 + i]])
        row, bit = np.nonzero(live[rows, None] >> np.arange(RUN) & 1)
        now = {"string": strings[row, bit], "key": key[rows[row]], "start": start[rows[row]], "bit": bit, "told": np.zeros(len(row), bool)}
        if held_rank == rank[0]:
            now = {k: np.concatenate([held[k], now[k]]) for k in now}
            earlier = len(held["string"])
        else:
            earlier = 0
        _, first, inverse, times = np.unique(now["string"], return_index=True, return_inverse=True, return_counts=True)
        tell = times[inverse] > 1
        tell[:earlier] &= ~now["told"][:earlier]
        # A string told before stays told, so a single new occurrence counts as repeated.
        if tell.any():
            flags = pa.table({"row_key": now["key"][tell], "start": now["start"][tell], "found": np.left_shift(1, now["bit"][tell])})
            # Equal rows report the same string more than once; each bit may be added only once.
            flags = flags.group_by(["row_key", "start", "found"]).aggregate([])
            yield from flags.group_by(["row_key", "start"]).aggregate([("found", "sum")]).rename_columns(["row_key", "start", "found"]).to_batches()
        last = np.concatenate([np.full(earlier, rank[0]), rank[rows[row]]])[first] == rank[-1]
        held = {k: v[first[last]] for k, v in now.items()}
        held["told"] = held["told"] | (times[last] > 1)
        held_rank = rank[-1]


def removed_bytes(n: int, starts: list[int], found: list[int], length: int) -> np.ndarray:
    """Which of ``n`` bytes are covered by a string reported as repeated."""
    rows, bits = np.nonzero(np.array(found, np.int64)[:, None] >> np.arange(RUN) & 1)
    at = np.array(starts, np.int64)[rows] + bits
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    return np.cumsum(change[:n]) > 0


def _cut(length: int, n_keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(n_keep).to_pylist(), batch.column(n_keep + 1).to_pylist(), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = removed_bytes(len(data), [f["start"] for f in found], [f["found"] for f in found], length) if found else np.zeros(len(data), bool)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_keep], *columns], names=[*batch.schema.names[:n_keep], "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeats(docs: DataFrame, keep: list[str], length: int = LENGTH, text: str = "text") -> DataFrame:
    """The bytes of each text that no repeated string covers, in ``kept``, beside the columns in ``keep``.

    A string of ``length`` bytes (from 96 to 255) is repeated if it also starts
    elsewhere, in the same text or another; overlaps count. Strings are judged on
    the texts as given, so every copy goes. NULL counts as empty. Equal rows are
    copies of each other. Adds ``n_bytes``, ``n_removed`` and ``n_spans``.
    """
    if not FIRST + RUN <= length <= 255:
        raise ValueError(f"length must be from {FIRST + RUN} to 255")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keyed = docs.select(*keep, body.alias("_text")).withColumn("_key", F.xxhash64(*keep, "_text"))
    first = keyed.select("_key", "_text").mapInArrow(_first_sorting(length), "rank long, row_key long, run long, sure boolean")
    # Rows known to repeat need no neighbours, so they are spread by their texts.
    together = Window.partitionBy("rank", F.when(F.col("sure"), F.col("row_key")))
    left = first.withColumn("n", F.count("*").over(together)).filter("run >= 0 and (sure or n > 1)")
    runs = store(left.groupBy("row_key").agg(F.collect_set("run").alias("runs")), "runs")

    # Texts without a repeated 64-byte string don't move.
    some = mark(keyed.select(F.col("_key").alias("row_key"), "_text"), runs).filter("maybe").join(runs, "row_key").select("row_key", "_text", "runs")
    last = some.mapInArrow(_last_sorting(length), "rank long, edges binary, row_key long, start long, live long, sure boolean")
    spread = F.when(F.col("sure"), F.xxhash64("row_key", "start")).otherwise(F.col("rank"))
    found = last.repartition(spread).sortWithinPartitions("rank").mapInArrow(_repeated, "row_key long, start long, found long")
    found = store(found.groupBy("row_key").agg(F.collect_set(F.struct("start", "found")).alias("spots")), "repeats")
    cut = join_few(keyed, F.col("_key"), found).select(*[F.col("row")[c].alias(c) for c in keep], F.col("row._text").alias("_text"), F.col("found.spots").alias("found"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema])
    return cut.mapInArrow(_cut(length, len(keep)), f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat."""
    cut = remove_repeats(read_table(spark, source_dir, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
