"""Byte-level BPE encoding and decoding with DuckDB recursive queries.

Spark deals the documents out; within a task, each distinct piece of text is
encoded once. A recursive query holds the tokens of all new pieces, joins
neighbouring tokens with the merge table, and contracts the leftmost pair of
least rank in every piece until no pair merges; very long pieces are contracted in
arrays by the same rule. An ordered aggregation turns ids back into bytes. The vocabulary is a ``.tiktoken`` file: one base64 token
and its rank a line.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table

#: How texts are split before encoding; the vocabulary was made for this pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries that a worker remembers; when one more is needed, it starts anew.
REMEMBERED = 700_000
#: Longer pieces, in bytes, are contracted in arrays: a query would copy the whole piece at every merge.
LONG = 512
#: Stands for a pair that does not merge.
NO_MERGE = np.iinfo(np.int64).max
#: Characters of text handled at once.
CHARACTERS = 2_000_000

CONTRACT = """
with recursive state(piece, ids) using key (piece) as (
    select piece, list(id order by position) from bytes_ group by piece
    union
    (with pairs as (
        select piece, unnest(ids[:-2]) as l, unnest(ids[2:]) as r, generate_subscripts(ids[2:], 1) as position
        from state where len(ids) > 1
    ), best as (
        select piece, min(m.id::bigint << 32 | p.position) as pick  -- least id, then leftmost
        from pairs p join merges m on p.l = m.l and p.r = m.r group by piece
    )
    select piece, ids[:(pick & 4294967295) - 1] || [(pick >> 32)::int] || ids[(pick & 4294967295) + 2:] from best join state using (piece))
)
select piece, ids from state order by piece"""

DECODE = """
select piece, string_agg(characters, '' order by position) as characters
from (select piece, unnest(ids) as id, generate_subscripts(ids, 1) as position from sequences)
join vocabulary using (id) group by piece order by piece"""


class Codec:
    """Encodes and decodes with one vocabulary; remembers pieces it has seen."""

    def __init__(self, ranks_path: str):
        lines = Path(ranks_path).read_bytes().splitlines()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}
        self.split = regex.compile(SPLIT).findall
        self.gaps = regex.compile(r"\s\s").search
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces: dict[str, str] = {}
        self.chunks: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        splits = [(self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t))]
        l, r, ids = zip(*(x for x in splits if None not in x), strict=True)
        pairs, ids = np.array(l, np.int64) << 32 | np.array(r, np.int64), np.array(ids, np.int64)
        order = np.argsort(pairs)
        self.pairs, self.merged = pairs[order], ids[order]
        self._table("merges", **{k: pa.array(v, pa.int32()) for k, v in (("l", l), ("r", r), ("id", ids))})
        self._table("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), characters=[t.decode("latin-1") for t in self.ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("rows_", pa.table(columns))
        self.db.execute(f"create or replace temp table {name} as select * from rows_")
        self.db.unregister("rows_")

    def _contract(self, pieces: list[str]) -> None:
        """Encode new pieces; the single bytes are the first tokens."""
        data = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, data), np.int32, len(data))
        piece = np.repeat(np.arange(len(data), dtype=np.int32), lengths)
        position = np.arange(len(piece), dtype=np.int32) - np.repeat(np.cumsum(lengths, dtype=np.int32) - lengths, lengths)
        self._table("bytes_", piece=piece, position=position, id=self.of_byte[np.frombuffer(b"".join(data), np.uint8)])
        ids = self.db.sql(CONTRACT).to_arrow_table().column("ids").combine_chunks()
        self.pieces.update(zip(pieces, pc.binary_join(ids.cast(pa.list_(pa.string())), ",").to_pylist(), strict=True))

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens make, which is also its rank; ``NO_MERGE`` where there is none."""
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.merged[place], NO_MERGE)

    def _contract_long(self, piece: str) -> str:
        """Encode one long piece, merging all places of the least rank at once as long as that changes nothing.

        Places are taken from the left. If a merge makes a pair of lower rank with a
        neighbour, that pair comes next, so the places after it have to wait.
        """
        ids = self.of_byte[np.frombuffer(piece.encode(), np.uint8)].astype(np.int64)
        ranks = self._merge(ids[:-1], ids[1:])
        while len(ranks) and (least := ranks.min()) != NO_MERGE:
            at = np.flatnonzero(ranks == least)
            # Of places that overlap, every second one goes.
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(at - np.repeat(at[begins], np.diff(np.append(begins, len(at))))) % 2 == 0]
            left = np.where(np.diff(at, prepend=-3) == 2, least, ids[at - 1])
            lower = (at > 0) & (self._merge(left, least) < least)
            inner = at + 2 < len(ids)
            lower[inner] |= self._merge(np.full(inner.sum(), least), ids[at[inner] + 2]) < least
            if lower.any():
                at = at[: lower.argmax() + 1]
            ids[at] = least
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            now = at - np.arange(len(at))
            near = np.concatenate([now - 1, now])
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self._merge(ids[near], ids[near + 1])
        return ",".join(map(str, ids.tolist()))

    def _chunks(self, text: str) -> list[str]:
        """Parts that the pattern splits alike alone or in the text: a single space always begins a piece."""
        if self.gaps(text) or not text:
            return [text] if text else []
        first, *rest = text.split(" ")
        return [*([first] if first else []), *[" " + x for x in rest]]

    def encode(self, texts: list[str]) -> list[list[str]]:
        """The ids of each text, joined by commas, in one string for every chunk of the text."""
        parts = [self._chunks(x) for x in texts]
        missing = set(chain.from_iterable(parts)) - self.chunks.keys()
        if len(self.chunks) + len(missing) > REMEMBERED:
            self.chunks = {}
            missing = set(chain.from_iterable(parts))
        split = {x: self.split(x) for x in missing}
        new = set(chain.from_iterable(split.values())) - self.pieces.keys()
        if len(self.pieces) + len(new) > REMEMBERED:
            self.pieces = {}
            new = set(chain.from_iterable(split.values()))
        long = {x for x in new if len(x) * 4 > LONG and len(x.encode()) > LONG}
        self.pieces.update((x, self._contract_long(x)) for x in long)
        if new - long:
            self._contract(list(new - long))
        of_piece, of_chunk = self.pieces.__getitem__, self.chunks.__getitem__
        self.chunks.update((x, ",".join(map(of_piece, pieces))) for x, pieces in split.items())
        return [list(map(of_chunk, p)) for p in parts]

    def decode(self, texts: list[list[str]]) -> list[bytes]:
        """Bytes of each text from its ids, given as strings of ids joined by commas."""
        new = list(set(chain.from_iterable(texts)) - self.decoded.keys())
        if len(self.decoded) + len(new) > REMEMBERED:
            self.decoded = {}
            new = list(set(chain.from_iterable(texts)))
        if new:
            self._table("sequences", piece=np.arange(len(new), dtype=np.int32), ids=pc.split_pattern(pa.array(new), ",").cast(pa.list_(pa.int32())))
            characters = self.db.sql(DECODE).to_arrow_table().column("characters").to_pylist()
            self.decoded.update((ids, x.encode("latin-1")) for ids, x in zip(new, characters, strict=True))
        return [b"".join(map(self.decoded.__getitem__, x)) for x in texts]


_codecs: dict[str, Codec] = {}


def _codec(path: str) -> Codec:
    """One codec a worker process: later tasks go on with what it has learnt."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def _in_groups(texts: list[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _map(docs: DataFrame, keep: list[str], text: str, added: dict[str, str], row, ranks_path: str) -> DataFrame:
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema] + [f"{k} {v}" for k, v in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path)
        for batch in batches:
            at = 0
            for group in _in_groups(batch.column(len(keep)).to_pylist()):
                rows = row(codec, group)
                part = batch.slice(at, len(group))
                at += len(group)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), _ARROW[tuple(added)], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], names=[*keep, *added])

    return docs.select(*keep, F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)


_ARROW = {
    ("ids",): [pa.list_(pa.int32())],
    ("n_tokens", "ids_sha256", "decoded_sha256"): [pa.int64(), pa.string(), pa.string()],
}


def _ids(codec: Codec, texts: list[str]) -> list[tuple[list[int]]]:
    return [([int(x) for x in ",".join(ids).split(",")] if ids else [],) for ids in codec.encode(texts)]


def _digests(codec: Codec, texts: list[str]) -> list[tuple[int, str, str]]:
    encoded = codec.encode(texts)
    joined = [",".join(ids) for ids in encoded]
    return [
        (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(data).hexdigest())
        for ids, data in zip(joined, codec.decode(encoded), strict=True)
    ]


def encode(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """Token ids of every whole text as an array column ``ids``, beside the columns in ``keep``.

    A NULL or empty text has no ids. Repeated rows stay repeated.
    """
    return _map(docs, keep, text, {"ids": "array<int>"}, _ids, ranks_path)


def round_trip(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """Number of tokens, digest of the ids and digest of the bytes they decode to, for every whole text."""
    return _map(docs, keep, text, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, _digests, ranks_path)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both."""
    return round_trip(read_table(spark, source_dir, "documents"), ["doc_id"], default_ranks())
