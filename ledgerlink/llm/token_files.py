"""Token-id files in packed 64-bit words, for fast reading with array operations.

Each word starts with a 4-bit selector that says how many ids follow and how
wide they are (Simple-8b). Ids are packed in blocks of equal numbers of ids, and
a table holds where each block starts, so that blocks can be decoded alone or
many at once. An id of more than 60 bits is an escape: its word holds a place in
a list of whole values.

A file is: packed words, escaped values, the first word of each block, the
document ids, the number of ids of each document, then a footer with the
lengths of these parts. All numbers are 64-bit little-endian.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.shared_files import make_folder, reading, writing
from ledgerlink.llm.storage import read_table, store
from ledgerlink.session import new_run_dir

#: Ids in a word by selector; each gets 60 // count bits. Selector 15 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
BITS = np.where(COUNTS > 0, 60 // np.maximum(COUNTS, 1), 0)
ESCAPE = 15
BLOCK = 1024
#: Ids packed or unpacked at once.
GROUP = 1 << 20
MAGIC = b"IDWORDS1"
U = np.uint64
END_ID = 2
#: Distinct pieces of words whose ids a worker remembers.
REMEMBERED = 500_000
#: Bytes of text encoded at once, about.
TEXT_BYTES = 1 << 23


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed words, escaped values, and the number of words of each block of ``BLOCK`` ids."""
    ids = np.ascontiguousarray(ids, U)
    n_blocks = -(-len(ids) // BLOCK)
    values = np.zeros((n_blocks, BLOCK + 60), U)
    flat = np.zeros(n_blocks * BLOCK, U)
    flat[: len(ids)] = ids
    values[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    length = np.full(n_blocks, BLOCK)
    if n_blocks:
        length[-1] = len(ids) - (n_blocks - 1) * BLOCK

    # The most ids that fit a word from each place on: try wide ids first, then ever more narrow ones.
    selector = np.full((n_blocks, BLOCK), ESCAPE, np.uint8)
    for s in range(13, -1, -1):
        wide = values >> U(BITS[s]) != 0
        seen = np.zeros((n_blocks, BLOCK + 61), np.int32)
        np.cumsum(wide, 1, out=seen[:, 1:])
        fits = seen[:, COUNTS[s] : COUNTS[s] + BLOCK] == seen[:, :BLOCK]
        selector[fits] = s
        if not fits.any():
            break

    # Walk through all blocks at the same time, a word a step.
    at, live, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(live):
        steps.append((live, at[live]))
        at[live] += COUNTS[selector[live, at[live]]]
        live = live[at[live] < length[live]]
    if not steps:
        return np.zeros(0, U), np.zeros(0, U), np.zeros(0, np.int64)
    block, place = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(block, kind="stable")
    block, place = block[order], place[order]
    chosen = selector[block, place]
    words = chosen.astype(U)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            escaped = values[block[rows], place[rows]]
            words[rows] |= np.arange(len(rows), dtype=U) << U(4)
        else:
            for k in range(COUNTS[s]):
                words[rows] |= values[block[rows], place[rows] + k] << U(4 + k * BITS[s])
    return words, escaped if (chosen == ESCAPE).any() else np.zeros(0, U), np.bincount(block, minlength=n_blocks)


def unpack(words: np.ndarray, escaped: np.ndarray, block_words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of whole blocks, of which the last may be short; ``escaped`` holds the values that words point to."""
    chosen = (words & U(15)).astype(np.int64)
    counts = COUNTS[chosen]
    ends = np.cumsum(counts)
    firsts = np.cumsum(block_words) - block_words
    # A block's last word may be filled up with zeros; the next block starts at its own place all the same.
    filled = np.repeat(ends[firsts] - counts[firsts] - np.arange(len(firsts)) * BLOCK, block_words)
    starts = ends - counts - filled
    out = np.zeros(len(block_words) * BLOCK + 60, U)
    limit = np.repeat(np.arange(1, len(firsts) + 1) * BLOCK, block_words)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[starts[rows]] = escaped[(words[rows] >> U(4)).astype(np.int64)]
            continue
        mask = U((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = rows[starts[rows] + k < limit[rows]]
            out[starts[inside] + k] = (words[inside] >> U(4 + k * BITS[s])) & mask
    return out[:n_ids]


class TokenFileWriter:
    """Writes documents to one file; keeps only the last ids and the tables in memory."""

    def __init__(self, out: BinaryIO):
        self.out, self.held, self.n_held = out, [], 0
        self.escaped, self.block_words, self.doc_ids, self.lengths = [], [], [], []
        self.n_words = self.n_escaped = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= GROUP:
            self._flush(self.n_held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, U)
        for at in range(0, n, GROUP):
            words, escaped, block_words = pack(ids[at : min(n, at + GROUP)])
            places = words & U(15) == U(ESCAPE)
            words[places] += U(self.n_escaped << 4)
            self.out.write(words.tobytes())
            self.escaped.append(escaped)
            self.block_words.append(block_words)
            self.n_words += len(words)
            self.n_escaped += len(escaped)
        self.held, self.n_held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_held)
        parts = [np.concatenate([*self.escaped, np.zeros(0, U)]), np.concatenate([*self.block_words, np.zeros(0, np.int64)]), np.array(self.doc_ids, np.int64), np.array(self.lengths, np.int64)]
        for part in parts:
            self.out.write(part.tobytes())
        self.out.write(struct.pack("<4q", self.n_words, *map(len, parts[:3])) + MAGIC)


def read_documents(file: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """Documents of a file in order, each with its ids; blocks are decoded a group at a time."""
    size = file.seek(0, 2)
    file.seek(size - 40)
    footer = file.read(40)
    if footer[32:] != MAGIC:
        raise ValueError("not a token-id file")
    n_words, n_escaped, n_blocks, n_docs = struct.unpack("<4q", footer[:32])
    file.seek(8 * n_words)
    escaped = np.frombuffer(file.read(8 * n_escaped), U)
    block_words, doc_ids, lengths = (np.frombuffer(file.read(8 * n), np.int64) for n in (n_blocks, n_docs, n_docs))
    total, at, read = int(lengths.sum()), 0, 0
    file.seek(0)
    held = np.zeros(0, U)
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist(), strict=True):
        parts, have = [held[at:]], len(held) - at
        while have < length:
            some = block_words[read : read + GROUP // BLOCK]
            n = min(total - read * BLOCK, len(some) * BLOCK)
            parts.append(unpack(np.frombuffer(file.read(8 * int(some.sum())), U), escaped, some, n))
            read += len(some)
            have += n
        if len(parts) > 1:
            held, at = np.concatenate(parts), 0
        yield doc_id, held[at : at + length]
        at += length


#: How a tokenizer file prepares texts if pieces of plain words can go to its model directly.
LOWER_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTER_RUNS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
#: Words of ASCII characters and Western European letters, which normalizing only lower-cases, and the pieces
#: of such words and the spaces after them. Control tokens, which are found before a text is cut, start with "<".
PLAIN_WORD = "^[!-;=-~À-ÖØ-öø-ÿ]+$"
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9 ]|[^ a-z0-9ß-öø-ÿ]+")
#: Stands between the ids of two words; no id is as large.
GAP = b"\xff" * 4


class WordTokenizer:
    """Ids from a ``tokenizers`` file whose tokens never cross white space; remembers pieces of words.

    Preparing a word takes the library several times as long as its model takes for the ids. Where the
    file prepares texts in the way above, plain words are therefore cut here and only their pieces encoded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.pieces = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        prepared = rules["normalizer"] == LOWER_CASE and rules["pre_tokenizer"] == LETTER_RUNS
        self.cuts_words = prepared and all(x["content"].startswith("<") for x in rules["added_tokens"])
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: to_bytes(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row of ids with the place of each word's first id and the number of its ids."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(False) & self.cuts_words
        cut = PIECE.findall("".join([x + " " for x in words.filter(pa.array(plain)).to_pylist()]).lower())
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        for piece in set(cut) - self.pieces.keys():
            text = piece if piece.isascii() else piece.translate(self.letters)
            self.pieces[piece] = array("I", [x.id for x in self.model.tokenize(text)]).tobytes()
        self.pieces[" "] = GAP
        parts = [*map(self.pieces.__getitem__, cut)]
        others = words.filter(pa.array(~plain)).to_pylist()
        for at in range(0, len(others), 10_000):
            for x in self.tokenizer.encode_batch_fast(others[at : at + 10_000], add_special_tokens=False):
                parts += [array("I", x.ids).tobytes(), GAP]
        ids = np.frombuffer(b"".join(parts), np.uint32)
        ends = np.flatnonzero(ids == np.frombuffer(GAP, np.uint32))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        first, count = np.zeros((2, len(words)), np.int64)
        first[order] = np.concatenate([[0], ends[:-1] + 1])
        count[order] = ends - first[order]
        return ids, first, count

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; each distinct word is encoded once."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, first, count = self._encode_words(words.dictionary)
        which = words.indices.to_numpy()
        ends = np.cumsum(count[which])
        from_word = np.repeat(first[which] - ends + count[which], count[which])
        found = ids[from_word + np.arange(len(from_word))]
        for start, end in pairwise(np.concatenate([[0], ends])[split.offsets.to_numpy()].tolist()):
            yield found[start:end]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for all tasks of a worker: a global that a task's function names would be new in each task."""
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and write the ids to files in ascending order of ``doc_id``.

    Returns one row per file: ``part`` (its place in the order), ``file``,
    ``n_ids``. Each document ends with ``end_id``; a NULL or empty text is that
    id alone. Documents without an id come first and are read back as -1. Rows
    with equal ids lie together, ordered by a hash of their texts. File names are
    new for each attempt of a task, so only finished files are returned.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer_path).encode, np.array([end_id], np.uint32)
        name, n = f"{folder}/ids-{uuid.uuid4().hex}.bin", 0
        with writing(name) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                n_rows = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
                for at in range(0, batch.num_rows, n_rows):
                    some = batch.slice(at, n_rows)
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(some["text"]), strict=True):
                        writer.add(doc_id, np.concatenate([ids, end]))
                        n += len(ids) + 1
            writer.close()
        if n:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_ids": [n]})

    rows = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    return store(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, file string, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows = []
                with reading(name) as file:
                    for doc_id, ids in read_documents(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, min(files.count(), 10_000))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document to packed files, then list the documents as read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_table(spark, source_dir, "documents"), new_run_dir(spark, "token-files"), path))
