"""WARC archives of web pages, with one gzip member per record and an offset index.

Crawls often arrive as one gzip stream per file, which can only be read from
its start. The normaliser inflates such a stream once, writes every record
again as a gzip member of its own, and writes an index beside the archive that
holds the place of each record. Pages whose payload was stored before become
``revisit`` records, which refer to the first one and carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.shared_files import make_folder, reading, remove_own, writing
from ledgerlink.llm.storage import read_table, store
from ledgerlink.session import new_run_dir

MIN_PAYLOAD = 0
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One WARC record; with ``first_id``, a revisit of that page, whose HTTP header still states the length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    headers = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    headers |= {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if first_id is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE}{first_id}>", "WARC-Profile": PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Bytes of a gzip file of one or more members."""
    inflater = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
    if inflater.flush():
        raise ValueError("the gzip stream ends too early")


def records(stream: BinaryIO) -> Iterator[bytes]:
    """Whole records of a gzipped archive, one at a time."""
    held = bytearray()
    need = None
    for data in _inflate(stream):
        held += data
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(parse_headers(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def normalise(source: BinaryIO, archive: BinaryIO, index: BinaryIO) -> int:
    """Write each record of ``source`` as its own gzip member; the index gets a line ``offset length`` for each."""
    offset = n = 0
    for record in records(source):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        archive.write(member)
        index.write(b"%d %d\n" % (offset, len(member)))
        offset += len(member)
        n += 1
    return n


def write_archives(pages: DataFrame, folder: str, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """Write a record for every page; returns the archives written: ``archive``, ``index``, ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html``. A NULL page is empty. Of
    pages with equal payloads of at least ``min_payload`` bytes, the one with the
    smallest id is stored, and the others revisit it. Rows that repeat the
    smallest id are all stored; so is every row where no equal page has an id.
    File names are new for each attempt of a task, so only finished archives are returned.
    """
    make_folder(folder)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    same = known.filter(F.octet_length("html") >= min_payload).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    linked = known.join(same.filter("n > 1").drop("n"), "digest", "left")
    first = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/pages-{uuid.uuid4().hex}"
        packer, n = zlib.compressobj(1, zlib.DEFLATED, 31), 0
        with writing(f"{name}.whole.gz") as whole:
            for batch in batches:
                for page_id, url, text, first_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    whole.write(packer.compress(make_record(page_id, url, text.encode(), first_id)))
                    n += 1
            whole.write(packer.flush())
        if n:
            with reading(f"{name}.whole.gz") as whole, writing(f"{name}.warc.gz") as archive, writing(f"{name}.idx") as index:
                normalise(whole, archive, index)
            yield pa.RecordBatch.from_pydict({"archive": [f"{name}.warc.gz"], "index": [f"{name}.idx"], "n_records": [n]})
        remove_own(f"{name}.whole.gz")

    return store(linked.select("page_id", "url", "html", first.alias("first_id")).mapInArrow(write, "archive string, index string, n_records long"), "archives")


READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record, found by the index; a revisit's payload length comes from its HTTP header."""

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(PAGE)
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, places in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                with reading(places) as index:
                    lines = [tuple(map(int, line.split())) for line in index.read().splitlines()]
                rows = []
                with reading(name) as archive:
                    for offset, length in lines:
                        archive.seek(offset)
                        record = zlib.decompress(archive.read(length), 31)
                        head, _, block = record.partition(b"\r\n\r\n")
                        headers, http = parse_headers(head), parse_headers(block.partition(b"\r\n\r\n")[0])
                        rows.append((page(headers["warc-record-id"]), int(http["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"], page(headers.get("warc-refers-to"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[x.split()[0] for x in READ.split(", ")])

    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("archive", "index").repartition(tasks).mapInArrow(read, READ)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives, then list the records as read back from them."""
    return read_archives(write_archives(read_table(spark, source_dir, "pages"), new_run_dir(spark, "warc")))
