"""Web archives (WARC) with a two-level capture index.

``write_archives`` writes one gzip member per record, so a record can be read
by its byte range. ``build_index`` sorts the captures by reversed-host key into
compressed blocks; each index file ends with a sparse directory of its blocks,
and a small table lists the index files by first key. A lookup searches the
files, then the directory, then one block, and reads one range of an
archive.

Executors write the files with the file system that the path names, under
names of their own; only the files of successful tasks are listed, so what a
lost task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import attach
from ..session import materialize, run_dir
from .common import batch_rows, map_batches

BLOCK_ROWS = 1000
FILE_BYTES = 1 << 30
PART = 16 << 20     # bytes of an archive that one task reads
CAPTURE = "key string, page_id long, file string, offset long, length long"


def _open(uri: str):
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri.removeprefix("file:"))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then port, path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return (url or "").strip()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + path


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page whose response a revisit repeats."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%-._~')}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Headers (lower-case names), HTTP headers and payload of a record."""
    def headers(block: bytes) -> dict:
        lines = block.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return {"warc": warc, "http": headers(http), "payload": payload}


@dataclass(frozen=True)
class Archive:
    captures: DataFrame      # one row per record: key, page_id, file, offset, length
    index: DataFrame         # one row per index file: first_key, file, directory offset and length


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; returns the captures (see ``Archive``).

    Of the pages with equal payloads of at least ``min_bytes`` bytes the one
    with the smallest page_id is a response, and the others are revisits that
    refer to it. A null html is an empty payload, a null url is written as
    about:blank. Rows that repeat a page_id each get a record; the first of
    equal ones counts once as the response. Pages without an id are refused.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("_sha", F.unhex(F.sha1("html"))).withColumn(
        "page_id", F.coalesce("page_id", F.raise_error(F.lit("a page has no page_id")).cast("long")))
    firsts = (pages.where(F.octet_length("html") >= min_bytes).groupBy("_sha")
              .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    pages = attach(pages, firsts, ["_sha"]).select(
        "page_id", "url", "html", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out = name = None
        for batch in batches:
            rows = []
            for page, url, html, first in batch_rows(batch, "page_id", "url", "html", "first"):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                at = out.tell()
                out.write(gzip.compress(_record(page, url, html.encode("utf-8", "replace"), first, date), 5, mtime=0))
                rows.append((url_key(url), page, name, at, out.tell() - at))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return materialize(map_batches(pages, write, CAPTURE), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures into compressed blocks; returns the table of index
    files (first_key, file, offset and length of its directory)."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, out, directory, held = f"{uuid.uuid4().hex}.cdx", None, [], []

        def block(rows: list) -> None:
            at = out.tell()
            out.write(zlib.compress(json.dumps(rows).encode()))
            directory.append((rows[0][0], at, out.tell() - at))

        for batch in batches:
            for row in batch_rows(batch, "key", "page_id", "file", "offset", "length"):
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                held.append(row)
                if len(held) == BLOCK_ROWS:
                    block(held)
                    held = []
        if held:
            block(held)
        if out is not None:
            at = out.tell()
            out.write(zlib.compress(json.dumps(directory).encode()))
            end = out.tell()
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"first_key": directory[0][0], "file": name, "offset": at, "length": end - at}])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialize(map_batches(ordered, write, "first_key string, file string, offset long, length long"),
                       "index")


def archive_pages(pages: DataFrame, folder: str | None = None, min_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write archives and index to ``folder`` (default: a new one in the
    shared folder); returns it and the table of index files."""
    folder = folder or run_dir(pages.sparkSession, "archives")
    return folder, build_index(write_archives(pages, folder, min_bytes), folder)


def _range(system, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as f:
        return f.read_at(length, offset)


def find_captures(index: DataFrame, folder: str, url: str) -> list[dict]:
    """The records of one URL, oldest page_id first, by binary searches.

    Only the index files that can hold the URL are asked for from the table.
    """
    key, found = url_key(url), []
    last = index.where(F.col("first_key") < key).agg(F.max(F.struct("first_key", "file", "offset", "length"))).first()[0]
    files = ([last] if last else []) + index.where(F.col("first_key") == key).collect()
    system, root = _open(folder)
    for row in files:
        path = f"{root}/{row['file']}"
        directory = json.loads(zlib.decompress(_range(system, path, row["offset"], row["length"])))
        # The key may begin in the last block whose first key is smaller.
        at = max(bisect_right(directory, key, key=lambda b: b[0]) - 1, 0)
        while at > 0 and directory[at][0] == key:
            at -= 1
        while at < len(directory) and directory[at][0] <= key:
            block = json.loads(zlib.decompress(_range(system, path, *directory[at][1:])))
            found += [r for r in block if r[0] == key]
            at += 1
    return [parse_record(gzip.decompress(_range(system, f"{root}/{file}", offset, length)))
            for _, _, file, offset, length in sorted(found, key=lambda r: r[1])]


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record that the index lists: page_id, url, payload_bytes,
    payload_digest, record_type, refers_to and payload (null for revisits).
    A response whose payload has not the length and digest of its headers is
    an error; a revisit has only the headers.

    Index files are read in parallel; the captures are then dealt by
    archive file and read in the order in which they lie there.
    """
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for file, offset, length in batch_rows(batch, "file", "offset", "length"):
                for _, at, size in json.loads(zlib.decompress(_range(system, f"{root}/{file}", offset, length))):
                    rows = json.loads(zlib.decompress(_range(system, f"{root}/{file}", at, size)))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     names=["key", "page_id", "file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, root), name, opened = _open(folder), None, None
        for batch in batches:
            rows = []
            for file, offset, length in batch_rows(batch, "file", "offset", "length"):
                if file != name:
                    name, opened = file, system.open_input_file(f"{root}/{file}")
                r = parse_record(gzip.decompress(opened.read_at(length, offset)))
                warc, revisit = r["warc"], r["warc"]["warc-type"] == "revisit"
                size, sha = int(r["http"]["content-length"]), warc["warc-payload-digest"][5:]
                if not revisit and (len(r["payload"]), digest(r["payload"])) != (size, sha):
                    raise ValueError(f"{file}: the payload of {warc['warc-record-id']} differs from its headers")
                rows.append((int(warc["warc-record-id"][10:-1]), warc["warc-target-uri"], size, sha, warc["warc-type"],
                             int(warc["warc-refers-to"][10:-1]) if revisit else None,
                             None if revisit else r["payload"]))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)],
                names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    # A part of an archive is 16 MB, so that one large file keeps many tasks busy. The
    # number of tasks follows the archives' bytes: the captures themselves are small.
    found = materialize(map_batches(index.repartition("file"), captures, CAPTURE), "captures")
    parts = -(-(found.agg(F.sum("length")).first()[0] or 1) // PART)
    placed = (found.withColumn("part", F.floor(F.col("offset") / PART))
              .repartition(parts, "file", "part").sortWithinPartitions("file", "offset"))
    return map_batches(placed.select("file", "offset", "length"), records,
                       "page_id long, url string, payload_bytes long, payload_digest string, "
                       "record_type string, refers_to long, payload binary")
