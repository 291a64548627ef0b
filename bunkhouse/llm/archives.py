"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed member per record.  The index
orders captures by reversed host, path and id.  It lies in shards of compressed
blocks; each shard ends with a sparse directory, the first key of every block.
A look-up finds its shard, searches the directory, reads one block and from it
the range of the record.  No task reads an archive or a shard as a whole.

Files go to the session's shared folder through ``pyarrow.fs``, under names of
their own for each attempt of a task; only those named by the stored captures
count, so a repeated task leaves no wrong entry.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.session import ensure_checkpoint_dir, run_dir

BLOCK_ENTRIES = 512
LEAST_REVISIT_BYTES = 100
CAPTURE = "key string, file string, offset long, length long"
RECORD = "id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sortable key of a capture: host labels in reverse, the rest of the URL, the id."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        scheme, rest = "", scheme
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host, rest = rest[: min(ends, default=len(rest))], rest[min(ends, default=len(rest)) :]
    return f"{','.join(reversed(host.lower().split('.')))}){rest} {(page_id or 0) + (1 << 63):020d}"


def record(url: str | None, page_id: int | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without the payload when it refers to another page."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; a payload that doesn't match its digest is an error."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    number = lambda name: int(warc[name][10:-1]) if warc.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {
        "id": number("WARC-Record-ID"),
        "record_type": warc["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(fields(http)["Content-Length"]),
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def _create(folder: str, ending: str):
    """A new file of the folder's store, and its address there."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = f"{path}/{uuid.uuid4().hex}{ending}"
    return store.open_output_stream(name, compression=None), name


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    out, name = _create(folder, ".warc.gz")
    with out:
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packer = zlib.compressobj(1, wbits=31)
                member = packer.compress(record(url, page_id, (html or "").encode(), refers_to, date)) + packer.flush()
                rows.append({"key": capture_key(url, page_id), "file": name, "offset": out.tell(), "length": len(member)})
                out.write(member)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Write a record per page under ``folder``; return the captures: key, file, offset, length.

    Of pages with equal payloads of LEAST_REVISIT_BYTES or more the one with the
    smallest id is a response and the others revisit it; rows that repeat that id and
    payload are responses too.  A page without an id is a response.  NULL payloads are
    empty.  Captures are stored, so each page is written once.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= LEAST_REVISIT_BYTES, F.sha2("html", 256)))
    payloads = rows.where("digest is not null").select("id", "digest")
    first = payloads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(first, "digest").where("id <> refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "html", "refers_to")
    return records.mapInArrow(partial(_write, folder=folder, date=date), CAPTURE).checkpoint()


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Blocks of sorted entries, then the directory, then the directory's length."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    entry = next(rows, None)
    if entry is None:
        return
    out, name = _create(folder, ".index")
    first, directory = entry[0], []
    with out:
        while entry is not None:
            block = [entry]
            while len(block) < BLOCK_ENTRIES and (entry := next(rows, None)) is not None:
                block.append(entry)
            data = zlib.compress(json.dumps(block).encode())
            directory.append((block[0][0], out.tell(), len(data)))
            out.write(data)
            if len(block) < BLOCK_ENTRIES:
                break
            entry = next(rows, None)
        data = zlib.compress(json.dumps(directory).encode())
        out.write(data + len(data).to_bytes(8, "little"))
    yield pa.RecordBatch.from_pylist([{"first": first, "file": name}])


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted index; return the first key and file of each shard, in order.

    There is one shard per shuffle partition.
    """
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
    shards = ordered.mapInArrow(partial(_write_shard, folder=folder), "first string, file string")
    return sorted(tuple(row) for row in shards.collect())


def _assign(batches: Iterator[pa.RecordBatch], firsts: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [capture_key(url, page_id) for page_id, url in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        shards = [max(0, bisect.bisect_right(firsts, key) - 1) for key in keys]
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(keys, pa.string())], names=["shard", "key"])


def _find(batches: Iterator[pa.RecordBatch], folder: str, files: list[str]) -> Iterator[pa.RecordBatch]:
    """All entries of keys sorted by shard: directory search, then one read per block needed."""
    store, _ = fs.FileSystem.from_uri(folder)
    shard = place = last = None
    for batch in batches:
        found = []
        for number, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if number != shard:
                shard, place = number, None
                source = store.open_input_file(files[number])
                size = source.size()
                length = int.from_bytes(source.read_at(8, size - 8), "little")
                directory = json.loads(zlib.decompress(source.read_at(length, size - 8 - length)))
                heads = [entry[0] for entry in directory]
            if (number, key) == last:
                continue
            last = number, key
            # Equal keys may run over several blocks.
            for at in range(max(0, bisect.bisect_left(heads, key) - 1), bisect.bisect_right(heads, key)):
                if at != place:
                    place = at
                    block = json.loads(zlib.decompress(source.read_at(directory[at][2], directory[at][1])))
                    keys = [entry[0] for entry in block]
                found += block[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["key", "file", "offset", "length"]
        )


def _fetch(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = ["id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    name = source = None
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(file)
                rows.append(parse_record(zlib.decompress(source.read_at(length, offset), wbits=31)))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_captures(
    wanted: DataFrame, shards: list[tuple[str, str]], folder: str, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Read the records of the wanted pages back, found by URL and id.

    Returns a row per capture; revisits have the full payload's digest and
    size but no payload.  Captures that share URL and id are all read, once each, however
    often the page is wanted.
    """
    if not shards:
        return wanted.sparkSession.createDataFrame([], RECORD)
    keys = wanted.select(F.col(id_column).cast("long"), F.col(url_column)).mapInArrow(
        partial(_assign, firsts=[first for first, _ in shards]), "shard int, key string"
    )
    sorted_keys = keys.repartitionByRange(len(shards), "shard", "key").sortWithinPartitions("shard", "key")
    entries = sorted_keys.mapInArrow(partial(_find, folder=folder, files=[file for _, file in shards]), CAPTURE)
    ranges = entries.select("file", "offset", "length").repartitionByRange(len(shards), "file", "offset")
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(partial(_fetch, folder=folder), RECORD)


def archive_pages(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Write all pages to archives in the session's shared folder and read them back through the index."""
    folder = run_dir(pages.sparkSession, "archives")
    shards = write_index(write_archives(pages, folder, id_column, url_column, html_column), folder)
    return read_captures(pages, shards, folder, id_column, url_column)
