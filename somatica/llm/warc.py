"""Web archives: write them, index them, and read chosen records by range.

Archives are gzip-compressed WARC 1.1 files, one member for each record.  The
index is a Parquet table with the file, offset and length of every record, so
a selection reads only its own bytes: ranges are sorted, close ones are read
together.  Files are opened through ``pyarrow.fs``, which knows local paths,
HDFS and object stores.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somatica.session import store_table

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Bytes between two records that are read rather than skipped, and the most read at once.
GAP_BYTES = 1 << 16
RANGE_BYTES = 1 << 24
#: Records of a read task.
TASK_RECORDS = 4096

INDEX = "file string, offset long, length long, url string, digest string, record_id long, record_type string"
RECORD = "record_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow types of a list of column names and types."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


INDEX_SCHEMA, RECORD_SCHEMA = arrow_schema(INDEX), arrow_schema(RECORD)


def index_rows(name: str, members: list[tuple[int, int, dict]]) -> pa.RecordBatch:
    """Index entries of records at known places in one file."""
    named = ("url", "record_id", "record_type")
    rows = [{"file": name, "offset": at, "length": size, "digest": r["payload_digest"], **{k: r[k] for k in named}} for at, size, r in members]
    return pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else f"file://{folder}")


def target_uri(url: str | None) -> str | None:
    """A URL without characters that a header cannot hold; empty becomes null."""
    return "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "") or None


def encode_record(record: dict, date: str) -> bytes:
    """One gzip member with the record's headers and, for responses, its payload."""
    payload = b"" if record["record_type"] == "revisit" else record["payload"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers = [
        ("WARC-Type", record["record_type"]),
        ("WARC-Record-ID", f"<urn:page:{record['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", record["url"]),
        ("WARC-Payload-Digest", f"sha1:{record['payload_digest']}"),
        ("WARC-Payload-Length", str(record["payload_bytes"])),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(http) + len(payload))),
    ]
    if record["record_type"] == "revisit":
        headers.append(("WARC-Refers-To", f"<urn:page:{record['refers_to']}>"))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers if value)
    return gzip.compress(head.encode() + b"\r\n" + http + payload + b"\r\n\r\n", 1, mtime=0)


def decode_record(member: bytes) -> dict:
    """The record in one gzip member, as ``RECORD`` describes it."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]

    def number(name: str) -> int | None:
        last = headers.get(name, "").strip("<>").rpartition(":")[2]
        return int(last) if last.lstrip("-").isdecimal() else None

    revisit = headers["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    return {
        "record_id": number("WARC-Record-ID"),
        "record_type": headers["WARC-Type"],
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": int(headers.get("WARC-Payload-Length", len(payload or b""))),
        "payload_digest": headers.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "refers_to": number("WARC-Refers-To"),
        "payload": payload,
    }


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Turn pages (``record_id``, ``url``, ``payload``) into records to write.

    Of the pages with the same payload of ``least_bytes`` or more, the one
    with the largest id is the response and the others refer to it.  Null
    payloads count as empty.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(bytearray()))
    records = pages.select("record_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}
    )
    large = records.filter(F.col("payload_bytes") >= least_bytes)
    repeated = large.groupBy("payload_digest").agg(F.max("record_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    revisit = F.col("record_id") != F.col("first")
    return records.join(repeated, "payload_digest", "left").select(
        "record_id", "url", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task below ``folder`` and return the stored index.

    A task that runs again writes a new file; only files of finished tasks
    are in the index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                entries = []
                for record in batch.to_pylist():
                    record["url"] = target_uri(record["url"])
                    member = encode_record(record, date)
                    out.write(member)
                    entries.append((offset, len(member), record))
                    offset += len(member)
                yield index_rows(name, entries)

    return store_table(records.mapInArrow(write, INDEX), "warc_index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point at, payloads included."""
    tasks = max(1, -(-index.count() // TASK_RECORDS))
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name, start, members in merged_ranges(batch.to_pylist()):
                with files.open_input_file(f"{root}/{name}") as archive:
                    archive.seek(start)
                    data = archive.read(members[-1][0] + members[-1][1] - start)
                records = [decode_record(data[at - start : at - start + length]) for at, length in members]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return ordered.mapInArrow(read, RECORD)


def merged_ranges(entries: list[dict]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Sorted records joined into ranges: file, start, and each place and length."""
    name, start, members = None, 0, []
    for entry in entries:
        end = members[-1][0] + members[-1][1] if members else 0
        if members and (entry["file"] != name or entry["offset"] > end + GAP_BYTES or entry["offset"] + entry["length"] > start + RANGE_BYTES):
            yield name, start, members
            members = []
        if not members:
            name, start = entry["file"], entry["offset"]
        members.append((entry["offset"], entry["length"]))
    if members:
        yield name, start, members


def index_archives(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The index of existing archives; each file is read once, in pieces."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for name in (row["file"] for batch in batches for row in batch.to_pylist()):
            with files.open_input_stream(f"{root}/{name}", compression=None) as archive:
                for offset, member in members_of(archive):
                    yield index_rows(name, [(offset, len(member), decode_record(member))])

    listed = spark.createDataFrame([(n,) for n in names], "file string").repartition(max(1, len(names)), "file")
    return listed.mapInArrow(scan, INDEX)


def members_of(archive) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of every gzip member of a stream."""
    offset, member, waiting = 0, bytearray(), archive.read(GAP_BYTES)
    unpack = zlib.decompressobj(31)
    while waiting:
        unpack.decompress(waiting)
        used = len(waiting) - len(unpack.unused_data)
        member += waiting[:used]
        waiting = unpack.unused_data or archive.read(GAP_BYTES)
        if unpack.eof:
            yield offset, bytes(member)
            offset, member, unpack = offset + len(member), bytearray(), zlib.decompressobj(31)
