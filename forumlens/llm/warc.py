"""WARC archives of web pages: written by Spark, read back as a Spark data source.

Pages become records of compressed WARC 1.1 files.  A record's header and payload are
compressed apart, and the header holds the payload's compressed length, so that a reader can
pass over it.  Unpacked as a whole, a file is a plain WARC file.  A page whose payload was already archived becomes a short revisit
record that names the record with the payload.

The data source plans one partition per file.  It parses a record's header first, applies
the pushed-down conditions on it, and reads only payloads of wanted records.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

LINE = "\r\n"
RECORD_END = LINE + LINE
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
HEADER_READ = 1 << 16
GZIP_LEVEL = 6
GZIP = 16 + zlib.MAX_WBITS  # zlib's number for the gzip format

#: Columns of the data source and the header field each comes from.
FIELDS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_length": "x-payload-length",
}
SCHEMA = ", ".join([*(f"{name} string" for name in FIELDS), "payload binary"])


def _packed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with their payload compressed, its digest and its length in bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [(html or "").encode() for html in batch["html"].to_pylist()]
            columns = [
                batch["page_id"], batch["url"],
                pa.array([hashlib.sha1(p).hexdigest() for p in payloads], pa.string()), pa.array(map(len, payloads), pa.int64()),
                pa.array([gzip.compress(p + RECORD_END.encode(), GZIP_LEVEL, mtime=0) for p in payloads], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "digest", "bytes", "body"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(pack, "page_id long, url string, digest string, bytes long, body binary")


def archive_records(pages: DataFrame, least_shared_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records: header, and compressed payload or null.

    Of pages with equal payloads of at least ``least_shared_bytes`` bytes, the one with the
    largest id keeps the payload and the others revisit it.  A null html is an empty payload.
    Rows that repeat an id and its payload are archived alike; a null id never revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = digests.where(F.col("bytes") >= least_shared_bytes)
    kept = shared.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    again = (
        shared.join(kept.where("pages > 1"), "digest").where(F.col("page_id") != F.col("original"))
        .select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "original").distinct()
    )
    packed = _packed_pages(pages)
    joined = packed.join(again, (F.col("page_id") == F.col("again_id")) & (F.col("digest") == F.col("again_digest")), "left")
    revisit = F.col("original").isNotNull()
    field = lambda name, *value: F.concat(F.lit(name + ": "), *value, F.lit(LINE))
    written = F.to_timestamp_ntz(F.lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")))
    block = F.when(revisit, F.lit(0)).otherwise(F.lit(len(HTTP_HEADER)) + F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1" + LINE),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        field("WARC-Date", F.date_format(written, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        field("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        field("X-Payload-Length", F.col("bytes").cast("string")),
        field("X-Compressed-Length", F.when(revisit, F.lit(0)).otherwise(F.octet_length("body")).cast("string")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(REVISIT_PROFILE)), field("WARC-Refers-To", F.lit(f"<{RECORD_ID}"), F.col("original").cast("string"), F.lit(">")))).otherwise(F.lit("")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", block.cast("string")),
        F.lit(LINE),
    )
    return joined.select(header.alias("header"), F.when(~revisit, F.col("body")).alias("body"))


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = 1000, records_per_file: int = 20_000) -> None:
    """Write ``pages`` as WARC files into the new folder ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        task, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        rows = ((header, body) for batch in batches for header, body in zip(batch["header"].to_pylist(), batch["body"].to_pylist()))
        for number in count():
            few = list(islice(rows, 1))
            if not few:
                break
            name, records = f"{path}/part-{task:05d}-{number:05d}.warc.gz", 0
            with system.open_output_stream(f"{path}/_{task}-{number}.{attempt}", compression=None) as out:
                for header, body in chain(few, islice(rows, records_per_file - 1)):
                    out.write(gzip.compress((header + (RECORD_END if body is None else HTTP_HEADER)).encode(), GZIP_LEVEL, mtime=0))
                    out.write(body or b"")
                    records += 1
            system.move(f"{path}/_{task}-{number}.{attempt}", name)  # a repeated task writes the same file again
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    archive_records(pages, least_shared_bytes).mapInArrow(write, "file string, records long").agg(F.sum("records")).collect()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; without ``payloads`` only headers are read.

    Conditions on header columns are pushed down, for which the session's filter pushdown
    to Python data sources is switched on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads = folder, payloads
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership conditions on header columns."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute[0] in FIELDS:
                values = [condition.value] if isinstance(condition, EqualTo) else condition.value
                self.wanted.append((condition.attribute[0], frozenset(values)))
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        system, path = file_system(self.folder)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.type == fs.FileType.File and f.size and f.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition is None:  # an archive folder without any record
            return
        with file_system(self.folder)[0].open_input_file(partition.path) as raw:
            yield from self.records(raw)

    def records(self, raw: object) -> Iterator[tuple]:
        """Wanted records of an open archive; other payloads are passed over, not read."""
        at, size = 0, raw.size()
        window, start = b"", 0  # ``window`` holds the bytes from ``start`` on
        while at < size:
            unpacked, head = zlib.decompressobj(GZIP), b""
            if not start <= at < start + len(window):
                window, start = b"", at
            rest = window[at - start :]
            while not unpacked.eof:
                if not rest:
                    raw.seek(start + len(window))
                    rest = raw.read(HEADER_READ)
                    if not rest:
                        raise ValueError(f"a record header has no end at byte {at}")
                    window, start = window[at - start :] + rest, at
                head += unpacked.decompress(rest)
                rest = b""
            header = parse_header(head.partition(RECORD_END.encode())[0])
            body = start + len(window) - len(unpacked.unused_data)
            length = int(header["x-compressed-length"])
            at = body + length
            row = [header.get(field) for field in FIELDS.values()]
            values = dict(zip(FIELDS, row, strict=True))
            if any(values[name] not in allowed for name, allowed in self.wanted):
                continue
            yield (*row, self._payload(raw, window[body - start :], body, length) if self.payloads else None)

    @staticmethod
    def _payload(raw: object, known: bytes, body: int, length: int) -> bytes:
        """The payload packed in ``length`` bytes from ``body`` on, of which some are ``known``."""
        if not length:
            return b""
        if len(known) < length:
            raw.seek(body + len(known))
            known += raw.read(length - len(known))
        return zlib.decompress(known[:length], GZIP)[: -len(RECORD_END)]


def parse_header(raw: bytes) -> dict[str, str]:
    """Fields of a record header by lower-case name."""
    version, *lines = raw.decode().split(LINE)
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
