"""Web archives (WARC 1.1) written and read with Spark.

``write_archives`` turns a table of pages into archive files. A payload is stored once:
later pages with an equal one become revisit records that refer to the first.

``read_archives`` reads archive files as a table. The reader plans tasks by file size
and takes comparisons with header columns from the query. It parses the headers of a
record first and passes over the payload of each record that the query does not want.
Any path works that pyarrow can open: local and mounted folders, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith

from parley.session import new_run_dir, table_path

ID_PREFIX = "urn:page:"
TASK_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
#: Columns and the headers they are read from.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
HEADER_COLUMNS = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long"


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in upper-case base32, as archives write it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "none") -> None:
    """Write one record per page (page_id, url, html) to archive files in a new folder.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the least
    id is stored as a response; the others revisit it. Further rows with that same id, and
    rows without an id, are stored as responses too. A null html is an empty payload, a
    null url is left out, and white space and control characters in a url are escaped.
    ``compression`` may be "gzip". Spark commits the files, so a repeated task leaves one copy.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    # as a written table it has a known size, by which Spark chooses how to join the pages to it
    repeats = new_run_dir(pages.sparkSession, "warc-repeats")
    repeated.where("copies > 1 and first_id is not null").select("digest", "first_id").write.parquet(repeats)
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.join(pages.sparkSession.read.parquet(repeats), "digest", "left")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("first_id"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"))
    record = F.concat(head.cast("binary"), http.cast("binary"), body)
    rows.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(folder)


@dataclass
class Files(InputPartition):
    paths: list[str]


class ArchiveReader(DataSourceReader):
    def __init__(self, location: str, payload: bool):
        self.location, self.payload, self.wanted = location, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Comparisons of header columns are decided here, all others stay with Spark."""
        for given in filters:
            if isinstance(given, (EqualTo, In, IsNotNull, StringStartsWith)) and len(given.attribute) == 1 and given.attribute[0] in HEADERS:
                self.wanted.append(given)
            else:
                yield given

    def partitions(self) -> list[Files]:
        """Files packed into tasks of about TASK_BYTES; a larger file is a task of its own."""
        store, path = _store(self.location)
        found = store.get_file_info(fs.FileSelector(path, recursive=True)) if store.get_file_info(path).type == fs.FileType.Directory else store.get_file_info([path])
        tasks, room = [], 0
        for info in found:
            if info.type != fs.FileType.File or info.base_name[0] in "._" or not info.size:
                continue
            if info.size > room:
                tasks.append(Files([]))
                room = TASK_BYTES
            tasks[-1].paths.append(info.path)
            room -= info.size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = [*HEADERS, "payload_bytes", *["payload"] * self.payload]
        kinds = [pa.string()] * len(HEADERS) + [pa.int64()] + [pa.binary()] * self.payload
        rows, held = [], 0
        for path in partition.paths:
            with _store(self.location)[0].open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 16)
                for row in self.records(gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream):
                    rows.append(row)
                    held += 500 + (len(row[-1] or b"") if self.payload else 0)
                    if held > BATCH_BYTES:
                        yield _batch(rows, names, kinds)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, names, kinds)

    def records(self, stream: io.BufferedIOBase) -> Iterator[tuple]:
        """Header values of each wanted record, the size of its payload and, if asked for, the payload."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not an archive record: {line[:40]!r}")
            fields = _fields(stream)
            left = int(fields["content-length"])
            values = {name: fields.get(header) for name, header in HEADERS.items()}
            for name in ("record_id", "refers_to"):
                values[name] = values[name] and values[name].strip("<>")
            if not all(_holds(given, values[given.attribute[0]]) for given in self.wanted):
                stream.seek(left, io.SEEK_CUR)
                continue
            size = left
            if fields.get("content-type", "").startswith("application/http"):
                begin = stream.tell()
                stream.readline()
                size = int(_fields(stream).get("content-length", -1))
                left -= stream.tell() - begin
                size = left if size < 0 else size
            payload = None
            if self.payload and values["record_type"] != "revisit":
                payload = stream.read(left)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield (*values.values(), size, *[payload] * self.payload)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema without ``payload`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_COLUMNS}, payload binary"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], "payload" in schema.names)


def _store(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty line, by lower-cased name."""
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _holds(given: Filter, value: str | None) -> bool:
    if value is None or isinstance(given, IsNotNull):
        return value is not None
    if isinstance(given, In):
        return value in given.value
    return value.startswith(given.value) if isinstance(given, StringStartsWith) else value == given.value


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of an archive file or of all files in a folder, one row each.

    Without ``payload`` only headers are read. Revisit records have a null payload, but the
    size and digest of the one they refer to. Turns on filter pushdown for Python sources
    in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").schema(HEADER_COLUMNS + ", payload binary" * payload).load(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: per page its payload's size and digest, and the page it revisits.

    Sizes and digests of stored payloads are taken anew from the bytes read back.
    """
    folder = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    number = lambda name: F.substring(name, len(ID_PREFIX) + 1, 20).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
