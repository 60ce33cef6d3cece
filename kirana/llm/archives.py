"""Conversion of legacy ARC archives to WARC.

An ARC file begins with a version block that names the fields of its header lines
(version 1 has five, version 2 ten).  Each record is a header line and as many bytes as
its last field declares.  For each record the converter makes what WARC asks for and ARC
lacks: a record identifier (from the archive's name and the record's place in it, so that
a repeated run gives the same), an ISO timestamp, a record type, and a digest.

Of captures with equal payloads the one with the smallest key becomes the response, the
others revisits that refer to it and leave the payload out.  A capture's key is the
number in a header of its HTTP response, where the crawler noted one.

Archives are read one file at a time, record by record; only keys and digests are
shuffled to find equal payloads.  Both formats are written and read by Spark, compressed
with gzip, so they can lie in any store that Spark reaches.

Defined results: records cut short keep what is there and say so; records without a key
come after all others; records that are not HTTP responses become resources; of repeated
records with equal keys, the first in its archive is the response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import saved

KEY_HEADER = "X-Capture-Key"
BATCH_BYTES = 8 << 20
ARC_SCHEMA = ("archive string, position bigint, version int, url string, ip string, captured string, mime string, "
              "key bigint, truncated boolean, http boolean, head binary, payload binary, payload_bytes bigint, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, date string, url string, key bigint, refers_to_id string, "
               "refers_to bigint, payload binary, payload_bytes bigint, payload_digest string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(value: str | bytes | None) -> int | None:
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


def _opened(content: bytes) -> io.BufferedIOBase:
    """A stream over a file's bytes, unpacked as it is read."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        field, _, value = line.partition(b":")
        if field.strip().lower() == name.lower().encode():
            return value.strip().decode("latin-1")
    return None


def arc_records(content: bytes, key_header: str = KEY_HEADER) -> Iterator[dict]:
    """The records of one ARC file, the version block first."""
    stream = _opened(content)
    archive, version, fields, position = "", 1, 5, 0
    while line := stream.readline():
        if not line.strip():
            position += len(line)
            continue
        # The address comes first and may hold spaces; the other fields can't.
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", fields - 1 if archive else 4)
        length = _number(parts[-1])
        if length is None or len(parts) < 5:
            raise ValueError(f"not an ARC header line at byte {position} of {archive or 'an archive'}: {line[:200]!r}")
        block = stream.read(length)
        first = not archive
        if first:
            archive = parts[0].removeprefix("filedesc://")
            told = block.decode("latin-1").split("\n")
            version, fields = _number(told[0].split(" ")[0]) or 1, len(told[1].split()) if len(told) > 1 else 5
        head, gap, payload = block.partition(b"\r\n\r\n")
        http = block.startswith(b"HTTP/") and bool(gap)
        if not http:
            head, payload = b"", block
        yield {"archive": archive, "position": position, "version": version, "url": parts[0], "ip": parts[1], "captured": parts[2],
               "mime": parts[3], "key": _number(_header(head, key_header)), "truncated": len(block) < length, "http": http,
               "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}
        position += len(line) + len(block)


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block, kind = stream.read(int(fields["content-length"])), fields["warc-type"]
        payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
        whole = kind != "revisit"
        yield {"record_id": fields["warc-record-id"], "record_type": kind, "date": fields["warc-date"], "url": fields.get("warc-target-uri"),
               "key": _number(fields.get("x-capture-key")), "refers_to_id": fields.get("warc-refers-to"),
               "refers_to": _number(fields.get("x-refers-to-capture-key")), "payload": payload if whole else None,
               "payload_bytes": len(payload) if whole else _number(fields.get("x-payload-length")),
               "payload_digest": digest(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:")}


def _read(spark: SparkSession, path: str, parse, schema: str, columns: list[str] | None) -> DataFrame:
    names = columns or [c.split()[0] for c in schema.split(", ")]
    asked = ", ".join(c for c in schema.split(", ") if c.split()[0] in names)
    names = [c.split()[0] for c in asked.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in asked.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse(content.as_py()):
                    rows.append({n: record[n] for n in names})
                    size += 200 + (record["payload_bytes"] or 0 if "payload" in names else 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, asked)


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all ARC files in a folder (``ARC_SCHEMA``, or some of its columns)."""
    return _read(spark, path, arc_records, ARC_SCHEMA, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all WARC files in a folder (``WARC_SCHEMA``, or some of its columns)."""
    return _read(spark, path, warc_records, WARC_SCHEMA, columns)


def record_id(archive: Column, position: Column) -> Column:
    """A UUID that follows from a record's place."""
    code = F.md5(F.concat_ws("@", archive, position).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(code, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def iso_date(captured: Column) -> Column:
    """``YYYYMMDDhhmmss``, or its beginning, as an ISO timestamp."""
    full = F.concat(F.substring(captured, 1, 14), F.substring(F.lit("19700101000000"), F.length(F.substring(captured, 1, 14)) + 1, F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"$1-$2-$3T$4:$5:$6Z")


def find_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``archive``, ``position`` of each record that repeats another one's payload, and that one's
    identifier, key, address and date."""
    place = F.struct(F.col("key").isNull().alias("no_key"), "key", "archive", "position", "url", "captured")
    responses = records.where(F.col("http") & (F.col("payload_bytes") >= least_bytes))
    first = responses.groupBy("payload_digest").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = responses.select("archive", "position", "payload_digest").join(first, "payload_digest").where(
        (F.col("archive") != F.col("_first.archive")) | (F.col("position") != F.col("_first.position")))
    return later.select(F.col("archive").alias("_archive"), F.col("position").alias("_position"),
                        record_id(F.col("_first.archive"), F.col("_first.position")).alias("refers_to_id"),
                        F.col("_first.key").alias("refers_to"), F.col("_first.url").alias("refers_to_url"),
                        iso_date(F.col("_first.captured")).alias("refers_to_date"))


def convert(spark: SparkSession, arc_path: str, warc_path: str, least_bytes: int = 0) -> None:
    """Write the records of the ARC files in one folder as WARC files in another."""
    places = saved(read_arc(spark, arc_path, ["archive", "position", "url", "captured", "key", "http", "payload_bytes", "payload_digest"]), "arc-records")
    revisits = saved(find_revisits(places, least_bytes), "arc-revisits")
    df = read_arc(spark, arc_path).join(
        revisits, (F.col("archive") == F.col("_archive")) & (F.col("position") == F.col("_position")), "left")
    again, info = F.col("refers_to_id").isNotNull(), F.startswith(F.col("url"), F.lit("filedesc://"))
    kind = F.when(again, "revisit").when(info, "warcinfo").when(F.col("http"), "response").otherwise("resource")
    as_text = lambda c: F.col(c).cast("string")
    head = F.when(F.col("http"), F.concat(as_text("head"), F.lit("\r\n\r\n"))).otherwise("")
    block = F.when(again, head).otherwise(F.concat(head, as_text("payload")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    df = df.withColumns({"_block": block, "_type": kind})
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("_type")),
        field("WARC-Record-ID", record_id(F.col("archive"), F.col("position"))), field("WARC-Date", iso_date(F.col("captured"))),
        field("WARC-Target-URI", F.when(~info, F.col("url"))), field("WARC-IP-Address", F.when(~info, F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Truncated", F.when(F.col("truncated"), F.lit("length"))),
        field("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("WARC-Refers-To", F.col("refers_to_id")), field("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        field("WARC-Refers-To-Date", F.col("refers_to_date")),
        field("X-Capture-Key", F.col("key").cast("string")), field("X-Refers-To-Capture-Key", F.col("refers_to").cast("string")),
        field("X-Payload-Length", F.when(again, F.col("payload_bytes").cast("string"))),
        field("Content-Type", F.when(F.col("http"), F.lit("application/http;msgtype=response")).otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length("_block").cast("string")), F.lit("\r\n"), F.col("_block"), F.lit("\r\n"))
    write_records(df.select(record.alias("record")), warc_path, "\r\n")


def write_records(records: DataFrame, path: str, end: str) -> None:
    """Write a text column's values one after the other, each followed by ``end``, in gzip files."""
    records.write.options(compression="gzip", lineSep=end, **{"zlib.compress.level": "BEST_SPEED"}).text(path)
