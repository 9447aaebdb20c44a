"""Web archives in the older ARC format, converted to WARC, and WARC archives read.

An ARC file starts with a record about itself, which says by which version's fields all header lines go. Each
record is a header line and as many bytes as its last field declares. The converter makes the WARC records that
say the same: identifiers from the record's place, times, types and digests. Payloads that repeat are stored once,
and the other records revisit the first.

Spark reads and writes the archives as compressed text files. Such a file is read from start to end by one task,
which never holds more than one record and a batch of lines.
"""

from __future__ import annotations

import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.words import small_batches

#: Fields of a header line by version. The last one is always the length.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
#: Tasks over which the records of one payload are spread.
SPREAD = 64

_ARC_RECORD = {"id": "string", "type": "string", "uri": "string", "date": "string", "ip": "string", "content_type": "string",
               "file_id": "string", "head": "binary", "payload": "binary", "n_bytes": "long", "digest": "string",
               "truncated": "boolean"}
_WARC_RECORD = {"id": "string", "type": "string", "uri": "string", "date": "string", "refers_to": "string",
                "refers_to_uri": "string", "digest": "string", "http_headers": "map<string, string>", "payload": "binary",
                "n_bytes": "long", "sound": "boolean"}
_KINDS = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(),
          "map<string, string>": pa.map_(pa.string(), pa.string())}


class ArchiveFile:
    """Reads lines and numbers of bytes from a file whose lines are given without their line feeds."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.left, self.offset = lines, None, 0

    def _next(self) -> bytes | None:
        line, self.left = self.left, None
        return next(self.lines, None) if line is None else line

    def line(self) -> bytes | None:
        """The next line, or what is left of one; None at the end."""
        line = self._next()
        self.offset += 0 if line is None else len(line) + 1
        return line

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer at the end of the file."""
        parts, missing = [], size
        while missing and (line := self._next()) is not None:
            if len(line) >= missing:
                self.left, line = line[missing:], line[:missing]
            else:
                line += b"\n"
            parts.append(line)
            missing -= len(line)
        self.offset += size - missing
        return b"".join(parts)


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return b32encode(sha1(payload).digest()).decode()


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with its blank line, and its payload; a block without a head is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def _arc_header(line: bytes, fields: list[str]) -> dict[str, bytes] | None:
    """The fields of a header line, None if it isn't one; only the first field may hold spaces."""
    values = line.rstrip(b"\r").rsplit(b" ", len(fields) - 1)
    return dict(zip(fields, values)) if len(values) == len(fields) and values[-1].isdigit() else None


def _iso_date(digits: bytes) -> str:
    """``YYYYMMDDhhmmss`` as an ISO time; what is missing at the end is taken as the start of the year, month or day."""
    date = digits.decode() if digits.isdigit() else ""
    date = (date + "19700101000000"[len(date):])[:14]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"


def arc_records(file: ArchiveFile, name: str) -> Iterator[dict]:
    """The records of one ARC file in WARC's terms. Lines between records that are no header lines are passed over."""
    fields, file_id = ARC_FIELDS[1], None
    while True:
        start, line = file.offset, file.line()
        if line is None:
            return
        about_file = line.startswith(b"filedesc://")
        header = about_file and _arc_header(line, ARC_FIELDS[2]) or _arc_header(line, ARC_FIELDS[1] if about_file else fields)
        if header is None:
            continue
        size, uri = int(header["Archive-length"]), _text(header["URL"])
        block = file.take(size)
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>"
        if about_file:
            version, *_ = block.split(b" ", 1)
            fields, file_id = ARC_FIELDS[2 if version == b"2" else 1], record_id
            kind, head = "warcinfo", b""
            payload = f"format: WARC File Format 1.0\r\nisPartOf: {uri}\r\ndescription: from ARC version {_text(version)}\r\n".encode()
        else:
            head, payload = _split_http(block)
            kind = "response" if head else "resource"
        yield {"id": record_id, "type": kind, "uri": uri, "date": _iso_date(header["Archive-date"]),
               "ip": _text(header["IP-address"]), "content_type": _text(header["Content-type"]), "file_id": file_id,
               "head": head, "payload": payload, "n_bytes": len(payload), "digest": digest_of(payload),
               "truncated": len(block) < size}


def warc_records(file: ArchiveFile, name: str) -> Iterator[dict]:
    """The records of one WARC file. ``sound`` says whether a payload that is stored has its declared digest."""
    while (line := file.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while line := (file.line() or b"").rstrip(b"\r"):
            field, _, value = _text(line).partition(":")
            headers[field.strip().lower()] = value.strip()
        block = file.take(int(headers["content-length"]))
        head, payload = _split_http(block)
        lines = (_text(h).partition(":") for h in head.split(b"\r\n")[1:] if h)
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
        stored = kind != "revisit"
        yield {"id": headers.get("warc-record-id"), "type": kind, "uri": headers.get("warc-target-uri"),
               "date": headers.get("warc-date"), "refers_to": headers.get("warc-refers-to"),
               "refers_to_uri": headers.get("warc-refers-to-target-uri"), "digest": digest or None,
               "http_headers": [(k.strip().lower(), v.strip()) for k, _, v in lines], "payload": payload if stored else None,
               "n_bytes": len(payload) if stored else None, "sound": digest_of(payload) == digest if stored and digest else None}


def _read(spark: SparkSession, path: str, records: Callable, columns: dict[str, str], payloads: bool) -> DataFrame:
    """The records of all archives in a folder; without ``payloads``, that column is null."""
    kind = pa.schema([(name, _KINDS[k]) for name, k in columns.items()])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            if (pa.compute.max(batch["part"]).as_py() or 0) > 0:
                raise ValueError("Spark has split an archive; compress it with gzip, so that one task reads it whole")
            yield from zip(batch["file"].to_pylist(), batch["line"].to_pylist())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for name, own in groupby(lines(batches), key=lambda x: x[0]):
            for record in records(ArchiveFile(line for _, line in own), name):
                if not payloads:
                    record["payload"] = None
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kind)

    small_batches(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                       F.col("value").cast("binary").alias("line")).mapInArrow(
                           read, ", ".join(f"{name} {k}" for name, k in columns.items()))


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the ARC archives in ``path``, with its HTTP ``head``, ``payload`` and ``digest``.

    Records cut off by the end of their file are marked as ``truncated``; empty files have none.
    """
    return _read(spark, path, arc_records, _ARC_RECORD, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC archives in ``path``; revisits have the digest of the payload but not the payload."""
    return _read(spark, path, warc_records, _WARC_RECORD, payloads)


def _warc_text(record: Callable[[str], Column]) -> Column:
    """A whole WARC record but for the two line ends that close it."""
    revisit = record("first_id").isNotNull()
    kind = F.when(revisit, "revisit").otherwise(record("type"))
    block_type = (F.when(record("type") == "response", "application/http; msgtype=response")
                  .when(record("type") == "warcinfo", "application/warc-fields").otherwise(record("content_type")))
    size = F.octet_length(record("head")) + F.when(revisit, 0).otherwise(record("n_bytes"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    about_page = record("type") != "warcinfo"
    return F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", kind), field("WARC-Record-ID", record("id")), field("WARC-Date", record("date")),
        field("WARC-Target-URI", F.when(about_page, record("uri"))), field("WARC-IP-Address", F.when(about_page, record("ip"))),
        field("WARC-Warcinfo-ID", F.when(about_page, record("file_id"))),
        field("WARC-Payload-Digest", F.when(about_page, F.concat(F.lit("sha1:"), record("digest")))),
        field("WARC-Truncated", F.when(record("truncated"), "unspecified")),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("WARC-Refers-To", record("first_id")), field("WARC-Refers-To-Target-URI", record("first_uri")),
        field("WARC-Refers-To-Date", record("first_date")), field("Content-Type", block_type), field("Content-Length", size),
        F.lit("\r\n"), record("head").cast("string"), F.when(revisit, "").otherwise(record("payload").cast("string")))


def convert_arc(spark: SparkSession, source: str, target: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write the ARC archives in ``source`` as WARC archives to the new folder ``target``.

    Of responses with equal payloads of ``least_bytes`` or more, the first in ``order`` (a column over those of
    ``read_arc``; by default the time) keeps the payload and the others revisit it; ties go to the smaller URI, then
    record id. Without records, the archives are empty.
    """
    order = F.col("date") if order is None else order
    shared = (F.col("type") == "response") & (F.col("n_bytes") >= least_bytes)
    first = F.min(F.struct(order.alias("place"), "uri", "id", "date")).alias("first")
    firsts = (read_arc(spark, source, payloads=False).where(shared).groupBy("digest").agg(first, F.count("*").alias("n"))
              .where("n > 1").select("digest", F.col("first.id").alias("first_id"), F.col("first.uri").alias("first_uri"),
                                     F.col("first.date").alias("first_date"))
              # A payload may have very many records, so each of them looks in one of several places.
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    records = read_arc(spark, source).withColumn("place", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    found = records.join(firsts.hint("shuffle_hash"), ["digest", "place"], "left")
    revisits = shared & (F.col("first_id") != F.col("id"))
    found = found.select(*records.columns, *(F.when(revisits, F.col(c)).alias(c) for c in ("first_id", "first_uri", "first_date")))
    found.select(_warc_text(F.col).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)
