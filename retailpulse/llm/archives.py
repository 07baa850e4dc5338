"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a version block, whose second line names the version and whose third
names the fields of the header lines: five in version 1, ten in version 2.  Every record is such a
line, followed by as many bytes as it declares.  The converter reads records by these lengths and
writes WARC records with the same content, an identifier made from what the record says (so that
a repeated conversion gives the same one), the date in the WARC form, a type, and digests of
block and payload.

A record whose payload equals an earlier one's, and has ``least_bytes`` or more, becomes a revisit:
it keeps its HTTP header and names the record that it repeats.

Edge cases: a record cut short by the end of its file is kept as far as it goes; NULL or empty files
have no records; a file whose lines can't be read raises ``ValueError`` with its name; records
that are equal in everything are told apart by their place in the file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored

RECORDS = (
    "record_id string, uri string, ip string, date string, content_type string, header binary,"
    " payload binary, payload_bytes long, payload_digest string"
)
_V1 = ("url", "ip-address", "archive-date", "content-type", "archive-length")
_V2 = (*_V1[:4], "result-code", "checksum", "location", "offset", "filename", "archive-length")
_VERSION = b"WARC/1.1\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file after its version block, as their header fields and ``block``."""
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line.strip():
            at += len(line) + 1 if end < 0 else end + 1 - at
            continue
        parts = line.decode("utf-8", "surrogateescape").split(" ")
        start = end + 1 if end >= 0 else len(content)
        if not parts[-1].isdigit():
            raise ValueError(f"{name}: no record length at byte {at}")
        block = content[start : start + int(parts[-1])]
        if fields is None:
            version = block.split(b"\n", 1)[0].split(b" ")[0]
            if not parts[0].startswith("filedesc:") or version not in (b"1", b"2"):
                raise ValueError(f"{name}: not an ARC file of version 1 or 2")
            fields = _V1 if version == b"1" else _V2
        else:
            # a URL may hold spaces; the other fields do not
            split = len(parts) - len(fields) + 1
            yield dict(zip(fields, [" ".join(parts[:split]), *parts[split:]])) | {"block": block, "place": at}
        at = start + len(block)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """(header with its blank line, payload); a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(block.find(mark), len(mark)) for mark in (b"\r\n\r\n", b"\n\n")]
    found = min(((at + size) for at, size in ends if at >= 0), default=len(block))
    return block[:found], block[found:]


def _date(text: str) -> str:
    digits = (text + "00000101000000"[len(text) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def convert(files: DataFrame) -> DataFrame:
    """The records of ARC files (``path``, ``content``, as Spark's ``binaryFile`` reads them), with
    WARC identifiers, dates and payload digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in RECORDS.split(", ")])
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for record in arc_records(name.as_py(), content.as_py() or b""):
                    header, payload = http_parts(record["block"])
                    digest = hashlib.sha256(payload).hexdigest()
                    named = f"{record['url']} {record['archive-date']} {name} {record['place']} {digest}"
                    rows.append(
                        {
                            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, named.encode('utf-8', 'replace').decode())}",
                            "uri": record["url"].encode("utf-8", "replace").decode(),
                            "ip": record["ip-address"],
                            "date": _date(record["archive-date"]),
                            "content_type": record["content-type"],
                            "header": header,
                            "payload": payload,
                            "payload_bytes": len(payload),
                            "payload_digest": digest,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(read, RECORDS)


_ARROW = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def with_revisits(records: DataFrame, rank: Column, least_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: for a record whose payload another one of a smaller ``rank`` has too, the
    ``record_id`` of the first; else NULL."""
    ranked = records.withColumn("rank", rank)
    first = ranked.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    first = first.agg(F.min(F.struct("rank", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select("payload_digest", "payload_bytes", F.col("first.record_id").alias("first_id"))
    joined = ranked.join(first, ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))).drop("rank", "first_id")


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")).cast("binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as WARC files, one per partition, compressed as a whole.

    Spark's text writer ends every line with the two line breaks that end a WARC record, so each
    record is one line to it and reaches any store that Spark can write to.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("header")).otherwise(F.concat("header", "payload"))
    http = F.octet_length("header") > 0
    head = F.concat(
        F.lit(_VERSION.decode()).cast("binary"),
        _line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        _line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-IP-Address", F.nullif("ip", F.lit("0.0.0.0"))),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, _REVISIT)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("block"), 256))),
        _line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n").cast("binary"),
    )
    rows = records.withColumn("block", block).select(F.concat(head, "block").cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if not content.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"{name}: no WARC record at byte {at}")
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {key.lower(): value for key, _, value in (line.partition(": ") for line in lines)}
        start = end + 4
        size = int(fields["content-length"])
        yield fields, content[start : start + size]
        at = start + size + 4


WARC_RECORDS = (
    "record_id string, record_type string, uri string, date string, refers_to string, header binary,"
    " payload_bytes long, payload_digest string"
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: identifiers, types, HTTP headers, and size and sha256 digest of the
    payload, both worked out from its bytes.  A revisit has those of the record that it repeats."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        schema = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in WARC_RECORDS.split(", ")])
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    whole = []
                    while data:  # one member for the file, or one for each record
                        member = zlib.decompressobj(31)
                        whole.append(member.decompress(data))
                        data = member.unused_data
                    data = b"".join(whole)
                rows = []
                for fields, block in warc_records(name.as_py(), data):
                    header, payload = http_parts(block)
                    repeated = fields["warc-type"] == "revisit"
                    rows.append(
                        {
                            "record_id": fields["warc-record-id"].strip("<>"),
                            "record_type": fields["warc-type"],
                            "uri": fields.get("warc-target-uri"),
                            "date": fields.get("warc-date"),
                            "refers_to": fields["warc-refers-to"].strip("<>") if repeated else None,
                            "header": header,
                            "payload_bytes": None if repeated else len(payload),
                            "payload_digest": None if repeated else hashlib.sha256(payload).hexdigest(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = stored(files.mapInArrow(read, WARC_RECORDS), "warc_records")
    named = records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("record_id")).distinct()
    full = records.join(named, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")
    )
    return records.join(full, "refers_to", "left").select(
        "record_id",
        "record_type",
        "uri",
        "date",
        "refers_to",
        "header",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "full_digest").alias("payload_digest"),
    )
