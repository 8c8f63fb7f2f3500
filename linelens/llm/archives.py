"""Legacy web archives (ARC) converted to WARC, and both formats read.

An ARC file starts with a version block that names the fields of its header
lines; each record is one such line and as many bytes as it declares. The
converter turns every record into a WARC record with an identifier, date, type
and payload digest made from what the ARC record says. A payload that another
record has already is written as a revisit of that record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookups import sized
from ..session import reliable_checkpoint

# Payloads below this size are always stored; a revisit would save nothing.
MIN_REVISIT_BYTES = 100
# Bytes of records that a task hands on at once.
BATCH_BYTES = 4 << 20
# Bytes of an archive file that are unpacked at once.
PIECE_BYTES = 16 << 10

RECORD_END = "\r\n\r\n"


def _unpacked(data: bytes) -> memoryview:
    """Content of an archive file, with all gzip members joined."""
    if data[:2] != b"\x1f\x8b":
        return memoryview(data)
    view, at, out = memoryview(data), 0, []
    while at < len(view):
        member = zlib.decompressobj(31)
        while not member.eof:
            if at >= len(view):
                raise ValueError("a gzip member of an archive is cut off")
            # Fixed pieces, as a member's end is known only once it is reached.
            piece = view[at : at + PIECE_BYTES]
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return memoryview(b"".join(out))


def _line(data: memoryview, at: int) -> tuple[bytes, int]:
    """The line at a position without its line feed, and where the next begins."""
    step = 1024
    while True:
        piece = bytes(data[at : at + step])
        end = piece.find(b"\n")
        if end >= 0:
            return piece[:end].rstrip(b"\r"), at + end + 1
        if at + step >= len(data):
            return piece, len(data)
        step *= 8


def arc_records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields by lower-case name, and content, of each ARC record.

    The version block's last line names the fields: five in version 1, ten in
    version 2. All fields but the URL are free of blanks, so they are taken
    from the end of the line.
    """
    fields: list[str] = []
    at = 0
    while at < len(data):
        line, after = _line(data, at)
        if not line.strip():  # records are set apart by empty lines
            at = after
            continue
        is_version = line.startswith(b"filedesc:")
        values = line.decode("utf-8", "replace").rsplit(" ", (len(fields) or 5) - 1) if not is_version else line.decode("utf-8", "replace").split(" ")
        if not values[-1].isdigit() or after + int(values[-1]) > len(data):
            raise ValueError(f"no valid ARC header at byte {at}: {line[:80]!r}")
        content = data[after : after + int(values[-1])]
        at = after + len(content)
        if is_version:
            fields = bytes(content).decode("utf-8", "replace").strip().splitlines()[-1].lower().split(" ")
        else:
            yield dict(zip(fields, values)), content


def _http_parts(content: memoryview) -> tuple[bytes, memoryview]:
    """Status line with headers, their blank line included, and payload."""
    if bytes(content[:5]) != b"HTTP/":
        return b"", content
    step = 4096
    while True:
        head = bytes(content[:step])
        end = head.find(b"\r\n\r\n")
        if end >= 0:
            return head[: end + 4], content[end + 4 :]
        if step >= len(content):
            return b"", content
        step *= 8


def _header(head: bytes, name: str) -> str | None:
    for line in head.decode("latin-1").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def _batches(rows: Iterator[tuple], schema: pa.Schema, weight: int | None) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few thousand, or of BATCH_BYTES in column ``weight``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight]) if weight is not None else 0
        if size > BATCH_BYTES or len(held) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_CAPTURE = pa.schema([("record_id", pa.string()), ("order", pa.int64()), ("digest", pa.string()), ("n_bytes", pa.int64())])
_CAPTURE_SQL = "record_id string, `order` long, digest string, n_bytes long"


def _captures(files: DataFrame, order_header: str, with_record: bool) -> DataFrame:
    """One row per ARC record: identifier, order, payload digest and length,
    and if wanted the WARC header lines, HTTP head and payload."""
    schema, sql = _CAPTURE, _CAPTURE_SQL
    if with_record:
        schema = schema.append(pa.field("fields", pa.string())).append(pa.field("head", pa.binary())).append(pa.field("payload", pa.binary()))
        sql += ", fields string, head binary, payload binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, data in zip(batch.column(0), batch.column(1)):
                    name = path.as_py().rsplit("/", 1)[-1]
                    for k, (header, content) in enumerate(arc_records(_unpacked(data.as_py()))):
                        head, payload = _http_parts(content)
                        digest = hashlib.sha256(payload).hexdigest()
                        url, date = header.get("url", ""), header.get("archive-date", "").ljust(14, "0")
                        identity = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {k} {url} {date} {digest}')}"
                        order = _header(head, order_header)
                        row = (identity, int(order) if order and order.lstrip("-").isdigit() else None, digest, len(payload))
                        if with_record:
                            at = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
                            lines = [f"WARC-Date: {at}", f"WARC-Target-URI: {url}", f"WARC-IP-Address: {header.get('ip-address', '')}"]
                            row += ("\r\n".join(lines), head, bytes(payload))
                        yield row

        yield from _batches(rows(), schema, 6 if with_record else None)

    return files.select("path", "content").mapInArrow(parse, sql)


def convert_archives(
    spark: SparkSession, arc_path: str, warc_path: str, order_header: str = "X-Capture-Order", min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write the records of all ARC files below ``arc_path`` as gzipped WARC
    files into the new folder ``warc_path``.

    Of records with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest ``order_header`` value in its HTTP head stays a
    response (records without that header come last, then by identifier);
    the others become revisits that refer to it. Records without an HTTP head
    become resources. A header line that doesn't fit its file raises an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(arc_path)
    captures = _captures(files, order_header, with_record=False).where(F.col("n_bytes") >= min_revisit_bytes)
    rank = F.struct(F.coalesce("order", F.lit(2**63 - 1)).alias("order"), F.col("record_id").alias("refers_to"))
    repeated = captures.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated = reliable_checkpoint(repeated.select("digest", "first.refers_to"))

    records = _captures(files, order_header, with_record=True)
    joined = records.join(sized(repeated), "digest", "left")
    again = (F.col("n_bytes") >= min_revisit_bytes) & F.coalesce(F.col("refers_to") != F.col("record_id"), F.lit(False))
    head, http = F.col("head").cast("string"), F.length("head") > 0
    length = F.octet_length("head") + F.when(again, 0).otherwise(F.octet_length("payload"))
    profile = F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <"), "refers_to", F.lit(">")
    )
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").when(http, "response").otherwise("resource"),
        F.lit("\r\nWARC-Record-ID: <"),
        "record_id",
        F.lit(">\r\n"),
        "fields",
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        "digest",
        F.when(again, profile).otherwise(""),
        F.lit("\r\nContent-Type: "),
        F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream"),
        F.lit("\r\nContent-Length: "),
        length.cast("string"),
        F.lit("\r\n\r\n"),
        head,
        F.when(again, "").otherwise(F.col("payload").cast("string")),
    )
    # The line separator is the two line ends that close a WARC record.
    joined.select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)


def warc_records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields by lower-case name, and content, of each WARC record."""
    at = 0
    while at < len(data):
        line, at = _line(data, at)
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}: {line[:80]!r}")
        fields = {}
        while True:
            line, at = _line(data, at)
            if not line:
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        yield fields, data[at : at + size]
        at += size


def read_archives(spark: SparkSession, warc_path: str, order_header: str = "X-Capture-Order") -> DataFrame:
    """One row per record of all WARC files below ``warc_path``: record_id,
    record_type, url, captured_at, order, payload_digest (SHA-256),
    payload_bytes, refers_to (record_id).

    The digest of a stored payload is computed from its bytes and must agree
    with the record's; a revisit's digest and length are those it states.
    """
    names = ["record_id", "record_type", "url", "captured_at", "order", "payload_digest", "payload_bytes", "refers_to"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int64(), pa.string()]
    schema = pa.schema(list(zip(names, kinds)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for data in batch.column(0):
                    for fields, content in warc_records(_unpacked(data.as_py())):
                        head, payload = _http_parts(content)
                        digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), len(payload)
                        if fields["warc-type"] == "revisit":
                            size = int(_header(head, "Content-Length") or 0)
                        elif hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                        order, refers = _header(head, order_header), fields.get("warc-refers-to")
                        yield (
                            fields["warc-record-id"].strip("<>"),
                            fields["warc-type"],
                            fields["warc-target-uri"],
                            fields["warc-date"],
                            int(order) if order and order.lstrip("-").isdigit() else None,
                            digest,
                            size,
                            refers and refers.strip("<>"),
                        )

        yield from _batches(rows(), schema, None)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(warc_path)
    sql = ", ".join(f"`{n}` {'long' if k == pa.int64() else 'string'}" for n, k in zip(names, kinds))
    return files.select("content").mapInArrow(parse, sql)


def capture_report(spark: SparkSession, warc_path: str, key: str = "page_id") -> DataFrame:
    """What archives hold of each capture, under the number in its HTTP head:
    key, payload_bytes, payload_digest, record_type, refers_to (a key)."""
    records = reliable_checkpoint(read_archives(spark, warc_path))
    revisited = records.where(F.col("refers_to").isNotNull()).select(F.col("refers_to").alias("record_id")).distinct()
    first = reliable_checkpoint(records.join(revisited, "record_id").select(F.col("record_id").alias("refers_to"), F.col("order").alias("_first")))
    return records.join(sized(first), "refers_to", "left").select(
        F.col("order").alias(key), "payload_bytes", "payload_digest", "record_type", F.col("_first").alias("refers_to")
    )
