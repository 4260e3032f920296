"""Writing and reading WARC archives, with segmented records, chunked bodies and revisits.

Archives are written and read by Spark's own text files, cut at the blank line that ends every
record, so they can lie in any store that Spark reaches, and no task holds more than its current
record. They are compressed with gzip, which Spark reads as one stream per file; records
thus arrive in order. A block that holds blank lines itself is joined again by its Content-Length,
which also tells whether a line end before the blank line belongs to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.llm.columns import id_key, numbered_copies, packed, text_or_empty
from syncledger.llm.text_arrays import slices
from syncledger.session import stored

END = b"\r\n\r\n"
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
RECORD_FIELDS = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
                 "segment_origin string, segment_number int, total_length long, block binary")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%X\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def from_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("chunked body ends before its last chunk")
        size, at = int(body[at:line].split(b";")[0], 16), line + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("chunk is not as long as it says")
        parts.append(body[at:at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(END)
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return from_chunks(body) if b"chunked" in fields.get(b"transfer-encoding", b"") else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def capture_records(record_id: str, uri: str, digest: str, refers_to: str | None, payload: bytes, date: str) -> Iterator[bytes]:
    """The record of one capture, followed by continuation records if its block is long."""
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    block = HTTP_HEAD + (b"\r\n" if refers_to else b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload))
    segments = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None
    yield _record({"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", **common,
                   "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Profile": profile,
                   "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
                   "WARC-Segment-Number": 1 if len(segments) > 1 else None,
                   "Content-Type": "application/http;msgtype=response"}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", **common,
                       "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, segment)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    The payload is the html in UTF-8, NULL as empty. Of rows with equal payloads the one with the
    smallest page_id is a response, NULL ids last, and the others are revisits that refer to it. Of rows that
    repeat page_id and payload one counts as the first. An empty table writes no records.
    """
    html = text_or_empty("row.html")
    rows = packed(pages).select(F.col("row.page_id").alias("page_id"), F.regexp_replace(text_or_empty("row.url"), "[\r\n]", "").alias("url"),
                                html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), id_key("row.page_id").alias("page_key"))
    captures = rows.select("digest", "page_key", "page_id").distinct()
    firsts = captures.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    plan = stored(captures.join(firsts, "digest").select("digest", "page_key", "first_id"), "capture-plan")
    numbered = numbered_copies(rows.join(plan, ["digest", "page_key"]), "digest", "page_key")
    name = lambda page, copy: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(":"), copy.cast("string"))
    first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)
    captures = numbered.select(name(F.col("page_id"), F.col("copy")).alias("record_id"), "url", "digest",
                               F.when(~first, name(F.col("first_id"), F.lit(1))).alias("refers_to"),
                               F.when(first, F.col("html")).otherwise("").cast("binary").alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload"):
                records = []
                for record_id, url, digest, refers_to, payload in zip(*(c.to_pylist() for c in part.columns)):
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    records += capture_records(record_id, url, digest, refers_to, payload, date)
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    (captures.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(folder))


def parse_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Records from (file, bytes between blank lines) in order of the files, as RECORD_FIELDS."""
    rest = None
    while piece := rest or next(pieces, None):
        (file, head), rest = piece, None
        if not head.startswith(b"WARC/"):
            raise ValueError(f"{file}: a record does not begin where the last one ends")
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)}
        length, parts, size = int(fields["content-length"]), [], -len(END)
        while size < length:
            of, part = next(pieces, (None, b""))
            if of != file:
                raise ValueError(f"{file}: the last record is cut off")
            if parts and size == length - 2 and part.startswith(b"\r\n"):
                # The block ends in a line end, so the cut came two bytes early and the next piece begins with the other two.
                parts[-1] += b"\r\n"
                size, rest = length, (file, part[2:]) if len(part) > 2 else None
                break
            parts.append(part)
            size += len(part) + len(END)
        if size != length:
            raise ValueError(f"{file}: a record is longer than its Content-Length")
        bare = lambda key: fields[key].strip("<>") if key in fields else None
        number = lambda key: int(fields[key]) if key in fields else None
        yield (bare("warc-record-id"), fields.get("warc-type"), bare("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               bare("warc-refers-to"), bare("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"), END.join(parts))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzipped archives in ``folder``, segments apart."""
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORD_FIELDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file, value) for b in batches for file, value in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        rows, size = [], 0
        for record in parse_records(pieces):
            rows.append(record)
            size += len(record[-1])
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    pieces = spark.read.option("lineSep", END.decode()).text(folder).select("_metadata.file_path", F.col("value").cast("binary"))
    return pieces.mapInArrow(run, RECORD_FIELDS)


def joined_segments(records: DataFrame) -> DataFrame:
    """``records`` with continuation records joined to the record they continue.

    Segments are grouped by the record they originate from and put in order of their numbers. A missing
    segment or a block that is not as long as the last segment says is an error.
    """
    whole = records.filter("segment_number is null")
    parts = records.filter("segment_number is not null").withColumn("origin", F.coalesce("segment_origin", "record_id"))
    part = F.struct("segment_number", "block")
    first = lambda c: F.max(F.when(F.col("segment_number") == 1, F.col(c))).alias(c)
    kept = ["record_type", "target_uri", "payload_digest", "refers_to"]
    groups = parts.groupBy("origin").agg(*map(first, kept), F.max("total_length").alias("total_length"), F.sort_array(F.collect_list(part)).alias("parts"))
    block = F.aggregate("parts", F.lit(b"").cast("binary"), lambda all_, p: F.concat(all_, p["block"]))
    complete = (F.octet_length("block") == F.col("total_length")) & (F.element_at("parts", -1)["segment_number"] == F.size("parts"))
    joined = groups.withColumn("block", block).select(
        F.col("origin").alias("record_id"), *kept, F.when(complete, F.col("block")).otherwise(
            F.raise_error(F.concat(F.lit("segments are missing from "), F.col("origin"))).cast("binary")).alias("block"))
    return whole.select(joined.columns).unionByName(joined)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in ``folder``: record_id, record_type, target_uri, refers_to, payload_digest, payload.

    The payload of a response is free of segments and transfer framing, and must have the digest that its record
    states. A revisit has the digest of the payload it refers to and no payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, digest, block in zip(*(batch.column(c).to_pylist() for c in ("record_type", "payload_digest", "block"))):
                payloads.append(http_payload(block) if kind == "response" else None)
                if payloads[-1] is not None and digest not in (None, payload_digest(payloads[-1])):
                    raise ValueError("a payload does not have the digest that its record states")
            rest = batch.drop_columns(["block"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(payloads, pa.binary())], [*rest.schema.names, "payload"])

    captures = joined_segments(read_records(spark, folder)).filter(F.col("record_type").isin("response", "revisit"))
    return captures.mapInArrow(run, "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload binary")


def payload_sizes(captures: DataFrame) -> DataFrame:
    """Every capture with the size of its full payload, for revisits that of the response they refer to."""
    slim = stored(captures.select("record_id", "record_type", "payload_digest", "refers_to", F.octet_length("payload").cast("long").alias("bytes")), "captures")
    responses = slim.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("bytes").alias("first_bytes"))
    return slim.join(responses, "refers_to", "left").withColumn("payload_bytes", F.coalesce("bytes", "first_bytes")).drop("bytes", "first_bytes")
