"""Writing pages to WARC archives and reading them back.

Long payloads are written as segments: a first record and continuations that name its id.
Reading puts each payload together again, checks its length, and takes off the chunked
transfer framing. Pages that repeat another page's payload are written as revisits of it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.saved import saved

SEGMENT_BYTES = 256 << 10
CHUNK_BYTES = 16 << 10
# Records in an archive file: a file is read whole, so this bounds what a task holds.
FILE_RECORDS = 2_000
_END = "\r\n\r\n"
HTTP = "application/http;msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id bigint, copy bigint, record_type string, refers_to bigint, digest string, payload_bytes bigint, "
           "segment bigint, total bigint, block binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page: int, copy: int = 0) -> str:
    return f"<urn:page:{page}:{copy}>"


def _fields(lines: dict) -> str:
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None) + "\r\n"


def _one_line(url: str | None) -> str | None:
    return "".join(url.split()) if url else None


def _records(page: int, copy: int, url: str | None, payload: bytes, revisit: int | None, digest: str, segment_bytes: int, date: str) -> list[str]:
    """The records of one row, each without the blank lines that end it.

    ``copy`` tells rows with the same page apart, so that segments only meet their own.
    """
    own = _urn(page, copy)
    uri = {"WARC-Date": date, "WARC-Target-URI": _one_line(url) or own[1:-1]}
    common = {"WARC-Record-ID": own, **uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit is not None:
        block = f"HTTP/1.1 200 OK\r\nX-Payload-Length: {len(payload)}\r\n\r\n"
        return [_fields({"WARC-Type": "revisit", **common, "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _urn(revisit), "Content-Type": HTTP, "Content-Length": len(block)}) + block]
    framed, start = [b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"], 0
    while start < len(payload):
        stop = _whole_characters(payload, start + CHUNK_BYTES)
        framed.append(b"%x\r\n%s\r\n" % (stop - start, payload[start:stop]))
        start = stop
    block, start, out = b"".join([*framed, b"0\r\n\r\n"]), 0, []
    while start < len(block):
        stop = _whole_characters(block, start + segment_bytes)
        several, last = start > 0 or stop < len(block), stop >= len(block)
        head = {"WARC-Type": "response", **common, "Content-Type": HTTP} if not start else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{len(out) + 1}>", **uri, "WARC-Segment-Origin-ID": own}
        if several:
            head["WARC-Segment-Number"] = len(out) + 1
            head["WARC-Segment-Total-Length"] = len(block) if last else None
        out.append(_fields({**head, "Content-Length": min(stop, len(block)) - start}) + block[start:stop].decode())
        start = stop
    return out


def _whole_characters(data: bytes, stop: int) -> int:
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop -= 1
    return min(stop, len(data))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, file_records: int = FILE_RECORDS,
                   date: dt.datetime | None = None) -> None:
    """Write a WARC record per page into gzip files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest id
    is written as a response and the others as revisits of it. A null text is an empty payload.
    Ids must be whole numbers; rows without an id cannot be named and are refused. Repeated rows are
    written, and read back, as often as they occur, and an empty table gives no records. All records
    carry the same ``date``, in UTC, by default that of the call.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.sha1(F.col("text").cast("binary"))
    long_enough = source.filter(F.octet_length("text") >= min_revisit_bytes).select(digest.alias("digest"), "page")
    repeated = long_enough.groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeated = saved(repeated, "repeated")
    revisits = saved(long_enough.join(repeated, "digest").filter("page < first").select("page", "first").distinct(), "revisits")

    @F.arrow_udf("array<string>")
    def recorded(page: pa.Array, copy: pa.Array, url: pa.Array, text: pa.Array, first: pa.Array) -> pa.Array:
        out = []
        for p, c, u, t, f in zip(page, copy, url, text, first):
            payload = t.as_py().encode()
            out.append(_records(p.as_py(), c.as_py(), u.as_py(), payload, f.as_py(), payload_digest(payload), segment_bytes, stamp))
        return pa.array(out, pa.list_(pa.string()))

    twice = saved(source.groupBy("page").agg(F.count("*").alias("n")).filter("n > 1").select("page"), "repeated_pages")
    copy = F.row_number().over(Window.partitionBy("page").orderBy("url", "text")) - 1
    numbered = source.join(twice, "page", "left_anti").withColumn("copy", F.lit(0)).unionByName(
        source.join(twice, "page", "left_semi").withColumn("copy", copy)).join(revisits, "page", "left")
    records = numbered.select(F.explode(recorded("page", "copy", "url", "text", "first")).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)


def _parse(archive: bytes):
    """Records of an archive, by their stated lengths."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split("\r\n")[1:])
        start = head + 4
        stop = start + int(fields["Content-Length"])
        if archive[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is longer than it says")
        yield fields, archive[start:stop]
        at = stop + 4


def _numbers(urn: str) -> list[int]:
    """Page and copy of a record id."""
    return [int(part) for part in urn.strip("<>").split(":")[2:4]]


def _read_files(batches):
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in _parse(zlib.decompress(content.as_py(), 47)):
                revisit = fields["WARC-Type"] == "revisit"
                page, copy = _numbers(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))
                rows.append({
                    "page_id": page, "copy": copy,
                    "record_type": fields["WARC-Type"], "refers_to": _numbers(fields["WARC-Refers-To"])[0] if revisit else None,
                    "digest": fields.get("WARC-Payload-Digest", "")[5:],
                    "payload_bytes": int(block.split(b"X-Payload-Length: ")[1].split(b"\r\n")[0]) if revisit else None,
                    "segment": int(fields.get("WARC-Segment-Number", 0)),
                    "total": int(fields.get("WARC-Segment-Total-Length", 0)) or None, "block": block})
                if len(rows) >= 200:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([("page_id", pa.int64()), ("copy", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary())])


def decode_chunks(block: bytes) -> bytes:
    """Payload of an HTTP message with chunked transfer framing."""
    at, parts = block.index(b"\r\n\r\n") + 4, []
    while True:
        line = block.index(b"\r\n", at)
        size = int(block[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(block[line + 2:line + 2 + size])
        at = line + 4 + size


def read_archives(spark, path: str) -> DataFrame:
    """One row per page: ``page_id, record_type, refers_to, payload, payload_bytes,
    payload_digest``. The payload of a revisit is null. A payload whose segments are incomplete
    or whose digest is wrong is an error."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    records = files.mapInArrow(_read_files, _RECORD)
    whole = records.filter("segment = 0")
    parts = records.filter("segment > 0").groupBy("page_id", "copy").agg(
        F.min(F.when(F.col("segment") == 1, F.col("digest"))).alias("digest"), F.max("total").alias("total"),
        F.transform(F.sort_array(F.collect_list(F.struct("segment", "block"))), lambda s: s["block"]).alias("blocks")).drop("copy")

    @F.arrow_udf("binary")
    def decoded(blocks: pa.Array, total: pa.Array, digest: pa.Array) -> pa.Array:
        out = []
        for pieces, length, stated in zip(blocks.to_pylist(), total.to_pylist(), digest.to_pylist()):
            block = b"".join(pieces)
            if length is not None and len(block) != length:
                raise ValueError(f"{len(block)} bytes of segments instead of {length}")
            payload = decode_chunks(block)
            if payload_digest(payload) != stated:
                raise ValueError(f"payload does not have the digest {stated}")
            out.append(payload)
        return pa.array(out, pa.binary())

    revisits = whole.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to", F.lit(None).cast("binary").alias("payload"), "payload_bytes", F.col("digest").alias("payload_digest"))
    single = whole.filter("record_type = 'response'").select("page_id", "digest", "total", F.array("block").alias("blocks"))
    responses = single.unionByName(parts).select("page_id", decoded("blocks", "total", "digest").alias("payload"), "digest")
    return responses.select("page_id", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to"), "payload",
                            F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.col("digest").alias("payload_digest")).unionByName(revisits)
