"""Write web pages to WARC files and read such files back, damaged ones included.

Files hold one gzip member for each record.  Pages with equal payloads are
stored once; the others become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.llm.tables import written

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
FEED = 1 << 16
NEXT_VERSION = re.compile(re.escape(VERSION))
NEXT = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit record without the payload when ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z", least_payload: int = 0, records_per_file: int = 5000) -> None:
    """Write one record for each page, with its HTML in UTF-8 as payload (null: empty).

    Of pages with equal payloads of at least ``least_payload`` bytes, the one
    with the largest id is stored and the others revisit it.  Rows that share
    an id and payload each get a record.  Spark's text writer commits the
    files, so retried tasks leave no double records.
    """
    rows = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_payload, F.sha1("payload")))
    stored = written(rows.groupBy("digest").agg(F.max("page").alias("stored"), F.min("page").alias("least")).where("stored != least and digest is not null").select(F.col("digest").alias("same"), "stored"), "stored-payloads")
    linked = rows.join(stored, F.col("digest") == F.col("same"), "left").select("page", "url", "payload", F.when(F.col("stored") != F.col("page"), F.col("stored")).alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                out = []
                for row in zip(*(c.to_pylist() for c in batch.slice(begin, 500).columns), strict=True):
                    member = gzip.compress(record(*row, date), 4, mtime=0)
                    # A member ends with its length, whose last byte is 0 below 16 MB; an empty member ends so, too.
                    # The text writer puts that byte back as its line end.
                    out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    lines = linked.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).option("compression", "none").text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends, and its damage, up to which the content then goes."""
    stream, parts, fed, step, damage = zlib.decompressobj(31), [], at, FEED, None
    while not stream.eof and fed < len(data):
        before = stream.copy()
        try:
            parts.append(stream.decompress(data[fed : fed + step]))
            fed += step
        except zlib.error as e:
            # the failed call gives nothing back, so smaller steps lead up to the damage
            damage = f"gzip: {e}"
            if step == 1:
                break
            stream, step = before, step // 16
    if not stream.eof:
        damage = damage or "gzip: member is cut off"
    return b"".join(parts), min(fed, len(data)) - len(stream.unused_data), damage


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """Like ``_inflate``, but a damaged member ends with its last valid record; raises ``ValueError`` when it has none.

    A single record that fills a damaged member is the damaged one.
    """
    content, end, damage = _inflate(data, at)
    if damage:
        valid = [(start, stop) for start, stop, fields, _ in salvage(content, packed=False) if fields]
        if not valid or valid == [(0, len(content))]:
            raise ValueError(damage)
        content = content[: valid[-1][1]]
        # The decoder may have run on into the next member, so the end is sought anew.
        # It stops before the record's closing line ends, as it looks ahead.
        stream = zlib.decompressobj(31)
        stream.decompress(data[at:], len(content) - 4)
        end = len(data) - len(stream.unconsumed_tail)
    return content, end, damage


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and end of the record at ``at``; raises ``ValueError`` when a check fails."""
    head_end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    http, _, payload = data[begin:end].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") == "response" and digest and digest != payload_digest(payload):
        raise ValueError("payload does not match its digest")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    fields["payload-length"] = str(len(payload) if fields.get("warc-type") != "revisit" or not length else int(length[1]))
    return fields, payload, end + 4


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """``(start, end, fields, payload)`` of each valid record and ``(start, end, None, reason)`` of each gap.

    After a failed check the reader tries every later gzip member or version
    line until a record is valid again.  All records and gaps inside a gzip
    member have its start and end.  Without ``packed``, no member is inflated.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        damage = None
        try:
            if packed and data[at : at + 3] == MEMBER:
                content, end, damage = _member(view, at)
                inside = salvage(content, packed=False)
                first = list(islice(inside, 2))  # a gap is followed by a record, if there is any
                if first and not any(fields for _, _, fields, _ in first):
                    raise ValueError(first[0][3])
                found = ((at, end, f, p if f else f"{p} (bytes {a} to {b} of the inflated member)") for a, b, f, p in chain(first, inside))
            else:
                fields, payload, end = _parse(data, at)
                found = [(at, end, fields, payload)]
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            following = (NEXT if packed else NEXT_VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, None, reason
            gap = None
        yield from found
        at = end
        if damage:
            gap, reason = at, damage
    if gap is not None:
        yield gap, len(data), None, reason


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each valid record, and one with ``problem`` for each gap of bytes that hold none.

    Columns: ``file, start, end, problem, record_type, record_id, url,
    refers_to, payload_digest, payload_bytes, payload``.  A revisit's digest
    and size are those of the full payload.  A gzip member may hold any number
    of records; they all have its ``start`` and ``end``.  A file is read as one
    row, so files should be of moderate size, also when inflated.
    """
    names = ["file", "start", "end", "problem", "record_type", "record_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows = []
                for start, end, fields, payload in salvage(content.as_py()):
                    if fields is None:
                        rows.append((file, start, end, payload, *[None] * 7))
                    else:
                        rows.append((file, start, end, None, fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                                     fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(fields["payload-length"]), payload if with_payload else None))
                    if len(rows) == 500:
                        yield made(rows)
                        rows = []
                if rows:
                    yield made(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, "file string, start long, end long, problem string, record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary")
