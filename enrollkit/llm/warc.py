"""Web archives: writing pages as WARC records, and reading archives back.

Pages are served in chunked transfer framing. A record above SEGMENT_BYTES is written in segments:
the first holds the start, continuation records the rest, each with its number and the identifier
of the first. When archives are read, segments are grouped by that identifier, put in order of
their numbers, checked against the total length, and only then decoded. A page whose payload
another page has too is written once; the others are revisit records that name it.

Archives are gzip-compressed text written and read by Spark, so they can lie in any store it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.tables import join_groups, read_corpus, stored, text_of, written
from enrollkit.session import work_dir

CHUNK_BYTES, SEGMENT_BYTES = 8 << 10, 32 << 10
#: Records per archive, which bounds what a reader holds.
RECORDS_PER_FILE = 5_000
_NAME = "urn:x-page:"


def _cuts(data: bytes, size: int) -> list[bytes]:
    """Pieces of about ``size`` bytes that don't split a UTF-8 character."""
    pieces, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        pieces.append(data[at:end])
        at = end
    return pieces


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]) + block.decode()


def _page_records(name: str, url: str, payload: str, refers_to: str | None, date: str) -> Iterator[str]:
    data = payload.encode()
    head = {"WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}",
            "Content-Type": "application/http;msgtype=response"}
    served = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **head, "WARC-Profile": profile, "WARC-Refers-To": f"<{refers_to}>"},
                      served + b"Content-Length: %d\r\n\r\n" % len(data))
        return
    framed = b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in _cuts(data, CHUNK_BYTES))
    block = served + b"Transfer-Encoding: chunked\r\n\r\n" + framed + b"0\r\n\r\n"
    first, *rest = _cuts(block, SEGMENT_BYTES)
    yield _record({"WARC-Type": "response", **head} | ({"WARC-Segment-Number": 1} if rest else {}), first)
    for number, piece in enumerate(rest, 2):
        total = {"WARC-Segment-Total-Length": len(block)} if number == len(rest) + 1 else {}
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>",
                       "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number, **total}, piece)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   least_revisit: int = 0, date: datetime | None = None) -> None:
    """Writes a record per page to a new folder. Of pages with equal payloads of at least ``least_revisit`` bytes,
    that with the largest identifier is the response and the others revisit it.

    A null payload is empty, a null address is written as an empty one. Pages without identifier are responses.
    Each record's name holds the page's identifier and a part of its own, so identifiers may repeat.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), text_of(url_col).alias("url"), text_of(text_col).alias("payload"))
    name = F.concat(F.lit(_NAME), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.expr("uuid()"))
    rows = written(rows.withColumns({"digest": F.sha2("payload", 256), "name": name}))
    equal = (rows.filter((F.octet_length("payload") >= least_revisit) & F.col("id").isNotNull()).groupBy("digest")
             .agg(F.max(F.struct("id", "name"))["name"].alias("response"), F.count(F.lit(1)).alias("pages")).filter("pages > 1"))
    known = join_groups(rows, stored(equal), "digest", "pages", spread_by="name").select(
        "id", "name", "url", "payload", "response")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                records = []
                for page, name, url, payload, response in zip(*(some[c].to_pylist() for c in some.schema.names)):
                    refers_to = response if page is not None and name != response else None
                    records += _page_records(name, url, payload, refers_to, when)
                yield pa.record_batch([pa.array(records, pa.string())], ["value"])

    (known.mapInArrow(write, "value string").write
     .options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(folder))


def _parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    data, at = zlib.decompress(archive, 47), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _unchunk(body: bytes) -> bytes:
    pieces, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        pieces.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def _payload(block: bytes) -> tuple[bytes | None, int]:
    """The payload of an HTTP response and its length; a block that only states the length has none."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = _unchunk(body)
        return body, len(body)
    length = int(fields.get(b"content-length", len(body)))
    return (body if len(body) == length else None), length


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for headers, block in _parse(archive.as_py()):
                total = headers.get("warc-segment-total-length")
                rows.append((headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                             int(headers.get("warc-segment-number", 0)), total and int(total), headers["warc-type"],
                             headers.get("warc-target-uri"), headers.get("warc-payload-digest"), headers.get("warc-refers-to"), block))
            types = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)]
            yield pa.record_batch(columns, _SEGMENT)


_SEGMENT = ["origin", "number", "total", "type", "url", "digest", "refers_to", "block"]


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for origin, block, total, digest in zip(*(batch[c].to_pylist() for c in ("origin", "block", "total", "digest"))):
            if total is not None and total != len(block):
                raise ValueError(f"segments of {origin} hold {len(block)} bytes, not {total}")
            payload, length = _payload(block)
            if payload is not None and digest != f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}":
                raise ValueError(f"the payload of {origin} doesn't match its digest")
            found.append((payload, length))
        payloads, lengths = zip(*found) if found else ((), ())
        yield pa.record_batch([*(batch[c] for c in ("origin", "type", "url", "digest", "refers_to")),
                               pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())],
                              ["origin", "type", "url", "digest", "refers_to", "payload", "payload_bytes"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per page record of the archives in a folder: page_id, record_type, url, digest (base32 SHA-1), refers_to
    (the page a revisit names), payload (null for revisits) and payload_bytes. Damaged records raise an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInArrow(_segments, "origin string, number int, total long, type string, url string, digest string, "
                                          "refers_to string, block binary")
    whole = records.filter("number = 0").drop("number")
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = (records.filter("number > 0").dropDuplicates(["origin", "number"]).groupBy("origin").agg(
        parts.alias("parts"), F.max("total").alias("total"),
        *(F.max_by(c, -F.col("number")).alias(c) for c in ("type", "url", "digest", "refers_to")))
        .withColumn("block", F.expr("aggregate(parts, binary(''), (whole, part) -> whole || part.block)")))
    decoded = whole.unionByName(joined.select(whole.columns)).mapInArrow(
        _decode, "origin string, type string, url string, digest string, refers_to string, payload binary, payload_bytes long")
    page = lambda name: F.regexp_extract(name, _NAME + r"(-?\d*)", 1).try_cast("long")
    return decoded.select(page("origin").alias("page_id"), F.col("type").alias("record_type"), "url",
                          F.substring_index("digest", ":", -1).alias("digest"), page("refers_to").alias("refers_to"),
                          "payload", "payload_bytes")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Writes the corpus's pages to archives in the shared folder, and lists what these hold."""
    folder = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_corpus(spark, location, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
