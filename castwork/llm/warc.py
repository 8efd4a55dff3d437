"""Write pages as WARC archives and read archives back into whole payloads.

Records follow WARC 1.1. A payload that recurs is stored once; its other pages
become ``revisit`` records that name the first. Bodies are sent in chunks, and a
record whose block is long is split into segments: the first keeps its type, the
others are ``continuation`` records that name it.

Archives of other crawlers are read as well: records that hold no page (``warcinfo``,
``request``, ``metadata``) are passed over, and a missing digest is computed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .tables import by_bytes, stored

END = "\r\n"
SEGMENT_CHARS = 1 << 18
CHUNK_CHARS = 1 << 14
ARCHIVE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
URN = "urn:page:"
#: Record types that stand for a page.
PAGES = ("response", "revisit", "resource")
HEAD_END = re.compile(rb"\r?\n\r?\n")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(text: str, size: int = CHUNK_CHARS) -> str:
    """Chunked transfer framing, cut between characters."""
    parts = (text[i:i + size] for i in range(0, len(text), size))
    return "".join(f"{len(p.encode()):x}{END}{p}{END}" for p in parts) + f"0{END}{END}"


def dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        if len(out[-1]) != size:
            raise ValueError("a chunk ends early")
        at = line + 2 + size + 2


def record(headers: dict[str, object], block: str) -> str:
    lines = "".join(f"{k}: {v}{END}" for k, v in headers.items() if v is not None)
    return f"WARC/1.1{END}{lines}Content-Length: {len(block.encode())}{END}{END}{block}"


def records(page: int | str, url: str, html: str, sha1: str, refers_to: int | str | None, segment: int = SEGMENT_CHARS):
    """The records of one page: one, or a first segment with its continuations."""
    size = len(html.encode())
    own = {"WARC-Record-ID": f"<{URN}{page}>", "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{sha1}"}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **own, "WARC-Refers-To": f"<{URN}{refers_to}>",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                     f"HTTP/1.1 200 OK{END}Content-Length: {size}{END}{END}")
        return
    block = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Transfer-Encoding: chunked{END}{END}" + chunked(html)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    yield record({"WARC-Type": "response", **own, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    total = len(block.encode())
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{URN}{page}:{number}>", "WARC-Segment-Origin-ID": f"<{URN}{page}>",
                      "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total if number == len(parts) else None}, part)


def _write(segment: int):
    def run(batches):
        written = 0
        for batch in by_bytes(batches, "html", BATCH_BYTES):
            lines, archive = [], []
            for name, url, html, sha1, first, times in zip(*(batch.column(c).to_pylist() for c in ("name", "url", "html", "sha1", "first", "times"))):
                for copy in range(times):
                    own = f"{name}.{copy}" if copy else name
                    for text in records(own, url, html, base64.b32encode(bytes.fromhex(sha1)).decode(), None if first == own else first, segment):
                        archive.append(written // ARCHIVE_BYTES)
                        lines.append(text)
                        written += len(text)
            yield pa.record_batch([lines, archive], names=["value", "archive"])
    return run


def write_archives(pages: DataFrame, path: str, least: int = 0, segment: int = SEGMENT_CHARS,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one response or revisit record for each row of ``pages`` under ``path``.

    Of equal payloads of ``least`` bytes or more, the smallest id is the response. A null
    payload is empty. Every row has a record id of its own: the page's id, followed by a
    hash of the row where the id is missing or repeats, and by a number where whole rows
    repeat. Archives are gzip files of about 16 MB of text, so that reading one back needs
    little memory.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    rows = rows.withColumn("row", F.xxhash64("page", "url", "sha1"))
    keys = stored(rows.select("page", "row", "sha1", (F.octet_length("html") >= least).alias("once")), "payloads")
    shared = keys.groupBy("page").agg(F.count("*").alias("n")).where("n > 1 AND page IS NOT NULL").select("page", F.lit(True).alias("shared"))
    name = F.when(F.col("page").isNull() | F.col("shared"), F.concat(F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(";"), F.lower(F.hex("row"))))
    named = (
        keys.groupBy("page", "row", "sha1", "once").agg(F.count("*").alias("times")).join(shared, "page", "left")
        .select("page", "row", "sha1", "once", "times", name.alias("tagged"), F.coalesce(name, F.col("page").cast("string")).alias("name"))
    )
    first = (
        named.where("once").groupBy("sha1").agg(F.min_by("name", F.struct(F.col("page").isNull(), "page", "row")).alias("first"), F.sum("times").alias("n"))
        .where("n > 1").select("sha1", "first", F.lit(True).alias("once"))
    )
    # found on the digests alone, so that texts are never dealt out by a digest that many pages share
    special = stored(named.join(first, ["sha1", "once"], "left").where("tagged IS NOT NULL OR first != name").select("row", "sha1", "tagged", "first", "times"), "revisits")
    listed = rows.join(special, ["row", "sha1"], "left")
    if not special.where("times > 1").isEmpty():
        alike = rows.join(special.where("times > 1"), ["row", "sha1"]).dropDuplicates(["row", "sha1"])
        listed = listed.where("times IS NULL OR times = 1").unionByName(alike)
    (
        listed.select(F.coalesce("tagged", F.col("page").cast("string")).alias("name"), "url", "html", "sha1", "first", F.coalesce("times", F.lit(1)).alias("times"))
        .mapInArrow(_write(segment), "value string, archive long")
        .write.partitionBy("archive").option("lineSep", END + END).option("compression", "gzip").text(path)
    )


def fields(head: bytes) -> dict[str, str]:
    """Header fields under lower-case names."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse(archive: io.BufferedIOBase):
    """The (headers, block) of each record, found by length and never by content."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("an archive holds something else than records")
        headers = fields(b"".join(iter(archive.readline, b"\r\n")))
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['warc-record-id']} ends early")
        yield headers, block


def opened(data: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unzipped piece by piece where it is a gzip file."""
    plain = io.BytesIO(data)
    return gzip.GzipFile(fileobj=plain) if data.startswith(b"\x1f\x8b") else plain


SEGMENTS = {"origin": "string", "type": "string", "digest": "string", "refers_to": "string", "segment": "int", "total": "long", "block": "binary"}
PAYLOADS = {"record_id": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batches(rows, columns: dict[str, str]):
    """Rows as Arrow batches with about BATCH_BYTES in the last column."""
    def packed():
        return pa.record_batch([pa.array(c, ARROW[kind]) for c, kind in zip(zip(*held), columns.values())], names=list(columns))
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= BATCH_BYTES or len(held) == 10_000:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def payload(origin: str, kind: str, said: str | None, refers_to: str | None, block: bytes) -> tuple:
    """What a whole record says of its page, as in PAYLOADS.

    Some crawlers store a body without the chunks that its header names, or take the digest
    over the chunks; both are understood."""
    head, body = {}, block
    if block.startswith(b"HTTP/"):
        end = HEAD_END.search(block)
        head, body = fields(block[:end.start()] if end else block), block[end.end():] if end else b""
    if kind == "revisit":
        size = head.get("content-length", "")
        return origin, kind, refers_to, int(size) if size.isdecimal() else None, said, None
    found = body
    if head.get("transfer-encoding", "").lower() == "chunked":
        try:
            found = dechunked(body)
        except ValueError:  # stored without its chunks, which the digest confirms
            pass
    own = digest(found)
    if said not in (None, own) and (found is body or digest(body) != said):
        raise ValueError(f"the payload of {origin} does not match its digest")
    return origin, kind, refers_to, len(found), own, found


def _scan(batches):
    for batch in batches:
        for data in batch.column("content"):
            for h, block in parse(opened(data.as_py())):
                said = h.get("warc-payload-digest", "")
                # other digests than SHA-1 aren't compared, nor are those of pages that the crawler cut short
                said = said[5:].upper() if said.lower().startswith("sha1:") and len(said) == 37 and "warc-truncated" not in h else None
                yield h, (h.get("warc-segment-origin-id", h["warc-record-id"]), h["warc-type"], said, h.get("warc-refers-to")), block


def _whole(batches):
    return _batches((payload(*said, block) for h, said, block in _scan(batches) if "warc-segment-number" not in h and h["warc-type"] in PAGES), PAYLOADS)


def _segments(batches):
    def total(h):
        return int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None
    return _batches(((*said, int(h["warc-segment-number"]), total(h), block) for h, said, block in _scan(batches) if "warc-segment-number" in h), SEGMENTS)


def _joined(batches):
    def rows():
        for batch in batches:
            for *said, blocks in zip(*batch.columns):
                yield payload(*(x.as_py() for x in said), b"".join(blocks.as_py()))
    return _batches(rows(), PAYLOADS)


def read_archives(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """One row per page record: record_id, record_type, refers_to, payload_bytes, payload_digest, payload.

    All files under ``path`` whose name fits ``names`` are read, plain or zipped; a task holds one
    file at a time. Segments are gathered by the record they continue, put in order, and
    checked: numbers must run from 1 without a gap and lengths add up to the stated total. Only
    segmented records are shuffled. A revisit has no payload of its own. A payload is what was
    sent, without chunks but otherwise encoded as it was. Broken archives raise an error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(path).select("content")
    parts = F.array_sort(F.collect_list(F.struct("segment", "type", "digest", "refers_to", "total", "block")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    first, last = F.get("parts", F.lit(0)), F.element_at("parts", -1)
    joined = (
        files.mapInArrow(_segments, ddl(SEGMENTS)).groupBy("origin").agg(parts.alias("parts"))
        .where(first["type"].isin("continuation", *PAGES))
        .withColumn("whole", (last["segment"] == F.size("parts")) & (last["total"] == length))
        .select("origin", *(first[c].alias(c) for c in ("type", "digest", "refers_to")),
                F.when(F.coalesce("whole", F.lit(False)), F.col("parts.block"))
                .otherwise(F.raise_error(F.concat(F.lit("segments are missing from "), "origin"))).alias("blocks"))
    )
    return files.mapInArrow(_whole, ddl(PAYLOADS)).unionByName(joined.mapInArrow(_joined, ddl(PAYLOADS)))


def page_of(urn: str):
    """The page's id in a record id, null where the page has none."""
    return F.nullif(F.regexp_extract(urn, URN + r"(-?\d+)", 1), F.lit("")).cast("long")


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and read them back."""
    path = work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
