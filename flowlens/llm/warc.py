"""WARC archives: written through Spark, read back by a reader that salvages.

Archives hold one gzip member for each record. A page whose payload another page
has already stored becomes a ``revisit`` record that refers to it. The reader checks
every record (gzip checksum, declared length, payload digest); where a check fails,
it searches for the next valid gzip member or version line, goes on from there and
reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 100
RECORDS_PER_FILE = 20_000
PIECE, STEP = 1 << 16, 1 << 7
PADDING = b"\0\r\n\t "
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "archive string, offset long, length long, headers map<string,string>, payload binary"


def with_first_copies(pages: DataFrame, page_id: str = "page_id", payload: str = "html") -> DataFrame:
    """Adds ``digest`` (hex SHA-256), ``size`` and ``refers_to``, the smallest page id
    with the same payload where that is another page's and the payload is long
    enough. Rows without an id neither refer nor are referred to; rows that repeat
    an id are not revisits of themselves."""
    body = F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col("url") if "url" in pages.columns else F.lit(None).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256)).withColumn("size", F.octet_length("body").cast("long"))
    shared = rows.where((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    return rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("first")


def record(page_id, url: str | None, body: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member that ends with a zero byte."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(body),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP + (body if refers_to is None else b"")
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    data = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    member = _member(data)
    return member if member.endswith(b"\0") else member + _member(b"")


def _member(data: bytes) -> bytes:
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress(data) + pack.flush()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages``, as ``with_first_copies`` returns them, to archives below
    ``path``, on any file system that Spark can write to.

    Spark's text writer puts a separator after each row. A gzip member ends with
    the size of its content, whose last byte is zero below 16 MB, and that byte
    serves as the separator; an empty member follows larger records.
    """

    def make(batches):
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("page_id", "url", "body", "digest", "refers_to")))
            yield pa.RecordBatch.from_arrays([pa.array([record(*row, date)[:-1] for row in rows], pa.binary())], ["value"])

    columns = pages.select("page_id", "url", "body", "digest", "refers_to")
    made = columns.mapInArrow(make, "value binary").select(F.col("value").cast("string"))
    made.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``at``. Where it is damaged there is no
    end, and the content goes as far as it could be read."""
    unpack, parts = zlib.decompressobj(31), []
    while at < len(data):
        again = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at : at + PIECE]))
        except zlib.error:
            # In small steps, up to the damage.
            with suppress(zlib.error):
                for step in range(at, at + PIECE, STEP):
                    parts.append(again.decompress(data[step : step + STEP]))
            break
        at = min(at + PIECE, len(data))
        if unpack.eof:
            return b"".join(parts), at - len(unpack.unused_data)
    return b"".join(parts), None


def _inside(content: bytes, whole: bool) -> tuple[list[tuple[dict[str, str], bytes]], int]:
    """The valid records inside a gzip member, and how many bytes between them belong
    to none. The last one of a damaged member counts only if more follows it."""
    found, missing, at, last = [], 0, 0, 0
    while at < len(content):
        if (one := _parse(content, at)) and (whole or one[2] < len(content)):
            missing += len(content[last:at].strip(PADDING))
            found.append(one[:2])
            at = last = one[2]
        else:
            after = VERSION.search(content, at + 1)
            at = after.start() if after else len(content)
    return found, missing + len(content[last:].strip(PADDING))


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, payload and end of the record at ``at``, or None if a check fails."""
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0 or not VERSION.match(data, at):
        return None
    lines = [line.partition(":") for line in bytes(data[at:stop]).decode("utf-8", "replace").split("\r\n")[1:]]
    headers = {name.strip(): value.strip() for name, _, value in lines}
    size = headers.get("Content-Length", "")
    if not size.isdecimal() or data[(end := stop + 4 + int(size)) : end + 4] != b"\r\n\r\n":
        return None
    block = data[stop + 4 : end]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith("application/http") else block
    length = headers.get("WARC-Payload-Length")
    if length is not None and headers.get("WARC-Type") != "revisit" and length != str(len(payload)):
        return None
    kind, _, digest = headers.get("WARC-Payload-Digest", "").partition(":")
    if kind == "sha256" and headers.get("WARC-Type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest.lower():
        return None
    return headers, payload, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """Offset, length, headers and payload of each record in an archive, plain or
    with gzip members; a gap has neither headers nor payload. Padding between
    records, white space or zeros, is no gap.

    Records in one gzip member share its offset and length. Where only some of a
    member's content is valid, those records are returned, and a gap at its offset has
    the number of lost content bytes, less padding, as its length. A member that cannot be inflated
    to its end is a gap, but the records before the damage are returned too.
    """
    view, at, lost = memoryview(data), 0, 0
    starts = re.compile(re.escape(MEMBER) + rb"|" + VERSION.pattern)
    while at < len(data):
        found, missing, end = [], 0, None
        if data.startswith(MEMBER, at):
            content, stop = _inflate(view, at)
            found, missing = _inside(content, stop is not None)
            if stop is None:
                yield from ((at, len(data) - at, *one) for one in found)
            elif found or not missing:
                end = stop
        elif one := _parse(data, at):
            found, end = [one[:2]], one[2]
        if end is None:
            after = starts.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if data[lost:at].strip(PADDING):
            yield lost, at - lost, None, None
        for headers, payload in found:
            yield at, end - at, headers, payload
        if missing:
            yield at, missing, None, None
        at = lost = end
    if data[lost:].strip(PADDING):
        yield lost, len(data) - lost, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, and a row for each quarantined gap, whose
    ``headers`` and ``payload`` are null.

    Columns: ``archive``, ``offset`` and ``length`` in it, ``headers``, ``payload``.
    Spark reads each archive as one value, so one must stay below 2 GB.
    """

    def read(batches):
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
        names = ["archive", "offset", "length", "headers", "payload"]
        for batch in batches:
            for archive, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for offset, length, headers, payload in salvage(data):
                    rows.append((archive, offset, length, None if headers is None else list(headers.items()), payload))
                    held += len(payload or b"")
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
