"""WARC archives of web pages: writing with revisit records, and a reader that salvages.

Pages are written as WARC/1.1 by Spark's text writer, whose line separator is the
blank line that ends each record, so files appear on any storage and only once
their task has committed.  A page whose payload equals that of a page with a
smaller id becomes a revisit of it.

The reader takes plain archives and those of gzip members.  Where a record or
member fails its checks, it looks for the next version line or member that holds
a valid record, goes on from there, and reports the bytes between as a gap.  The
same search runs over the unpacked bytes of a member, as far as it can be unpacked.

Null payloads count as empty.  Pages without an id are written as responses.
Repeated rows that share the smallest id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import new_folder

# Records in one file, which the reader takes whole.
FILE_RECORDS = 2_000
_END = b"\r\n\r\n"
_STARTS = (b"WARC/1.", b"\x1f\x8b\x08")
_PAGE = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits make four characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record per row of ``page_id, url, html`` to archives under ``path``.

    Payloads shorter than ``min_revisit_bytes`` are never replaced by revisits.
    """
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "payloads")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
     .write.parquet(folder))
    rows = rows.join(spark.read.parquet(folder), "sha1", "left")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    # Line ends in a URL would end its header.
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    name = lambda c: F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("html"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    (rows.select(F.concat(headers, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """The record that begins at ``at``: its end, headers and block.  ValueError if it fails a check."""
    if not data.startswith(_STARTS[0], at):
        raise ValueError("no version line")
    head = data.find(_END, at)
    if head < 0:
        raise ValueError("headers without end")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    begin = head + len(_END)
    end = begin + int(size)
    if data[end:end + len(_END)] != _END:
        raise ValueError("block of another length")
    block = data[begin:end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
        if digest_of(payload_of(headers, block)) != digest[5:]:
            raise ValueError("payload digest differs")
    return end + len(_END), headers, block


def payload_of(headers: dict[str, str], block: bytes) -> bytes:
    """The block without its HTTP headers, if it has any."""
    return block.partition(_END)[2] if headers.get("content-type", "").startswith("application/http") else block


def _unpacked(data: bytes, at: int) -> tuple[int, bytes, str]:
    """Of the gzip member at ``at``: where reading ended, the bytes unpacked until then, and what is wrong with it."""
    rest = memoryview(data)
    unpack = zlib.decompressobj(31)
    try:
        plain = unpack.decompress(rest[at:])
        return len(data) - len(unpack.unused_data), plain, "" if unpack.eof else "member without end"
    except zlib.error:
        # Once more in steps, the last of them by bytes, to keep what comes before the error.
        unpack, parts, step = zlib.decompressobj(31), [], 1 << 12
    while True:
        before = unpack.copy() if step > 1 else None
        try:
            parts.append(unpack.decompress(rest[at:at + step]))
            at += step
        except zlib.error as e:
            if before is None:
                return at, b"".join(parts), f"broken member: {e}"
            unpack, step = before, 1


def _member(data: bytes, at: int) -> tuple[int, list[tuple[dict[str, str] | None, bytes | str]], str]:
    """What begins at ``at``, a plain record or a gzip member: its end, records and gaps, and why its end is unsure.

    ValueError if it holds no valid record.
    """
    if not data.startswith(_STARTS[1], at):
        end, headers, block = _record(data, at)
        return end, [(headers, block)], ""
    end, plain, fault = _unpacked(data, at)
    found = [(headers, block) for _, _, headers, block in salvage(plain, _STARTS[:1])]
    if "check" in fault and all(headers is not None for headers, _ in found):
        # The checksum tells of damage that no record shows: the one next to it is not trusted.
        found = found[:-1]
    if plain and all(headers is None for headers, _ in found) or fault and not found:
        raise ValueError(fault or found[0][1])
    return end, found, fault


def salvage(data: bytes, starts: tuple[bytes, ...] = _STARTS) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Records as (offset, length, headers, block), gaps as (offset, length, None, reason), in order.

    What a gzip member holds has the member's place; so has a gap between its records.
    """
    def following(at: int, starts: tuple[bytes, ...]) -> int:
        return min((k for k in (data.find(s, at) for s in starts) if k >= 0), default=len(data))

    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            if not data.startswith(starts, at):
                raise ValueError("no version line")
            end, found, fault = _member(data, at)
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            at = following(at + 1, starts)
            continue
        if gap is not None:
            yield gap, at - gap, None, reason
            gap = None
        for headers, block in found:
            if headers is not None or not fault:
                yield at, end - at, headers, block
        if fault:
            # The next member may begin before the place where the error showed.
            gap, reason = at, fault
            at = min(following(at + 1, starts[1:]), following(end, starts))
        else:
            at = end
    if gap is not None:
        yield gap, len(data) - gap, None, reason


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``.

    ``file, offset, length, gap`` (why the bytes were left out; null for records),
    ``record_type, record_id, target_uri, refers_to, payload_digest, payload_bytes``
    and, if asked for, ``payload``.  A revisit has the size of the payload it stands for.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for offset, length, headers, block in salvage(content.as_py()):
                    if headers is None:
                        rows.append({"offset": offset, "length": length, "gap": block})
                        continue
                    payload, size = payload_of(headers, block), None
                    if headers.get("warc-type") == "revisit":
                        http = block.partition(_END)[0].lower().partition(b"content-length:")[2].split(b"\r\n")[0].strip()
                        size = int(http) if http.isdigit() else None
                    rows.append({
                        "offset": offset, "length": length, "record_type": headers.get("warc-type"),
                        "record_id": headers.get("warc-record-id"), "target_uri": headers.get("warc-target-uri"),
                        "refers_to": headers.get("warc-refers-to"),
                        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or digest_of(payload),
                        "payload_bytes": len(payload) if size is None else size,
                        "payload": payload if with_payload else None})
                for row in rows:
                    row["file"] = file.as_py()
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap", pa.string()),
                        *((c, pa.string()) for c in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(read, "file string, offset long, length long, gap string, record_type string, record_id string, "
                            "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")
    return rows if with_payload else rows.drop("payload")


def page_id(record_id: Column) -> Column:
    """The page id in a record id written by :func:`write_pages`; null if it has none."""
    return F.regexp_extract(record_id, f"^<{_PAGE}(-?[0-9]+)>$", 1).try_cast("long")
