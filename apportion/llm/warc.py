"""Writing web archives (WARC 1.1) and reading them back, damaged ones included.

The writer leaves one archive per task, through Spark's own file writer, so lost tasks
leave no half-written archive.  The reader checks every record.  After a failed check it
searches for the next gzip member or version line that holds a valid record, goes on
from there, and reports the bytes it skipped.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
LEAST_REVISIT_BYTES = 1000
PIECE = 1 << 14
LEVEL = 6
UNENDED = "gzip: the member does not end"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
    "uri string, payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def _headers(*lines: Column) -> Column:
    """Header lines, those that are null left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _named(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", ""))


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(record: str) -> Column:
    """The page_id in a column of record ids; null where there is none."""
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    Each record is a gzip member of its own, so damage costs no other record.
    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with the
    largest page_id is a response and the others are revisits that refer to it.
    Smaller payloads are always responses.  A null html is an empty payload; a null url
    leaves out the target header; repeated rows give repeated records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    ids = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    groups = ids.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = ids.join(groups, "digest").where("page_id < first_id").select("page_id", "digest", "first_id").distinct()
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    revisit = F.col("first_id").isNotNull()
    http = _headers(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "bytes"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    head = _headers(
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        _named("WARC-Record-ID", record_id(F.col("page_id"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        _named("WARC-Target-URI", F.col("url")),
        _named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, _named("WARC-Refers-To", record_id(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # Spark's writer ends each row with a separator.  A member's last byte is always NUL, so that is the separator.
    members = _packed(F.concat(head, block, F.lit("\r\n\r\n")).cast("binary"))
    rows.select(members.cast("string")).write.option("lineSep", "\0").text(folder, compression="none")


def member(record: bytes) -> bytes:
    """The record as a gzip member whose last byte is NUL."""
    packed = gzip.compress(record, LEVEL, mtime=0)
    # The last byte counts units of 16 MB; an empty member behind a record that large ends with NUL.
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def _packed(record: Column) -> Column:
    """Each record as a gzip member without its last byte."""

    @F.pandas_udf("binary")
    def packed(records: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in records:
            yield pd.Series([member(r)[:-1] for r in batch], dtype=object)

    return packed(record)


@dataclass
class Record:
    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int
    digest: str


class Damaged(ValueError):
    pass


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, at: int) -> Record:
    """The record whose version line is at ``at``; raises Damaged if a check fails."""
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    body = data.find(END, at)
    if body < 0:
        raise Damaged("headers do not end")
    headers, body = _fields(data[at:body]), body + len(END)
    if not (length := headers.get("content-length", "")).isdecimal():
        raise Damaged("no content length")
    stop = body + int(length)
    if data[stop : stop + len(END)] != END:
        raise Damaged("the record does not end where its length says")
    payload, claimed = data[body:stop], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        claimed = _fields(http).get("content-length")
    kind, _, stated = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        size, digest = int(claimed or 0), stated
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if kind == "sha1" and len(stated) == len(digest) and stated != digest:
            raise Damaged("the payload does not match its digest")
    return Record(at, stop + len(END), headers, payload, size, digest)


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What can be unpacked of the gzip member at ``at``, where that ends, and what is wrong with the rest."""
    unpack, content, end, step = zlib.decompressobj(wbits=31), [], at, PIECE
    problem = UNENDED
    while not unpack.eof and end < len(data):
        before = unpack.copy() if step > 1 else unpack
        try:
            content.append(unpack.decompress(data[end : end + step]))
            end += step
        except zlib.error as e:
            problem = f"gzip: {e}"
            if step == 1:
                break
            # What the failing piece holds before the damage comes out byte by byte.
            unpack, step = before, 1
    if unpack.eof:
        return b"".join(content), min(end, len(data)) - len(unpack.unused_data), ""
    if not any(content):
        raise Damaged(problem)
    return b"".join(content), min(end, len(data)), problem


def _next(data: bytes, at: int) -> int:
    """The next place after ``at`` where a member or a record may begin."""
    found = [i for i in (data.find(MEMBER, at + 1), data.find(b"\n" + VERSION, at) + 1) if i > at]
    return min(found, default=len(data))


def salvage(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """Every valid record of an archive, and (start, end, problem) for each gap between them.

    Members may hold several records; a record in a member has the member's place.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        found: list[Record | tuple[int, int, str]]
        try:
            if data.startswith(MEMBER, at):
                content, end, broken = _member(data, at)
                found = [
                    Record(at, end, x.headers, x.payload, x.payload_bytes, x.digest) if isinstance(x, Record) else (at, end, x[2])
                    for x in salvage(content)
                ]
                if broken:
                    # Records that came out whole are kept.  Damage may show only members later, so the search
                    # goes on right behind the start of this one.
                    end = _next(data, at)
                    # A record that fills a corrupt member is the corrupt one, even if only its headers are.
                    alone = broken != UNENDED and len(found) == 1
                    found = [*(x for x in found if isinstance(x, Record) and not alone), (at, end, broken)]
            else:
                record = parse_record(data, at)
                found, end = [record], record.end
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            at = _next(data, at)
            continue
        if gap is not None:
            yield gap, at, problem
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, at, problem


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records and the quarantined gaps of all archives in ``folder``.

    A gap has a ``problem`` and the place and length of the bytes skipped; its other
    columns are null.  For a revisit, payload_bytes and payload_digest are those of the
    payload it stands for.  With ``payloads`` false that column is null.  An archive is
    read by one task, so it should stay well under the 2 GB that Spark reads as one value.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for files in batches:
            for path, data in zip(files["path"], files["content"]):
                rows = []
                for x in salvage(bytes(data)):
                    if isinstance(x, Record):
                        h = x.headers
                        rows.append((path, x.start, x.end - x.start, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri"), x.payload_bytes, x.digest, x.payload if payloads else None, None))
                    else:
                        rows.append((path, x[0], x[1] - x[0], *[None] * 7, x[2]))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(scan, COLUMNS)
