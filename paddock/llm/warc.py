"""Web archives (WARC): writing, normalising and reading them as Spark jobs.

A compressed archive can only be read at any place if each record is a gzip member of its
own. ``normalise_archives`` takes archives that are one gzip stream as a whole, inflates each
once from start to end, and writes every record as its own member, with a sidecar index of
offsets. Members carry their length and record id in the gzip header, so an index can be made
without inflating anything.

Archives are read and written by Spark alone, in whatever store the paths name. Archives must
fit in an executor's memory while compressed; ``write_archives`` makes one for each partition.

Null payloads are empty ones. A page that comes twice with the same id and payload is written
twice. Ids that are null stay null.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import lookup_join, read_table, staged
from paddock.session import scratch_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"
RECORD_END = LINE * 2
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member without content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives state it."""
    digits = F.sha1(payload)
    chars = []
    for k in range(8):
        five = F.conv(F.substring(digits, 5 * k + 1, 5), 16, 10).cast("int")
        chars += [F.substring(F.lit(BASE32), F.shiftright(five, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*chars)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``payload_digest``, and in ``first_id`` the smallest page of those with the same payload where that is another page."""
    digests = pages.withColumn("payload_digest", base32_sha1(F.coalesce("html", F.lit(""))))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes
    repeated = digests.where(long_enough).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    joined = lookup_join(digests, staged(repeated.drop("n"), "repeated-payloads"), ["payload_digest"])
    return joined.withColumn("first_id", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))


def record_text(date: str) -> Column:
    """A page as a WARC record, without the blank lines that end it."""
    html = F.coalesce("html", F.lit(""))
    revisit = F.col("first_id").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    size = F.octet_length(html).cast("string")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"), line("Content-Length", size), F.lit(LINE))
    block = F.concat(head, F.when(revisit, F.lit("")).otherwise(html))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Date: {date}{LINE}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", size),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", page("first_id")))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response" + LINE),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE),
        block,
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``page_id, url, html`` as archives that are one gzip stream each, repeated payloads as revisits."""
    records = with_revisits(pages.select("page_id", "url", "html")).select(record_text(date).alias("record"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(path)


def member(record: bytes, record_id: bytes) -> bytes:
    """A gzip member of one record, with its lengths in an ``SL`` field and its id as the comment."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    tail = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    comment = record_id + b"\0"
    size = 10 + 14 + len(comment) + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"SL", 8, size, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x14\0\0\0\0\0\xff" + extra + comment + body + tail


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[bytes, bytes], bytes, bytes]]:
    """Header fields, head and block of each record of an inflated archive."""
    while first := stream.readline():
        if not first.strip():
            continue
        lines = [first]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = {name: value.strip() for name, _, value in (x.partition(b":") for x in lines[1:])}
        yield fields, b"".join(lines) + b"\r\n", stream.read(int(fields[b"Content-Length"]))


def archives(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites the archives in ``source`` with a member for each record; returns the index, also written beside them."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                out, held = [], 0
                for fields, head, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), 1 << 20)):
                    one = member(head + block + b"\r\n\r\n", fields[b"WARC-Record-ID"].strip(b"<>"))
                    # The text writer below ends each row with a zero byte, which is also how a member under 16 MB ends.
                    out.append(one[:-1] if one[-1] == 0 else one + EMPTY_MEMBER[:-1])
                    held += len(one)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pydict({"member": pa.array(out, pa.binary())})
                        out, held = [], 0
                yield pa.RecordBatch.from_pydict({"member": pa.array(out, pa.binary())})

    rows = archives(spark, source, "*.gz").select("content").mapInArrow(members, "member binary")
    rows.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{target}/archives")
    index = member_index(spark, f"{target}/archives")
    index.write.parquet(f"{target}/index")
    return spark.read.schema(index.schema).parquet(f"{target}/index")


def walk(content: memoryview) -> Iterator[tuple[int, int, str]]:
    """Offset, length and record id of each member, from the gzip headers alone."""
    at = 0
    while at < len(content):
        if content[at + 3] & 4:
            (length,) = struct.unpack_from("<I", content, at + 16)
            comment = bytes(content[at + 24 : at + 24 + 300]).split(b"\0", 1)[0]
            yield at, length, comment.decode()
            at += length
        else:
            at += len(EMPTY_MEMBER)


def member_index(spark: SparkSession, path: str) -> DataFrame:
    """``archive, offset, length, record_id`` of each record."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = list(walk(memoryview(content.as_buffer())))
                offsets, lengths, ids = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_pydict(
                    {"archive": pa.array([name.as_py()] * len(rows), pa.string()), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64()), "record_id": pa.array(ids, pa.string())}
                )

    return archives(spark, path, "part-*").mapInArrow(found, "archive string, offset long, length long, record_id string")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of normalised archives, each inflated from its own member.

    The digest and length of a response are those of the payload as read; a revisit states its response's.
    """
    kinds = {"record_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    kinds |= {"payload": pa.binary()} if with_payload else {}

    def of(data: memoryview) -> tuple:
        fields, _, block = next(read_records(io.BytesIO(gzip.decompress(data))))
        text = lambda name: fields.get(name, b"").strip(b"<>").decode("utf-8", "replace")
        payload = block.split(b"\r\n\r\n", 1)[1]
        size, digest = int(fields[b"WARC-Payload-Length"]), text(b"WARC-Payload-Digest").removeprefix("sha1:")
        if text(b"WARC-Type") == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        row = text(b"WARC-Record-ID"), text(b"WARC-Type"), text(b"WARC-Refers-To") or None, text(b"WARC-Target-URI"), size, digest
        return (*row, payload) if with_payload else row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, rows = memoryview(content.as_buffer()), []
                for at, length, _ in walk(data):
                    rows.append(of(data[at : at + length]))
                    if len(rows) == 500:
                        yield as_batch(rows)
                        rows = []
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_pydict({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})

    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return archives(spark, path, "part-*").select("content").mapInArrow(read, ", ".join(f"{k} {names[v]}" for k, v in kinds.items()))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all ``pages``, normalises the archives, and lists the records read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), f"{path}/whole")
    normalise_archives(spark, f"{path}/whole", f"{path}/members")
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) AS BIGINT)")
    return read_archives(spark, f"{path}/members/archives", with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
