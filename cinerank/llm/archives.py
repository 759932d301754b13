"""WARC archives of pages with a two-level capture index.

    archive/    WARC/1.1 records, each a gzip member of its own
    index/      capture lines sorted by reversed-host URL, 256 to a gzip member
    directory/  Parquet: the first key of every index block, and where it lies

A look-up searches the sparse directory, reads the one block, searches its lines
and reads the record's bytes.

Spark's text writer puts the members into files, so it is the output committer
that survives lost executors.  The writer ends each row with a separator.  A gzip
member ends with the high byte of its content's length, which is zero below
16 MB, so that zero byte serves as the separator; a larger record is followed by
an empty member, which readers pass over.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cinerank._shipping import ship_by_value
from cinerank.llm.text import batched

REVISIT_BYTES = 100  # shorter payloads are always stored in full
_LINES = 256
_RECORDS_PER_FILE = 50_000
_URN = "<urn:page:{}>"


def url_key(url: str | None) -> str:
    """`com,example,www)/path?query`: keys of one site and its parts lie together."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:  # not a URL: kept as it is, under no host
        return f"){url}"
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response with the payload, or a revisit that names the page it repeats."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _URN.format(page_id), "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = "".join(url.split())
    headers["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is None:
        headers["Content-Type"] = "application/http; msgtype=response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        headers["WARC-Refers-To"] = _URN.format(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = b""
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _member(data: bytes) -> bytes:
    member = gzip.compress(data, 6, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _write_members(rows: DataFrame, folder: str, per_file: int = 0) -> None:
    rows.select(F.col("data").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(folder)


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Archive (page_id, url, html), one record for each row.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least 100 bytes the one with the smallest page_id is stored and the others
    revisit it.  A row without page_id is stored in full under the id None.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("data", pa.binary())])

    def recorded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for page_id, url, html, digest, first in zip(*batch.columns):
                    page_id, first = page_id.as_py(), first.as_py()
                    refers_to = None if page_id is None or first == page_id else first
                    yield (_member(record(page_id, url.as_py(), html.as_py().encode(), digest.as_py(), refers_to, date)),)

        yield from batched(rows(), schema, 512)

    html = F.coalesce("html", F.lit(""))
    kept = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    repeated = (
        kept.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    _write_members(kept.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "first").mapInArrow(recorded, "data binary"), folder + "/archive", _RECORDS_PER_FILE)


def members(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each gzip member that is not empty."""
    at, step = 0, 1 << 16
    while at < len(data):
        unpack, parts, read = zlib.decompressobj(31), [], at
        while not unpack.eof:
            if read >= len(data):
                raise ValueError(f"the gzip member at {at} is cut short")
            parts.append(unpack.decompress(data[read : read + step]))
            read += step
        end = min(read, len(data)) - len(unpack.unused_data)
        if content := b"".join(parts):
            yield at, end - at, content
        at = end


def build_index(spark: SparkSession, folder: str) -> None:
    """Read the archive back and index every record in it."""
    lines = pa.schema([("key", pa.string()), ("line", pa.string())])
    blocks = pa.schema([("first_key", pa.string()), ("part", pa.int32()), ("offset", pa.int64()), ("length", pa.int64()), ("data", pa.binary())])

    def captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, content in zip(*batch.columns):
                    name = path.as_py().rpartition("/")[2]
                    for offset, length, data in members(memoryview(content.as_buffer())):
                        headers, payload = parse(data)
                        url, kind = headers.get("WARC-Target-URI"), headers["WARC-Type"]
                        digest = hashlib.sha256(payload).hexdigest()
                        stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind == "response" and digest != stated:
                            raise ValueError(f"the payload at {offset} of {name} has changed")
                        yield url_key(url), json.dumps({
                            "key": url_key(url), "page_id": _page(headers["WARC-Record-ID"]), "record_type": kind, "payload_digest": stated,
                            "payload_bytes": len(payload) if kind == "response" else None,
                            "refers_to": _page(headers.get("WARC-Refers-To")), "file": name, "offset": offset, "length": length})

        yield from batched(rows(), lines)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            held, offset = [], 0
            part = TaskContext.get().partitionId()

            def block():
                data = _member("\n".join(line for _, line in held).encode())
                return held[0][0], part, offset, len(data) + 1, data

            for batch in batches:
                for key, line in zip(*(column.to_pylist() for column in batch.columns)):
                    held.append((key, line))
                    if len(held) == _LINES:
                        yield (found := block())
                        offset += found[3]
                        held = []
            if held:
                yield block()

        yield from batched(rows(), blocks, 256)

    files = spark.read.format("binaryFile").load(f"{folder}/archive").select("path", "content")
    files.mapInArrow(captures, "key string, line string").write.parquet(f"{folder}/lines")
    found = spark.read.parquet(f"{folder}/lines")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.repartitionByRange(parts, "key", "line").sortWithinPartitions("key", "line")
    ordered.mapInArrow(packed, "first_key string, part int, offset long, length long, data binary").write.parquet(f"{folder}/blocks")
    # One file for each part in turn, so that a block's part leads to its file.
    written = spark.read.parquet(f"{folder}/blocks")
    _write_members(written.repartitionById(parts, F.col("part")).sortWithinPartitions("offset"), f"{folder}/index")
    written.select("first_key", "part", "offset", "length").write.parquet(f"{folder}/directory")


def _page(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(value) if value not in ("", "None") else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All capture lines of the index; a revisit has its payload's size from the
    record that it refers to."""
    columns = "key string, page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, file string, offset long, length long"

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for _, _, data in members(memoryview(content.as_buffer())):
                    yield pa.RecordBatch.from_pydict({"line": data.decode().split("\n")})

    index = spark.read.format("binaryFile").load(f"{folder}/index").select("content").mapInArrow(unpacked, "line string")
    found = index.select(F.from_json("line", columns).alias("capture")).select("capture.*")
    stored = found.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"))
    revisits = found.filter("record_type = 'revisit'").join(stored, "refers_to", "left").withColumn("payload_bytes", F.col("bytes")).drop("bytes")
    return found.filter("record_type = 'response'").unionByName(revisits)


def look_up(spark: SparkSession, folder: str, url: str) -> list[tuple[dict, bytes]]:
    """(capture, payload) of every record of a URL, read from the few byte ranges
    that hold them.  A revisit has an empty payload and names another page."""
    key = url_key(url)
    directory = spark.read.parquet(f"{folder}/directory")
    before = directory.filter(F.col("first_key") < key).orderBy(F.desc("first_key"), F.desc("part"), F.desc("offset")).limit(1)
    found = []
    for block in before.union(directory.filter(F.col("first_key") == key)).toLocalIterator():
        data = _read_range(spark, f"{folder}/index", f"part-{block.part:05d}-*", block.offset, block.length)
        lines = [json.loads(line) for line in gzip.decompress(data).decode().split("\n")]
        for capture in lines[bisect_left(lines, key, key=lambda line: line["key"]) :]:
            if capture["key"] != key:
                break
            data = _read_range(spark, f"{folder}/archive", capture["file"], capture["offset"], capture["length"])
            found.append((capture, parse(gzip.decompress(data))[1]))
    return found


def _read_range(spark: SparkSession, folder: str, name: str, offset: int, length: int) -> bytes:
    java = spark.sparkContext._jvm
    pattern = java.org.apache.hadoop.fs.Path(folder, name)
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = files.open(files.globStatus(pattern)[0].getPath())
    try:
        source.seek(offset)
        return bytes(java.org.apache.commons.io.IOUtils.toByteArray(source, length))
    finally:
        source.close()


ship_by_value(__name__)
