"""Write pages as WARC archives and read them back in parallel.

Archives are gzip files with one member per record, so a record can be read without those before it.
The reader cuts every file into byte ranges.  A task looks for the first gzip header in its range that
really opens a WARC record, and reads on from there; records belong to the range they start in.

Task output counts only once its row in the list of archives is committed, so a task that was lost and
run again leaves at most a file that nobody reads.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import free_name, stored

MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member with the WARC record of a page: a revisit of page ``first`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if first is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 100, file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder`` and return the list of
    archives: path and bytes.

    The payload is html in UTF-8, a null one empty.  Of pages with equal payloads of at least
    ``min_bytes``, the one with the smallest page_id holds it and the others refer to that.  Rows that
    repeat that very page_id, and rows without one, hold their own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.filter(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes))
    digests = stored(digests.select(F.col("page_id").cast("long"), F.sha2(payload, 256).alias("digest")), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    again = digests.join(firsts, "digest").filter("page_id > first").select(F.col("page_id").alias("again"), "first", "digest")
    again = again.distinct()
    digest_name = free_name(pages, "payload_digest")
    marked = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    marked = marked.withColumn(digest_name, F.sha2("payload", 256))
    marked = marked.join(again, (F.col("page_id") == F.col("again")) & (F.col(digest_name) == F.col("digest")), "left")

    def run(batches) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, size = None, "", 0
        listed = lambda: pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([size])], ["path", "bytes"])
        for batch in batches:
            for page_id, url, body, first in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(posixpath.join(root, name), compression=None)
                member = record(page_id, url, body, first, date)
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield listed()
        if out is not None:
            out.close()
            yield listed()

    return stored(marked.select("page_id", "url", "payload", "first").mapInArrow(run, "path string, bytes long"), "archives")


def members(source, start: int, end: int, step: int = 1 << 20) -> Iterator[bytes]:
    """The decoded records of an open archive that start at bytes ``start`` to ``end``."""
    source.seek(start)
    held, at = source.read(step), start  # ``held`` begins at byte ``at``

    def more() -> bool:
        nonlocal held
        extra = source.read(step)
        held += extra
        return bool(extra)

    while True:
        found = held.find(MAGIC)
        if found < 0:
            at += max(0, len(held) - 2)
            held = held[-2:]
            if at >= end or not more():
                return
            continue
        held, at = held[found:], at + found
        if at >= end:
            return
        decoder, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not decoder.eof:
                if used == len(held) and not more():
                    break
                parts.append(decoder.decompress(held[used:]))
                used = len(held)
                if sum(map(len, parts[:8])) >= 7 and not b"".join(parts[:8]).startswith(b"WARC/1."):
                    raise zlib.error("not a record")
        except zlib.error:
            held, at = held[1:], at + 1  # these bytes only look like a header
            continue
        if not decoder.eof:  # the file ends within what looked like a record
            held, at = held[1:], at + 1
            continue
        yield b"".join(parts)
        rest = decoder.unused_data
        at, held = at + len(held) - len(rest), rest


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record, in lower case, and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in lines}
    return headers, rest[: int(headers["content-length"])]


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame, split_bytes: int = 4 << 20, with_payload: bool = True) -> DataFrame:
    """Every record of the ``archives`` (path, bytes): page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload (null for revisits, and for all unless ``with_payload``).  Length and
    digest are taken from the payload read; a revisit states those of the payload it refers to."""
    splits = archives.filter(F.col("bytes") > 0).select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )

    def run(batches) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        rows: list[tuple] = []
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        held = 0
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                files, inner = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(inner) as source:
                    for data in members(source, start, start + split_bytes):
                        headers, block = parse(data)
                        http, _, body = block.partition(b"\r\n\r\n")
                        if headers["warc-type"] == "revisit":
                            fields = dict(line.lower().split(": ", 1) for line in http.decode().split("\r\n")[1:])
                            size, digest, body = int(fields["content-length"]), headers["warc-payload-digest"].split(":")[1], None
                        else:
                            size, digest = len(body), hashlib.sha256(body).hexdigest()
                        rows.append((
                            _page(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
                            _page(headers.get("warc-refers-to")), size, digest, body if with_payload else None,
                        ))
                        held += len(body or b"") if with_payload else 0
                        if len(rows) >= 5000 or held >= 8 << 20:
                            yield batch_of()
                            rows, held = [], 0
        if rows:
            yield batch_of()

    # The list of ranges is tiny: without a stated number Spark would merge it into one partition, read by one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(tasks, "path", "start").mapInArrow(
        run,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
