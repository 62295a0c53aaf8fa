"""WARC archives of web pages: written once per payload, read back as a table of chunks.

Archives are gzip-compressed with one member per record. Payloads are written and read in slices
of ``CHUNK`` bytes: a record of any size is a series of rows ``(record_id, chunk_no, data)`` that
carry the length and SHA-256 digest of the payload so far, so no reader holds a whole record.

Executors write below a folder that all of them share, each attempt under a name of its own; only
the files named in the returned table count, so a task that runs again leaves no double records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 18
#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk_no int, data binary, last boolean, "
    "payload_bytes long, payload_digest string"
)


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")


def with_record_types(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with payload digest, record type and reference.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes the one with the smallest id is
    the response and the others revisit it; a row that repeats the response's id is a response too.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).alias("html")
    ).withColumn("payload_digest", F.sha2(F.encode("html", "UTF-8"), 256))
    sizes = pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("payload_digest")
    firsts = sizes.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return pages.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", F.when(revisits, F.col("first_id")).alias("refers_to")
    )


def _header(fields: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields), "", ""]).encode()


def write(records: DataFrame, folder: str, at: datetime | None = None) -> DataFrame:
    """Write ``records`` (see :func:`with_record_types`) below ``folder``; returns their ``path``s.

    The result is computed when it is read: store it before use, so that it is computed once.
    """
    date = (at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(batches):
        name, out, n = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        fs, root = _open(folder)
        for batch in batches:
            payloads = batch.column("html").cast(pa.binary())
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "payload_digest", "refers_to")]
            for k, (page, url, digest, refers) in enumerate(zip(*columns, strict=True)):
                if out is None:
                    fs.create_dir(root, recursive=True)
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                payload = memoryview(payloads[k].as_buffer())
                http = _header([("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
                body = payload if refers is None else payload[:0]
                fields = [
                    ("WARC-Type", "response" if refers is None else "revisit"),
                    ("WARC-Record-ID", f"<{RECORD_ID}{'' if page is None else page}>"),
                    ("WARC-Date", date),
                    ("WARC-Target-URI", quote(url or "about:blank", safe="/:?#[]@!$&'()*+,;=%~")),
                    ("WARC-Payload-Digest", f"sha256:{digest}"),
                    ("Content-Type", "application/http; msgtype=response"),
                    ("Content-Length", str(len(http) + len(body))),
                ]
                if refers is not None:
                    fields[3:3] = [("WARC-Refers-To", f"<{RECORD_ID}{refers}>"), ("WARC-Profile", PROFILE)]
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(_header(fields, "WARC/1.1") + http))
                for start in range(0, len(body), CHUNK):
                    out.write(packer.compress(body[start : start + CHUNK]))
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "n_records": [n]})

    return records.mapInArrow(work, "path string, n_records long")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name; the first line has none."""
    out = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ")
        out[name.lower()] = value
    return out


def _page(record_id: str | None) -> int | None:
    text = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(text) if text else None


def _chunks(stream):
    """The rows of one archive: at least one for each record."""
    while fields := _fields(stream):
        start = stream.tell()
        http = _fields(stream)
        left = int(fields["content-length"]) - (stream.tell() - start)
        digest, size, number = hashlib.sha256(), 0, 0
        ids = (_page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to")))
        if fields["warc-type"] == "revisit":  # its payload is elsewhere; its headers describe it
            yield *ids, 0, b"", True, int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
        else:
            while True:
                data = stream.read(min(CHUNK, left))
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield *ids, number, data, left == 0, size, digest.hexdigest()
                number += 1
                if not left:
                    break
                if not data:
                    raise EOFError("the archive ends within a record")
        stream.read(4)


def read(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (``path``) as chunk rows.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the chunk; in the row
    marked ``last`` they are those of the full payload.
    """
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    schema = pa.schema(
        zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()], strict=True)
    )

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    def work(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                folder, _, name = path.rpartition("/")
                fs, root = _open(folder)
                rows, held = [], 0
                with fs.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    for row in _chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK)):
                        rows.append(row)
                        held += len(row[4]) + 200
                        if held >= 16 * CHUNK:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").mapInArrow(work, CHUNKS)
