"""WARC archives of web pages: writing them and reading them in sequence."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.rows import ROW_KEY, stored, with_row_key
from eventmart.session import new_work_dir, qualify

FILE_BYTES = 1 << 30
CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_32(data: bytes) -> str:
    """The digest as archives write it: SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes,
           refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with a page's record.

    A revisit has the HTTP header of the full payload, but not its content.
    """
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]")
        if url else None,
        "WARC-Page-ID": page_id,
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To-Page-ID": refers_to if revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    gz = zlib.compressobj(wbits=31)
    return (gz.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block
                        + b"\r\n\r\n") + gz.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``, which
    all executors must reach; returns the ``path`` and ``records`` of each.

    Of pages with equal html, that of the largest page_id gets the full record
    and the others revisit it.  Null html is an empty payload.  Each attempt of
    a task writes files of its own, and only those of the attempts that counted
    are listed.  A file ends after about 1 GiB.
    """
    keyed = with_row_key(pages.select("page_id", "url", "html"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = keyed.withColumn("digest", F.sha1(payload))
    last = F.max(F.struct("page_id", *ROW_KEY))
    repeated = (keyed.groupBy("digest").agg(last.alias("last"),
                                            F.count("*").alias("n"))
                .where("n > 1").select("digest", "last"))
    same = F.struct("page_id", *ROW_KEY).eqNullSafe(F.col("last"))
    rows = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", payload.alias("payload"),
        F.col("last.page_id").alias("refers_to"),
        (F.isnotnull("last") & ~same).alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = pafs.FileSystem.from_uri(folder)
        fs.create_dir(top, recursive=True)
        task = TaskContext.get()
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, size, count, files = None, 0, 0, []
        for batch in batches:
            for row in zip(*(c for c in batch.columns)):
                page, url, data, refers, revisit = (v.as_py() for v in row)
                if out is None:
                    path = (f"{top}/pages-{task.partitionId():06d}-"
                            f"{task.taskAttemptId()}-{len(files)}.warc.gz")
                    out, size, count = fs.open_output_stream(
                        path, compression=None), 0, 0
                member = record(page, url, data, refers, revisit, date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= FILE_BYTES:
                    out.close()
                    files.append((path, count))
                    out = None
        if out is not None:
            out.close()
            files.append((path, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in files], pa.string()),
             pa.array([f[1] for f in files], pa.int64())],
            names=["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"),
                  "archives")


class _Members:
    """The decompressed content of a file of gzip members, read piecemeal."""

    def __init__(self, source: BinaryIO):
        self._source, self._gz = source, zlib.decompressobj(31)
        self._raw, self._data = b"", b""

    def _more(self) -> bool:
        """Decompress some more of this member; False at its end."""
        if self._gz.eof:
            return False
        raw = (self._gz.unconsumed_tail or self._raw
               or self._source.read(CHUNK))
        self._raw = b""
        if not raw:
            raise ValueError("the archive ends inside a record")
        self._data += self._gz.decompress(raw, CHUNK)
        return True

    def begin(self) -> bool:
        """Go to the next member; False at the end of the file."""
        if self._gz.eof:
            self._raw, self._gz = self._gz.unused_data, zlib.decompressobj(31)
        self._raw = self._raw or self._source.read(CHUNK)
        return bool(self._raw)

    def head(self) -> list[bytes]:
        """The lines up to the next empty one."""
        while b"\r\n\r\n" not in self._data:
            if not self._more():
                raise ValueError("a record's header has no end")
        head, self._data = self._data.split(b"\r\n\r\n", 1)
        return head.split(b"\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self._data and not self._more():
                raise ValueError("a record is shorter than it says")
            piece, self._data = self._data[:size], self._data[size:]
            size -= len(piece)
            yield piece

    def end(self) -> None:
        """Check that the member ends here."""
        while self._more():
            pass
        if self._data != b"\r\n\r\n":
            raise ValueError("a record is longer than it says")
        self._data = b""


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (x.decode().split(":", 1) for x in lines[1:])
    return {k.lower(): v.strip() for k, v in pairs}


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, with their digests verified.

    Only a piece of a record is in memory at a time.
    """
    members = _Members(source)
    while members.begin():
        head = _fields(members.head())
        left = int(head["content-length"])
        block = hashlib.sha1()
        payload, http, size = hashlib.sha1(), b"", 0
        for piece in members.take(left):
            block.update(piece)
            if b"\r\n\r\n" not in http:
                http += piece
                if b"\r\n\r\n" not in http:
                    continue
                piece = http.split(b"\r\n\r\n", 1)[1]
            payload.update(piece)
            size += len(piece)
        members.end()
        found = {"warc-block-digest": block}
        if head["warc-type"] == "response":
            found["warc-payload-digest"] = payload
        for name, digest in found.items():
            told = head[name].removeprefix("sha1:")
            if told != base64.b32encode(digest.digest()).decode():
                raise ValueError(f"{name} of {head['warc-record-id']} differs")
        web = _fields(http.split(b"\r\n\r\n", 1)[0].split(b"\r\n"))
        refers = head.get("warc-refers-to-page-id")
        page = head.get("warc-page-id")
        if head["warc-type"] == "response" and (
                size != int(web["content-length"])):
            raise ValueError("a payload has not the length that it says")
        yield {
            "page_id": None if page is None else int(page),
            "url": head.get("warc-target-uri"),
            "payload_bytes": int(web["content-length"]),
            "payload_digest": head["warc-payload-digest"][5:],
            "record_type": head["warc-type"],
            "refers_to": None if refers is None else int(refers),
        }


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row for each record of the files that ``archives`` lists by ``path``,
    all on the file system of ``folder``; a damaged record fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(path, compression=None) as source:
                    rows = []
                    for found in read_records(source):
                        rows.append(found)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = max(1, archives.count())
    return archives.repartition(files).select("path").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest "
        "string, record_type string, refers_to long")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the cluster's shared folder, as a URI
    that all of the functions here understand."""
    spark = pages.sparkSession
    folder = qualify(spark, new_work_dir(spark, "warc"))
    return re.sub("^file:/+", "file:///", folder)
