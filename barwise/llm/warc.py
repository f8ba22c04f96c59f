"""Web archives (WARC) written and read in parallel.

Every record is a gzip member of its own. A reading task gets a byte range of a file. It looks for the magic bytes of
gzip from there on, takes a candidate for a member only if its content begins as a WARC record does, and reads on from
member to member. A record belongs to the range in which its member starts, so each is read once wherever the cuts are.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from barwise.llm.frames import hinted, saved, slices, table
from barwise.storage import run_folder

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RANGE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match("file:/[^/]", path):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, which tells the length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]-_."),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": refers_to and PROFILE,
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """Write a record for every row and return the files, as ``path`` and ``length``.

    Of equal payloads with ``least_revisit`` bytes or more, the row with the smallest id holds the payload and the
    others refer to it. A null text is an empty payload. A task that is run again writes another file, and only files
    of tasks that ended well are returned.
    """
    payload = F.coalesce(pages[text_col], F.lit("")).cast(BinaryType())
    source = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"), payload.alias("text"), F.sha1(payload).alias("digest"))
    repeated = source.where(F.octet_length("text") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = source.join(hinted(saved(repeated, "payloads")), "digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    rows = known.select(F.col("id").cast("string").alias("id"), "url", "text", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, name = opened(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name, compression=None) as out:
            for batch in slices(batches):
                for page, url, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page, url, text, digest_of(text), first))
            length = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    return saved(rows.mapInArrow(write, StructType([StructField("path", StringType()), StructField("length", LongType())])), "archives")


class Members:
    """The gzip members of a file from some byte on, each as (start, content)."""

    def __init__(self, source, start: int, end: int):
        self.source, self.end = source, end
        self.at, self.held = start, b""
        source.seek(start)

    def more(self) -> bool:
        new = self.source.read(CHUNK)
        self.held += new
        return bool(new)

    def drop(self, count: int) -> None:
        self.held = self.held[count:]
        self.at += count

    def content(self) -> tuple[bytes, int] | None:
        """Content and length of the member at this place; None if no WARC record starts here."""
        unpack = zlib.decompressobj(31)
        parts, seen, fed = [], b"", 0
        while not unpack.eof:
            if fed == len(self.held) and not self.more():
                return None
            try:
                parts.append(unpack.decompress(self.held[fed : fed + CHUNK]))
            except zlib.error:
                return None
            fed = min(len(self.held), fed + CHUNK)
            if len(seen) < 5:
                seen += parts[-1][:5]
                if not b"WARC/".startswith(seen[:5]):
                    return None
        return b"".join(parts), fed - len(unpack.unused_data)

    def __iter__(self) -> Iterator[bytes]:
        while self.at < self.end:
            place = self.held.find(MAGIC)
            if place:
                # The magic bytes may lie across the end of what is held.
                self.drop(place if place > 0 else max(0, len(self.held) - len(MAGIC) + 1))
                if place < 0 and not self.more():
                    return
            elif found := self.content():
                yield found[0]
                self.drop(found[1])
            else:
                self.drop(1)


def parsed(content: bytes) -> dict[str, object]:
    """A record's fields in lower case, and its payload without the HTTP header."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return fields | {"payload": payload, "length": int(length[1]) if length else len(payload)}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of these files (``path``, ``length``): id, url, type, payload, and the length and digest of the full payload.

    Bytes that are no WARC record are passed over. No files give no rows.
    """
    ranges = files.where("length > 0").select("path", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start"))
    total = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1
    schema = StructType([*(StructField(n, StringType()) for n in ("record_id", "url", "record_type", "refers_to", "payload_digest")), StructField("payload_bytes", LongType()), StructField("payload", BinaryType())])
    kinds = pa.schema([*((n, pa.string()) for n in schema.names[:5]), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            system, name = opened(path)
            rows, held = [], 0
            with system.open_input_file(name) as source:
                for content in Members(source, start, start + range_bytes):
                    r = parsed(content)
                    whole = r.get("warc-type") == "response"
                    digest = digest_of(r["payload"]) if whole else r.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append((r.get("warc-record-id"), r.get("warc-target-uri"), r.get("warc-type"), r.get("warc-refers-to"), digest, r["length"], r["payload"] if whole else None))
                    held += len(content)
                    if held > CHUNK * 8:
                        yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], kinds)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], kinds)

    return ranges.repartition(max(1, int(total))).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back: what each record holds or refers to."""
    files = write_archives(table(spark, data_dir, "pages"), run_folder(spark, "warc"))

    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("long")

    found = read_archives(files)
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
