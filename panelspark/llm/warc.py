"""WARC archives as a Spark data source."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    WriterCommitMessage)

from panelspark.llm.tokenfiles import mounted_path
from panelspark.session import cut_lineage

HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
                  "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "written_at": "warc-date"}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, written_at string, payload_bytes long"
BLOCK = 1 << 16
HTTP_LIMIT = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(data: bytes) -> bytes:
    """One gzip member whose extra field "sl" tells its packed and unpacked
    length, so that a reader can step over it."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """One WARC record with its HTTP headers. A revisit has no payload, but the
    length and digest of the payload that it stands for."""
    payload = row["payload"] or b""
    sha1 = bytes.fromhex(row["sha1"]) if row.get("sha1") else hashlib.sha1(payload).digest()
    size = len(payload) if row.get("payload_bytes") is None else row["payload_bytes"]
    revisit = row.get("refers_to") is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["written_at"],
            "WARC-Target-URI": " ".join(row["target_uri"].split()) if row.get("target_uri") else None,
            "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
            "WARC-Profile": SAME_PAYLOAD if revisit else None, "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    """Writes one file for each task under a temporary name; the commit makes
    the files of the successful tasks visible."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(batch.num_rows):
                out = out or open(os.path.join(self.folder, "." + name), "wb")
                out.write(_member(record_bytes({c: batch.column(i)[at].as_py() for i, c in enumerate(batch.schema.names)})))
        if out:
            out.close()
        return _Written(name if out else None)

    def commit(self, messages) -> None:
        for m in messages:
            if m and m.name:
                os.replace(os.path.join(self.folder, "." + m.name), os.path.join(self.folder, m.name))

    def abort(self, messages) -> None:
        for m in messages:
            if m and m.name:
                os.remove(os.path.join(self.folder, "." + m.name))


class _Content:
    """The content of an archive as one stream, plain or gzip, with one record or
    many in each member. It is unpacked only as far as it is asked for."""

    def __init__(self, file):
        self.file, self.data = file, bytearray()
        self.packer = self.end = self.left = None
        packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        if packed:
            self._open(0)

    def _open(self, at: int) -> None:
        """Start on the member at a place of the file. Its extra field may tell
        where it ends and how much it holds."""
        self.file.seek(at)
        head = self.file.read(24)
        self.end = self.left = None
        if head[3:4] == b"\x04" and head[12:14] == b"sl":
            size, self.left = struct.unpack("<II", head[16:24])
            self.end = at + size
        self.file.seek(at)
        self.packer = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.packer and self.packer.eof:
            self._open(self.file.tell() - len(self.packer.unused_data))
        block = (self.packer and self.packer.unconsumed_tail) or self.file.read(BLOCK)
        if self.packer and block:
            block = self.packer.decompress(block, BLOCK)
            self.left = None if self.left is None else self.left - len(block)
            self.data += block
            return True
        self.data += block
        return bool(block)

    def until(self, enough) -> bool:
        """Unpack until there is enough; false if the archive ends before."""
        while not enough(self.data):
            if not self._more():
                return False
        return True

    def drop(self, n: int) -> None:
        """Go on by n bytes, over members of known length without unpacking them."""
        while n > len(self.data):
            n -= len(self.data)
            self.data.clear()
            if self.left is not None and n >= self.left:
                n -= self.left
                self._open(self.end)
            elif not self._more():
                raise ValueError("the archive ends within a record")
        del self.data[:n]


def _headers(text: bytearray) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _http_end(content: _Content, length: int) -> int:
    """Length of the HTTP headers at the start of a block; 0 if none end within ``HTTP_LIMIT``."""
    content.until(lambda d: len(d) >= min(length, HTTP_LIMIT) or b"\r\n\r\n" in d)
    return content.data.find(b"\r\n\r\n", 0, length) + 4 if b"\r\n\r\n" in content.data[:length] else 0


def read_records(path: str, wanted=lambda head: True, with_payload: bool = False) -> Iterator[tuple]:
    """Rows of one archive. Headers are parsed first; a record whose headers
    aren't wanted, or whose payload isn't asked for, isn't unpacked further
    where the archive tells its members' lengths.

    The payload is what follows the HTTP headers, as it was transferred, and in
    records without HTTP (``warcinfo``, ``resource``, ``metadata``) the whole block. The
    length of a revisit's is what its HTTP headers say, or null."""
    with open(path, "rb") as file:
        content = _Content(file)
        while True:
            while content.until(len) and content.data[0] in b"\r\n":
                content.drop(1)
            if not content.data:
                return
            if not content.until(lambda d: b"\r\n\r\n" in d):
                raise ValueError("the archive ends within a record")
            head_end = content.data.index(b"\r\n\r\n")
            head = _headers(content.data[:head_end])
            content.drop(head_end + 4)
            length = int(head["content-length"])
            row = {c: head.get(h) for c, h in HEADER_COLUMNS.items()}
            row |= {c: row[c].strip("<>") for c in ("record_id", "target_uri", "refers_to") if row[c]}
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            if wanted(row):
                start = _http_end(content, length) if head.get("content-type", "").startswith("application/http") else 0
                size = length - start
                if row["record_type"] == "revisit":
                    stated = _headers(content.data[:start]).get("content-length")
                    size = int(stated) if stated else None
                values = [*row.values(), size]
                if with_payload:
                    if not content.until(lambda d: len(d) >= length):
                        raise ValueError("the archive ends within a record")
                    values.append(bytes(content.data[start:length]))
                yield tuple(values)
            content.drop(length)


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition for each archive; filters on header columns are applied
    before a record's block is unpacked."""

    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload, self.wanted = folder, with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADER_COLUMNS and isinstance(f, EqualTo | In | IsNotNull):
                self.wanted.append((name, None if isinstance(f, IsNotNull) else {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        names = sorted(x for x in os.listdir(self.folder) if x.endswith((".warc", ".warc.gz")) and x[0] != ".")
        return [_File(os.path.join(self.folder, x)) for x in names] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        def wanted(row):
            return all(row[c] is not None if v is None else row[c] in v for c, v in self.wanted)

        return read_records(partition.path, wanted, self.with_payload) if partition.path else iter(())


class WarcSource(DataSource):
    """``format("warc")`` on a mounted folder of ``.warc`` and ``.warc.gz`` files. The option
    ``payload`` adds a binary column of payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA + (", payload binary" if self.options.get("payload") == "true" else "")

    def reader(self, schema) -> WarcReader:
        return WarcReader(mounted_path(self.options["path"]), "payload" in schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(mounted_path(self.options["path"]))


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let filters reach it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", *,
                  revisit_bytes: int = 0) -> None:
    """Write one record for each page. Pages with equal payloads of at least
    ``revisit_bytes`` bytes are stored once, with the largest id; the others are
    revisits that refer to it. Null bodies are empty. Rows that repeat the
    largest id are all stored whole, and so are equal payloads without any id.
    """
    register(pages.sparkSession)
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), body.alias("payload"),
                        F.length(body).cast("long").alias("payload_bytes"), F.sha1(body).alias("sha1"))
    shared = rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("sha1").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(shared.select("sha1", "kept"), "payloads")
    stored = F.when((F.col("payload_bytes") >= revisit_bytes) & ~F.col("id").eqNullSafe(F.col("kept")), F.col("kept"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    urn = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    (rows.join(shared, "sha1", "left").withColumn("stored", stored)
     .select(F.coalesce(urn(F.col("id")), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))).alias("record_id"), "target_uri", urn(F.col("stored")).alias("refers_to"), "payload_bytes", now.alias("written_at"),
             F.when(F.col("stored").isNull(), F.col("payload")).alias("payload"), F.when(F.col("stored").isNotNull(), F.col("sha1")).alias("sha1"))
     .write.format("warc").mode("append").save(folder))


def read_archives(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """All records of a folder of archives, with payloads if asked for."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
