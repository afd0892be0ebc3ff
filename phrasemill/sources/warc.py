"""Reading web-archive (WARC) files into one row per record.

The file list comes from Spark's ``binaryFile`` source with only the ``path``
column selected, so no file content passes through the driver or the JVM.
Each file is then read by one task of a ``mapInArrow`` step, which streams it
(whole-file gzip, per-record gzip or plain, detected by magic bytes) and
frames records strictly by their ``Content-Length``; a payload containing a
line 'WARC/1.0' is therefore never cut.  Output batches are capped by bytes,
so a file of any size is read in bounded memory.  A record that is cut short
or damaged keeps the bytes present and carries an ``error``.  Reading goes on at
the next member of a gzip file, so where every record is a member of its own,
only damaged ones suffer.
"""

from __future__ import annotations

import io
import zlib
from collections import deque
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WARC_SCHEMA = T.StructType([
    T.StructField("warc_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("warc_type", T.StringType()),
    T.StructField("warc_date", T.TimestampType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("trec_id", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    ("warc_file", pa.string()), ("record_no", pa.int64()), ("record_id", pa.string()),
    ("warc_type", pa.string()), ("warc_date", pa.timestamp("us", tz="UTC")),
    ("target_uri", pa.string()), ("trec_id", pa.string()), ("content_type", pa.string()),
    ("content_length", pa.int64()), ("payload", pa.binary()), ("error", pa.string()),
])

# Header fields copied to columns (names compared ignoring case).
_FIELDS = {"warc-record-id": "record_id", "warc-type": "warc_type",
           "warc-target-uri": "target_uri", "warc-trec-id": "trec_id",
           "content-type": "content_type"}

BATCH_BYTES = 32 * 1024 * 1024
_CHUNK = 1 << 20


def _open(path: str):
    """A binary stream for a file URI (local, HDFS or object store)."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return open(parts.path, "rb")
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


class GzipMembers:
    """The content of a gzip file of one or many members, as a stream that outlasts damage.

    At damage the stream ends, with the reason in ``damage``, until
    ``next_member`` finds the next member that begins with an archive record.
    """

    PIECE = 4096           # compressed bytes handled at a time
    KEPT = 4 << 20         # compressed bytes of a member in which to look for the next one
    MAGIC = b"\x1f\x8b\x08"

    def __init__(self, raw):
        self._raw = raw
        self._ahead: deque[bytes] = deque()   # compressed, put back to be read again
        self._ready, self._at = b"", 0        # decompressed, of which _at bytes are read
        self._start_member()

    def _start_member(self) -> None:
        self._inflate = zlib.decompressobj(31)
        self._member = bytearray()
        self.damage: str | None = None
        self.empty = True                     # the member has given no bytes so far

    def _next_piece(self) -> bytes:
        return self._ahead.popleft() if self._ahead else self._raw.read(self.PIECE)

    def _fill(self) -> bool:
        """Decompress some more; False at the end of the file and at damage."""
        while self.damage is None:
            if self._inflate.eof:
                if self._inflate.unused_data:
                    self._ahead.appendleft(self._inflate.unused_data)
                self._start_member()
            piece = self._next_piece()
            if not self._member:
                while piece and not (piece := piece.lstrip(b"\0")):  # padding between members
                    piece = self._next_piece()
            if not piece:
                self.damage = "compressed data ends early" if self._member else None
                return False
            self._member += piece
            try:
                data = self._inflate.decompress(piece)
            except zlib.error as error:
                self.damage = f"damaged compression: {error}"
                data = self._before_damage(len(piece))
            del self._member[:-self.KEPT]
            if data:
                self._ready, self._at, self.empty = self._ready[self._at:] + data, 0, False
                return True
        return False

    def _before_damage(self, size: int) -> bytes:
        """What the last ``size`` bytes of the member give up to the damage."""
        again, data = zlib.decompressobj(31), b""
        try:
            again.decompress(self._member[:-size])
            for byte in self._member[-size:]:
                data += again.decompress(bytes([byte]))
        except zlib.error:
            pass
        return data

    def peek(self, n: int = 1) -> bytes:
        if self._at == len(self._ready):
            self._fill()
        return self._ready[self._at:self._at + n]

    def read(self, n: int) -> bytes:
        data = self.peek(n)
        self._at += len(data)
        return data

    def readline(self) -> bytes:
        while (end := self._ready.find(b"\n", self._at) + 1) == 0:
            if not self._fill():
                end = len(self._ready)
                break
        line, self._at = self._ready[self._at:end], end
        return line

    def next_member(self) -> bool:
        """Leave the current member for the next one; False if there is none."""
        while self.damage is None and not self._inflate.eof and self._fill():
            self._ready, self._at = b"", 0
        self._ready, self._at = b"", 0
        if self.damage is None:
            return bool(self.peek())
        data = bytes(self._member[1:])
        while True:
            at = data.find(self.MAGIC)
            data = data[at:] if at >= 0 else data[-2:]
            while len(data) < self.PIECE and (piece := self._next_piece()):
                data += piece
            if not data.startswith(self.MAGIC):
                if self.MAGIC not in data and len(data) < self.PIECE:
                    return False
                data = data[1:]
                continue
            try:
                if zlib.decompressobj(31).decompress(data[:self.PIECE], 5) == b"WARC/":
                    self._ahead.extendleft(reversed([data[n:n + self.PIECE] for n in range(0, len(data), self.PIECE)]))
                    self._start_member()
                    return True
            except zlib.error:
                pass
            data = data[1:]


def _maybe_gunzip(raw):
    """Wrap gzip data (one or many members) in a decompressing stream."""
    buffered = io.BufferedReader(raw, buffer_size=_CHUNK) if not hasattr(raw, "peek") else raw
    if buffered.peek(2)[:2] == b"\x1f\x8b":
        return GzipMembers(buffered)
    return buffered


def _parse_date(value: str | None):
    if not value:
        return None
    try:
        return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def _read_exactly(stream, n: int) -> bytes:
    """``n`` bytes, or those before the file ends or its compression breaks."""
    parts, left = [], n
    while left > 0:
        chunk = stream.read(min(left, _CHUNK))
        if not chunk:
            break
        parts.append(chunk)
        left -= len(chunk)
    return b"".join(parts)


def _skip_blank_lines(stream) -> None:
    while stream.peek(1)[:1] in (b"\r", b"\n"):
        stream.readline()


def _read_record(stream, row: dict) -> None:
    """Fill ``row`` with the record that starts here."""
    if not stream.readline().startswith(b"WARC/"):
        row["error"] = "no WARC version line where a record should start"
        return
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            row["error"] = "file ends inside the record header"
            break
        key, sep, value = line.decode("utf-8", "replace").partition(":")
        if sep:
            headers.setdefault(key.strip().lower(), value.strip())
    for key, column in _FIELDS.items():
        row[column] = headers.get(key)
    row["warc_date"] = _parse_date(headers.get("warc-date"))
    try:
        length = int(headers.get("content-length", ""))
    except ValueError:
        length = None
    row["content_length"] = length
    if row["error"] is None and (length is None or length < 0):
        row["error"] = "missing or invalid Content-Length"
    elif row["error"] is None:
        row["payload"] = _read_exactly(stream, length)
        if len(row["payload"]) < length:
            row["error"] = f"truncated: {len(row['payload'])} of {length} bytes present"


def iter_records(stream, name: str):
    """Yield one dict per record of an open archive stream.

    After a record with an error, reading goes on at the next gzip member and
    ends where there is none.
    """
    record_no = 0
    members = isinstance(stream, GzipMembers)
    while True:
        _skip_blank_lines(stream)
        if not stream.peek(1) and not (members and stream.damage):
            return
        row = {"warc_file": name, "record_no": record_no, "record_id": None,
               "warc_type": None, "warc_date": None, "target_uri": None, "trec_id": None,
               "content_type": None, "content_length": None, "payload": b"", "error": None}
        begun = bool(stream.peek(1))
        if begun:
            _read_record(stream, row)
        _skip_blank_lines(stream)  # up to the member's end, where its checksum is
        # Damage before a member's first byte is that of the next record.
        if members and stream.damage and not stream.peek(1) and not (begun and stream.empty):
            row["error"] = row["error"] or stream.damage
        yield row
        if row["error"] is not None and not (members and stream.next_member()):
            return
        record_no += 1


def _batches(paths, root_path: str):
    """mapInArrow body: read every file named in the incoming batches."""
    rows, size = [], 0
    for batch in paths:
        for path in batch.column("path").to_pylist():
            rel = urlsplit(path).path
            rel = rel[len(root_path):] if rel.startswith(root_path) else rel
            try:
                with _open(path) as raw:
                    for row in iter_records(_maybe_gunzip(raw), rel.lstrip("/")):
                        rows.append(row)
                        size += len(row["payload"]) + 256
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                            rows, size = [], 0
            except OSError as exc:
                rows.append({"warc_file": rel.lstrip("/"), "record_no": None, "record_id": None,
                             "warc_type": None, "warc_date": None, "target_uri": None,
                             "trec_id": None, "content_type": None, "content_length": None,
                             "payload": b"", "error": f"unreadable file: {exc}"})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of every file below ``folder`` (contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(folder).select("path"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archive files below ``folder``; ``warc_file`` is
    the file's path relative to ``folder``.  One task reads one file at a
    time, and files are spread over the cluster's task slots."""
    paths = list_files(spark, folder)
    slots = max(1, spark.sparkContext.defaultParallelism)
    root_path = urlsplit(folder).path.rstrip("/") + "/"
    spread = paths.repartition(slots * 4, "path")
    return spread.mapInArrow(lambda it: _batches(it, root_path), WARC_SCHEMA)


def records_table(warc_rows: DataFrame) -> DataFrame:
    """The archive-records table (without ``error``) from read rows."""
    return warc_rows.where("record_no IS NOT NULL").drop("error")
