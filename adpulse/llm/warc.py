"""Web archives: one Zstandard frame for each WARC record.

An archive starts with a skippable frame that holds the compression
dictionary. Each record follows in a frame of its own, so a reader can decode
them one by one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import stored

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
SUFFIX = ".warc.zst"

# An archive is closed after the record that takes it over this size.
ARCHIVE_BYTES = 16 << 20

# The dictionary of an archive is trained on its first payloads.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 256

_READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20

RECORDS = (
    "archive string, place long, record_type string, record_id string, target_uri string, refers_to string,"
    " payload binary, payload_bytes long, payload_digest string, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A WARC record with the page as an HTTP response.

    A record that refers to another holds the response's headers only.
    """
    clean = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {clean}",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    if refers_to:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of a record, with ``problem`` set if its headers, lengths or
    digest don't hold."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    found = _headers(head)
    kind = found.get("warc-type")
    row = {
        "record_type": kind,
        "record_id": found.get("warc-record-id", "").strip("<>") or None,
        "target_uri": found.get("warc-target-uri"),
        "refers_to": found.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": found.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    size = found.get("content-length", "")
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in found]
    if not gap or not head.startswith(b"WARC/1.") or missing:
        return row | {"problem": f"headers: {', '.join(missing) or 'no WARC record'}"}
    if not size.isdigit() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"problem": f"length: {size} stated, {len(rest) - 4} found"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _headers(http).get("content-length", "")
    if kind == "revisit":
        return row | {"payload_bytes": int(stated) if stated.isdigit() else None}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    if stated.isdigit() and int(stated) != len(payload):
        return row | {"problem": f"payload length: {stated} stated, {len(payload)} found"}
    if row["payload_digest"] not in (None, payload_digest(payload)):
        return row | {"problem": "payload digest"}
    return row


def pack(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive: a dictionary if one can be trained on the
    records, then a frame for each."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[:DICTIONARY_SAMPLES])
        data = trained.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
        packer = zstandard.ZstdCompressor(dict_data=trained)
    except zstandard.ZstdError:  # too few or too short records
        packer = zstandard.ZstdCompressor()
    yield from map(packer.compress, records)


def unpack(archive: bytes) -> Iterator[tuple[int, bytes | None]]:
    """The place and content of each record. A damaged frame ends the archive
    with None as its content."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack("<II", view[at : at + 8].tobytes().ljust(8, b"\0"))
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            if at == 0 and magic == DICTIONARY_FRAME:
                data = view[8 : 8 + size].tobytes()
                if data[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at += 8 + size
            continue
        start, frame, parts = at, decoder.decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                piece = view[at : at + _READ_BYTES]
                parts.append(frame.decompress(piece))
                at += len(piece)
            if not frame.eof:
                raise zstandard.ZstdError("the frame is cut off")
        except zstandard.ZstdError:
            yield start, None
            return
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def with_originals(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages with ``refers_to``: of pages with equal payloads of at least
    ``least_bytes``, all but the one with the greatest id refer to it."""
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("same", F.sha2("payload", 256))
    copies = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    originals = stored(copies.filter("n > 1").drop("n"), "payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(originals, "same", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write ``page_id, url, payload, refers_to`` as archives; returns the
    number of records.

    ``folder`` is a URI of a file system that all executors reach. Archives
    are named by partition and number and moved in place when complete, so a
    task that runs again replaces its own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        waiting, size, archives, total = [], 0, 0, 0

        def close() -> None:
            name = f"{path}/{context.partitionId():06d}-{archives:05d}{SUFFIX}"
            with store.open_output_stream(f"{name}.{context.taskAttemptId()}") as out:
                for frame in pack(waiting):
                    out.write(frame)
            store.move(f"{name}.{context.taskAttemptId()}", name)

        for batch in batches:
            for row in batch.to_pylist():
                refers_to = None if row["refers_to"] is None else f"urn:page:{row['refers_to']}"
                page_id = "" if row["page_id"] is None else row["page_id"]
                waiting.append(make_record(f"urn:page:{page_id}", row["url"], row["payload"], refers_to))
                size += len(waiting[-1])
                total += 1
                if size >= archive_bytes:
                    close()
                    waiting, size, archives = [], 0, archives + 1
        if waiting:
            close()
        yield pa.RecordBatch.from_pydict({"records": pa.array([total], pa.int64())})

    ordered = pages.sortWithinPartitions("page_id", "url", F.sha2("payload", 256))
    return ordered.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder, one row each.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, also
    where a revisit leaves it out. ``problem`` says what is wrong with a
    record whose frame, headers, lengths or digest don't hold, else null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in schema]
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for place, record in unpack(content.as_py()):
                    found = {"problem": "damaged frame"} if record is None else parse_record(record)
                    rows.append(dict.fromkeys(names) | found | {"archive": path.as_py(), "place": place})
                    size += len(record or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORDS.split(","))])
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
    return files.select("path", "content").mapInArrow(read, RECORDS)
