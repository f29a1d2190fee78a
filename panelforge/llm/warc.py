"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

Every archive begins with a skippable Zstandard frame that holds a dictionary, made from the
archive's own first records. Each record follows as a frame of its own, so single records can
be read, and small ones still profit from what pages have in common. A payload that is already
archived is not stored again: its record is a revisit that names the first.

Tasks write the archives themselves, each under a new name, through whatever file system the
folder's address names. An index lists the archives of the tasks that succeeded. Files that a
lost or repeated task has left are not in it and are never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.llm.stored import stored

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that is kept for dictionaries
SAMPLE, DICTIONARY = 4 << 20, 64 << 10  # bytes of records a dictionary is made from, and its size
COMMON = 10_000  # a payload of more than one record in so many is common
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INDEX = "archive string, records long, bytes long"
RECORDS = "id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``records(id, payload)`` with ``payload_digest`` and ``refers_to``.

    Of records with equal payloads of at least ``least_bytes`` the one with the smallest id is
    kept, and the others refer to its id; elsewhere ``refers_to`` is null. Rows that repeat the
    kept id are kept too. Records without an id refer to the others but are never referred to.
    """
    rows = records.drop("payload_digest", "refers_to").withColumn("payload_digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= least_bytes
    repeated = rows.where(large).groupBy("payload_digest").agg(F.min("id").alias("_first"), F.count("*").alias("_copies"))
    repeated = stored(repeated.where("_copies > 1"), "repeated-payloads")
    limit = rows.count() / COMMON
    common = repeated.where(F.col("_copies") > limit).select("payload_digest", F.col("_first").alias("_common"))
    marked = rows.join(F.broadcast(common), "payload_digest", "left")  # at most COMMON rows
    # Rows that have their answer are spread by their id and find no partner.
    spread = F.concat_ws(" ", "payload_digest", F.when(F.col("_common").isNotNull(), F.coalesce(F.col("id"), F.lit(-1))))
    seldom = repeated.where(F.col("_copies") <= limit).select(F.col("payload_digest").alias("_key"), "_first")
    marked = marked.withColumn("_key", spread).join(seldom, "_key", "left")
    first = F.coalesce("_common", "_first")
    return marked.withColumn("refers_to", F.when(large & ~first.eqNullSafe(F.col("id")), first)).drop("_key", "_common", "_first")


def _address(record_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:record:{record_id}>"


def record_bytes(row: dict, written: str) -> bytes:
    """One WARC record of a row ``id, url, payload, payload_digest, refers_to``."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    block = HTTP % len(payload) + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _address(row["id"]),
        "WARC-Date": written,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": "sha256:" + row["payload_digest"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = _address(row["refers_to"])
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def make_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what ``records`` share; None if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY, [r[: SAMPLE // 8] for r in records], k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _write(folder: str, written: str):
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(row, written) for batch in batches for row in batch.to_pylist())
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE:
                break
        if not sample:
            return
        files, root = FileSystem.from_uri(folder)
        name, count, total = f"{uuid.uuid4().hex}.warc.zst", 0, 0
        dictionary = make_dictionary(sample)
        encoder = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                data = dictionary.as_bytes()
                total += out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for part in (sample, records):
                for record in part:
                    total += out.write(encoder.compress(record))
                    count += 1
                sample.clear()
        yield pa.record_batch([[name], [count], [total]], ["archive", "records", "bytes"])

    return archive


def write_archives(records: DataFrame, folder: str, written: str, least_bytes: int = 100) -> DataFrame:
    """Archive ``records(id, url, payload)`` below ``folder``; returns the index of archives.

    Each task writes one archive, so the partitions of ``records`` set their number.
    ``written`` is the date of all records, as ``2024-01-31T00:00:00Z``. A null payload is an
    empty one; a null url is left out. See :func:`mark_revisits` for equal payloads. Ids name
    the records and should be unique; records without one get a random name. An empty table
    makes an index without archives. Other columns are not read.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = mark_revisits(records.select(F.col("id").cast("long").alias("id"), "url", payload.alias("payload")), least_bytes)
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    rows.mapInArrow(_write(folder, written), INDEX).write.parquet(f"{folder}/index")
    return records.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def records_of(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open archive, one at a time."""
    start = archive.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    dictionary = None
    if magic == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive.read(size))
    else:
        archive.seek(0)
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True) as plain:
        text = io.BufferedReader(plain, 1 << 20)
        while text.readline():
            lines = iter(lambda: text.readline().decode().rstrip("\r\n"), "")
            head = dict(line.split(": ", 1) for line in lines)
            yield head, text.read(int(head["Content-Length"]))
            text.read(4)  # two line ends close a record


def _record_id(address: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", address or "")
    return int(found[1]) if found else None


def _row(head: dict[str, str], block: bytes, payloads: bool) -> dict:
    """A row of ``RECORDS``; what a revisit says of its payload stands in its headers."""
    http, payload = block.split(b"\r\n\r\n", 1)
    revisit = head["WARC-Type"] == "revisit"
    length = re.search(rb"Content-Length: (\d+)", http)
    return {
        "id": _record_id(head["WARC-Record-ID"]),
        "record_type": head["WARC-Type"],
        "url": head.get("WARC-Target-URI"),
        "refers_to": _record_id(head.get("WARC-Refers-To")),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(length[1]) if revisit else len(payload),
        "payload": payload if payloads and not revisit else None,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all indexed archives below ``folder``.

    Digest and length of a response are taken from the payload itself. A revisit has no
    payload; without ``payloads`` that column is null everywhere. One task reads an archive,
    record by record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            rows, size = [], 0
            with files.open_input_file(f"{root}/{name}") as archive:
                for head, block in records_of(archive):
                    rows.append(_row(head, block, payloads))
                    size += len(rows[-1]["payload"] or b"") + 500
                    if size >= SAMPLE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORDS.split(", "))])
    index = spark.read.schema(INDEX).parquet(f"{folder}/index").select("archive")
    return index.repartition(max(1, index.count())).mapInArrow(read, RECORDS)
