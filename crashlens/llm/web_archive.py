"""WARC archives: written by record, read back by byte range.

Every record is a gzip member of its own, so an archive can be read from the
middle.  A reading task gets a range of bytes, looks for the gzip magic number,
and takes a place for a record's start only if a WARC header can be decoded from
there.  It owns the records that start inside its range and reads the last one
to its end, wherever that is.

The reader takes archives of other programs too, as long as each record is a
member, which is the usual form.

When writing, equal payloads are stored once: the record with the smallest id is
the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import sliced
from crashlens.sources.sinks import work_path, written

#: Smaller payloads are always stored.
LEAST_SHARED_BYTES = 100
FILE_BYTES, SPLIT_BYTES, READ_BYTES = 64 << 20, 8 << 20, 1 << 16
MAGIC = b"\x1f\x8b\x08"
#: Enough of a gzip member to decode the first bytes of its content.
HEAD_BYTES = 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids that this module gives begin so.
PAGE = "urn:page:"
#: Records are handed on when their payloads reach this size.
TOGETHER = 4 << 20
RECORD = (
    "record_id string, record_type string, date string, uri string, refers_to string, payload_bytes long, payload_digest string"
)


def warc_record(row: dict, date: str) -> bytes:
    """One record as a gzip member; ``row`` has ``id``, ``uri``, ``payload``, ``digest`` and ``refers_to``."""
    payload = row["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{PAGE}{row['id']}>", "WARC-Date": date}
    if row["uri"] is not None:
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c in "\r\n" else c for c in row["uri"])
    fields["WARC-Payload-Digest"] = f"sha256:{row['digest']}"
    if row["refers_to"] is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{PAGE}{row['refers_to']}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; of a repeated one, the last."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def parse_record(data: bytes) -> dict:
    """The columns of :data:`RECORD` and the ``payload``.

    The payload of a record that holds an HTTP message is what follows the
    message's header, as it was sent; that of any other record is its whole
    block.  A revisit has none (null), and the size that its HTTP header names,
    if any.  Raises ``ValueError`` where a payload doesn't match its SHA-256;
    digests of other kinds are handed on unchecked.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, size, kind = rest[: int(fields["content-length"])], None, fields["warc-type"]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    digest = fields.get("warc-payload-digest")
    name = fields["warc-record-id"].strip("<>")
    if kind == "revisit":
        size = int(size) if size and size.isdecimal() else None
    else:
        size = len(payload)
        if digest and digest.startswith("sha256:") and digest != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(f"the payload of {name} doesn't match its digest")
    refers_to = fields.get("warc-refers-to")
    return {
        "record_id": name,
        "record_type": kind,
        "date": fields.get("warc-date"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


def _starts_record(data: bytes) -> bool:
    """Whether a WARC header can be decoded from ``data``, which begins with the magic number."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def members(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """The decoded records of an archive that start in the bytes from ``begin`` to ``end``."""
    size = file.size()
    data = file.read_at(min(end + HEAD_BYTES, size) - begin, begin)
    at = data.find(MAGIC)
    while 0 <= at < end - begin:
        if not _starts_record(data[at : at + HEAD_BYTES]):
            at = data.find(MAGIC, at + 1)
            continue
        unpacker, parts, place = zlib.decompressobj(31), [], begin + at
        while not unpacker.eof:
            piece = data[place - begin : place - begin + READ_BYTES] or file.read_at(min(READ_BYTES, size - place), place)
            if not piece:
                raise ValueError(f"the record at byte {begin + at} is cut off")
            parts.append(unpacker.decompress(piece))
            place += len(piece)
        yield b"".join(parts)
        at = data.find(MAGIC, place - len(unpacker.unused_data) - begin)


def write_archives(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for every row; returns the archives (``file`` and ``bytes``).

    ``key`` is an integer and not null.  A null payload is stored as an empty
    one.  Rows that repeat a key and its payload each get a record of the same
    type.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.col(uri).alias("uri"), F.coalesce(payload, F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
    # Only payloads that occur more than once; mostly a small table.
    first = written(shared.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    records = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first")))
    folder, date = work_path(spark, "archives"), f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        for batch in sliced(batches, "payload", FILE_BYTES):
            # A name of its own for each attempt; only the files named in the result count.
            name = f"{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{base}/{name}", compression=None) as file:
                for k in range(batch.num_rows):
                    file.write(warc_record(batch.slice(k, 1).to_pylist()[0], date))
                size = file.tell()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [size]})

    columns = records.select("id", "uri", "payload", "digest", "refers_to")
    return written(columns.mapInArrow(write, "file string, bytes long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the archives named by ``file`` and ``bytes``: :data:`RECORD`, and ``payload`` if asked for."""
    schema = RECORD + ", payload binary" * payloads
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("bytes", F.lit(1)) - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.select("file", begins.alias("begin"))
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as file:
                found, size = [], 0
                for data in members(file, row["begin"], row["begin"] + split_bytes):
                    record = parse_record(data)
                    found.append(record if payloads else record | {"payload": None})
                    size += len(data) if payloads else HEAD_BYTES
                    if size >= TOGETHER:
                        yield pa.RecordBatch.from_pylist(found, fields)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, fields)

    # An explicit number keeps Spark from putting these few rows into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "file", "begin").mapInArrow(read, schema)
