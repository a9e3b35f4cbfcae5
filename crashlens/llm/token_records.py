"""Token ids as length-delimited binary records, with an index for shuffled reads.

A file is a sequence of records, each framed as

    length of the payload (8 bytes), masked checksum of those bytes (4),
    payload, masked checksum of the payload (4)

with all numbers little-endian.  A payload is the document's key (8 bytes) and
its token ids, two bytes each where the vocabulary allows, else four.  The
checksum is CRC-32, rotated and shifted so that a checksum over data that holds
checksums stays sound.  The index has a row for each record with its file,
offset and size, so that a reader can fetch records in any order.

Files are written by the tasks themselves into the folder the cluster shares,
under names that no other attempt uses.  Only the index, which Spark commits,
says which files count, so a repeated or lost task leaves no wrong record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, sliced
from crashlens.llm.library_encoder import library_encoder
from crashlens.llm.vocabulary import default_vocabulary, encode_texts, vocabulary
from crashlens.sources.sinks import work_path, written

#: A new file, and a new block of the index, begins after so many bytes.
BLOCK_BYTES = 16 << 20
_HEAD, _CHECK = struct.Struct("<QI"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` as one record."""
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_crc(length)) + payload + _CHECK.pack(masked_crc(payload))


def unframe(data: bytes) -> Iterator[bytes]:
    """The payloads of a sequence of records; raises ``ValueError`` where a checksum is wrong."""
    at = 0
    while at < len(data):
        length, check = _HEAD.unpack_from(data, at)
        payload = data[at + 12 : at + 12 + length]
        if check != masked_crc(data[at : at + 8]) or data[at + 12 + length : at + 16 + length] != _CHECK.pack(
            masked_crc(payload)
        ):
            raise ValueError(f"damaged record at byte {at}")
        yield payload
        at += 16 + length


@dataclass(frozen=True)
class TokenRecords:
    """Written records: their index, and how ids are stored."""

    index: DataFrame
    id_type: str

    def read(self) -> DataFrame:
        """All records in key order: ``doc_id``, ``start`` (ids of all records before) and ``ids``.

        ``ids`` holds the ids as little-endian unsigned 32-bit integers.  Every
        block of a file is read by one task, and every checksum is verified.
        """
        blocks = self.index.groupBy("part", "file").agg(
            F.sum("size").alias("bytes"), F.sum("n_ids").alias("n_ids"), F.min("nr").alias("nr")
        )
        parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
        before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
        within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("nr")) - F.col("n_ids")
        files = (
            blocks.join(parts.select("part", before.alias("before")), "part")
            .select("file", "bytes", (F.col("before") + within).alias("start"))
        )
        id_type = self.id_type

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as file:
                    payloads = list(unframe(file.read(row["bytes"])))
                ids = [np.frombuffer(p, id_type, offset=8).astype("<u4") for p in payloads]
                starts = row["start"] + offsets_of(np.array([len(i) for i in ids], np.int64))[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int.from_bytes(p[:8], "little", signed=True) for p in payloads], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

        # An explicit number keeps Spark from putting these few rows into one task.
        tasks = int(self.index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return files.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def write_token_records(
    docs: DataFrame, end_id: int, path: str | None = None, text: str = "text", key: str = "doc_id"
) -> TokenRecords:
    """Encode every whole text, append ``end_id`` and write the records in ascending order of ``key``.

    ``key`` must be an integer and not null.  A null or empty text gives a
    record with ``end_id`` alone; repeated rows give repeated records.  Other
    columns of ``docs`` are ignored.
    """
    vocabulary_path = path or default_vocabulary()
    id_type = "<u2" if max(end_id, len(vocabulary(vocabulary_path).labels) - 1) < 1 << 16 else "<u4"
    folder = work_path(docs.sparkSession, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary_path)
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        part = TaskContext.get().partitionId()
        for nr, batch in enumerate(sliced(batches, "text", BLOCK_BYTES)):
            ids, counts = encode_texts(batch.column("text"), vocabulary_path, encoder)
            stored, cuts = ids.astype(id_type), offsets_of(counts).tolist()
            end = np.array([end_id], id_type).tobytes()
            keys = batch.column("key").to_pylist()
            name = f"{part:06d}-{nr:05d}-{uuid.uuid4().hex}.records"
            sizes = []
            with store.open_output_stream(f"{base}/{name}") as file:
                for k, doc in enumerate(keys):
                    record = frame(struct.pack("<q", doc) + stored[cuts[k] : cuts[k + 1]].tobytes() + end)
                    file.write(record)
                    sizes.append(len(record))
            rows = len(keys)
            columns = {
                "part": pa.array([part] * rows, pa.int32()),
                "nr": pa.array([nr] * rows, pa.int32()),
                "file": pa.array([f"{folder}/{name}"] * rows, pa.string()),
                "doc_id": pa.array(keys, pa.int64()),
                "offset": pa.array(offsets_of(np.array(sizes))[:-1], pa.int64()),
                "size": pa.array(sizes, pa.int64()),
                "n_ids": pa.array(counts + 1, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    index = ordered.mapInArrow(
        write, "part int, nr int, file string, doc_id long, offset long, size long, n_ids long"
    )
    return TokenRecords(written(index, "token-index"), id_type)
