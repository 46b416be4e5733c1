"""Token ids in binary record files with an offset index.

A file is a row of records. Each record holds the ids of one document and is framed so
that damage is found and any record can be read by itself::

    length of the data   unsigned 64-bit, little-endian
    checksum of those 8 bytes   unsigned 32-bit
    data   token ids, little-endian, 2 bytes each if the vocabulary allows, else 4
    checksum of the data   unsigned 32-bit

Checksums are CRC-32, masked (rotated and shifted by a constant) so that a checksum of
data that holds checksums stays useful.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.common import new_name, read_documents
from rollbook.llm.pieces import encoder
from rollbook.sources.tables import new_location

INDEX = (
    "doc_id bigint, file string, shard int, row int, offset bigint, width int, "
    "n_tokens bigint, start_in_shard bigint"
)
MASK_DELTA = 0xA282EAD8


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def read_frame(file: pa.NativeFile, offset: int) -> bytes:
    """The data of the record at ``offset``; fails if it is damaged."""
    file.seek(offset)
    head = file.read(12)
    length, crc = struct.unpack("<QI", head)
    if crc != masked_checksum(head[:8]):
        raise ValueError(f"damaged record length at byte {offset}")
    body = file.read(length + 4)
    if struct.unpack("<I", body[length:])[0] != masked_checksum(body[:length]):
        raise ValueError(f"damaged record at byte {offset}")
    return body[:length]


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Spark location."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_files: int | None = None,
) -> DataFrame:
    """Write the token ids of every text under the new folder ``path``; returns the index.

    Documents lie in ascending id order (null ids first, ties by a hash of the text) over
    ``n_files`` files (default: the session's shuffle partitions), each closed by
    ``end_id``. The index, saved as Parquet beside the files, says where each record is.
    A null text is empty and becomes the end id alone; repeated rows are written each.
    Other columns are ignored.

    A file is named by the attempt that writes it and only the index of attempts that
    succeed is kept, so a lost executor leaves no torn record in use.
    """
    n_files = n_files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        shard = TaskContext.get().partitionId()
        system, folder = file_system(path)
        name = f"{folder}/{new_name(f'tokens-{shard:06d}')}.rec"
        offset = tokens = row = 0
        file = None
        for batch in batches:
            for small in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                if file is None:
                    system.create_dir(folder)
                    file = system.open_output_stream(name)
                found = []
                texts = [t or "" for t in small.column(1).to_pylist()]
                for doc_id, ids in zip(small.column(0).to_pylist(), encode.encode(texts), strict=True):
                    data = np.frombuffer(ids + end, dtype="<u4").astype(f"<u{width}").tobytes()
                    record, n = framed(data), len(data) // width
                    file.write(record)
                    found.append((doc_id, name, shard, row, offset, width, n, tokens))
                    offset, tokens, row = offset + len(record), tokens + n, row + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), INDEX_TYPES, strict=True)],
                    INDEX_NAMES,
                )
        if file is not None:
            file.close()

    index = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(n_files, "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, INDEX)
    )
    index.write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]
INDEX_TYPES = [
    {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[field.split()[1]]
    for field in INDEX.split(", ")
]


def read_token_files(index: DataFrame, path: str) -> DataFrame:
    """The records the index names, read from their files in whatever order it has.

    Gives doc_id, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers). Any part of the index may be read, in any order; starts
    then still count the whole set if they are joined before filtering.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name, file = file_system(path)[0], None, None
        for batch in batches:
            for small in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                ids = []
                for wanted, offset, width in zip(*(small.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                    if wanted != name:
                        name, file = wanted, system.open_input_file(wanted)
                    data = np.frombuffer(read_frame(file, offset), dtype=f"<u{width}")
                    ids.append(data.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [small.column(0), small.column(1), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                )

    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return (
        index.join(shards.select("shard", before.alias("before")), "shard")
        .select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "file", "offset", "width")
        .mapInArrow(read, "doc_id bigint, start bigint, ids binary")
    )


def token_file_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of ``documents`` and describe each record as read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_location(spark, "token_files")
    index = write_token_files(read_documents(spark, tables), path, tokenizer)
    return read_token_files(index, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
