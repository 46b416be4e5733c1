"""Small pieces the training-data operators share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import new_location, write_snapshot

#: The six ASCII white-space characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_key(row_id: str | Column, text: str | Column) -> Column:
    """A join key for one document row that also works where ids are null or repeated.

    Rows with equal keys have the same id and text, so they share every result that
    depends on the text. Struct equality treats null fields as equal.
    """
    return F.struct(
        (F.col(row_id) if isinstance(row_id, str) else row_id).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so it is computed once."""
    return write_snapshot(df, new_location(df.sparkSession, label))


def read_documents(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def hash_bitmap(hashes: DataFrame, bits: int = 1 << 25) -> np.ndarray:
    """A bitmap with the bit ``hash mod bits`` set for each value of the one long column.

    It has ``bits / 8`` bytes (4 MB by default) whatever the number of rows, so it may
    be broadcast; it only spares rows that match nothing from a shuffle. A fuller
    bitmap lets more of them through and an exact join must always follow.
    """
    block_bits = 1 << 15
    name = hashes.columns[0]
    position = F.pmod(F.col(name), F.lit(bits))

    def blocks(batches):
        maps: dict[int, np.ndarray] = {}
        for batch in batches:
            at = np.unique(batch.column(0).to_numpy())
            for block in np.unique(at // block_bits).tolist():
                own = maps.setdefault(block, np.zeros(block_bits, dtype=bool))
                own[at[at // block_bits == block] % block_bits] = True
        if maps:
            packed = [np.packbits(m, bitorder="little").tobytes() for m in maps.values()]
            yield pa.RecordBatch.from_pydict({"block": list(maps), "map": packed})

    rows = (
        hashes.select(position.alias("at"))
        .where(F.col("at").isNotNull())
        .distinct()
        .repartition(16, F.floor(F.col("at") / block_bits))
        .mapInArrow(blocks, "block bigint, map binary")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in rows.collect():
        start = row["block"] * block_bits // 8
        bitmap[start : start + block_bits // 8] |= np.frombuffer(row["map"], dtype=np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (int64) may be one of those the bitmap was built from."""
    at = np.mod(hashes.astype(np.int64, copy=False), np.int64(len(bitmap) * 8))
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def maybe_in(bitmap: Broadcast, hashes: Column) -> Column:
    """False where a hash column surely has none of the values behind the bitmap."""
    found = lambda values: pa.array(in_bitmap(bitmap.value, values.to_numpy()))
    return F.arrow_udf(found, "boolean")(hashes)


def new_name(prefix: str) -> str:
    """A name no other file or column has."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
