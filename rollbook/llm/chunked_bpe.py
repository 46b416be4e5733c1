"""BPE encoding that reuses the tokens of passages that texts share.

A rolling hash over the characters decides where a text is cut, so equal passages are cut
alike wherever they stand. Each different chunk is encoded once. A cut may fall inside a
word or a run of white space; the pieces on both sides of it are then put together and
encoded again, from the last cut point on the left that agrees with the whole text to the
first on the right.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from rollbook.llm.common import read_documents
from rollbook.llm.pieces import PieceEncoder, cut, encoder, unclear

#: One character in so many ends a chunk.
CHUNK_CHARS = 512
FACTOR = 0x9E3779B97F4A7C15


def chunks(text: str) -> list[str]:
    """Cut ``text`` where a hash of the last 16 characters says so."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    factor, span = FACTOR, 1
    with np.errstate(over="ignore"):
        rolled = codes * np.uint64(FACTOR)
        while span < 16 and span < len(rolled):
            rolled = rolled[span:] + rolled[:-span] * np.uint64(factor)
            factor, span = factor * factor % (1 << 64), 2 * span
    if span < 16:
        return [text] if text else []
    ends = np.flatnonzero((rolled >> np.uint64(32)) % np.uint64(CHUNK_CHARS) == 0) + span
    edges = [0, *ends.tolist()]
    if edges[-1] < len(text):
        edges.append(len(text))
    return [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; ``most_chunks`` bounds the chunks kept."""

    def __init__(self, pieces: PieceEncoder, most_chunks: int = 10_000):
        self.pieces = pieces
        self.most_chunks = most_chunks
        #: Chunk: its first piece, ids and decoded text of its inner pieces, its last piece.
        self.known: dict[str, tuple[str, bytes, str, str]] = {}

    def learn(self, found: set[str]) -> None:
        """Encode the chunks that are new; their outer pieces may go on beyond the cuts."""
        if len(self.known) + len(found) > self.most_chunks:
            self.known = {c: self.known[c] for c in found & self.known.keys()}
        new = {chunk: cut(chunk) for chunk in found.difference(self.known)}
        self.pieces.learn({p for ps in new.values() for p in ps[1:-1]})
        for chunk, ps in new.items():
            ids, text = self.joined(ps[1:-1])
            self.known[chunk] = ps[0], ids, text, ps[-1] if len(ps) > 1 else ""

    def joined(self, pieces: list[str]) -> tuple[bytes, str]:
        get_ids, get_text = self.pieces.ids.__getitem__, self.pieces.text.__getitem__
        return b"".join(map(get_ids, pieces)), "".join(map(get_text, pieces))

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (little-endian unsigned 32-bit integers) and decoded text of each text."""
        parts = [[] if unclear(text) else chunks(text) for text in texts]
        self.learn(set().union(*parts))
        plans: list[list[tuple[bytes, str] | list[str]]] = []
        for text, own in zip(texts, parts, strict=True):
            if not own:
                plans.append([[text]] if text else [])
                continue
            plan, open_end = [], ""
            for chunk in own:
                first, ids, decoded, last = self.known[chunk]
                open_end += first
                if last:
                    plan += [cut(open_end), (ids, decoded)]
                    open_end = last
            plans.append([*plan, cut(open_end)])
        self.pieces.learn({p for plan in plans for step in plan if isinstance(step, list) for p in step})
        out = []
        for plan in plans:
            done = [self.joined(step) if isinstance(step, list) else step for step in plan]
            out.append((b"".join(ids for ids, _ in done), "".join(text for _, text in done)[:-1]))
        return out


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer: str) -> ChunkEncoder:
    """This Python worker's encoder for the tokenizer file."""
    return ChunkEncoder(encoder(tokenizer, with_text=True))


RESULT = StructType([StructField("ids", BinaryType()), StructField("decoded", StringType())])


def encode_texts(text: str | Column, tokenizer: str, digests: bool = False) -> Column:
    """Token ids and decoded text of each text by the tokenizer file, without end marks.

    The result is a struct of ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, equal to encoding and decoding the whole text at once. With ``digests``,
    ``decoded`` is the SHA-256 of the text, which spares sending it. A null text is empty.
    The file must lie at the same path on every executor.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encoders = chunk_encoder(tokenizer)
        ids, decoded = [], []
        for at in range(0, len(texts), 128):
            for one_ids, one_text in encoders.encode([t or "" for t in texts.slice(at, 128).to_pylist()]):
                ids.append(one_ids)
                decoded.append(hashlib.sha256(one_text.encode()).hexdigest() if digests else one_text)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(encode, RESULT)(text)


def encoding_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for each row of ``documents``."""
    return document_encodings(read_documents(spark, tables), tokenizer_dir)


def document_encodings(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = docs.select("doc_id", encode_texts("text", tokenizer, digests=True).alias("e"))
    return encoded.select(
        "doc_id",
        (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"),
        F.col("e.decoded").alias("decoded_sha256"),
    )
