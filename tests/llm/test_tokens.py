from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import chunked_bpe
from rollbook.llm.pieces import PieceEncoder
from rollbook.llm.token_files import file_system, read_frame, read_token_files, write_token_files
from rollbook.sources.tables import new_location

WORDS = ["the", "École", "don't", " ", "  ", "\n", "\n\n", "\t ", "é", "e\u0301", "42", "7x", "#", "&&", "...", "~", "<|endoftext|>", "<|startoftext|>",
         "\xa0", "\u3000", "\u2028", "\x1c", "\x85", "\x0b", "\u200b", "😀", "ß", "İ", "Σ", "中文字", "\u0301", "'s", "'", "a" * 300]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(n, seed=1):
    """Random made-up texts with odd white space, control strings and shared passages."""
    rng = random.Random(seed)
    shared = "".join(rng.choice(WORDS) + rng.choice(["", " "]) for _ in range(900))
    out = ["", " ", "a"]
    for _ in range(n):
        out.append("".join(rng.choice(WORDS) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 60))))
        if rng.random() < 0.3:
            out[-1] += shared[rng.randint(0, 500):]
    return out


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_tokens_of_the_whole(name):
    whole, pieces = Tokenizer.from_file(tokenizer_file(name)), PieceEncoder(tokenizer_file(name), most_pieces=50)
    some = texts(400)
    for text, ids in zip(some, pieces.encode(some), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_chunks_give_the_tokens_and_text_of_the_whole(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    some = texts(300, seed=2) + ["x" * 3000, " " * 3000]
    for size in (8, 512):
        monkeypatch.setattr(chunked_bpe, "CHUNK_CHARS", size)
        encoder = chunked_bpe.ChunkEncoder(PieceEncoder(path, with_text=True), most_chunks=40)
        for text, (ids, decoded) in zip(some, encoder.encode(some), strict=True):
            expected = whole.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, text
            assert decoded == whole.decode(expected, skip_special_tokens=False)


def test_encoded_column(make_docs):
    path = tokenizer_file("word_bpe_49k.json")
    docs = make_docs([(None, "One two"), (1, None), (1, "One two"), (1, "One two")])
    got = docs.select(chunked_bpe.encode_texts("text", path)["decoded"]).toPandas().iloc[:, 0].tolist()
    assert sorted(got) == ["", "one</w> two</w>", "one</w> two</w>", "one</w> two</w>"]


def test_token_files_come_back_in_order(spark, make_docs):
    path, whole = new_location(spark, "token_test"), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    some = texts(80, seed=3) + [None]
    docs = make_docs([(len(some) - i, t) for i, t in enumerate(some)] + [(None, "no id"), (3, "again")])
    index = write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), n_files=5)
    rows = sorted(read_token_files(index, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in rows], key=lambda i: (i is not None, i))
    texts_by_id = {len(some) - i: t or "" for i, t in enumerate(some)} | {None: "no id"}
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        encode = lambda text: [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert row.start == start and (ids == encode(texts_by_id[row.doc_id]) or row.doc_id == 3 and ids == encode("again"))
        start += len(ids)
    one = index.where("doc_id = 7").first()
    system, _ = file_system(path)
    damaged = bytearray(system.open_input_file(one.file).read())
    damaged[one.offset + 13] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        read_frame(__import__("pyarrow").BufferReader(bytes(damaged)), one.offset)
    assert write_token_files(docs.where(F.lit(False)), path + "-none", tokenizer_file("byte_bpe_50k.json")).count() == 0
