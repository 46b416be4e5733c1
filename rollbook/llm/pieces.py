"""Tokenizing with each word's tokens kept for its next occurrence.

The tokenizers in use never let a token reach from a word into the white space behind
it. A text may therefore be cut before every run of white space that follows a word, and
the tokens of the pieces, put together, are those of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

cut = re.compile(r"\s*\S+|\s+").findall
#: A space or line end behind other white space, where no text may be cut.
run_of_spaces = re.compile(r"\s[ \n]").search
#: White space to Python but not to every tokenizer; a text with it is encoded whole.
unclear = re.compile("[\x1c-\x1f\x85]").search
#: A word after one space; such pieces may be encoded together with marks between them.
plain = re.compile(r" \S+").fullmatch
TOGETHER = 64
#: Texts that can stand between pieces; the first that the vocabulary has as one token is used.
MARKS = ("\n", " ~")


def words(text: str) -> list[str]:
    """``text`` cut before its spaces and line ends, in the fastest way it allows."""
    if "\0" in text or run_of_spaces(text):
        return cut(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceEncoder:
    """Token ids, as little-endian unsigned 32-bit integers, and decoded text of texts.

    ``most_pieces`` bounds the pieces kept, each with about 250 bytes, or 370 with its text. Once half as many are new, those not met since
    the last such time are forgotten; results never depend on it.
    """

    def __init__(self, path: str, with_text: bool = False, most_pieces: int = 1_200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.with_text = with_text
        marks = ((mark, self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in MARKS)
        #: A text to put between pieces and its id, if the vocabulary has one.
        self.mark, self.mark_id = next(((mark, ids[0]) for mark, ids in marks if len(ids) == 1), (None, None))
        self.most_pieces = most_pieces
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, str] = {}
        self.older = self.ids, self.text

    def learn(self, pieces: set[str]) -> None:
        """Make sure that the tokens of ``pieces`` are at hand."""
        new = pieces.difference(self.ids)  # unlike "- keys()", doesn't walk through all of ids
        if len(self.ids) + len(new) > self.most_pieces // 2:
            self.older, self.ids, self.text, new = (self.ids, self.text), {}, {}, pieces
        met = {p for p in new if p in self.older[0]}
        for now, before in zip((self.ids, self.text), self.older, strict=True):
            now.update((p, before[p]) for p in met if before)
        if not (unmet := list(new - met)):
            return
        if self.mark is not None:
            unmet = self.learn_together(unmet)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(unmet, add_special_tokens=False)]
        self.ids.update(zip(unmet, (array("I", ids).tobytes() for ids in found), strict=True))
        if self.with_text:
            texts = self.tokenizer.decode_batch(found, skip_special_tokens=False)
            spaced = (t + " " if ids else "" for t, ids in zip(texts, found, strict=True))
            self.text.update(zip(unmet, spaced, strict=True))

    def learn_together(self, pieces: list[str]) -> list[str]:
        """Encode plain pieces many at a time, which is faster; returns those left to do."""
        alone = [p for p in pieces if plain(p)]
        left = [p for p in pieces if not plain(p)]
        groups = [alone[at : at + TOGETHER] for at in range(0, len(alone), TOGETHER)]
        encoded = self.tokenizer.encode_batch_fast([self.mark.join(g) for g in groups], add_special_tokens=False)
        decode = self.tokenizer.decode
        between = f" {decode([self.mark_id], skip_special_tokens=False)} "
        for group, encoding in zip(groups, encoded, strict=True):
            found = encoding.ids
            ids = np.array(found, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark_id).tolist()
            texts = decode(found, skip_special_tokens=False).split(between) if self.with_text else group
            if len(ends) != len(group) - 1 or len(texts) != len(group):  # a piece holds the mark, or a token took it in
                left += group
                continue
            data = ids.tobytes()
            spans = zip([0, *(4 * end + 4 for end in ends)], [*(4 * end for end in ends), len(data)], strict=True)
            self.ids.update(zip(group, (data[a:b] for a, b in spans), strict=True))
            if self.with_text:
                self.text.update(zip(group, (text + " " for text in texts), strict=True))
        return left

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces = [[text] if unclear(text) else words(text) for text in texts]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.ids.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=2)
def encoder(path: str, with_text: bool = False) -> PieceEncoder:
    """This Python worker's encoder for the tokenizer file ``path``."""
    # A task has one core; the tokenizer's own threads would take those of other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path, with_text, 600_000 if with_text else 1_200_000)
