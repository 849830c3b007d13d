"""Token ids of whole texts by the public ``tokenizers`` library.

Encoding every text in full would spend nearly all its time on words met before. The
vocabularies used here cut a text at white space before they look for tokens, so each piece
between two spaces or line ends is encoded by the library once and its ids are kept. The ids
of a text are those of its pieces in order, equal to encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A piece is a word with the space before it, or white space that no word takes.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_RARE_SPACE = re.compile("[\x00\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MARKS = ".,!?#$%&*;:"
# Byte-level vocabularies write each byte as a printable character: itself where it is one,
# else the next free one from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}
# Pieces, of some 200 bytes each, that a task and a waiting worker hold at most. Those met first
# stay: common words come early, and half of all different words come once.
KEPT_PIECES = 600_000
COMMON_PIECES = 150_000
SLICE_TEXTS = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """The parts of a text that a vocabulary encodes one by one."""
    if not text:
        return []
    runs = any(pair in text for pair in ("  ", "\n\n", " \n", "\n "))
    if runs or text[0] in " \n" or text[-1] in " \n" or _RARE_SPACE.search(text):
        return _PIECE.findall(text)
    # Only single spaces and line ends between words: plain string methods do the same.
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


class Encoder:
    """Encodes texts by one vocabulary file; ids come as little-endian unsigned 32-bit bytes.

    Words of Latin letters with a mark behind them, most of any text, go straight to the
    library's merge model; every other piece takes the library's whole path. A word is merged
    once, whatever marks it meets.
    """

    _open: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.merge = self.library.model.tokenize
        # Some vocabularies fold case and drop spaces; others keep both.
        self.folds = not self.library.encode(" ", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """The encoder of this worker, which goes on from task to task."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def piece(self, piece: str) -> bytes:
        """The ids of a piece, kept for the next time."""
        if piece not in self.known:
            self.known[piece] = self.new_piece(piece)
        return self.known[piece]

    def new_piece(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        letters = word.lstrip(" ")
        if not letters.isalpha() or not letters.isascii() and max(letters) > "\xff":
            ids = self.library.encode(piece, add_special_tokens=False).ids
        elif len(word) < len(piece):
            return self.piece(word) + self.piece(piece[len(word):])
        else:
            kept = letters.lower() if self.folds else word
            if not kept.isascii():
                kept = kept.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids = [token.id for token in self.merge(kept.replace(" ", _BYTE_CHARS[0x20]))]
        return array("I", ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL and empty texts have none."""
        for text in texts:
            own = pieces(text or "")
            if len(self.known) > KEPT_PIECES:
                self.forget()
            for piece in set(own).difference(self.known):
                self.piece(piece)
            yield b"".join([self.known[piece] for piece in own])

    def forget(self) -> None:
        """Drop all pieces but those met first."""
        self.known = dict(islice(self.known.items(), COMMON_PIECES))


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of batches (doc_id, text), some texts at a time. Most pieces that a task has
    met are dropped at its end, so that a waiting worker holds little."""
    end, encoder = end_id.to_bytes(4, "little"), Encoder.of(path)
    for batch in batches:
        for at in range(0, len(batch), SLICE_TEXTS):
            part = batch.slice(at, SLICE_TEXTS)
            ids = [found + end for found in encoder.encode(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
    encoder.forget()
    pa.default_memory_pool().release_unused()


def with_ids(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the token ids of every text and ``end_id`` after them.

    ``ids`` holds little-endian unsigned 32-bit integers. A NULL text counts as empty. Other
    columns of ``docs`` are dropped.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: encoded(batches, path, end_id), "doc_id long, ids binary")
