"""Pack tokenised documents into fixed-size training sequences.

Sum-of-squares packing: a document's tokens that do not fill a whole sequence go to the open
window for which the sum over fill levels of (open windows at that level)^2 afterwards is
smallest. The counts live in one array indexed by fill level. Keeping the levels evenly used
leaves a window of nearly every free size, so most windows fill exactly.

Windows that stay open too long would cost memory, and at the end of a partition they would be
padding. Both are settled the same way: their documents are laid end to end and cut into full
sequences. The last few tokens of a partition become sequences whose lengths are powers of two,
which need no padding. Every Spark partition packs its own documents; nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from recoflow.llm.text import utf8

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
MAX_OPEN_WINDOWS = 512
CACHED_WORDS = 600_000
TOKEN_BYTES = 4

# The vocabulary splits a word into letters, single digits, other characters and English
# contractions before it merges pieces. Latin-1 words can be cut the same way beforehand,
# which lets "Word", "word," and "word." share one remembered result.
LATIN_WORD = re.compile("[!-~À-ÿ]+")
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

# The vocabulary spells a text's UTF-8 bytes as characters: printable Latin-1 characters stand for
# their own byte, and the other bytes, in order, are the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLED_BYTES = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def little_endian(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of white-space separated words.

    Words never merge across white space in this kind of vocabulary, so a text's ids are those
    of its words in a row. Results are remembered; the memory starts afresh when it is full.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece of a Latin-1 word, which needs no more cutting or normalising."""
        ids = self._pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(SPELLED_BYTES)
            ids = little_endian([token.id for token in self._merge(spelled)])
            if len(self._pieces) >= CACHED_WORDS:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if LATIN_WORD.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self._piece, LATIN_PIECES.findall(text.lower())))
        else:
            ids = little_endian(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, utf8(text).split())) + END_OF_DOCUMENT.to_bytes(TOKEN_BYTES, "little")


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One memory of words per Python worker, which keeps it from task to task."""
    return WordTokens(tokenizer_file)


class Piece(NamedTuple):
    """Part of a document that lies in one sequence."""
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, tokens: int) -> tuple["Piece", "Piece"]:
        at = tokens * TOKEN_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


class WindowPacker:
    """Assigns pieces to sequences of at most ``size`` tokens, numbered from ``first_id``."""

    def __init__(self, size: int = SEQUENCE_TOKENS, first_id: int = 0, max_open: int = MAX_OPEN_WINDOWS):
        self.size, self.next_id, self.max_open = size, first_id, max_open
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        rest = Piece(doc_id, 0, ids, len(ids) // TOKEN_BYTES)
        while rest.length >= self.size:
            full, rest = rest.cut(self.size)
            self._close([full])
        if rest.length:
            self._place(rest)

    def _place(self, piece: Piece) -> None:
        length, levels = piece.length, self.levels
        # Growth of the sum of squares when a window moves from level h to h + length.
        growth = 2 * (levels[length:] - levels[:self.size + 1 - length]) + 2
        growth[-1] = 1 - 2 * levels[self.size - length]  # a full window leaves the count
        growth[0] = 2 * levels[length] + 1  # level 0: a new window
        usable = levels[:self.size + 1 - length] > 0
        usable[0] = True
        places = np.flatnonzero(usable)
        level = int(places[::-1][np.argmin(growth[places][::-1])])  # ties: the fullest window
        window = self.windows[level].pop() if level else []
        if level:
            levels[level] -= 1
        window.append(piece)
        if level + length == self.size:
            self._close(window)
            return
        self.windows[level + length].append(window)
        levels[level + length] += 1
        if levels.sum() > self.max_open:
            self._refill()

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for piece in window:
            self.rows.append((piece.doc_id, piece.start, piece.length, zlib.crc32(piece.ids), piece.doc_tokens,
                              self.next_id, offset))
            offset += piece.length
        self.next_id += 1

    def _refill(self) -> list[Piece]:
        """Cut the open windows' documents into full sequences; what is left stays open."""
        pieces = [p for level in sorted(self.windows) for window in self.windows[level] for p in window]
        self.windows.clear()
        self.levels[:] = 0
        window, used = [], 0
        for piece in pieces:
            while piece.length:
                head, piece = piece.cut(min(piece.length, self.size - used))
                window.append(head)
                used += head.length
                if used == self.size:
                    self._close(window)
                    window, used = [], 0
        if window:
            self.windows[used].append(window)
            self.levels[used] = 1
        return window

    def finish(self) -> None:
        """Close every open window, the last tokens in sequences of power-of-two lengths."""
        rest = self._refill()
        left = sum(p.length for p in rest)
        while left:
            target = 1 << (left.bit_length() - 1)
            left -= target
            window = []
            while target:
                head, tail = rest[0].cut(min(target, rest[0].length))
                rest = ([tail] if tail.length else []) + rest[1:]
                window.append(head)
                target -= head.length
            self._close(window)
        self.windows.clear()
        self.levels[:] = 0

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


PIECE_FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts and which sequence and offset hold it.

    A NULL or empty text is the end token alone. Repeated rows are packed as often as they
    occur, and a NULL id is kept. ``ids_crc32`` is the checksum of the piece's token ids as
    little-endian 32-bit numbers. Columns other than id and text are ignored. The vocabulary
    file (default: ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``) must exist on every executor.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", *PIECE_FIELDS)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_file)
        # A partition's sequences are numbered within a range of its own.
        packer = WindowPacker(size, first_id=TaskContext.get().partitionId() << 40)

        def written() -> pa.RecordBatch:
            columns = list(zip(*packer.take_rows())) or [()] * len(schema)
            return pa.record_batch([pa.array(c, type=pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, words.document(text.as_py()))
            yield written()
        packer.finish()
        yield written()

    return source.mapInArrow(pack, ", ".join(f"{name} long" for name in ("doc_id", *PIECE_FIELDS)))
