"""Encoding text into the tokens of a SentencePiece merge model, and back.

The merge rule joins the best-ranked neighbouring pieces until none can be
joined. The encoder gets the same tokens from left to right. It takes the
longest piece that starts at a place and goes back when that fails. Two
neighbours are right exactly when merging their joint text gives the two again,
so only pairs are ever checked, and their answers are remembered. One bit per
place marks from where no tokenisation goes on, so no place is tried twice.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
MODEL = "piece_bpe_32k.model"
REMEMBERED = 1_000_000
SHORT = 40
NEVER = float("-inf")
ROWS = 500


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class _Memory(dict):
    """Answers by word; it starts anew when full and leaves out long words."""

    def __init__(self, answer: Callable[[str], bytes]):
        self.answer = answer

    def __missing__(self, word: str) -> bytes:
        found = self.answer(word)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class PieceTokenizer:
    """A merge-type SentencePiece model with byte fallback and no text rules
    but the leading space."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.surfaces = {}, {}, []
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for number in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(number)
            if pieces.is_byte(number):
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(number):
                self.surfaces.append(b"")
            elif pieces.is_unknown(number):
                self.surfaces.append(" \N{DOUBLE QUESTION MARK} ".encode())
            else:
                self.surfaces.append(piece.replace(SPACE, " ").encode())
                self.ids[piece] = number
                self.scores[piece] = pieces.get_score(number)
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.spaced = {number for piece, number in self.ids.items() if piece[0] == SPACE}
        self.words = self._word_pattern()
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.known = _Memory(self._word_ids)
        self.spaced_words = _Memory(self._ids)

    def _word_pattern(self) -> re.Pattern:
        """Cut text where no piece reaches across: before a space, around a line
        break, and between letters and the marks that no piece has after one."""
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach beyond a word")
        pairs = {a + b for piece in self.ids for a, b in pairwise(piece)}
        used = {b for a, b in pairs if a.isalpha()}
        marks = re.escape("".join(m for m in string.punctuation if m not in used))
        whole = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        return re.compile(f"{SPACE}*[^\\W\\d_]++(?=[{marks}])|{whole}" if marks else whole)

    def merge(self, text: str) -> list[str]:
        """Join the best-ranked neighbours, leftmost first, until none is left."""
        score = self.scores.get
        parts = list(text)
        joined = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters without a piece stand alone."""
        lengths: list[list[int]] = [[] for _ in word]
        for end, size in self.automaton.iter(word):
            lengths[end - size + 1].append(size)
        for at, sizes in enumerate(lengths):
            if not sizes:
                sizes.append(1)
        failed = 0
        taken: list[int] = []
        tries = [len(lengths[0]) - 1]
        at = 0
        while at < len(word):
            left = word[at - taken[-1] : at] if taken else ""
            choice = tries[-1]
            while choice >= 0:
                size = lengths[at][choice]
                if not failed >> (at + size) & 1 and self.fits(left, word[at : at + size]):
                    break
                choice -= 1
            if choice >= 0:
                tries[-1] = choice - 1
                taken.append(size)
                at += size
                if at < len(word):
                    tries.append(len(lengths[at]) - 1)
            else:
                failed |= 1 << at
                tries.pop()
                at -= taken.pop()
        pieces, at = [], 0
        for size in taken:
            pieces.append(word[at : at + size])
            at += size
        return pieces

    def _word_ids(self, word: str) -> bytes:
        found = array("i")
        for piece in self.split(word):
            number = self.ids.get(piece)
            if number is None:
                found.extend(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
            else:
                found.append(number)
        return found.tobytes()

    def encode(self, text: str | None) -> array:
        """The token ids of a whole text; none for an empty or null text."""
        if not text:
            return array("i")
        if text[0] == " " or "  " in text or SPACE in text:
            return array("i", self._ids(text.replace(" ", SPACE)))
        return array("i", b"".join(map(self.spaced_words.__getitem__, text.split(" "))))

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words.findall(SPACE + text)))

    def decode(self, ids: array) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD each."""
        surfaces = self.surfaces
        data = b"".join([surfaces[i] for i in ids])
        first = next((i for i in ids if surfaces[i]), None)
        if first in self.spaced:
            data = data[1:]
        return data.decode("utf-8", "each_byte")


@lru_cache(2)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model file's bytes; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Encode every whole text and decode its tokens again.

    The text column gives way to ``token_ids`` (array of int) and
    ``decoded_text``; the other columns stay, but for older ones of those two
    names. A null text counts as empty: no tokens, and an empty decoded text.
    """
    kept = [c for c in docs.columns if c not in (text, "token_ids", "decoded_text")]
    schema = T.StructType(
        [docs.schema[c] for c in kept]
        + [
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded_text", T.StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = [tokenizer.encode(t) for t in batch.column(len(kept)).to_pylist()]
                decoded = pa.array([tokenizer.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32())), decoded],
                    names=schema.names,
                )

    return docs.select(*kept, text).mapInArrow(run, schema)
