"""SentencePiece encoding and decoding of merge-type (BPE) models by a prefix table.

The pieces of a text's prefix are a prefix of the text's pieces wherever one ends. So each prefix
has one last piece: the piece that ends there and that may follow the last piece of what remains.
An automaton finds the pieces that end at each character, a test of two neighbours picks the one,
and the ids follow backwards from the end.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stagekit.llm.common import use_small_batches

SPACE = "▁"
#: Words and pairs of pieces remembered in each Python process. Words are kept in two generations of this
#: size each: when the newer one is full, it takes the place of the older one.
MOST_WORDS, MOST_PAIRS = 250_000, 400_000

codecs.register_error("mark-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """A pattern for parts of a text that are encoded apart, since no piece reaches across them.

    A part begins at space marks, and after a letter at punctuation that no piece has
    there. Line breaks and tabs that no piece has are parts of their own.
    """
    chars = set("".join(pieces))
    alone = re.escape("".join(c for c in "\n\r\t" if c not in chars))
    inside = {b for p in pieces for a, b in zip(p, p[1:], strict=False) if a.isalnum() and not a.isdecimal()}
    apart = re.escape("".join(c for c in ".,;:!?" if c not in inside))
    mark = f"(?:[^\\w{SPACE}{alone}]|[\\d_])"
    joined = f"(?:[^\\w{SPACE}{alone}{apart}]|[\\d_])"
    word = f"[^\\W\\d_]+(?:{joined}[^{SPACE}{alone}]*)?"
    own = f"[{alone}]|" if alone else ""
    return re.compile(f"{own}{SPACE}+{mark}*(?:{word})?|{mark}+(?:{word})?|{word}")


class PieceCodec:
    """Encoder and decoder for a BPE model without text normalisation."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            data = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError(f"{path}: only merge-type models that keep the text as it is are supported")
        self.dummy_prefix = SPACE if rules.add_dummy_prefix else ""
        library = SentencePieceProcessor(model_proto=data)
        self.eos = library.eos_id()
        self.unknown = library.unk_id()
        self.pieces = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type in (p.NORMAL, 0)}
        self.scores = {self.pieces[k]: model.pieces[k].score for k in self.ids.values()}
        self.ends = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.ends.add_word(piece, (len(piece), k))
        self.ends.make_automaton()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path}: pieces that span words are not supported")
        self.words = _word_pattern(list(self.ids))
        # The text of a piece by id; None for what decoding must treat on its own.
        self.surface = [p.replace(SPACE, " ") if self.ids.get(p) == k else None for k, p in enumerate(self.pieces)]
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}
        self.older: dict[str, tuple[bytes, str]] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                ((s, -k) for k in range(len(parts) - 1) if (s := self.scores.get(parts[k] + parts[k + 1])) is not None),
                default=None,
            )
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two pieces (or ``right`` alone, if ``left`` is -1) stay apart when encoded."""
        parts = [self.pieces[k] for k in (left, right) if k >= 0]
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        found = self.pairs[left * len(self.pieces) + right] = self.merge("".join(parts)) == parts
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text in which space marks stand for spaces."""
        last, sizes = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        known, width = self.pairs, len(self.pieces)
        for end, (size, piece) in self.ends.iter(word):
            end += 1
            if not sizes[end]:
                left = last[end - size]
                fits = known.get(left * width + piece)
                if fits or fits is None and self.may_follow(left, piece):
                    last[end], sizes[end] = piece, size
        ids, at = [], len(word)
        while at:
            if sizes[at]:
                ids.append(last[at])
                at -= sizes[at]
            else:  # a character that no piece has
                char = word[at - 1].encode("utf-8", "replace")
                ids += [self.bytes[b] for b in reversed(char)] if self.bytes else [self.unknown]
                at -= 1
        return ids[::-1]

    def _joined(self, ids: list[int]) -> str:
        texts = [self.surface[k] for k in ids]
        if None not in texts:
            return "".join(texts)
        parts: list[bytes] = []
        for k, text in zip(ids, texts, strict=True):
            if text is not None:
                parts.append(text.encode())
            elif k in self.byte_of:
                parts.append(bytes([self.byte_of[k]]))
            elif k == self.unknown:
                parts.append(" ⁇ ".encode())
        return b"".join(parts).decode("utf-8", "mark-each-byte")

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; control ids give nothing."""
        text = self._joined(ids)
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text

    def round_trip(self, text: str) -> tuple[np.ndarray, str]:
        """Ids of a text with an end id, and the text that they decode to."""
        ids, parts = [], []
        known, older = self.known, self.older
        marked = (self.dummy_prefix + text).replace(" ", SPACE) if text else ""
        for word in self.words.findall(marked):
            found = known.get(word)
            if found is None:
                found = older.get(word)
                if found is None:
                    own = self.encode_word(word)
                    found = array("i", own).tobytes(), self._joined(own)
                if len(word) <= 64:
                    if len(known) >= MOST_WORDS:
                        self.known, self.older = known, older = {}, known
                    known[word] = found
            ids.append(found[0])
            parts.append(found[1])
        ids.append(array("i", [self.eos]).tobytes())
        decoded = "".join(parts)
        if self.dummy_prefix and decoded.startswith(" "):
            decoded = decoded[1:]
        return np.frombuffer(b"".join(ids), np.int32), decoded


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """The codec of a ``.model`` file, kept with what it has learnt for later batches."""
    return PieceCodec(path)


def encode_pieces(text: Column, model_path: str) -> Column:
    """A struct of ``ids`` (array of int, an end id last) and ``decoded`` (the text of these ids).

    ``model_path`` must be readable on every executor. A null text is encoded as an empty one.
    """

    use_small_batches()

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        codec = load_codec(model_path)
        return pd.DataFrame([codec.round_trip(t or "") for t in texts], columns=["ids", "decoded"])

    return encode(text)
