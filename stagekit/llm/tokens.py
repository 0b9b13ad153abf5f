"""Exact token counts of texts of any length, for byte-level BPE vocabularies.

Short texts are encoded whole. Huge ones are encoded in overlapping chunks whose token starts are
known; two neighbours are spliced where both begin a token and where no token can reach across.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from stagekit.llm.common import use_small_batches

CHUNK = 32_768
OVERLAP = 128
#: White space so long that the split pattern can't look past it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{65536,}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` file of a byte-level BPE gives.

    The vocabulary runs in ``tiktoken``, which needs a fraction of the time for the same tokens.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        if (
            spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
        ):
            raise ValueError(f"{path}: only plain byte-level BPE files are supported")
        # Vocabulary files write bytes that aren't printable as characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in special}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.one_word = tiktoken.Encoding(f"{path} unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)
        self.sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, rank in [*ranks.items(), *((t.encode(), k) for t, k in special.items())]:
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special strings inside it are one token each."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) > CHUNK else ():
            # The last space of a run belongs to the word that follows.
            ends = run.end() == len(text) or text.startswith(self.special, run.end())
            end = run.end() if ends else run.end() - 1
            ids += self.encoding.encode(text[at : run.start()], allowed_special="all")
            ids += self.one_word.encode(text[run.start() : end])
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special="all")

    def count(self, text: str) -> int:
        """Number of tokens of a text of any length."""
        return len(self.encode(text)) if len(text) <= CHUNK else self.count_long(text)

    def _starts(self, data: bytes, begin: int, end: int) -> np.ndarray:
        sizes = self.sizes[self.encode(data[begin:end].decode())]
        return begin + np.cumsum(sizes) - sizes

    def count_long(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Number of tokens of a text, encoding about ``chunk`` bytes at a time.

        Where an overlap has no stable common boundary it is doubled; where the whole chunk has
        none, the chunk is.
        """
        data = text.encode()

        def whole(at: int) -> int:
            """The start of the character at a byte."""
            while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            return min(at, len(data))

        begin, end, counted = 0, whole(chunk), 0
        starts = self._starts(data, begin, end)
        while end < len(data):
            width, splice = overlap, None
            while splice is None:
                again = max(begin, whole(end - width))
                next_end = whole(max(end, again) + chunk)
                following = self._starts(data, again, next_end)
                common = np.intersect1d(starts[starts > again], following, assume_unique=False)
                splice = next((p for p in common[::-1].tolist() if _is_stable(data, p)), None)
                if again == begin:
                    break
                width *= 2
            if splice is None:
                end = whole(begin + 2 * (end - begin) + 4)
                starts = self._starts(data, begin, end)
                continue
            counted += int(((starts >= begin) & (starts < splice)).sum())
            begin, end, starts = splice, next_end, following
        return counted + int((starts >= begin).sum())


def _is_stable(data: bytes, at: int) -> bool:
    """Whether every encoding starts a token at a byte: white space after a visible ASCII character.

    The split pattern lets white space only begin a word, so what precedes it ends there, and what
    follows depends on nothing before it.
    """
    return data[at] in b" \n\r\t" and 32 < data[at - 1] < 127


@lru_cache(maxsize=4)
def load_counter(path: str) -> TokenCounter:
    """The counter of a ``.json`` file, kept for later batches in the same process."""
    return TokenCounter(path)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text as the ``tokenizers`` library gives them, without added special tokens.

    ``tokenizer_path`` must be readable on every executor. A null text has no tokens.
    """

    use_small_batches()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = load_counter(tokenizer_path)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
