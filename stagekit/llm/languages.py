"""Language identification with character language models.

One interpolated Kneser-Ney model of letters is trained per language. All models share sorted
arrays of n-gram hashes, so scoring a text is a binary search per character and works on whole
batches of texts at once. A text gets the language whose model gives the lowest cross-entropy per
character; texts that even the best model explains far worse than it explained held-back training
texts are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagekit.llm.common import unit_hash, use_small_batches

ORDER = 4
UNKNOWN = "und"
#: Letters that a model reserves probability for, seen in training or not.
ALPHABET = 4096
#: Characters scored at once; longer texts are scored in pieces.
PIECE = 100_000
#: Texts are pulled towards the typical entropy by this many characters' weight before rejection.
PRIOR_CHARS = 60
START, SPACE = 1, 32
_BASE = np.uint64(0x9E3779B97F4A7C15)

RESULT = "lang string, score double, accepted boolean, bits_per_char double"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point its own code if it is a letter, else that of a space."""
    return np.fromiter((c if chr(c).isalpha() else SPACE for c in range(0x110000)), np.uint32, 0x110000)


def _characters(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all pieces in a row, the piece of each, and which of them count.

    Runs of anything but letters become one space; each piece follows START marks.
    """
    pad = chr(START) * (ORDER - 1)
    lowered = [pad + p.lower() for p in pieces]
    raw = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    begins = np.cumsum(sizes) - sizes
    codes = _letter_codes()[raw]
    pads = (begins[:, None] + np.arange(ORDER - 1)).ravel()
    codes[pads] = START
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) & (codes[:-1] != START)
    counts = keep.copy()
    counts[pads] = False
    return codes[keep], np.repeat(np.arange(len(pieces)), sizes)[keep], counts[keep]


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each character, for n = 0 to ORDER."""
    values = codes.astype(np.uint64) + np.uint64(1)
    out, factor = [np.zeros(len(codes), np.uint64)], np.uint64(1)
    with np.errstate(over="ignore"):
        for n in range(ORDER):
            shifted = values if n == 0 else np.concatenate([np.zeros(n, np.uint64), values[:-n]])
            factor = factor * _BASE
            out.append(out[-1] + shifted * factor)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Sorted n-gram hashes with a row of log-probabilities (one for each language) beside each."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    sharpness: float = 1.0
    typical_bits: float = 0.0
    most_bits: float = float("inf")

    def totals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log2-likelihood of each text under each language, and its scored characters."""
        bits, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        block: list[str] = []
        owner: list[int] = []
        held = 0
        for k, text in enumerate(texts):
            for i in range(0, len(text), PIECE):
                block.append(text[i : i + PIECE])
                owner.append(k)
                held += len(block[-1])
                if held >= PIECE:
                    self._add(block, np.array(owner), bits, sizes)
                    block, owner, held = [], [], 0
        if block:
            self._add(block, np.array(owner), bits, sizes)
        return bits, sizes

    def _add(self, pieces: list[str], owner: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> None:
        codes, piece, counts = _characters(pieces)
        grams = _grams(codes)
        left = np.flatnonzero(counts)
        sizes += np.bincount(owner[piece[codes > SPACE]], minlength=len(sizes))
        passed = np.zeros((len(left), len(self.languages)), np.float32)
        for n in range(ORDER, -1, -1):
            if n:
                at, found = _find(self.keys[n], grams[n][left])
                scored = self.log_p[n][at[found]] + passed[found]
            else:
                found = np.ones(len(left), bool)
                scored = passed - np.float32(np.log2(ALPHABET))
            where = owner[piece[left[found]]]
            for k in range(len(self.languages)):
                bits[:, k] -= np.bincount(where, scored[:, k], len(bits))
            left, passed = left[~found], passed[~found]
            if not len(left):
                break
            at, known = _find(self.contexts[n], grams[n - 1][left - 1])
            passed[known] += self.log_backoff[n][at[known]]

    def judge(self, bits: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
        """Language, confidence and acceptance of texts from what ``totals`` gives."""
        best = bits.argmin(axis=1)
        gap = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(np.maximum(sizes, 1))[:, None]
        score = 1 / np.exp2(-self.sharpness * gap).sum(axis=1)
        least = bits.min(axis=1)
        eased = (least + PRIOR_CHARS * self.typical_bits) / (sizes + PRIOR_CHARS)
        some = sizes > 0
        return pd.DataFrame(
            {
                "lang": np.where(some, np.array(self.languages, object)[best], UNKNOWN),
                "score": np.where(some, score, 0.0),
                "accepted": some & (eased <= self.most_bits),
                "bits_per_char": least / np.maximum(sizes, 1),
            }
        )


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Fit interpolated Kneser-Ney models from the columns lang, gram (ORDER characters), n."""
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    codes = np.frombuffer("".join(counts["gram"]).encode("utf-32-le", "replace"), np.uint32).reshape(-1, ORDER)
    flat = _grams(np.ascontiguousarray(codes).ravel())
    grams = [g.reshape(-1, ORDER) for g in flat]
    size = len(languages)
    keys, log_p = [np.zeros(1, np.uint64)], [np.zeros((1, size), np.float32)]
    contexts, log_backoff = [np.zeros(1, np.uint64)], [np.zeros((1, size), np.float32)]
    lower = np.full((1, size), 1 / ALPHABET)
    for n in range(1, ORDER + 1):
        # The highest order counts occurrences; lower ones count the different characters before.
        own = pd.DataFrame(
            {"lang": lang, "gram": grams[n][:, -1], "context": grams[n - 1][:, -2], "rest": grams[n - 1][:, -1]}
        )
        if n == ORDER:
            own["n"] = counts["n"].to_numpy()
        else:
            own["wider"] = grams[n + 1][:, -1]
            own = own.drop_duplicates(["lang", "wider"]).assign(n=1)
        own = own.groupby(["lang", "gram", "context", "rest"], as_index=False)["n"].sum()
        own_keys, first, at = np.unique(own["gram"].to_numpy(), return_index=True, return_inverse=True)
        own_contexts, context_at = np.unique(own["context"].to_numpy(), return_inverse=True)
        who, seen = own["lang"].to_numpy(), own["n"].to_numpy()
        ones, twos = (np.bincount(who[seen == k], minlength=size) for k in (1, 2))
        discount = np.where(ones > 0, ones / np.maximum(ones + 2 * twos, 1), 0.5).clip(0.1, 0.9)
        total, kinds = np.zeros((len(own_contexts), size)), np.zeros((len(own_contexts), size))
        np.add.at(total, (context_at, who), seen)
        np.add.at(kinds, (context_at, who), 1)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        p = np.zeros((len(own_keys), size))
        p[at, who] = (seen - discount[who]) / total[context_at, who]
        under = _find(keys[n - 1], own["rest"].to_numpy()[first])[0] if n > 1 else np.zeros(len(own_keys), int)
        p += backoff[context_at[first]] * lower[under]
        keys.append(own_keys)
        log_p.append(np.log2(p).astype(np.float32))
        contexts.append(own_contexts)
        log_backoff.append(np.log2(backoff).astype(np.float32))
        lower = p
    return LanguageModel(languages, keys, log_p, contexts, log_backoff)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            seen: Counter[str] = Counter()
            for text in texts:
                for i in range(0, len(text), PIECE):
                    codes, _, counts = _characters([text[i : i + PIECE]])
                    line = codes.tobytes().decode("utf-32-le", "replace")
                    seen.update(line[k - ORDER + 1 : k + 1] for k in np.flatnonzero(counts))
            yield pd.DataFrame({"lang": lang, "gram": list(seen), "n": list(seen.values())})


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1500,
    margin_bits: float = 0.75,
) -> LanguageModel | None:
    """Train a model from labelled texts; None when there is no labelled text.

    At most ``rows_per_language`` texts of each language are used, chosen by a hash of their ids;
    this bounds the model and what reaches the Spark driver. A fifth of them is held back to
    calibrate the confidence and the highest accepted entropy, which is the highest among the
    held-back texts plus ``margin_bits`` a character. Rows without a text or label are ignored.
    """
    use_small_batches()
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    spread = unit_hash(F.col("id"), F.lit("language sample"))
    near = F.lit(False)
    for lang, n in sizes.items():
        near = near | ((F.col("lang") == lang) & (spread < min(1.0, 1.2 * rows_per_language / n)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("spread", "text"))
    sample = (
        rows.where(near)
        .withColumn("spread", spread)
        .withColumn("rank", rank)
        .where(F.col("rank") <= rows_per_language)
        .checkpoint()
    )
    fitting = sample.where("rank % 5 != 0 or rank = 1").select("lang", "text")
    fitting = fitting.repartition(max(8, 4 * len(sizes)))
    grams = fitting.mapInPandas(_count_grams, "lang string, gram string, n long")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy("lang", "gram").toPandas()
    if counts.empty:
        return None
    model = build_model(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, chars = shared.value.totals(list(batch["text"]))
            yield pd.DataFrame({"lang": batch["lang"], "bits": list(bits), "chars": chars})

    held = sample.where("rank % 5 = 0").select("lang", "text")
    tested = held.mapInPandas(totals, "lang string, bits array<double>, chars double").where("chars > 0").toPandas()
    _calibrate(model, tested.sort_values(["lang", "chars"]), margin_bits)
    return model


def _calibrate(model: LanguageModel, tested: pd.DataFrame, margin_bits: float) -> None:
    tested = tested[tested["lang"].isin(model.languages)]
    if tested.empty:
        return
    bits, chars = np.stack(tested["bits"].to_numpy()), tested["chars"].to_numpy()
    true = tested["lang"].map({x: k for k, x in enumerate(model.languages)}).to_numpy()
    gap = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(chars)[:, None]

    def loss(sharpness: float) -> float:
        p = np.exp2(-sharpness * gap)
        return -np.log(np.maximum((p / p.sum(axis=1, keepdims=True))[np.arange(len(true)), true], 1e-9)).mean()

    model.sharpness = min((2.0**k for k in range(-6, 5)), key=loss)
    least = bits.min(axis=1)
    model.typical_bits = float(least.sum() / chars.sum())
    eased = (least + PRIOR_CHARS * model.typical_bits) / (chars + PRIOR_CHARS)
    model.most_bits = float(eased.max() + margin_bits)


def identify_language(text: Column, model: Broadcast | None) -> Column:
    """A struct of lang, score (0 to 1), accepted and bits_per_char for each text.

    ``model`` is a broadcast LanguageModel. A null text, one without a letter, or any text where
    there is no model, is ``und``, scores 0 and is not accepted.
    """
    if model is None:
        return F.struct(
            F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
            F.lit(False).alias("accepted"), F.lit(None).cast("double").alias("bits_per_char"),
        )

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return model.value.judge(*model.value.totals([t or "" for t in texts]))

    return judge(text)
