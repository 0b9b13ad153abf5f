"""Document fingerprints from terms that are neither common nor rare (I-Match).

The lexicon holds the terms whose share of documents lies in a band. A fingerprint hashes the sorted
terms that a text has in the lexicon, and in many random subsets of it. Subsets come in several
densities, so that for texts of any length some of them catch only a few terms; those survive edits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stagekit.llm.common import use_small_batches

#: Subsets of each density; each density is a quarter of the one before.
SUBSETS, DENSITIES = 16, 5
WIDTH = 4  # hexadecimal digits for each subset
SEEDS = np.array([xxh64_intdigest(b"subset", k) | 1 for k in range(SUBSETS)], np.uint64)
EMPTY = "0" * WIDTH


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct terms of a text: words with A-Z in lower case."""
    terms = set((text or "").encode("utf-8", "replace").lower().split())
    return np.sort(np.fromiter((xxh64_intdigest(t) for t in terms), np.uint64, len(terms)))


def build_lexicon(docs: DataFrame, text_col: str, least: float = 0.002, most: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that ``least`` to ``most`` of all documents contain.

    Every document is counted. The lexicon has at most (distinct terms of an average document) /
    ``least`` terms however many documents there are, so it can be broadcast.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(term_hashes(text).view(np.int64).tolist())
                if len(seen) > 1_000_000:
                    yield pd.DataFrame({"term": seen.keys(), "n": seen.values()})
                    seen.clear()
        yield pd.DataFrame({"term": seen.keys(), "n": seen.values()}, dtype="int64")

    use_small_batches()
    total = docs.count()
    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term long, n long")
    within = counted.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n").between(least * total, most * total))
    return np.sort(within.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Hexadecimal digits: the hash of all lexicon terms, then those of the subsets by density.

    A text without any lexicon term is judged by all its terms; subsets without a term are zeros.
    """
    terms = term_hashes(text)
    if len(lexicon) and len(terms):
        at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        known = terms[lexicon[at] == terms]
        terms = known if len(known) else terms

    def digits(some: np.ndarray) -> str:
        return f"{xxh64_intdigest(some.tobytes()) % (16**WIDTH - 1) + 1:0{WIDTH}x}" if len(some) else EMPTY

    out = [digits(terms)]
    # Multiplied by a subset's own odd number, the top bits say to which densities a term belongs.
    mixed = (terms ^ terms >> np.uint64(29)) * SEEDS[:, None]
    for density in range(1, DENSITIES + 1):
        member = mixed >> np.uint64(64 - 2 * density) == 0
        out += [digits(terms[row]) for row in member]
    return "".join(out)


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, else the share of equal subsets at the density where most agree."""
    if a == b:
        return 1.0
    first = [a[k : k + WIDTH] for k in range(WIDTH, len(a), WIDTH)]
    second = [b[k : k + WIDTH] for k in range(WIDTH, len(b), WIDTH)]
    same = [x == y != EMPTY for x, y in zip(first, second, strict=True)]
    return max(sum(same[k : k + SUBSETS]) for k in range(0, len(same), SUBSETS)) / SUBSETS


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents out so that each lies before the one with the next smaller id.

    Returns (part, ahead, id, text), partitioned by ``part`` and sorted by part, ahead and falling
    id. A part holds a range of ids; its row with ``ahead`` is the first of the next part, or of all
    documents after the last. Ids must be numbers; null counts as the smallest.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text_col).alias("text")
    )
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    bounds = sorted(set(rows.approxQuantile("id", shares, 0.1 / parts) or []))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, x) for x in ids], dtype="int32")

    heads = rows.groupBy(part_of("id").alias("part")).agg(F.max("id").alias("id")).orderBy("part").collect()
    # The head of each part also closes the part of larger ids; the largest id closes the last part.
    closes = {head["id"]: heads[(k + 1) % len(heads)]["part"] for k, head in enumerate(heads)}

    @F.pandas_udf("array<struct<part:int,ahead:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = [[(bisect_right(bounds, x), False)] for x in ids]
        return pd.Series([o + [(closes[x], True)] if x in closes else o for o, x in zip(own, ids, strict=True)])

    dealt = rows.select("id", "text", F.explode(places("id")).alias("at")).select("at.part", "at.ahead", "id", "text")
    return dealt.repartition("part").sortWithinPartitions("part", "ahead", F.desc("id"))


def compare_edits(docs: DataFrame, lexicon: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited one, and how alike they and the next text's are.

    The edited text has its last third replaced by as many characters from the start of the next
    document (by falling id, the first after the last), or by all of it. A null text is empty.
    Returns (id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next).
    """
    use_small_batches()
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # part, id, text and fingerprint of the document that waits for its next one
        for batch in batches:
            out = []
            for part, ahead, id_, text in batch.itertuples(index=False, name=None):
                text = text or ""
                print_ = fingerprint(text, shared.value)
                if last and last[0] == part:
                    own = last[2]
                    size = len(own) // 3
                    edited = own[: len(own) - size] + text[:size]
                    changed = fingerprint(edited, shared.value)
                    near = likeness(last[3], changed), likeness(last[3], print_)
                    out.append((last[1], len(own), edited, last[3], changed, *near))
                last = None if ahead else (part, id_, text, print_)
            yield pd.DataFrame(out, columns=names)

    names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    found = with_next(docs, id_col, text_col).mapInPandas(compare, schema)
    return found.withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id")))
