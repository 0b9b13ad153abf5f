"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most r of 64 bits agree in some of a few chosen sets of bits, so
only those that agree there meet. They are compared many at a time: bit planes lie side by side in
words, counters made of two or so planes add up the differences, and words in which every pair is
too far apart are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_digest

from stagekit.llm.common import fresh_name, use_small_batches
from stagekit.llm.components import connected_components

SEED = 42
SPACES = b" \t\n\r\x0b\x0c"
#: Bytes of a text that are split into words at once.
BLOCK = 4_000_000
#: Fingerprints of one bucket that meet in one go; larger buckets are dealt out in pairs of parts.
PART = 1024
#: Tables of so many large buckets at most are broadcast.
MOST_BROADCAST = 10_000
#: Rows of small buckets that are compared at once.
ROWS = 8192
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _words(data: bytes) -> Iterator[list[bytes]]:
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[at:end].split()
        at = end


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case; 0 without words.

    A bit is set if it is set in over half of the shingles' 64-bit hashes, repeats included. A text
    shorter than a shingle is one shingle.
    """
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for block in _words((text or "").encode("utf-8", "replace").lower()):
        words = rest + block
        if len(words) >= shingle:
            grams = zip(*(words[k:] for k in range(shingle)), strict=False)
            digests = b"".join([xxh64_digest(b" ".join(g), SEED) for g in grams])
            bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
            total += len(bits)
            even = len(bits) // 255 * 255  # sums of 255 bits fit a byte
            ones += bits[:even].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            ones += bits[even:].sum(axis=0, dtype=np.int64)
        rest = words[max(0, len(words) - shingle + 1) :]
    if not total and rest:
        ones, total = np.unpackbits(np.frombuffer(xxh64_digest(b" ".join(rest), SEED), np.uint8)).astype(np.int64), 1
    return int(np.packbits(2 * ones > total).view(">u8")[0]) if total else 0


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long."""

    use_small_batches()

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of words: bit k of all values in row k, with room for shifts."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    packed = np.packbits(bits, axis=1, bitorder="little")
    width = -(-len(values) // 64)
    out = np.zeros((64, 2 * width + 2), np.uint64)
    out.view(np.uint8)[:, : packed.shape[1]] = packed
    return out


def _words_of(flags: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(width * 8, np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[: len(packed)] = packed
    return out.view(np.uint64)


def close_pairs(values: np.ndarray, bucket: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a bucket that differ in at most ``most_bits`` bits.

    Rows of a bucket must be adjacent and larger buckets come first. Every value meets the one
    ``step`` places further, for all steps up to the largest bucket.
    """
    planes = _planes(values)
    member = np.unique(bucket, return_inverse=True)[1]
    size = np.bincount(member)[member]
    digits = max(1, most_bits.bit_length())
    start = (1 << digits) - 1 - most_bits  # so that the counter overflows beyond most_bits
    for step in range(1, int(size.max(initial=1))):
        active = int(np.searchsorted(-size, -step))  # rows of buckets with over ``step`` rows
        together = bucket[: active - step] == bucket[step:active]
        width = -(-len(together) // 64)
        alive = _words_of(together, width)
        at = np.flatnonzero(alive)
        skip, turn = divmod(step, 64)
        counter = [np.full(len(at), ALL if start >> k & 1 else 0, np.uint64) for k in range(digits)]
        near = alive[at]
        for k in range(0, 64, 8):
            own, other = planes[k : k + 8, at], planes[k : k + 8, at + skip]
            if turn:
                other = other >> np.uint64(turn) | planes[k : k + 8, at + skip + 1] << np.uint64(64 - turn)
            for carry in own ^ other:
                for digit in counter:
                    digit ^= carry
                    carry = carry & ~digit
                near &= ~carry
            left = np.flatnonzero(near)
            if len(left) < 0.7 * len(at):  # abandon words whose pairs all exceed the radius
                at, near, counter = at[left], near[left], [digit[left] for digit in counter]
            if not len(at):
                break
        if len(at):
            hit = np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64).nonzero()
            first = at[hit[0]] * 64 + hit[1]
            yield first, first + step


def _root(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` after joining the sets of all pairs; each entry is its set's smallest position."""
    while True:
        least = np.minimum(parent[a], parent[b])
        before = parent.copy()
        for end in (parent[a], parent[b], a, b):
            np.minimum.at(parent, end, least)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        if np.array_equal(before, parent):
            return parent


def _link_buckets(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """Tie each value to one of its linked set, for buckets that lie in a row."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows.groupby("bucket")["bucket"].transform("size")
        rows = rows[size > 1].assign(size=size).sort_values(["size", "bucket"], ascending=False, kind="stable")
        id_, parent = rows["id"].to_numpy(), np.arange(len(rows))
        if len(rows):
            for a, b in close_pairs(rows["print"].to_numpy().view(np.uint64), rows["bucket"].to_numpy(), most_bits):
                apart = parent[a] != parent[b]
                if apart.any():
                    parent = _root(parent, a[apart], b[apart])
        moved = parent != np.arange(len(rows))
        return pd.DataFrame({"a": id_[moved], "b": id_[parent[moved]]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            rows = pd.concat(held, ignore_index=True)
            last = rows["bucket"] == rows["bucket"].iloc[-1]
            held = [rows[last]]
            yield links(rows[~last])
    if held:
        yield links(pd.concat(held, ignore_index=True))


def near_duplicate_groups(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """The group of each document: ``prints`` (id, print) with ``group``, the smallest id in reach.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits. All such links
    count, also those through other documents. A null id joins no group and has a null one. ``id``
    must be a number. ``prints`` is read several times and should be stored.
    """
    distinct = prints.where("id is not null").groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    count = distinct.count()
    # More blocks of bits make smaller buckets, which pays off only for many fingerprints.
    blocks = next(
        (n for n in range(most_bits + 1, most_bits + 4) if count <= 64 * 2.0 ** (64 * (n - most_bits) // n)), most_bits + 4
    )
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for same in combinations(range(blocks), blocks - most_bits):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in same)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)])
    keyed = distinct.select("id", "print", F.explode(keys).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PART).checkpoint()
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)
    parts = F.ceil(F.coalesce("n", F.lit(1)) / PART).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("own"))
    pairs = F.transform(others, lambda k: F.xxhash64("key", F.least(k, "own"), F.greatest(k, "own")))
    met = (
        keyed.join(large, "key", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("id", "print", F.explode(F.when(F.col("parts") == 1, F.array("key")).otherwise(pairs)).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    kind = prints.schema["id"].dataType.simpleString()
    links = met.mapInPandas(lambda rows: _link_buckets(rows, most_bits), f"a {kind}, b {kind}")
    roots = connected_components(links)
    named = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        F.col("print").alias("linked"), F.coalesce("root", "id").alias("group")
    )
    found = prints.join(named, prints["print"] == named["linked"], "left")
    return found.select(prints["*"], F.when(F.col("id").isNotNull(), F.col("group")).alias("group"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     most_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Different texts that share an id are judged apart. Rows without an id all stay.
    """
    same = F.xxhash64(text_col)
    prints = docs.select(F.col(id_col).alias("id"), same.alias("same"), simhash(F.col(text_col), shingle).alias("print")).checkpoint()
    # Ids may repeat, so groups are named by fingerprints; each keeps its first document.
    own = prints.where("id is not null").groupBy("print").agg(F.min(F.struct("id", "same")).alias("first")).checkpoint()
    groups = near_duplicate_groups(own.select(F.col("print").alias("id"), "print", "first"), most_bits)
    kept = groups.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    name, text, turn = fresh_name(docs, "copy_of"), fresh_name(docs, "copy_text"), fresh_name(docs, "copy_turn")
    copies = prints.where("id is not null").select("id", "same").distinct().join(kept, ["id", "same"], "left_anti")
    copies = copies.select(F.col("id").alias(name), F.col("same").alias(text))
    left = docs.join(copies, (docs[id_col] == copies[name]) & (same == copies[text]), "left_anti")
    first = F.row_number().over(Window.partitionBy(id_col, same).orderBy(id_col))
    return left.withColumn(turn, first).where((F.col(turn) == 1) | F.col(id_col).isNull()).drop(turn)
