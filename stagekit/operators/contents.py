"""Compare tables by checksums of their rows, so that only rows that differ are looked at in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key ranges with a checksum each. More of them leave fewer equal rows in a range that differs.
RANGES = 1 << 16
HASHES = ("_hash_a", "_hash_b")


def value_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of the columns' values; NULL is a value of its own."""
    cols = [F.col(f"`{c}`") for c in columns]
    # Hashing skips NULLs, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return F.xxhash64(F.lit(seed), nulls, *cols)


def with_row_hashes(rows: DataFrame) -> DataFrame:
    """Add two hashes of all columns, 128 bits together, by which equal rows are known."""
    return rows.select("*", *[value_hash(rows.columns, k).alias(name) for k, name in enumerate(HASHES, 1)])


def _difference(columns: Sequence[str], seed: int = 0) -> Column:
    """Not zero where the values of both sides differ, whatever their order: a sum of hashes by ``_sign``.

    Halves are added up apart, so that no sum overflows.
    """
    value = value_hash(columns, seed)
    halves = [F.shiftright(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))]
    return F.greatest(*[F.abs(F.sum(F.col("_sign") * half)) for half in halves])


def _both(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """All rows of both sides in the source's columns, with a sign for the side and the range of the key."""
    columns = [F.col(f"`{c}`") for c in source.columns]
    own = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(RANGES)).cast("int").alias("_range")
    sides = [df.select(*columns, F.lit(sign).alias("_sign"), own) for df, sign in ((source, 1), (target, -1))]
    return sides[0].unionByName(sides[1])


def differing_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The key ranges (``_range``) whose rows differ between the sides; none where the contents are equal.

    Each task sums up its own rows, so one number for each range is shuffled and never a row.
    """
    sums = _both(source, target, key).groupBy("_range").agg(*[_difference(source.columns, k).alias(f"_{k}") for k in (1, 2)])
    return sums.where("_1 != 0 OR _2 != 0").select("_range")


def same_contents(source: DataFrame, target: DataFrame, key: str) -> bool:
    """Whether both sides hold the same rows equally often, in any order."""
    return differing_ranges(source, target, key).isEmpty()


def differing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Each key whose rows differ, repeats counted: (key, source_rows, target_rows, changed_columns).

    NULL is a key of its own and equal to NULL. ``changed_columns`` has the source's columns whose values differ, in
    order: all of them where the row counts do, none where rows only pair the same values differently. Rows
    are compared only within key ranges whose checksums differ, and summed up by key before
    they are shuffled, so a key with very many rows stays cheap.
    """
    ranges = F.broadcast(differing_ranges(source, target, key))  # at most RANGES numbers
    rows = _both(source, target, key).join(ranges, "_range", "left_semi")
    sums = rows.groupBy(F.col(f"`{key}`").alias("_key")).agg(
        F.count_if(F.col("_sign") == 1).alias("source_rows"),
        F.count_if(F.col("_sign") == -1).alias("target_rows"),
        *[_difference(source.columns, k).alias(f"_rows{k}") for k in (1, 2)],
        *[_difference([c]).alias(f"_c{k}") for k, c in enumerate(source.columns)],
    )
    uneven = F.col("source_rows") != F.col("target_rows")
    names = [F.when(uneven | (F.col(f"_c{k}") != 0), F.lit(c)) for k, c in enumerate(source.columns)]
    return sums.where("_rows1 != 0 OR _rows2 != 0").select(
        F.col("_key").alias(key), "source_rows", "target_rows", F.array_compact(F.array(*names)).alias("changed_columns")
    )


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Every added or removed copy of a row: ``change``, then the columns. Both sides have row hashes.

    ``change`` is 'insert' or 'delete', or 'update_after' and 'update_before' where a key that isn't NULL has
    rows of both kinds. Copies are counted by hash, combined before the shuffle; only rows whose count
    changed are read in full.
    """
    columns = [c for c in after.columns if c not in HASHES]
    hashes = after.select(*HASHES, F.lit(1).alias("n")).unionAll(before.select(*HASHES, F.lit(-1).alias("n")))
    counts = hashes.groupBy(*HASHES).agg(F.sum("n").alias("_more")).where("_more != 0")

    def rows_of(side: DataFrame, which: str, added: bool) -> DataFrame:
        found = side.join(counts.where(which), list(HASHES)).groupBy(*HASHES, "_more")
        single = found.agg(F.any_value(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("_row"))
        return single.select("_row.*", F.abs("_more").cast("int").alias("_copies"), F.lit(added).alias("_added"))

    changed = rows_of(after, "_more > 0", True).unionAll(rows_of(before, "_more < 0", False))
    own = F.col(f"`{key}`")
    # The hash keeps this grouping apart from the join, so that Spark can split a key with very many changes.
    updated = changed.where(own.isNotNull()).groupBy(own.alias("_key"), F.xxhash64(own)).agg(
        F.count_distinct("_added").alias("_kinds")
    )
    updated = updated.where("_kinds = 2").select("_key", F.lit(True).alias("_updated"))
    keyed = changed.where(own.isNotNull()).join(updated, own == F.col("_key"), "left").drop("_key")
    every = keyed.unionByName(changed.where(own.isNull()).withColumn("_updated", F.lit(None).cast("boolean")))
    change = (
        F.when(F.col("_updated"), F.when(F.col("_added"), "update_after").otherwise("update_before"))
        .when(F.col("_added"), "insert")
        .otherwise("delete")
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")
    return every.select(change.alias("change"), *[F.col(f"`{c}`") for c in columns], copies).drop("_copy")
