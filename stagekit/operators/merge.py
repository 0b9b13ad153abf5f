"""Keyed upsert: delete target rows whose key is in a batch, then append the whole batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingKeys(ValueError):
    """An upsert was asked for without key columns, or with keys the tables lack."""


def _resolve(df: DataFrame, names: Sequence[str], side: str) -> list[str]:
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for n in names:
        if n.lower() not in by_lower:
            raise MissingKeys(f"key column {n!r} is not in the {side}")
        out.append(by_lower[n.lower()])
    return out


def align_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """``df`` with the target's column names, order and types, matching names ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key equals no batch key, then every batch row, in the target's columns.

    Keys compare with plain equality, so a NULL in any key column never matches: such target rows
    stay and such batch rows are added. Repeats on either side are kept; nothing is deduplicated.

    Plan: target rows with a NULL key can never match and skip the join, which keeps NULL keys
    from piling into one shuffle partition. The rest meet the batch's distinct keys in a left anti
    join; Spark broadcasts those keys when their measured size is under the broadcast threshold and
    shuffles both sides otherwise, and adaptive execution splits a skewed key's partition.
    """
    if not keys:
        raise MissingKeys("an upsert needs at least one key column")
    tkeys = _resolve(target, keys, "target")
    _resolve(batch, keys, "batch")
    batch = align_to(batch, target)
    kept = anti_join_keys(target, batch.select(*[F.col(f"`{k}`") for k in tkeys]), tkeys)
    return kept.unionByName(batch)


def write_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], location: str, kept: Column | None = None) -> DataFrame:
    """Write what ``upsert_by_key`` gives to the new folder ``location``, reading ``batch`` once.

    The batch is written first and its keys are read back from those files, so a source that changes
    meanwhile can't leave old rows beside new ones. Target rows for which ``kept`` holds always stay.
    Returns the batch as written.
    """
    if not keys:
        raise MissingKeys("an upsert needs at least one key column")
    tkeys = _resolve(target, keys, "target")
    _resolve(batch, keys, "batch")
    align_to(batch, target).write.parquet(location)
    written = target.sparkSession.read.schema(target.schema).parquet(location)
    open_ = target if kept is None else target.filter(~kept)
    rest = anti_join_keys(open_, written.select(*[F.col(f"`{k}`") for k in tkeys]), tkeys)
    if kept is not None:
        rest = rest.unionByName(target.filter(kept))
    rest.write.mode("append").parquet(location)
    return written


def _any_null(keys: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(f"`{k}`").isNull() for k in keys])


def anti_join_keys(left: DataFrame, right_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key equals no non-NULL key of ``right_keys`` (plain equality).

    Rows with a NULL in any key column can never match, so they bypass the join instead of all
    hashing into one shuffle partition. The right side is reduced to its distinct non-NULL keys,
    combined map-side, which adaptive execution broadcasts when their measured size allows.

    The distinct keys are grouped together with their own hash, so the join shuffles them once
    more on the key alone. Both join inputs are then plain shuffles on the key, the shape in which
    adaptive execution splits a left partition holding a hot key (say a third of all rows) into
    several tasks; deduplicating on the key alone would leave an aggregate under the join and the
    hot partition in one task. The extra shuffle carries only distinct key columns.
    """
    keys = list(keys)
    matched_side = left.filter(~_any_null(keys)).join(distinct_keys(right_keys, keys), on=keys, how="left_anti")
    return left.filter(_any_null(keys)).unionByName(matched_side.select(*left.columns))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys without NULLs, in a form that lets a join split a hot key of its other side.

    See ``anti_join_keys`` for why they are grouped together with their hash.
    """
    key_cols = [F.col(f"`{k}`") for k in keys]
    known = rows.select(*key_cols).filter(~_any_null(keys))
    return known.select(*key_cols, F.xxhash64(*key_cols).alias("_key_hash")).distinct().drop("_key_hash")
