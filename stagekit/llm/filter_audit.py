"""What each of several document filters removes, for every order in which they may be applied.

A set of filters already applied is a state, and applying one more is an edge to a larger state. What an
edge removes follows from how many rows survive each state. Counting the orders that reach a state and
those that leave it tells how many orders use an edge: so weighted, its removals add up to the filter's
Shapley value. The steps of a single order are read from the same edges.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More filters than this have too many orders to list.
MOST_FILTERS = 7


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each set of applied filters, as bits: the orders that reach it, and those that go on from it."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in (1 << k for k in range(filters)):
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(full, -1, -1):
        for bit in (1 << k for k in range(filters)):
            if state & bit:
                leaving[state ^ bit] += leaving[state]
    return reaching, leaving


def _constant(rows: list[dict], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def repeats_earlier(rows: DataFrame, id_col: str, key: str, out: str) -> DataFrame:
    """Add ``out``: whether a row with a smaller id has the same ``key``.

    A row without an id or a key is never a repeat.
    The smallest id of each key is joined back on key and id together, so a key that holds much of the
    data is spread over all tasks.
    """
    first = rows.groupBy(key).agg(F.min(id_col).alias(id_col)).withColumn(out, F.lit(False))
    found = rows.join(first, [key, id_col], "left")
    return found.withColumn(out, F.coalesce(F.col(out), F.col(id_col).isNotNull() & F.col(key).isNotNull()))


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step of the order.

    ``filters`` and ``marks`` name boolean columns of ``rows``: a filter's column is true where the row
    fails it; null counts as false. An order is written as the filters' names in a row. For the filter at
    ``step`` the result has: ``kept`` (rows left after it), ``removed``, ``redundant`` (failing it, but
    gone before), ``unique_fails`` (failing nothing else), ``<mark>_lost`` (marked rows that it removes) and
    ``shapley`` (its removals, summed over all orders). Rows with a null part form a part of their own;
    an empty table gives no rows. At most ``MOST_FILTERS`` filters are allowed.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited, not {n}")
    full = (1 << n) - 1
    failed = sum((F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate(filters)), F.lit(0))
    measures = ["rows", *(f"mark{k}" for k in range(len(marks)))]
    counts = [F.count("*").alias("rows"), *(F.count_if(F.col(m)).alias(c) for m, c in zip(marks, measures[1:], strict=True))]
    cells = rows.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(*counts)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *measures)).alias("cells"))

    def survivors(measure: str) -> Column:
        def left(state: Column) -> Column:
            alive = F.filter("cells", lambda c: c["failed"].bitwiseAND(state) == 0)
            return F.aggregate(alive, F.lit(0).cast("long"), lambda total, c: total + c[measure])

        return F.transform(F.sequence(F.lit(0), F.lit(full)), left).alias(measure)

    left = parts.select("part", *[survivors(m) for m in measures])
    reaching, leaving = path_counts(n)
    edges = [
        {"bit": 1 << k, "before": s, "after": s | 1 << k, "orders": reaching[s] * leaving[s | 1 << k]}
        for s in range(full + 1) for k in range(n) if not s >> k & 1
    ]
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, k in enumerate(order, 1):
            name = "".join(filters[i] for i in order)
            steps.append({"filter_order": name, "step": step, "bit": 1 << k, "before": state, "after": state | 1 << k})
            state |= 1 << k

    all_edges = _constant(edges, "bit int, before int, after int, orders long")
    weighted = F.transform(
        all_edges, lambda e: F.struct(e["bit"].alias("bit"), (e["orders"] * (F.get("rows", e["before"]) - F.get("rows", e["after"]))).alias("n"))
    )
    all_steps = _constant(steps, "filter_order string, step int, bit int, before int, after int")
    listed = left.withColumn("weighted", weighted).select("*", F.inline(all_steps))

    def lost(measure: str, before: Column | str = "before", after: Column | str = "after") -> Column:
        return F.get(measure, before) - F.get(measure, after)

    own = F.filter("weighted", lambda e: e["bit"] == F.col("bit"))
    others = F.lit(full) - F.col("bit")
    return listed.select(
        "part", "filter_order", "step",
        F.get("rows", "after").alias("kept"),
        lost("rows").alias("removed"),
        (lost("rows", F.lit(0), F.col("bit")) - lost("rows")).alias("redundant"),
        lost("rows", others, F.lit(full)).alias("unique_fails"),
        *[lost(c).alias(f"{m}_lost") for m, c in zip(marks, measures[1:], strict=True)],
        F.aggregate(own, F.lit(0).cast("long"), lambda total, e: total + e["n"]).alias("shapley"),
    )
