"""Count rows for many date windows at once, however they overlap, in one scan of the rows."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Windows that are counted in one scan: their bounds are sent to every task, 16 bytes for each window.
MOST_WINDOWS = 500_000
WINDOW_BOUND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?)?\z"


def window_bound(text: Column) -> Column:
    """The time that a window's text names: a date, or a date and time with fractions and Z; else NULL."""
    return F.when(text.rlike(WINDOW_BOUND), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def _micros(time: Column) -> Column:
    """Microseconds of clock time since 1970, whatever the session's time zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60
    return F.unix_date(time.cast("date")) * F.lit(86_400_000_000) + ((seconds + F.date_part(F.lit("SECOND"), time)) * 1_000_000).cast("long")


def count_in_windows(rows: DataFrame, time: str, group: str, windows: DataFrame) -> DataFrame:
    """(window_id, group, n) for each window and group with rows after its start and not after its end.

    ``windows`` has window_id, window_start and window_end; a window without a bound, or whose end isn't after its start, is
    empty. Each row is counted once, between the two bounds that a search finds for it; what a window holds is the
    difference of two running totals. So overlapping windows cost no more than others. More than
    MOST_WINDOWS windows are counted in several scans.
    """
    held = windows.where("window_end > window_start").select(
        "window_id", *[_micros(F.col(c)).alias(c) for c in ("window_start", "window_end")]
    )
    blocks = -(-held.count() // MOST_WINDOWS) or 1
    own = F.pmod(F.xxhash64("window_id"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [_count_block(rows, time, group, held.where(own == k)) for k in range(blocks)])


def _count_block(rows: DataFrame, time: str, group: str, windows: DataFrame) -> DataFrame:
    listed = windows.collect()
    ids = [r["window_id"] for r in listed]
    spans = np.array([(r["window_start"], r["window_end"]) for r in listed], dtype=np.int64).reshape(-1, 2)
    bounds, places = np.unique(spans, return_inverse=True)
    shared = rows.sparkSession.sparkContext.broadcast((ids, bounds, places.reshape(-1, 2)))

    @F.pandas_udf("int")
    def search(times: pd.Series) -> pd.Series:
        # Rows at a bound belong to what ends there.
        return pd.Series(np.searchsorted(shared.value[1], times.to_numpy()))

    timed = rows.where(F.col(time).isNotNull())
    cells = timed.groupBy(F.col(group), search(_micros(F.col(time))).alias("place")).agg(F.count("*").alias("n"))
    schema = T.StructType([windows.schema["window_id"], rows.schema[group], T.StructField("n", T.LongType())])

    def per_window(table: pa.Table) -> pa.Table:
        own_ids, own_bounds, own_places = shared.value
        counts = np.zeros(len(own_bounds) + 1, dtype=np.int64)
        counts[table["place"].to_numpy()] = table["n"].to_numpy()
        until = counts.cumsum()
        found = until[own_places[:, 1]] - until[own_places[:, 0]]
        some = np.flatnonzero(found)
        columns = [[own_ids[k] for k in some], [table[group][0].as_py()] * len(some), found[some]]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema), strict=True)], names=schema.names)

    # A group has one row for each pair of neighbouring bounds, whatever the number of rows counted.
    return cells.groupBy(group).applyInArrow(per_window, schema)
