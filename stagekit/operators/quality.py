"""Row counts and the reconciliation that decides whether a load may be published."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A load passes when the target is short of the source by at most this fraction.
DEFAULT_THRESHOLD = 0.01


class ReconciliationError(RuntimeError):
    """The target is short of the source by more than the threshold."""

    def __init__(self, result: Reconciliation):
        self.result = result
        super().__init__(
            "row count reconciliation failed: "
            f"src_cnt={result.src_cnt} tgt_cnt={result.tgt_cnt} "
            f"diff={result.diff} pct_diff={result.pct_diff}"
        )


@dataclass(frozen=True)
class Reconciliation:
    """Source and target counts and the one-sided shortfall verdict."""

    src_cnt: int
    tgt_cnt: int
    diff: int
    pct_diff: float
    passed: bool

    def as_dict(self) -> dict:
        return asdict(self)


def reconcile(src_cnt: int, tgt_cnt: int, threshold: float = DEFAULT_THRESHOLD) -> Reconciliation:
    """``diff = src - tgt`` and ``pct_diff = diff / (src or 1)``; fails only when pct_diff > threshold.

    A surplus always passes, and so does a shortfall of exactly the threshold.
    """
    diff = src_cnt - tgt_cnt
    pct = diff / (src_cnt if src_cnt != 0 else 1)
    return Reconciliation(src_cnt, tgt_cnt, diff, float(pct), pct <= threshold)


def check_counts(src_cnt: int, tgt_cnt: int, threshold: float = DEFAULT_THRESHOLD) -> Reconciliation:
    """Reconcile and raise ``ReconciliationError`` when the shortfall exceeds the threshold."""
    result = reconcile(src_cnt, tgt_cnt, threshold)
    if not result.passed:
        raise ReconciliationError(result)
    return result


def count_rows(df: DataFrame) -> int:
    """Every row of a table, repeats and NULLs included."""
    return df.count()


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as one distributed union of partial counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_frames(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reconciliation of several (source, target) pairs as a DataFrame.

    Each side is counted by a partial aggregate on the executors; the two counts of a pair meet in
    one grouped sum, so no join is needed.
    """
    parts = []
    for name, (src, tgt) in pairs.items():
        # A zero row per pair keeps pairs whose two sides are both empty.
        parts.append(
            src.sparkSession.range(1).select(
                F.lit(name).alias("pair"), F.lit(0).alias("s"), F.lit(0).alias("t")
            )
        )
        parts.append(src.select(F.lit(name).alias("pair"), F.lit(1).alias("s"), F.lit(0).alias("t")))
        parts.append(tgt.select(F.lit(name).alias("pair"), F.lit(0).alias("s"), F.lit(1).alias("t")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("pair").agg(
        F.sum("s").cast("bigint").alias("src_cnt"), F.sum("t").cast("bigint").alias("tgt_cnt")
    )
    return reconcile_columns(counts, threshold)


def reconcile_columns(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add diff, pct_diff and passed to a frame with src_cnt and tgt_cnt columns."""
    diff = (F.col("src_cnt") - F.col("tgt_cnt")).cast("bigint")
    denom = F.when(F.col("src_cnt") == 0, F.lit(1)).otherwise(F.col("src_cnt"))
    pct = (diff.cast("double") / denom.cast("double"))
    return counts.withColumn("diff", diff).withColumn("pct_diff", pct).withColumn(
        "passed", F.col("pct_diff") <= F.lit(threshold)
    )
