"""Records of text files by which a later load notices files that were cut short or altered."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.sources.delimited import read_lines

#: Damaged files that an error names; its ``report`` has all.
MOST_NAMED = 20


class DamagedFiles(RuntimeError):
    """Files are missing or hold other lines than recorded; ``report`` has one row for each recorded file."""

    def __init__(self, names: list[str], count: int, report: DataFrame) -> None:
        more = f" and {count - len(names)} more" if count > len(names) else ""
        super().__init__(f"{count} files differ from their record: {', '.join(names)}{more}")
        self.names, self.report = names, report


def record_files(spark: SparkSession, paths: Sequence[str], name_of: Callable[[Column], Column] | None = None) -> DataFrame:
    """(file_name, lines, checksum) of each text file below ``paths``.

    The checksum depends on every line and its number, so lines that are swapped, lost or changed alter it; how a line
    ends does not count. It is a sum of hashes, added up within each task. ``name_of`` turns a file's
    path into the name that stays the same wherever the files are moved.
    """
    lines = read_lines(spark, paths)
    name = name_of(F.col("source_file")) if name_of else F.col("source_file")
    value = F.xxhash64("line_no", "line")
    halves = [F.sum(half) for half in (F.shiftright(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return lines.groupBy(name.alias("file_name")).agg(F.count("*").alias("lines"), F.array(*halves).alias("checksum"))


def compare_records(recorded: DataFrame, found: DataFrame) -> DataFrame:
    """(file_name, recorded_lines, found_lines, intact) for each recorded file; a missing one has 0 lines."""
    now = found.select("file_name", F.col("lines").alias("found_lines"), F.col("checksum").alias("_found"))
    both = recorded.join(now, "file_name", "left")
    return both.select(
        "file_name", F.col("lines").alias("recorded_lines"), F.coalesce("found_lines", F.lit(0)).alias("found_lines"),
        F.col("checksum").eqNullSafe(F.col("_found")).alias("intact"),
    )


def check_files(
    spark: SparkSession, recorded: DataFrame, paths: Sequence[str], name_of: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Compare all files with their record before any of them is loaded; raise ``DamagedFiles`` if one differs."""
    report = compare_records(recorded, record_files(spark, paths, name_of)).checkpoint()
    damaged = report.where("not intact")
    count = damaged.count()
    if count:
        names = [r["file_name"] for r in damaged.orderBy("file_name").limit(MOST_NAMED).collect()]
        raise DamagedFiles(names, count, report)
    return report
