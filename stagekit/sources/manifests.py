"""Load manifests: explicit lists of files that are loaded together as one batch."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.operators.merge import MissingKeys, distinct_keys, write_upsert
from stagekit.session import new_run_dir, path_exists
from stagekit.sources.delimited import (
    DelimitedFormat,
    LoadResult,
    load_delimited,
    load_parsed,
    parse_lines,
    place_lines,
    raw_lines,
    read_loaded,
    read_quarantine,
)
from stagekit.sources.tables import WrittenVersion, publish, read_current


LOG = logging.getLogger("stagekit.manifests")
#: Files or manifests that one warning names.
MOST_LOGGED = 20


class MissingManifestFiles(FileNotFoundError):
    """A manifest lists files that do not exist; every entry is mandatory."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"manifest lists missing files: {self.missing}")


@F.pandas_udf(T.StringType())
def json_quote(values: pd.Series) -> pd.Series:
    """Values as JSON string literals, non-ASCII escaped as \\uXXXX."""
    return values.map(lambda v: None if v is None else json.dumps(v))


def manifest_documents(entries: DataFrame) -> DataFrame:
    """One JSON manifest per manifest_id: {"entries": [{"url": U, "mandatory": true}, ...]}.

    Entries follow entry_no; urls are kept as stored and every entry is mandatory. Each document
    is built from its own manifest's entries, which a loader reads as one list anyway.
    """
    entry = F.concat(F.lit('{"url": '), json_quote("url"), F.lit(', "mandatory": true}'))
    return (
        entries.select("manifest_id", F.struct("entry_no", entry.alias("text")).alias("e"))
        .groupBy("manifest_id")
        .agg(F.array_sort(F.collect_list("e")).alias("es"))
        .select(
            "manifest_id",
            F.concat(
                F.lit('{"entries": ['),
                F.array_join(F.transform("es", lambda e: e["text"]), ", "),
                F.lit("]}"),
            ).alias("manifest"),
        )
    )


def manifest_coverage(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Per manifest: entries, distinct urls, entries naming an existing file, missing, loadable.

    ``existing`` has one column ``url`` of files that exist. Urls match exactly.
    """
    files = existing.select(F.col("url").alias("_file")).distinct().withColumn("_found", F.lit(1))
    joined = entries.join(files, entries["url"] == files["_file"], "left")
    return (
        joined.groupBy("manifest_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.countDistinct("url").alias("distinct_urls"),
            F.count("_found").alias("found"),
        )
        .withColumn("missing", F.col("entries") - F.col("found"))
        .withColumn("loadable", F.col("missing") == 0)
    )


def check_manifest(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``MissingManifestFiles`` unless every listed path exists."""
    missing = [p for p in dict.fromkeys(paths) if not path_exists(spark, p)]
    if missing:
        LOG.warning("manifest cannot load; missing files: %s", missing)
        raise MissingManifestFiles(missing)


def load_manifest(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    *,
    target: str | None = None,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
    max_errors: int | None = 0,
) -> LoadResult:
    """Load exactly the listed files as one batch, every entry mandatory.

    A path listed twice is read twice. Any missing path raises ``MissingManifestFiles`` before
    anything is read, so the target is unchanged.
    """
    check_manifest(spark, paths)
    return load_delimited(
        spark, list(paths), schema, target=target, limits=limits, fmt=fmt, max_errors=max_errors
    )


def read_manifests(spark: SparkSession, location: str) -> DataFrame:
    """Entries of stored manifest documents: (manifest_id, entry_no, url).

    ``location`` has one folder ``manifest_id=<n>`` for each manifest, which holds its JSON document.
    """
    form = "entries array<struct<url: string, mandatory: boolean>>"
    documents = spark.read.option("wholetext", True).text(location)
    entries = documents.select(F.col("manifest_id").cast("bigint"), F.from_json("value", form)["entries"].alias("all"))
    return entries.select("manifest_id", F.posexplode("all").alias("entry_no", "entry")).select(
        "manifest_id", "entry_no", "entry.url"
    )


@dataclass
class ManifestRows:
    """What a load of several manifests read, and what it could not.

    ``missing`` has a row (manifest_id, url) for each listed file that does not exist, ``over_budget`` a row
    (manifest_id, rejected) for each manifest with too many rejected lines.
    """

    rows: DataFrame
    missing: DataFrame
    over_budget: DataFrame
    files: LoadResult | None


def _warn(problem: str, found: DataFrame) -> None:
    """Log the first rows of ``found``, if it has any."""
    some = found.orderBy(*found.columns).limit(MOST_LOGGED).collect()
    if some:
        LOG.warning("manifests cannot load; %s, the first being: %s", problem, [tuple(r) for r in some])


def load_manifests(
    spark: SparkSession,
    entries: DataFrame,
    folder: str,
    schema: T.StructType,
    *,
    url_of: Callable[[Column], Column] = lambda path: path,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
    max_errors: int | None = 0,
) -> ManifestRows:
    """Rows of all manifests whose files exist, read in one load and tagged by ``manifest_id``.

    ``entries`` has the columns manifest_id and url; ``folder`` holds the files, and ``url_of`` gives the
    url that a file's path stands for. One listing of the folder tells which manifests are complete; a
    manifest with a missing file gives no row. Each file is read once, however many manifests list it,
    and its rows appear once for every entry. A manifest with more than ``max_errors`` rejected lines
    gives no row either.

    Lists of files stay distributed: the scan skips files outside the range of the listed paths, and a
    join leaves out the lines of unlisted files within it.
    """
    path = F.col("_metadata.file_path")
    listing = spark.read.format("binaryFile").load(folder).select(path.alias("path"))  # contents are not read
    files = listing.groupBy(url_of(F.col("path")).alias("url")).agg(
        F.min("path").alias("low"), F.max("path").alias("high"),
        F.min(F.when(~F.col("path").endswith(".gz"), F.col("path"))).alias("plain"),
    )
    copies = entries.groupBy("manifest_id", "url").agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.join(files, "url", "left").checkpoint()  # one view of what exists, for all that follows
    missing = copies.where("low IS NULL").select("manifest_id", "url")
    _warn("files are missing", missing)
    complete = copies.groupBy("manifest_id").agg(F.count_if(F.col("low").isNull()).alias("n")).where("n = 0")
    listed = copies.join(complete, "manifest_id", "left_semi")
    none_over = spark.createDataFrame([], "manifest_id bigint, rejected bigint")
    low, high, plain = listed.agg(F.min("low"), F.max("high"), F.min("plain")).first()
    if low is None:
        empty = spark.createDataFrame([], T.StructType([T.StructField("manifest_id", T.LongType()), *schema.fields]))
        return ManifestRows(empty, missing, none_over, None)
    if fmt.gzip and plain is not None:
        raise ValueError(f"gzip file without .gz suffix: {plain}")
    lines = place_lines(raw_lines(spark, [folder]).where(F.col("file_path").between(low, high)), None)
    lines = lines.withColumn("url", url_of(F.col("source_file")))
    lines = lines.join(distinct_keys(listed, ["url"]), "url", "left_semi").drop("url")
    result = load_parsed(parse_lines(lines, schema, limits, fmt), lines, schema, max_errors=None, file_column="_file")
    over = none_over
    if max_errors is not None and result.rejected:
        bad = read_quarantine(spark, result).groupBy(url_of(F.col("source_file")).alias("url")).count()
        sums = bad.join(listed, "url").groupBy("manifest_id").agg(F.sum(F.col("count") * F.col("_copies")).alias("rejected"))
        over = sums.where(F.col("rejected") > max_errors).checkpoint()
        _warn(f"more than {max_errors} lines are rejected", over)
        listed = listed.join(over, "manifest_id", "left_anti")
    kept = T.StructType([T.StructField("_file", T.StringType()), *schema.fields])
    rows = read_loaded(spark, result, kept).withColumn("url", url_of(F.col("_file")))
    rows = rows.join(listed.select("manifest_id", "url", "_copies"), "url")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return ManifestRows(rows.select("manifest_id", *schema.fieldNames()), missing, over, result)


def upsert_manifests(spark: SparkSession, loaded: ManifestRows, target: str, keys: Sequence[str]) -> None:
    """Upsert the rows of all manifests into ``target`` by key, as if loaded one by one in id order.

    A later manifest replaces the rows that an earlier one brought for the same key. So of each key only
    the last manifest's rows count, and one upsert gives the result of all. Rows with a NULL in a key
    column replace nothing and are never replaced.
    """
    if not keys:
        raise MissingKeys("an upsert needs at least one key column")
    rows = loaded.rows
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    last = rows.where(~no_key).groupBy(*keys).agg(F.max("manifest_id").alias("manifest_id"))
    batch = rows.where(~no_key).join(last, [*keys, "manifest_id"], "left_semi").unionByName(rows.where(no_key))
    current = read_current(spark, target)
    location = new_run_dir(spark, f"tables/{target}")
    write_upsert(current, batch, keys, location)
    publish(spark, target, WrittenVersion(location, -1), current.schema)
