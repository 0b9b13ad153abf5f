"""Headerless, unquoted delimited text files: export, load by position, and reject handling.

Export renders every value as text (NULL as the sentinel ``None``, booleans 1/0, timestamps to the
microsecond, binary as hex, text scrubbed of line breaks and tabs) and writes gzip part files in
parallel. Loading splits each line on the delimiter, converts each field to the target column at
its position, and sets aside lines that have the wrong number of fields or a field that does not
convert, with the reason and the first failing position.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.render import render_text
from stagekit.functions.text import NULL_SENTINEL, remove_quotes, truncate_utf8
from stagekit.operators.merge import MissingKeys, write_upsert
from stagekit.session import new_run_dir, path_exists
from stagekit.sources.tables import WrittenVersion, publish, read_current

TAB = "\t"
# The loader's csv format has no delimiter clause of its own, so its delimiter is the default pipe.
CSV_DEFAULT_DELIMITER = "|"
LINE_SEPARATOR = "\n"

# Field forms accepted when text is converted to a typed column.
INTEGER_FORM = r"^[+-]?[0-9]+\z"
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FLOAT_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_TEXTS = ("1", "0", "true", "false")

CONFLICT_MESSAGE = "a value contains the delimiter {!r}"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


class DelimiterConflict(ValueError):
    """A value to export contains the delimiter, which would shift the columns after it."""


class ErrorBudgetExceeded(RuntimeError):
    """More lines were rejected than the load allows."""

    def __init__(self, rejected: int, budget: int, loaded: int):
        self.rejected, self.budget, self.loaded = rejected, budget, loaded
        super().__init__(f"{rejected} rejected lines exceed the error budget of {budget}")


@dataclass(frozen=True)
class DelimitedFormat:
    """How values are laid out in a file."""

    delimiter: str = TAB
    sentinel: str = NULL_SENTINEL
    remove_quotes: bool = False
    gzip: bool = True


# ---------------------------------------------------------------- export


def default_location(root: str, environment: str, target: str) -> str:
    """The default folder of a target's extract: keyed by environment and target, '.' as '-'."""
    return f"{root.rstrip('/')}/{environment}/{target.replace('.', '-')}"


def rendered_columns(df: DataFrame, sentinel: str = NULL_SENTINEL) -> list[Column]:
    return [render_text(F.col(f"`{f.name}`"), f.dataType, sentinel) for f in df.schema.fields]


def render_lines(df: DataFrame, fmt: DelimitedFormat = DelimitedFormat()) -> DataFrame:
    """One text line per row: rendered values joined by the delimiter.

    A value whose text contains the delimiter fails the job through ``raise_error`` rather than
    producing a line with shifted columns.
    """
    values = rendered_columns(df, fmt.sentinel)
    conflict = None
    problem = CONFLICT_MESSAGE.format(fmt.delimiter)
    for v in values:
        term = F.instr(v, fmt.delimiter) > 0
        conflict = term if conflict is None else (conflict | term)
    line = F.concat_ws(fmt.delimiter, *values)
    checked = F.when(conflict, F.raise_error(F.lit(problem))).otherwise(line)
    return df.select(checked.alias("value"))


def delimiter_conflicts(df: DataFrame, key: str, delimiter: str, sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Distinct (key, column name) pairs whose rendered value contains the delimiter."""
    checks = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), (F.instr(v, delimiter) > 0).alias("hit"))
        for f, v in zip(df.schema.fields, rendered_columns(df, sentinel))
    ])
    return (
        df.select(F.col(key), F.inline(checks))
        .filter("hit")
        .select(key, "column_name")
        .distinct()
    )


def export_delimited(df: DataFrame, path: str, fmt: DelimitedFormat = DelimitedFormat()) -> str:
    """Write ``df`` as headerless, unquoted delimited text to ``path``; each task writes a part.

    gzip files cannot be split when read, so the parts keep reads parallel. A value that contains the
    delimiter raises ``DelimiterConflict``. Parts appear only once all tasks have succeeded (the first
    commit algorithm), so a failed export leaves no line behind.
    """
    writer = render_lines(df, fmt).write.option("lineSep", LINE_SEPARATOR)
    writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "1")
    if fmt.gzip:
        writer = writer.option("compression", "gzip")
    try:
        writer.text(path)
    except Exception as exc:
        problem = CONFLICT_MESSAGE.format(fmt.delimiter)
        if problem in str(exc):
            raise DelimiterConflict(problem) from exc
        raise
    return path


# ---------------------------------------------------------------- reading lines


def raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of text files as stored (value), with their file_path and file_block_start."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(list(dict.fromkeys(paths))).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
    )


def _repeat_listed(spark: SparkSession, lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Lines of a path that is listed k times, k times each; files are read once."""
    n = F.lit(1)
    own = F.regexp_replace("source_file", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    repeated = {p: k for p, k in Counter(paths).items() if k > 1}
    for p, k in repeated.items():
        q = qualified_path(spark, p)
        n = F.when((own == q) | own.startswith(q + "/"), F.lit(k)).otherwise(n)
    if not repeated:
        return lines
    return lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).drop("_copy")


def read_lines(spark: SparkSession, paths: Sequence[str], *, gzip: bool | None = None) -> DataFrame:
    """Lines of text files with their file and 1-based line number.

    Lines end at ``\\n`` only; one trailing ``\\r`` is dropped. A path listed k times gives its lines
    k times. ``number_lines`` tells how lines are numbered.
    """
    return _repeat_listed(spark, number_lines(raw_lines(spark, paths), gzip=gzip), paths)


def place_lines(raw: DataFrame, gzip: bool | None) -> DataFrame:
    """Lines with their file, split and a row id that rises within the split.

    Row ids are assigned in the scan, before any exchange, so a retried task reproduces them.
    """
    file_path = F.col("file_path")
    if gzip:
        file_path = F.when(file_path.endswith(".gz"), file_path).otherwise(
            F.raise_error(F.concat(F.lit("gzip file without .gz suffix: "), file_path))
        )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(value)
    return raw.select(
        file_path.alias("source_file"),
        F.col("file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        line.alias("line"),
    )


def _with_numbers(some: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Replace split and row id of ``some`` of the placed lines by the line number in the file.

    A row's position within its split plus the lines of the file's earlier splits gives its number.
    The per-split counts have one row per split; adaptive execution broadcasts them while they are
    under the broadcast threshold and shuffles both sides on (file, split) beyond that.
    """
    splits = all_lines.groupBy("source_file", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = F.sum("_n").over(
        Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.select("source_file", "_block", "_first", F.coalesce(earlier, F.lit(0)).alias("_base"))
    number = (F.col("_base") + F.col("_rid") - F.col("_first") + 1).alias("line_no")
    rest = [c for c in some.columns if c not in ("source_file", "_block", "_rid")]
    return some.join(splits, ["source_file", "_block"]).select("source_file", number, *rest)


def number_lines(raw: DataFrame, *, gzip: bool | None = None) -> DataFrame:
    """Number the lines of ``raw`` (value, file_path, file_block_start) within their files."""
    lines = place_lines(raw, gzip)
    return _with_numbers(lines, lines)


def number_rejects(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """The rejected ones of parsed lines, in QUARANTINE_SCHEMA; ``lines`` are all the placed lines."""
    bad = parsed.filter(F.col("reason").isNotNull()).drop("values")
    return _with_numbers(bad, lines).select(*QUARANTINE_SCHEMA.fieldNames())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute, URL-encoded path part of ``path``, as it appears in reported file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


# ---------------------------------------------------------------- parsing


def _convert(raw: Column, data_type: T.DataType, limit: int | None) -> tuple[Column, Column]:
    """The typed value of a non-NULL, non-empty field and whether it converts."""
    if isinstance(data_type, T.StringType):
        value = truncate_utf8(raw, limit) if limit is not None else raw
        return value, F.lit(True)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        form = raw.rlike(INTEGER_FORM)
    elif isinstance(data_type, T.DecimalType):
        form = raw.rlike(DECIMAL_FORM)
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        form = raw.rlike(FLOAT_FORM)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        form = raw.rlike(TIMESTAMP_FORM)
    elif isinstance(data_type, T.DateType):
        form = raw.rlike(DATE_FORM)
    elif isinstance(data_type, T.BooleanType):
        form = F.lower(raw).isin(*BOOLEAN_TEXTS)
        value = F.when(F.lower(raw).isin("1", "true"), F.lit(True)).when(
            F.lower(raw).isin("0", "false"), F.lit(False)
        )
        return value, form
    else:
        value = raw.try_cast(data_type)
        return value, value.isNotNull()
    value = F.when(form, raw.try_cast(data_type))
    return value, form & value.isNotNull()


def parsed_columns(
    schema: T.StructType,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
) -> list[Column]:
    """The columns that ``parse_lines`` adds. A stream builds them once for all its micro-batches."""
    limits = limits or {}
    parts = F.split(F.col("line"), re.escape(fmt.delimiter), -1)
    n_fields = F.size(parts)
    values, fails = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if fmt.remove_quotes:
            raw = remove_quotes(raw)
        is_null = raw == F.lit(fmt.sentinel)
        is_empty = raw == F.lit("")
        typed, ok = _convert(raw, f.dataType, limits.get(f.name))
        if isinstance(f.dataType, T.StringType):
            value = F.when(is_null, F.lit(None).cast("string")).otherwise(typed)
            fine = F.lit(True)
        else:
            value = F.when(is_null | is_empty, F.lit(None).cast(f.dataType)).otherwise(typed)
            fine = is_null | is_empty | ok
        values.append(value.cast(f.dataType).alias(f.name))
        fails.append(~F.coalesce(fine, F.lit(False)))
    first_bad = F.array_position(F.array(*fails), True).cast("int")
    count_ok = n_fields == F.lit(len(schema.fields))
    reason = (
        F.when(~count_ok, F.lit(REASON_FIELD_COUNT))
        .when(first_bad > 0, F.lit(REASON_BAD_VALUE))
    )
    field = F.when(count_ok & (first_bad > 0), first_bad)
    return [reason.alias("reason"), field.alias("field"), F.struct(*values).alias("values")]


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
) -> DataFrame:
    """Split and convert each line by position into ``schema``'s columns.

    Per field, in order: strip one surrounding quote pair (when asked), the sentinel gives NULL,
    an empty field gives '' in text columns and NULL elsewhere, text is cut to its byte limit, and
    other types must match their textual form and convert. A line is good when it has exactly as
    many fields as columns and every field converts. Adds ``reason`` ('field_count' or
    'bad_value', NULL when good), ``field`` (the first failing 1-based position) and the struct
    ``values`` of the converted columns, which may have any names.
    """
    return lines.select("*", *parsed_columns(schema, limits, fmt))


# ---------------------------------------------------------------- loading


@dataclass
class LoadResult:
    """Outcome of a delimited load: counts and where good and rejected lines went."""

    loaded: int
    rejected: int
    budget: int | None
    target_location: str
    quarantine_location: str
    published: bool


def load_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    *,
    target: str | None = None,
    keys: Sequence[str] | None = None,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
    max_errors: int | None = 0,
) -> LoadResult:
    """Load files by position into ``schema``, quarantine bad lines, and publish within budget.

    With an error budget, a first pass counts good and rejected lines and writes nothing. When the
    rejects exceed ``max_errors`` it raises ``ErrorBudgetExceeded``. With None any number may be rejected,
    so the pass that writes the good rows counts too. Only rejected lines are numbered.

    The target table (when named) is switched to the good rows. With ``keys`` its old rows whose key
    equals no good row's key stay beside them, as in ``upsert_by_key``.
    """
    if keys is not None and (target is None or not keys):
        raise MissingKeys("an upsert from files needs a target and at least one key column")
    lines = place_lines(raw_lines(spark, paths), fmt.gzip)
    parsed = parse_lines(_repeat_listed(spark, lines, paths), schema, limits, fmt)
    return load_parsed(parsed, lines, schema, target=target, keys=keys, max_errors=max_errors)


def load_parsed(
    parsed: DataFrame,
    lines: DataFrame,
    schema: T.StructType,
    *,
    target: str | None = None,
    keys: Sequence[str] | None = None,
    max_errors: int | None = 0,
    file_column: str | None = None,
) -> LoadResult:
    """Load lines that ``parse_lines`` split, as ``load_delimited`` does; ``lines`` are all placed lines.

    ``file_column`` names a column that tells each good row's file; it is for loads without a target.
    """
    spark = parsed.sparkSession
    good = F.col("reason").isNull()
    counts = [F.count_if(good).alias("good"), F.count_if(~good).alias("rejected")]
    seen = None
    if max_errors is None:
        seen = Observation(f"load_{uuid.uuid4().hex}")
        written = parsed.observe(seen, *counts)
    else:
        written = parsed
        loaded, rejected = parsed.agg(*counts).first()
        if rejected > max_errors:
            raise ErrorBudgetExceeded(rejected, max_errors, loaded)
    attempt = new_run_dir(spark, f"loads/{target or 'delimited'}")
    good_dir, bad_dir = f"{attempt}/good", f"{attempt}/rejected"
    own = [F.col("source_file").alias(file_column)] if file_column else []
    rows = written.filter(good).select(*own, "values.*")
    if keys:
        current = read_current(spark, target)
        schema = current.schema
        write_upsert(current, rows, keys, good_dir)
    else:
        rows.write.parquet(good_dir)
    if seen:
        loaded, rejected = seen.get["good"], seen.get["rejected"]
    if rejected:
        number_rejects(parsed, lines).write.parquet(bad_dir)
    if target is not None:
        publish(spark, target, WrittenVersion(good_dir, loaded), schema)
    return LoadResult(loaded, rejected, max_errors, good_dir, bad_dir, target is not None)


def read_loaded(spark: SparkSession, result: LoadResult, schema: T.StructType) -> DataFrame:
    """The good rows of a load."""
    return spark.read.schema(schema).parquet(result.target_location)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("field", T.IntegerType()),
])


def read_quarantine(spark: SparkSession, result: LoadResult) -> DataFrame:
    """The rejected lines of a load with reason and first failing field."""
    if not path_exists(spark, result.quarantine_location):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(result.quarantine_location)


def rejected_lines(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    limits: dict[str, int | None] | None = None,
    fmt: DelimitedFormat = DelimitedFormat(),
) -> DataFrame:
    """Every line that would be rejected, with reason and first failing field, without loading."""
    parsed = parse_lines(read_lines(spark, paths, gzip=fmt.gzip), schema, limits, fmt)
    return parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason", "field"
    )
