"""Targets that keep their versions: a view over layers of rows, switched by one catalog update.

A version is a list of folders. The first holds a whole table; each later one holds an upserted batch, whose keys
hide the rows that earlier layers have for them. Readers query a view that merges the layers, and a load adds a
layer of its own size, whatever the size of the target. Publishing replaces the view together with
its properties, which hold the version itself and how far the source was read, so all of these change at
once. A log beside the layers names every attempt and every published version.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.operators.merge import MissingKeys, align_to
from stagekit.session import new_run_dir
from stagekit.sources.tables import quote_name, table_exists

VERSION_PROPERTY, HOME_PROPERTY = "stagekit.version", "stagekit.home"
LOG_COLUMNS = "at timestamp, event string, attempt string, run_id bigint, version string"


@dataclass(frozen=True)
class Version:
    """What readers see: the layers, the columns by which later ones replace earlier ones, and the load."""

    number: int
    attempt: str
    layers: tuple[str, ...]
    keys: tuple[str, ...] = ()
    run_id: int | None = None
    #: How far the source was read, in UTC; None where loads don't say.
    progress: dt.datetime | None = None

    def to_json(self) -> str:
        own = asdict(self)
        return json.dumps(own | {"progress": self.progress and self.progress.isoformat()})

    @classmethod
    def from_json(cls, text: str) -> Version:
        own = json.loads(text)
        progress = own["progress"] and dt.datetime.fromisoformat(own["progress"])
        return cls(**own | {"layers": tuple(own["layers"]), "keys": tuple(own["keys"]), "progress": progress})


def _names(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{_name(c)}" for c in columns)


def _name(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def merge_sql(layers: Sequence[str], columns: Sequence[str], keys: Sequence[str]) -> str:
    """The query that merges layers: each row whose key no later layer has, and every row of the last one.

    Keys compare by plain equality, so rows with a NULL in a key stay. These skip the join instead of meeting in one
    task, and so does the last layer. The join is one for all layers: a row goes if its key stands in a higher one.
    """

    newest = len(layers) - 1
    # Each folder is named once, since Spark looks into the files of every one that it meets in a query.
    named = ", ".join(f"_{k} AS (SELECT {_names(columns)} FROM parquet.{_name(path)})" for k, path in enumerate(layers))
    last = f"WITH {named} SELECT * FROM _{newest}"
    if not newest:
        return last

    def union(which: Sequence[int], selected: Sequence[str], where: str) -> str:
        return " UNION ALL ".join(f"SELECT {_names(selected)}, {k} AS _layer FROM _{k} WHERE {where}" for k in which)

    keyed = " AND ".join(f"{_name(k)} IS NOT NULL" for k in keys)
    same = " AND ".join(f"r.{_name(k)} = n.{_name(k)}" for k in keys)
    older, newer = range(newest), range(1, newest + 1)
    return (
        f"{last} UNION ALL SELECT {_names(columns)} FROM ({union(older, columns, f'NOT ({keyed})')}) "
        f"UNION ALL SELECT {_names(columns, 'r.')} FROM ({union(older, columns, keyed)}) r "
        f"LEFT ANTI JOIN ({union(newer, keys, keyed)}) n ON {same} AND r._layer < n._layer"
    )


class VersionedTable:
    """A staging target whose published versions stay readable. One load at a time may change it.

    The log is read once; it has two short lines for each load.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
        if HOME_PROPERTY not in properties:
            raise ValueError(f"{name} does not keep versions")
        self.home = properties[HOME_PROPERTY]
        self.current = Version.from_json(properties[VERSION_PROPERTY])
        lines = spark.read.schema(LOG_COLUMNS).json(f"{self.home}/log").collect()
        #: The columns of the current version.
        self.schema = spark.read.parquet(self.current.layers[0]).schema
        self._events = [(r["event"], r["attempt"], r["version"]) for r in sorted(lines, key=lambda r: r["at"])]

    def _note(self, event: str, attempt: str, run_id: int | None, version: Version | None = None) -> None:
        _log(self.spark, self.home, event, attempt, run_id, version)
        self._events.append((event, attempt, version and version.to_json()))

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str, run_id: int | None = None) -> VersionedTable:
        """Make ``name`` a target whose first version is the Parquet data at ``location``, which stays as it is.

        A table or view of that name is replaced in the catalog; its files stay.
        """
        home = new_run_dir(spark, f"versions/{name}")
        first = Version(1, uuid.uuid4().hex, (location,), run_id=run_id)
        if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"DROP TABLE {quote_name(name)}")
        _log(spark, home, "started", first.attempt, run_id)
        _switch(spark, name, home, first, spark.read.parquet(location).columns)
        _log(spark, home, "published", first.attempt, run_id, first)
        return cls(spark, name)

    @classmethod
    def create_empty(cls, spark: SparkSession, name: str, schema: T.StructType) -> VersionedTable:
        """Make ``name`` a target without rows."""
        location = new_run_dir(spark, f"versions/{name}")
        spark.createDataFrame([], schema).write.parquet(location)
        return cls.create(spark, name, location)

    def _show(self, version: Version) -> None:
        # A load that stopped right after its switch left no line for the version that readers see: add it.
        current = self.current
        if all((event, attempt) != ("published", current.attempt) for event, attempt, _ in self._events):
            self._note("published", current.attempt, current.run_id, current)
        self.schema = self._schema(version)
        _switch(self.spark, self.name, self.home, version, self.schema.names)
        self.current = version

    def _schema(self, version: Version) -> T.StructType:
        same = version.layers[0] == self.current.layers[0]
        return self.schema if same else self.spark.read.parquet(version.layers[0]).schema

    def versions(self) -> list[Version]:
        """All published versions by number."""
        found = {self.current.number: self.current}
        found |= {v.number: v for event, _, text in self._events if event == "published" for v in [Version.from_json(text)]}
        return [found[n] for n in sorted(found)]

    def unpublished(self) -> list[str]:
        """Folders of attempts that stopped, or still run, before publishing."""
        done = {v.attempt for v in self.versions()}
        return [self._layer(attempt) for event, attempt, _ in self._events if event == "started" and attempt not in done]

    def _layer(self, attempt: str) -> str:
        return f"{self.home}/{attempt}"

    def read(self, version: Version | int | None = None) -> DataFrame:
        """The rows of a version, by default the current one."""
        if isinstance(version, int):
            known = {v.number: v for v in self.versions()}
            if version not in known:
                raise ValueError(f"{self.name} has no version {version}")
            version = known[version]
        version = version or self.current
        return self.spark.sql(merge_sql(version.layers, self._schema(version).names, version.keys))

    def _write(self, rows: DataFrame, run_id: int | None) -> str:
        attempt = uuid.uuid4().hex
        self._note("started", attempt, run_id)
        rows.write.parquet(self._layer(attempt))
        return attempt

    def _next(self, attempt: str, layers: Sequence[str], keys: Sequence[str], **load) -> Version:
        return Version(self.versions()[-1].number + 1, attempt, tuple(layers), tuple(keys), **load)

    def write_replacement(self, rows: DataFrame, run_id: int | None = None, progress: dt.datetime | None = None) -> Version:
        """Write a version that consists of ``rows`` alone. Readers see it once it is published."""
        attempt = self._write(rows, run_id)
        return self._next(attempt, [self._layer(attempt)], [], run_id=run_id, progress=progress)

    def write_upsert(
        self, batch: DataFrame, keys: Sequence[str], run_id: int | None = None, progress: dt.datetime | None = None
    ) -> Version:
        """Write a version in which ``batch`` replaces all rows of its keys; only the batch is written.

        Equals ``upsert_by_key``: NULL keys match nothing, and repeats stay. Where earlier batches were
        merged by other keys, the whole table is written instead.
        """
        known = {c.lower(): c for c in self.schema.names}
        if not keys or any(k.lower() not in known for k in keys):
            raise MissingKeys(f"an upsert needs keys among the columns of {self.name}, not {list(keys)}")
        keys = tuple(known[k.lower()] for k in keys)
        layers = self.current.layers
        if self.current.keys not in ((), keys):
            layers = (self._layer(self._write(self.read(), run_id)),)
        attempt = self._write(align_to(batch, self.spark.read.schema(self.schema).parquet(layers[0])), run_id)
        return self._next(attempt, (*layers, self._layer(attempt)), keys, run_id=run_id, progress=progress)

    def publish(self, version: Version) -> None:
        """Let readers see a written version: one catalog update."""
        self._show(version)
        self._note("published", version.attempt, version.run_id, version)

    def roll_back(self, number: int) -> None:
        """Let readers see an earlier (or later) version again. It keeps its number, and all others stay."""
        self._show(next(v for v in self.versions() if v.number == number))

    def compact(self) -> None:
        """Write the merged rows as a single layer and publish them as a new version with the same rows."""
        before = self.current
        version = self.write_replacement(self.read(), before.run_id, before.progress)
        self.publish(version)


def _switch(spark: SparkSession, name: str, home: str, version: Version, columns: Sequence[str]) -> None:
    texts = {HOME_PROPERTY: home, VERSION_PROPERTY: version.to_json()}
    properties = ", ".join(f"'{k}' = {_text(v)}" for k, v in texts.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} TBLPROPERTIES ({properties}) AS {merge_sql(version.layers, columns, version.keys)}")


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _log(spark: SparkSession, home: str, event: str, attempt: str, run_id: int | None, version: Version | None = None) -> None:
    values = {"at": F.current_timestamp(), "event": event, "attempt": attempt, "run_id": run_id, "version": version and version.to_json()}
    row = spark.range(1, numPartitions=1).select(*[(v if k == "at" else F.lit(v)).alias(k) for k, v in values.items()])
    row.write.mode("append").json(f"{home}/log")
