"""Files that were cut short, altered, reordered or lost are named before anything is loaded."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from stagekit.sources.verified import DamagedFiles, check_files, record_files


def _write(folder: str, files: dict[str, str]) -> list[str]:
    Path(folder).mkdir()
    for name, text in files.items():
        with gzip.open(f"{folder}/{name}", "wb") as file:
            file.write(text.encode())
    return [folder]


def name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def test_damaged_files_are_named(spark, scratch):
    good = {"a.gz": "1\n\n2\n", "b.gz": "x\ny\n", "c.gz": "é\n", "d.gz": "one\n", "e.gz": "p\np\n"}
    recorded = record_files(spark, _write(f"{scratch}/good", good), name).checkpoint()
    report = check_files(spark, recorded, _write(f"{scratch}/same", good), name)
    assert {tuple(r) for r in report.collect()} == {(f, t.count("\n"), t.count("\n"), True) for f, t in good.items()}
    bad = good | {"a.gz": "1\n\n", "b.gz": "y\nx\n", "c.gz": "e\n"}
    del bad["d.gz"]
    with pytest.raises(DamagedFiles, match="4 files differ from their record: a.gz, b.gz, c.gz, d.gz") as error:
        check_files(spark, recorded, _write(f"{scratch}/bad", bad), name)
    found = {r["file_name"]: tuple(r)[1:] for r in error.value.report.collect()}
    assert found == {"a.gz": (3, 2, False), "b.gz": (2, 2, False), "c.gz": (1, 1, False), "d.gz": (1, 0, False), "e.gz": (2, 2, True)}
