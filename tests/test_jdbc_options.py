"""Reader options of the JDBC source (no database is contacted)."""

from __future__ import annotations

import pytest

from stagekit.sources.jdbc import READ_WITHOUT_LOCKS, jdbc_options


def test_partitioned_options():
    opts = jdbc_options("jdbc:x://h/db", "dbo.t", partition_column="id", lower_bound=1,
                        upper_bound=100, num_partitions=4, without_locks=True)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "4"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "100"
    assert opts["fetchsize"] == "20000" and opts["preferTimestampNTZ"] == "true"
    assert opts["sessionInitStatement"] == READ_WITHOUT_LOCKS


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", "t", partition_column="id")
