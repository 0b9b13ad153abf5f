"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) of each ``node``'s component, for nodes that aren't roots.

    ``edges`` has the columns ``a`` and ``b``. Each round ties every node's neighbours to the
    smallest of them, first upwards and then downwards, until all components are stars. The number
    of rounds grows with the logarithm of the largest component. Each round is checkpointed.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = edges.where("a != b").select(high, low).distinct().checkpoint()
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = None
    while (now := stars.agg(mark.alias("x")).first()["x"]) != before:
        before = now
        both = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(stars.select("high", "low"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        wide = stars.join(least, stars["low"] == least["node"]).select("high", F.col("root").alias("low")).distinct()
        least = wide.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        tied = wide.join(least, wide["high"] == least["node"]).where("low != root").select("low", "root")
        stars = tied.unionAll(least).toDF("high", "low").distinct().checkpoint()
    return stars.toDF("node", "root")
