"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector is turned by several random rotations and kept as the signs of the results, packed into bits, with
two numbers that correct estimates. Inner products with a query follow from the bits, within an error
bound; only vectors that may be among the nearest by that bound are measured exactly.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagekit.llm.common import fresh_name

#: Vectors and queries that meet in one task, and queries that are estimated at once.
VECTORS, QUERIES, STEP = 32768, 1024, 64
#: Bits of a code, at least.
BITS = 512
#: Standard errors that the bound allows for.
CAUTION = 3.0
#: The best estimates that are measured first, in multiples of the neighbours sought.
FIRST = 4


@lru_cache(maxsize=8)
def _rotations(size: int) -> np.ndarray:
    """Random rotations side by side, as many as give ``BITS`` columns."""
    rng = np.random.default_rng(size)
    turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-BITS // size))]
    return np.concatenate(turns, axis=1)


class OneBitCodes:
    """Codes of some vectors: packed signs, the scale that corrects an estimate, and its standard error."""

    def __init__(self, vectors: np.ndarray) -> None:
        size = vectors.shape[1]
        rotations = _rotations(size)
        turned = vectors @ rotations
        self.width = rotations.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        length = np.linalg.norm(vectors, axis=1)
        # The signs, turned back, point to a vector near the true one. Scaled so that its product with the true
        # one is right, what remains of it stands at a right angle and is the error.
        decoded = np.where(turned > 0, 1.0, -1.0) @ rotations.T
        self.scale = length**2 / np.abs(turned).sum(axis=1)
        aside = np.maximum((self.scale * np.linalg.norm(decoded, axis=1)) ** 2 - length**2, 0)
        self.error = CAUTION * np.sqrt(aside / max(size - 1, 1))

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products of each query (rows) with each vector, and the errors that the estimates may have."""
        turned = (queries @ _rotations(queries.shape[1])).astype(np.float32)
        # A sum with signs is twice the sum over set bits, less the sum over all.
        over_bits = turned @ self.signs.T
        found = (2 * over_bits - turned.sum(axis=1, keepdims=True)) * self.scale.astype(np.float32)
        return found, np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * self.error.astype(np.float32)

    @cached_property
    def signs(self) -> np.ndarray:
        """The bits as numbers, unpacked once for all queries of a task."""
        return np.unpackbits(self.bits, axis=1, count=self.width).astype(np.float32)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[pd.DataFrame, int]:
    """The ``k`` nearest of the vectors for each query, itself excepted, by (score, smaller id).

    Also returns how many vectors were measured exactly.
    """
    codes, out, measured = OneBitCodes(vectors), [], 0

    def products(chosen: np.ndarray, query: np.ndarray) -> np.ndarray:
        # einsum adds up each row alike, so equal vectors get equal scores.
        return np.einsum("ij,j->i", vectors[chosen], query)

    for start in range(0, len(queries), STEP):
        near, error = codes.estimate(queries[start : start + STEP])
        for row, (query_id, query) in enumerate(zip(query_ids[start : start + STEP], queries[start : start + STEP], strict=True)):
            near[row, ids == query_id] = -np.inf
            # The k-th best score of the likeliest is a floor for the k-th best of all.
            first = min(len(ids), FIRST * k)
            likely = np.argpartition(-near[row], first - 1)[:first]
            likely = likely[near[row, likely] > -np.inf]
            scores = products(likely, query)
            floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            chosen = np.flatnonzero((near[row] + error[row] >= floor - 1e-6 * abs(floor)) & (near[row] > -np.inf))
            chosen = np.union1d(chosen, likely)
            scores = products(chosen, query)
            measured += len(chosen)
            best = np.lexsort((ids[chosen], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": ids[chosen][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}), measured


def nearest_by_product(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: (query_id, rank, id, score).

    ``is_query`` is an SQL condition on ``vectors``. Every query meets every other row, block by
    block, but rows with the query's own id; products are in double precision and ties go to the smaller id. Only vectors of the same
    length meet. Vectors that are null, zero or hold a null, NaN or infinity take no part, nor do
    rows without an id.
    """
    query = fresh_name(vectors, "is_query")
    usable = vectors.withColumn(query, F.coalesce(F.expr(is_query), F.lit(False))).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(query).alias("query")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    sizes = usable.agg(F.count("*").alias("n"), F.count_if("query").alias("q")).first()
    blocks, query_blocks = -(-sizes["n"] // VECTORS) or 1, -(-sizes["q"] // QUERIES) or 1
    own = F.pmod(F.xxhash64("id", F.lit("vector")), F.lit(blocks)).cast("int")
    own_query = F.pmod(F.xxhash64("id", F.lit("query")), F.lit(query_blocks)).cast("int")
    every, every_query = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (blocks, query_blocks))
    candidates = usable.select("id", "v", F.lit(False).alias("query"), own.alias("block"), F.explode(every_query).alias("query_block"))
    queries = usable.where("query").select("id", "v", "query", F.explode(every).alias("block"), own_query.alias("query_block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["query"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, held = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy())
        return search_block(ids[~asks], held[~asks], ids[asks], held[asks], k)[0]

    kind = usable.schema["id"].dataType.simpleString()
    found = (
        candidates.unionByName(queries)
        .groupBy(F.size("v").alias("size"), "block", "query_block")
        .applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
