"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards drawn from their ids. Groups of equal texts then move to the shard where most
of each is, in a line that ends where the shard is full; those behind its end go to shards with room.
Large groups and large documents are placed before all others, one by one. Documents without links then
move from full shards to those with room. A last few thousand of them are dealt out one by one, which
makes sizes even in small tables too.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagekit.llm.common import unit_hash

EVENING_ROUNDS = 3
#: About so many documents of each shard are dealt out one by one at the end.
LAST_DEALT = 200
#: A group is kept whole up to this share of a shard; larger ones move in pieces of that size.
PIECE = 0.25
#: Groups above this share of a shard are placed one by one, and cut into parts of that size where needed.
PART = 0.01
#: Documents or groups that are numbered together within a shard.
RUN = 20_000


def _loads(placed: DataFrame, shards: int) -> tuple[list[float], list[float]]:
    """Bytes of each shard, and of those the bytes of documents without links."""
    rows = placed.groupBy("shard").agg(F.sum("size").alias("all"), F.sum(F.when(~F.col("linked"), F.col("size"))).alias("free")).collect()
    known = {r["shard"]: r for r in rows}
    return (
        [float(known[k]["all"] or 0) if k in known else 0.0 for k in range(shards)],
        [float(known[k]["free"] or 0) if k in known else 0.0 for k in range(shards)],
    )


def _by_shard(values: list[float], shard: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), shard)


def _place_large(parts: list[Row], shards: int, mean: float) -> tuple[list[tuple[int, int]], list[float]]:
    """The shard of each part of the large groups, and the bytes that each shard gets.

    What must stay together goes first, largest first, each time into the emptiest shard. Groups above
    PIECE, and those that fit nowhere as a whole, are dealt out in runs of parts that fill no shard
    beyond the mean.
    """
    groups = defaultdict(list)
    for part in sorted(parts, key=lambda r: r["piece"]):
        groups[part["large"]].append((part["bytes"], part["piece"]))
    units = []
    for group, own in groups.items():
        size = sum(n for n, _ in own)
        units.append((size if size <= PIECE * mean else max(own)[0], group))
    heap = [(0.0, k) for k in range(shards)]
    found = []
    for _, group in sorted(units, reverse=True):
        left = groups[group]
        while left:
            load, shard = heap[0]
            most = min(PIECE * mean, mean - load)
            ends = list(accumulate(n for n, _ in left))
            fit = max(1, sum(end <= most for end in ends))
            found += [(piece, shard) for _, piece in left[:fit]]
            heapreplace(heap, (load + ends[fit - 1], shard))
            left = left[fit:]
    return found, [load for load, _ in sorted(heap, key=lambda x: x[1])]


def _place_small(wanted: DataFrame, room: list[float]) -> DataFrame:
    """The shard (``target``) of each ``piece``: the wanted one, or one with room if that is full.

    Pieces stand in line at their shard. Those beyond its room form one long line, which is laid along
    the room that is left, so that each shard gets at most one piece too many.
    """
    runs = -(-wanted.count() // RUN) or 1
    with_run = wanted.withColumn("run", F.pmod(F.xxhash64("piece", F.lit("run")), F.lit(runs)).cast("int"))
    before = Window.partitionBy("target").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = with_run.groupBy("target", "run").agg(F.sum("bytes").alias("n"))
    starts = starts.select("target", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    ahead = Window.partitionBy("target", "run").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    lined = with_run.withColumn("ahead", F.coalesce(F.sum("bytes").over(ahead), F.lit(0))).join(starts, ["target", "run"])
    lined = lined.select("piece", "bytes", "target", (F.col("start") + F.col("ahead")).alias("at")).checkpoint()
    fits = F.col("at") + F.col("bytes") <= _by_shard(room, F.col("target"))
    kept, over = [0] * len(room), [0] * len(room)
    for r in lined.groupBy("target").agg(F.sum(F.when(fits, F.col("bytes")).otherwise(0)).alias("kept"), F.sum("bytes").alias("all")).collect():
        kept[r["target"]], over[r["target"]] = r["kept"], r["all"] - r["kept"]
    steps = list(accumulate(max(0.0, r - k) for r, k in zip(room, kept, strict=True)))
    shift = [float(end - own - k) for end, own, k in zip(accumulate(over), over, kept, strict=True)]
    place = F.col("at") + _by_shard(shift, F.col("target"))
    other = F.least(F.size(F.filter(F.array(*map(F.lit, steps)), lambda s: s <= place)), F.lit(steps.index(steps[-1])))
    return lined.select("piece", F.when(fits, F.col("target")).otherwise(other).alias("target"))


def _gather(placed: DataFrame, shards: int, mean: float) -> DataFrame:
    """Move linked documents so that their pieces are whole and no shard exceeds the mean."""
    linked = placed.where("linked")
    shares = linked.groupBy("piece", "large", "shard").agg(F.sum("size").alias("bytes"))
    wanted = shares.groupBy("piece", "large").agg(
        F.max_by("shard", F.struct("bytes", F.xxhash64("piece", "shard"))).alias("target"), F.sum("bytes").alias("bytes")
    ).checkpoint()
    found, loads = _place_large(wanted.where("large is not null").collect(), shards, mean)
    small = _place_small(wanted.where("large is null"), [mean - load for load in loads])
    moves = small.unionAll(placed.sparkSession.createDataFrame(found, "piece long, target int"))
    moved = linked.join(moves, "piece").withColumn("shard", F.col("target")).select(placed.columns)
    # Documents without links have no key to join on and would all meet in one task.
    return moved.unionByName(placed.where("not linked"))


def _even_out(placed: DataFrame, loads: list[float], free: list[float], turn: int) -> DataFrame:
    """Move documents without links from shards above the mean to those below, by chance."""
    mean = sum(loads) / len(loads)
    leaving = [min(1.0, max(0.0, load - mean) / own) if own else 0.0 for load, own in zip(loads, free, strict=True)]
    room = [max(0.0, mean - load) for load in loads]
    if not sum(room):
        return placed
    steps = [sum(room[: k + 1]) / sum(room) for k in range(len(room))]
    draw = unit_hash(F.col("id"), F.lit(turn), F.lit("to"))
    target = F.size(F.filter(F.array(*map(F.lit, steps)), lambda s: s <= draw))
    goes = ~F.col("linked") & (unit_hash(F.col("id"), F.lit(turn), F.lit("from")) < _by_shard(leaving, F.col("shard")))
    return placed.withColumn("shard", F.when(goes, F.least(target, F.lit(len(loads) - 1))).otherwise(F.col("shard")))


def _deal_last(placed: DataFrame, loads: list[float]) -> DataFrame:
    """Take some documents without links out and put each, largest first, into the emptiest shard.

    About LAST_DEALT documents per shard, chosen by a hash of their ids, reach the Spark driver.
    """
    free = placed.where(~F.col("linked") & F.col("id").isNotNull())
    rate = LAST_DEALT * len(loads) / max(free.count(), 1)
    taken = free.where(unit_hash(F.col("id"), F.lit("last")) < rate).select("id", "size", "shard")
    rows = taken.orderBy(F.desc("size"), "id").collect()
    if not rows:
        return placed
    left = list(loads)
    for row in rows:
        left[row["shard"]] -= row["size"]
    heap = [(load, k) for k, load in enumerate(left)]
    heapify(heap)
    dealt = []
    for row in rows:
        load, shard = heap[0]
        dealt.append((row["id"], shard))
        heapreplace(heap, (load + row["size"], shard))
    kind = placed.schema["id"].dataType.simpleString()
    moves = placed.sparkSession.createDataFrame(dealt, f"moved {kind}, target int").dropDuplicates(["moved"])
    own = F.when(~F.col("linked"), F.col("id")) == F.col("moved")
    joined = placed.join(F.broadcast(moves), own, "left")
    return joined.withColumn("shard", F.coalesce("target", "shard")).drop("moved", "target")


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row: (id, size, text_crc32, shard, slot).

    Sizes are the text's bytes plus 16, and come out nearly equal over shards. Rows with equal texts
    are linked. A group larger than a quarter of a shard is placed in pieces, and so is a smaller one
    that no shard has room for. ``slot`` numbers a shard's rows from 0 without gaps. A null text is an empty one, so such rows form one group.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("same"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    mean = total / shards
    groups = rows.groupBy("same").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    parts = F.ceil(F.col("bytes") / (PART * mean or 1.0))
    groups = groups.select(F.col("same").alias("group"), "n", parts.alias("parts")).where("n > 1 or parts > 1")
    part = F.pmod(F.xxhash64("id", F.lit("piece")), "parts")
    placed = (
        rows.join(groups, rows["same"] == groups["group"], "left")
        .withColumn("linked", F.col("group").isNotNull())
        .withColumn("piece", F.when(F.col("linked"), F.xxhash64("same", part)))
        .withColumn("large", F.when(F.col("parts") > 1, F.col("group")))
        .withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)).cast("int"))
        .select("id", "size", "text_crc32", "linked", "piece", "large", "shard")
        .checkpoint()
    )
    placed = _gather(placed, shards, mean).checkpoint()
    for turn in range(EVENING_ROUNDS):
        placed = _even_out(placed, *_loads(placed, shards), turn).checkpoint()
    placed = _deal_last(placed, _loads(placed, shards)[0]).checkpoint()
    return number_slots(placed).select("id", "size", "text_crc32", "shard", "slot")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: each row's number within its ``shard``, from 0 without gaps.

    Rows are numbered in short runs, whose starts come from the runs' counts.
    """
    runs = -(-placed.count() // RUN) or 1
    run = F.pmod(F.xxhash64("id", F.lit("run")), F.lit(runs)).cast("int")
    with_run = placed.withColumn("run", run)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = with_run.groupBy("shard", "run").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    turn = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size"))
    numbered = with_run.withColumn("turn", turn).join(starts, ["shard", "run"])
    return numbered.withColumn("slot", F.col("start") + F.col("turn") - 1).drop("run", "turn", "start")
