"""Mix sources to target weights: how often to repeat each document so that sources meet targets.

Every document of a source starts with the same fractional number of copies. Dependent rounding
makes these whole: two documents at a time, one randomly hands words to the other until its copies
are whole, so the words a source contributes never change by more than its last open document.
Pairs meet within small random groups; what stays open in each group goes up a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagekit.llm.common import fresh_name, unit_hash

WORD = "[^\\x20\\x09-\\x0D]+"
#: Documents that are rounded together, and groups that meet one level up.
FAN = 128
#: Tables of so many sources at most are broadcast.
MOST_BROADCAST = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: (source, source_size, n, target).

    ``sizes`` has the columns ``source`` and ``size``. Sources in order of code points, null last,
    get the weights in turn and share ``share`` times all words; none takes over ``most`` times its
    own, and what it can't take is shared again by weight. The windows here run over one row for
    each source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    whole = Window.partitionBy()
    filled = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    full = Window.partitionBy("is_full")
    before = F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    weight_before = F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (
        per.withColumn("place", place)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(most))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("all", F.sum("source_size").over(whole) * F.lit(share))
        .withColumn("all_weight", F.sum("weight").over(whole))
        # A source is full if all words are enough to fill each source up to its own level.
        .withColumn("is_full", before + F.col("full_at") * (F.col("all_weight") - weight_before) <= F.col("all"))
        .withColumn("taken", F.coalesce(F.sum(F.when(F.col("is_full"), F.col("most"))).over(whole), F.lit(0.0)))
        .withColumn("rest", (F.col("all") - F.col("taken")) * F.col("weight") / F.sum("weight").over(full))
        .select("source", "source_size", "n", F.when(F.col("is_full"), F.col("most")).otherwise(F.col("rest")).alias("target"))
    )


def _settle(items: Column, level: int) -> Column:
    """Round an array of (size, id, p) two by two; gives the settled ones and the one left open."""

    def whole(p: Column) -> Column:
        return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        give = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
        take = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
        gives = unit_hash(a["id"], b["id"], F.lit(level)) * (give + take) < take
        words = F.when(gives, -give).otherwise(take)
        new_a = F.struct(a["size"].alias("size"), a["id"].alias("id"), whole(a["p"] + words / a["size"]).alias("p"))
        new_b = F.struct(b["size"].alias("size"), b["id"].alias("id"), whole(b["p"] - words / b["size"]).alias("p"))
        pair = F.struct(new_a.alias("a"), new_b.alias("b"))
        return F.struct(pair.alias("pair"), state["done"].alias("done"))

    def split(state: Column) -> Column:
        a, b = state["pair"]["a"], state["pair"]["b"]
        closed = (a["p"] == 0) | (a["p"] == 1)
        return F.struct(
            F.when(closed, b).otherwise(a).alias("open"),
            F.concat(state["done"], F.array(F.when(closed, a).otherwise(b))).alias("done"),
        )

    start = F.struct(F.get(items, F.lit(0)).alias("open"), F.slice(items, 1, 0).alias("done"))
    # The inner fold over one element names the moved pair, so that it is worked out once.
    return F.aggregate(
        F.slice(items, F.lit(2), F.size(items)),
        start,
        lambda state, b: F.get(F.transform(F.array(step(state, b)), split), F.lit(0)),
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Copies of each document in the mix: (id, source, size, source_size, target, copies, taken).

    Sizes count words; a null text has none. ``taken`` is copies times size. The words taken from a
    source differ from its target by less than its largest document. Chance comes from hashes of
    the ids, so reruns agree. Documents without words take a copy by chance alone. Rows that repeat
    an id are rounded each on their own.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    known = targets.agg(F.count("*"), F.max("n")).first()
    if known[0] <= MOST_BROADCAST:
        targets = F.broadcast(targets)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    groups = F.ceil(F.col("n") / FAN)
    items = (
        sizes.join(targets, same_source)
        .select(sizes["*"], "source_size", "target", rate.alias("rate"), groups.alias("groups"))
        .withColumn("whole", F.floor("rate"))
        .withColumn("p", F.col("rate") - F.col("whole"))
    )
    is_open = (F.col("size") > 0) & (F.col("p") > 0)
    chance = (unit_hash(F.col("id"), F.lit("no words")) < F.col("p")).cast("double")
    settled = items.where(~is_open).select("id", "source", "size", chance.alias("p"))
    level, most_groups = 0, -(-(known[1] or 0) // FAN)
    left = items.where(is_open).select(
        "id", "source", "size", "p", F.pmod(F.xxhash64("id", F.lit("mix")), "groups").alias("group")
    )
    while True:
        # Largest first: the smaller ones that follow close a large open document.
        members = F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False)
        folded = (
            left.groupBy("source", "group")
            .agg(members.alias("items"))
            .select("source", "group", _settle(F.col("items"), level).alias("state"))
            .checkpoint()
        )
        done = folded.select("source", F.explode("state.done").alias("x"))
        settled = settled.unionByName(done.select("x.id", "source", "x.size", "x.p"))
        left = folded.select(
            "state.open.id", "source", "state.open.size", "state.open.p", F.floor(F.col("group") / FAN).alias("group")
        )
        if most_groups <= 1:
            break
        level, most_groups = level + 1, -(-most_groups // FAN)
    last = (unit_hash(F.col("id"), F.lit("last")) < F.col("p")).cast("double")
    settled = settled.unionByName(left.select("id", "source", "size", last.alias("p")))
    copies = (F.floor("rate") + F.col("p")).cast("long")
    return (
        settled.join(targets, settled["source"].eqNullSafe(targets["source"]))
        .select(settled["*"], "source_size", "target", rate.alias("rate"))
        .select("id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row as often as ``mix`` says; the columns stay as they are."""
    key, turn, copies = (fresh_name(docs, n) for n in ("mix_key", "mix_turn", "mix_copies"))
    as_key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias(key)
    turns = F.row_number().over(Window.partitionBy(key).orderBy(key))
    numbered = docs.select("*", as_key).withColumn(turn, turns)
    counts = mix.groupBy(F.coalesce(F.col("id").cast("string"), F.lit("")).alias(key)).agg(
        F.sort_array(F.collect_list("copies"), asc=False).alias(copies)
    )
    again = F.explode(F.array_repeat(F.lit(1), F.get(F.col(copies), F.col(turn) - 1).cast("int")))
    return numbered.join(counts, key).select(*docs.columns, again.alias(turn)).drop(turn)
