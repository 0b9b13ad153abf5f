"""Repair conversations so that a user and an assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an assistant's
turn. A turn may be kept, given another role or deleted, and empty turns may be inserted. The rules form a
grammar in Chomsky normal form: a span of turns that leads from one state of the pattern to another is
two shorter spans that meet in a state between, or a single turn. Each span has a table of its cheapest edits for
every pair of states, and tables are joined bottom-up by span length. The pattern is regular, so all ways to
split a span give the same minimum: halving is enough, and long conversations cost no more per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby, repeat

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stagekit.llm.common import use_small_batches

#: What edits cost: another role, no longer there, an empty turn more, a turn left that ends mid-sentence.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
#: States of the pattern: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of each role, by its initial, leads from the states that allow it.
NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)
PAIRS = [(START, q) for q in range(4)] + [(SYSTEM, q) for q in (1, 2, 3)] + [(p, q) for p in (2, 3) for q in (2, 3)]
#: Turns of one conversation that are handled together.
PIECE_TURNS = 512

#: Pieces and conversations that are handed back to Spark at once.
ROWS_AT_ONCE = 16

#: The cheapest (cost, edits' initials) of a span for pairs of states.
Table = dict[tuple[int, int], tuple[int, str]]

PIECE = (
    "piece long, costs array<long>, audits array<string>, blank long, duplicate long, truncated long, illegal long, "
    "first_role string, last_role string, first_turn long, last_turn long, n_turns long, "
    "turns array<struct<role string, text string>>, is_text boolean"
)
REPAIRED = (
    "piece long, turns array<struct<role string, text string>>, report struct<gaps long, blank long, duplicate long, "
    "truncated long, illegal long, cost long, audit string>"
)


def join_tables(left: Table, right: Table) -> Table:
    """The table of two neighbouring spans taken as one; ties go to the smaller edits."""
    out: Table = {}
    for (p, q), (cost, audit) in left.items():
        for r in range(4):
            more = right.get((q, r))
            if more:
                found = cost + more[0], audit + more[1]
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def _insertions() -> Table:
    """What inserted turns alone can do: the closure of single insertions."""
    table: Table = {(p, p): (0, "") for p in range(4)}
    single = table | {(p, q): (INSERT, "I") for role in "ua" for p, q in NEXT[role].items()}
    while (wider := join_tables(table, single)) != table:
        table = wider
    return table


INSERTIONS = _insertions()


@lru_cache(maxsize=64)
def turn_table(role: str, faulty: bool, truncated: bool) -> Table:
    """The table of one turn by its role's initial, with insertions before and after it."""
    own: Table = {(p, p): (DELETE, "D") for p in range(4)}
    if not faulty:
        more = LEFT_TRUNCATED if truncated else 0
        own |= {(p, q): (REROLE + more, "R") for r in "ua" for p, q in NEXT[r].items()}
        own |= {(p, q): (more, "K") for p, q in NEXT.get(role, {}).items()}
    return join_tables(join_tables(INSERTIONS, own), INSERTIONS)


def build_up(tables: list[Table]) -> list[list[Table]]:
    """Tables of ever longer spans: level by level two neighbours become one, up to the whole."""
    levels = [tables]
    while len(levels[-1]) > 1:
        below = levels[-1]
        above = [join_tables(a, b) for a, b in zip(below[::2], below[1::2], strict=False)]
        levels.append(above + below[len(above) * 2 :])
    return levels


def trace_down(levels: list[list[Table]], whole: tuple[int, int]) -> list[tuple[int, int]]:
    """The pair of states of each lowest span in the cheapest way through ``whole``."""
    pairs = [whole]
    for above, below in zip(levels[:0:-1], levels[-2::-1], strict=True):
        lower = []
        for k, (p, r) in enumerate(pairs):
            if 2 * k + 1 == len(below):
                lower.append((p, r))
                continue
            left, right = below[2 * k], below[2 * k + 1]
            for q in range(4):
                a, b = left.get((p, q)), right.get((q, r))
                if a and b and (a[0] + b[0], a[1] + b[1]) == above[k][p, r]:
                    lower += [(p, q), (q, r)]
                    break
        pairs = lower
    return pairs


def apply_edits(turns: list[dict], audit: str, state: int) -> list[dict]:
    """The turns that edits leave, given the state before them."""
    out, left = [], iter(turns)
    for edit in audit:
        turn = {"role": None, "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit in "IR":
            turn = turn | {"role": ROLES[USER if state != USER else ASSISTANT]}
        state = NEXT[turn["role"][0]][state]
        out.append(turn)
    return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[dict], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(list(some), to_arrow_schema(schema))


def _piece(number: int, rows: list[dict], conv: str) -> tuple[dict, dict]:
    """Two rows for neighbouring turns of a conversation: their table and counts, and their texts."""
    faults = [r["fault"] for r in rows]
    initials = [r["role"][:1] for r in rows]
    table = build_up([turn_table(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults, strict=True)])[-1][0]
    dated = [r["turn"] for r in rows if r["turn"] is not None]
    own = {conv: rows[0]["conv"], "piece": number}
    summary = {
        "is_text": False,
        "costs": [table[p][0] if p in table else None for p in PAIRS],
        "audits": [table[p][1] if p in table else None for p in PAIRS],
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "first_role": initials[0], "last_role": initials[-1],
        "first_turn": dated[0] if dated else None, "last_turn": dated[-1] if dated else None, "n_turns": len(set(dated)),
    }
    return own | summary, own | {"is_text": True, "turns": [{"role": r["role"], "text": r["text"]} for r in rows]}


def _report(pieces: list[dict]) -> tuple[dict, list[tuple[int, str]]]:
    """A conversation's report, and for each piece the state before it and its edits."""
    tables = [
        {pair: (c, a) for pair, c, a in zip(PAIRS, p["costs"], p["audits"], strict=True) if c is not None} for p in pieces
    ]
    levels = build_up(tables)
    whole = min(((START, q) for q in ENDS), key=lambda pair: levels[-1][0][pair])
    chosen = [(pair[0], t[pair][1]) for t, pair in zip(tables, trace_down(levels, whole), strict=True)]
    report = {c: sum(p[c] for p in pieces) for c in ("blank", "duplicate", "truncated", "illegal")}
    for a, b in zip(pieces, pieces[1:], strict=False):
        report["illegal"] += a["last_role"] + b["first_role"] not in ("su", "ua", "au")
    dated = [p for p in pieces if p["n_turns"]]
    distinct = sum(p["n_turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:], strict=False))
    report["gaps"] = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0
    report["cost"], report["audit"] = levels[-1][0][whole]
    return report, chosen


def find_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault`` to (conv, turn, role, text): blank, duplicate, truncated or null, the first that holds.

    Equal rows are first counted, and the result has each of them once, with ``copies``. A
    duplicate has the role and text of an earlier turn; of equal turns, the copies are duplicates.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    single = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    single = single.withColumn("same", F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    # Turns are put in a struct, in which null comes first. The hash keeps the join apart from this
    # grouping, so that Spark can split a conversation with very many equal turns.
    first = single.groupBy("conv", "same").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.col("conv").alias("c"), F.col("same").alias("s"), "first").groupBy("c", "s", "first", F.xxhash64("s")).agg(F.lit(1).alias("x"))
    joined = single.join(first, F.col("conv").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")), "left")
    repeated = F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first"))
    fault = F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return joined.select("conv", "turn", "role", "text", "copies", fault.alias("fault"))


def repair_conversations(
    rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Repaired conversations in pieces of at most some hundred turns: (conv, piece, turns, report).

    Turns are taken by number, those without one first; turns of the same number by role and text. A blank or
    repeated turn must go. ``report`` stands in each conversation's last piece: ``gaps`` (missing turn
    numbers), the counts of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours that may not follow one
    another), the ``cost`` of the repair and its ``audit``: the initials of Keep, Rerole, Delete and Insert in
    order, the smallest of the cheapest. A null role or text counts as a space; null ids are one conversation.
    An empty table gives no rows, and other columns are left out.

    Long conversations are spread over tasks: each task sums up its pieces, and only these tables meet. Each
    conversation's pieces stand in order in one partition of the result.
    """
    use_small_batches()
    own_id = T.StructField(conv, rows.schema[conv].dataType)
    piece = T.StructType([own_id, *T.StructType.fromDDL(PIECE)])
    repaired = T.StructType([own_id, *T.StructType.fromDDL(REPAIRED)])
    space = F.lit(" ")
    plain = rows.select(
        F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"),
    )
    order = ["conv", "turn", "role", "text"]
    sorted_ = find_faults(plain).repartitionByRange(*order).sortWithinPartitions(*order)

    def single_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _rows(batches):
            yield row
            again = row | {"fault": row["fault"] if row["fault"] == "blank" else "duplicate"}
            yield from repeat(again, row["copies"] - 1)

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        runs = (iter(own) for _, own in groupby(single_turns(batches), key=lambda r: r["conv"]))
        cut = (list(some) for own in runs for some in batched(own, PIECE_TURNS))
        yield from _in_batches((row for k, some in enumerate(cut, first) for row in _piece(k, some, conv)), piece)

    # Each conversation's tables come before its texts, so only tables are ever held together.
    together = sorted_.mapInArrow(to_pieces, piece).repartition(conv).sortWithinPartitions(conv, "is_text", "piece")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (own_id, is_text), part in groupby(_rows(batches), key=lambda r: (r[conv], r["is_text"])):
            if not is_text:
                report, chosen = _report(list(part))
                continue
            for k, (row, (state, audit)) in enumerate(zip(part, chosen, strict=True), 1):
                turns = apply_edits(row["turns"], audit, state)
                yield {conv: own_id, "piece": row["piece"], "turns": turns, "report": report if k == len(chosen) else None}

    return together.mapInArrow(lambda batches: _in_batches(edited(batches), repaired), repaired)


def report_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired turns (``role:text`` lines) for each of ``conversations``.

    ``rows`` has conv_id, turn, role and text; ``conversations`` the conv_id of all that are to be
    reported. Those without any row have zeros, an empty audit and the digest of no text.
    """
    repaired = repair_conversations(rows)
    schema = T.StructType([repaired.schema["conv_id"], repaired.schema["report"], T.StructField("sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The digest is carried from piece to piece, so no conversation is held at once.
        for own_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            found, gap = hashlib.sha256(), b""
            for piece in own:
                for turn in piece["turns"]:
                    found.update(gap + f"{turn['role']}:{turn['text']}".encode())
                    gap = b"\n"
            yield {"conv_id": own_id, "report": piece["report"], "sha256": found.hexdigest()}

    found = repaired.mapInArrow(lambda batches: _in_batches(digests(batches), schema), schema)
    found = found.withColumnRenamed("conv_id", "own_id")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(found, F.col("conv_id").eqNullSafe(F.col("own_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        "conv_id", *[F.coalesce(f"report.{c}", F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("report.audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
