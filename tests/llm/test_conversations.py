"""Conversation repairs against a search over all edits, turn by turn. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stagekit.llm import conversations
from stagekit.llm.conversations import report_repairs

SPACES = " \t\n\v\f\r"


def cheapest_repair(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """(cost, audit, lines) by a plain search: ``turns`` has (role, text, fault)."""
    # The roles so far matter only by their last initial; '' is the start.
    best = {"": (0, "", [])}

    def offer(found: dict, key: str, value: tuple) -> bool:
        if key not in found or value[:2] < found[key][:2]:
            found[key] = value
            return True
        return False

    def fits(last: str, role: str) -> bool:
        return (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def insert(found: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for last, (cost, audit, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    if fits(last, role):
                        changed |= offer(found, role[0], (cost + 5, audit + "I", [*lines, f"{role}:"]))
        return found

    best = insert(best)
    for role, text, fault in turns:
        after: dict = {}
        for last, (cost, audit, lines) in best.items():
            offer(after, last, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault == "truncated" else 0
            if fits(last, role):
                offer(after, role[0], (cost + more, audit + "K", [*lines, f"{role}:{text}"]))
            for new in ("user", "assistant"):
                if fits(last, new):
                    offer(after, new[0], (cost + 1 + more, audit + "R", [*lines, f"{new}:{text}"]))
        best = insert(after)
    return min(best[last] for last in ("", "a") if last in best)


def expected(rows: list[tuple]) -> dict:
    """conv_id -> the report in plain Python."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = [(t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns = set(), []
        for _, role, text in own:
            inked = text.strip(SPACES)
            fault = "blank" if not inked else "duplicate" if (role, text) in seen else None if inked[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for t, *_ in own if t is not None]
        cost, audit, lines = cheapest_repair(turns)
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return out


def compare(spark, rows: list[tuple]) -> None:
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, piece int")
    got = {r[0]: tuple(r[1:]) for r in report_repairs(df, df).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for conv, report in want.items():
        assert got[conv] == report, (conv, got[conv], report)


@pytest.mark.parametrize("piece", [512, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    rng = random.Random(piece)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "a.\n", "b", "Long " * 50 + ".", "ä."]
    rows = [
        (conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv in [None, *range(150)] for _ in range(rng.randint(1, 14))
    ]
    compare(spark, rows)


def test_a_conversation_with_much_of_all_turns(spark):
    rng = random.Random(5)
    rows = [(1, k % 900, rng.choice(["user", "assistant"]), rng.choice(["Same.", f"{k}."])) for k in range(2500)]
    compare(spark, rows + [(k, 0, "user", "Hello.") for k in range(2, 40)])


def test_conversations_without_turns(spark):
    rows = spark.createDataFrame([(1, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in report_repairs(rows, ids).collect()}
    assert got[2] == got[None] == (0, 0, 0, 0, 0, 0, "", nothing) and got[1][5:7] == (2, "D") and len(got) == 3
    assert {r["audit"] for r in report_repairs(rows.where("false"), ids).collect()} == {""}


def test_patterns():
    # Whatever the edits, the roles of a repaired conversation follow the pattern.
    rng = random.Random(1)
    for _ in range(200):
        turns = [{"role": rng.choice(["user", "assistant", "system"]), "text": "."} for _ in range(rng.randint(0, 9))]
        table = conversations.build_up([conversations.turn_table(t["role"][0], False, False) for t in turns] or [conversations.INSERTIONS])[-1][0]
        _, audit = min(table[0, q] for q in (0, 3))
        roles = "".join(t["role"][0] for t in conversations.apply_edits(turns, audit, 0))
        assert re.fullmatch("(s?(ua)+)?", roles)
