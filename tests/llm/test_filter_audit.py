"""The filter audit against applying the filters in every order, one after another."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations
from math import factorial

import pytest

from stagekit.llm.filter_audit import audit_filters, path_counts, repeats_earlier
from stagekit.llm.queries import document_filter_audit
from stagekit.session import read_table

STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def applied_one_by_one(rows: list[tuple[str, set[str], bool, bool]], names: str) -> dict:
    """(part, order, step) -> counts; a row is (part, failed filters, good, toxic)."""
    by_part, out, totals = defaultdict(list), {}, Counter()
    for part, *row in rows:
        by_part[part].append(row)
    for part, own in by_part.items():
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                totals[part, name] += len(gone)
                failing = [r for r in own if name in r[0]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[0] == {name} for r in own),
                    sum(r[1] for r in gone), sum(r[2] for r in gone),
                ]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def document_rows(docs, labels) -> list[tuple[str, set[str], bool, bool]]:
    """The five filters of the audit job in plain Python."""
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    least: dict[str, int] = {}
    for r in docs:
        if r["doc_id"] is not None:
            text = r["text"] or ""
            least[text] = min(least.get(text, r["doc_id"]), r["doc_id"])
    out = []
    for r in docs:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": r["doc_id"] is not None and least[text] < r["doc_id"],
        }
        out.append((r["lang"] or "", {k for k, v in failed.items() if v}, r["doc_id"] in good, r["doc_id"] in toxic))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_audit_equals_applying_filters_in_order(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = document_filter_audit(spark, data)
    assert found.dtypes == [("part", "string"), ("filter_order", "string"), ("step", "int")] + [(c, "bigint") for c in STEP_COLUMNS]
    rows = document_rows(read_table(spark, data, "documents").collect(), read_table(spark, data, "labels").collect())
    got = found.collect()
    want = applied_one_by_one(rows, "ABCDE")
    assert len(got) == len(want)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in STEP_COLUMNS) for r in got} == want


def test_paths_through_the_lattice():
    reaching, leaving = path_counts(4)
    for state in range(16):
        size = state.bit_count()
        assert (reaching[state], leaving[state]) == (factorial(size), factorial(4 - size))


def test_audit_of_odd_rows(spark):
    rows = spark.createDataFrame(
        [(None, True, None), (None, None, True), ("a", False, False), ("a", True, True)], "part string, x boolean, y boolean"
    )
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"]) for r in audit_filters(rows, ["x", "y"], "part").collect()}
    assert got[None, "xy", 1] == (1, 1, 0) and got[None, "yx", 2] == (0, 1, 0)
    assert got["a", "xy", 1] == (1, 1, 0) and got["a", "xy", 2] == (1, 0, 1)
    assert audit_filters(rows.where("false"), ["x"], "part").count() == 0
    with pytest.raises(ValueError):
        audit_filters(rows, [], "part")


def test_repeats_with_equal_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "t"), (1, "t"), (2, "t"), (None, "t"), (3, None), (4, None)], "id long, key string")
    got = sorted((r["id"] or 0, r["out"]) for r in repeats_earlier(rows, "id", "key", "out").collect())
    assert got == [(0, False), (1, False), (1, False), (2, True), (3, False), (4, False)]
