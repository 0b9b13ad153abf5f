"""URL rules and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stagekit.llm.onebit import nearest_by_product, search_block
from stagekit.llm.queries import URL_RULES
from stagekit.llm.urls import host_rule, host_token_rule, judge_urls

RULES = [host_rule("net/", "block"), host_rule("example.net/en/", "allow"), host_rule("a.org/x", "block"), host_token_rule("spam", "block")]


def test_urls(spark):
    want = {
        None: ("", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://Example.NET/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://www.example.net/de/": ("www.example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://m.a.org/xyz": ("m.a.org", "/xyz", "a.org/x", "block"),
        "http://b.org/m.a.org/x": ("b.org", "/m.a.org/x", None, "allow"),
        "http://x.spam-farm.org": ("x.spam-farm.org", "", None, "block"),
        "http://spammer.org/spam": ("spammer.org", "/spam", None, "allow"),
        "u://v\n.net/\n?": ("v\n.net", "/\n", "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in want], "url string, rule string")
    for row in judge_urls(pages, "url", RULES).collect():
        got = row["judged"]
        assert (got["host"], got["path"], got["rule"], got["verdict"]) == want[row["url"]], row["url"]
    assert judge_urls(pages.where("false"), "url", RULES).count() == 0


def test_hosts_of_unwanted_categories_are_blocked(spark):
    # Made-up hosts.
    blocked = ["best-betting.org", "cheap-pills.org", "ads.a.org", "tracking.a.org", "xxx-films.org", "warez.a.org", "spam.a.org"]
    allowed = ["alphabet.org", "pillsbury.org", "adsorption.org", "essex.org", "news.org/betting/pills"]
    pages = spark.createDataFrame([(f"http://{h}",) for h in blocked + allowed], "url string")
    got = {r["url"][7:]: r["judged"]["verdict"] for r in judge_urls(pages, "url", URL_RULES).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 48)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[7]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5010, []), (5020, [0.0] * 48), (5030, [None] * 48), (5040, [float("nan")] * 48), (5050, [1.0, 2.0]), (None, [1.0] * 48)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_by_product(df, "vec_id % 10 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:20]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], scores[own["id"]])
        hits += len(set(order) & set(own["id"]))
    assert found["query_id"].nunique() == 150 and hits >= 0.99 * 20 * 150
    assert nearest_by_product(df.where("vec_id < 3"), "vec_id = 0").count() == 2
    assert nearest_by_product(df.where("false"), "vec_id = 0").count() == 0
    assert nearest_by_product(df.select("vec_id", "embedding", F.lit(1).alias("is_query")).limit(50), "vec_id = 0").count() <= 20


def test_codes_choose_what_is_measured():
    """Few vectors are measured exactly, and hardly any of the true neighbours is missed."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 64))
    vectors = centres[rng.integers(0, 40, 12_000)] * 0.3 + rng.standard_normal((12_000, 64))
    ids, asks = np.arange(12_000), np.arange(0, 12_000, 80)
    found, measured = search_block(ids, vectors, ids[asks], vectors[asks], 20)
    assert measured < 0.15 * len(asks) * len(ids)
    exact = vectors[asks] @ vectors.T
    exact[np.arange(len(asks)), asks] = -np.inf
    want = {(q, i) for q, row in zip(asks, exact, strict=True) for i in np.argsort(-row)[:20]}
    assert len(want & set(zip(found["query_id"], found["id"], strict=True))) >= 0.98 * len(want)
