"""Judge URLs by many rules while running few regular expressions.

A rule is indexed by the literal token that is rarest among the URLs. A URL's own tokens fetch the
rules that can match it; only those run their patterns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS = re.compile("[A-Za-z0-9]+")
RESULT = "rule string, pattern string, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched from the start of host and path together.

    Every URL that it matches must hold each of ``tokens`` (lower-case letters and digits) between
    other characters. Rules for a host outrank mere patterns; among them the longest name wins.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    for_host: bool = False


def host_rule(name: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path prefix, written like ``example.org/de/``."""
    host, slash, path = name.partition("/")
    whole = [m for m in TOKENS.finditer(name) if m.end() < len(name)]
    tokens = tuple(m[0].lower() for m in whole)
    return UrlRule(name, verdict, f"(?:[^/]*\\.)?{re.escape(host + slash + path)}", tokens, True)


def host_token_rule(token: str, verdict: str) -> UrlRule:
    """A rule for hosts that hold ``token`` between dots, hyphens or their ends."""
    return UrlRule(token, verdict, f"(?:[^/]*[.-])?{re.escape(token)}(?:[.-][^/]*)?(?:/|\\Z)", (token,))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, "(?s)\\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)\\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def count_rule_tokens(places: DataFrame, place_col: str, rules: list[UrlRule]) -> dict[str, int]:
    """In how many rows each token of the rules occurs; at most one number per token is collected."""
    tokens = sorted({t for r in rules for t in r.tokens})
    spark = places.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tokens], "token string")
    own = F.array_distinct(F.regexp_extract_all(F.lower(place_col), F.lit("[a-z0-9]+"), F.lit(0)))
    counted = places.select(F.explode(own).alias("token")).join(F.broadcast(wanted), "token").groupBy("token")
    return {r["token"]: r["n"] for r in counted.agg(F.count("*").alias("n")).collect()}


def build_index(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; those without a token are under the empty string."""
    index: dict[str, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_place(place: str, index: dict[str, list[UrlRule]], default: str) -> tuple[str | None, str | None, str]:
    """Host rule, pattern rule and verdict for a host and path."""
    keys = {t.lower() for t in TOKENS.findall(place)} | {""}
    fitting = [r for k in keys for r in index.get(k, ()) if re.match(r.pattern, place)]
    best = {
        kind: max((r for r in fitting if r.for_host == kind), key=lambda r: (len(r.name), r.name), default=None)
        for kind in (True, False)
    }
    chosen = best[True] or best[False]
    return best[True] and best[True].name, best[False] and best[False].name, chosen.verdict if chosen else default


def judge_urls(pages: DataFrame, url_col: str, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add nothing but a struct ``judged`` of host, path, rule, pattern and verdict to ``pages``.

    The longest host rule that fits decides, else the longest pattern, else ``default``. A null URL
    or one without ``://`` has an empty host and path. The rules come from the caller's list, which
    bounds what every task holds. ``pages`` must not have a column ``judged``.
    """
    place = F.concat(url_host(F.col(url_col)), url_path(F.col(url_col)))
    index = build_index(rules, count_rule_tokens(pages.select(place.alias("place")), "place", rules))

    @F.pandas_udf(RESULT)
    def judge(places: pd.Series) -> pd.DataFrame:
        rows = [judge_place(p, index, default) for p in places]
        return pd.DataFrame(rows, columns=["rule", "pattern", "verdict"])

    found = judge(place)
    return pages.withColumn("judged", found).withColumn(
        "judged",
        F.struct(
            url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
            "judged.rule", "judged.pattern", "judged.verdict",
        ),
    )
