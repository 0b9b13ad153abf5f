"""Find credentials in texts: fixed patterns, and random strings told apart by Markov models.

The fixed patterns catch assignments (``password=...``), access keys and long hexadecimal strings.
All other text is scored by two character Markov models, one of random strings and one of ordinary
words, identifiers and numbers; each stretch of a token whose log-likelihood ratio favours random
strings by enough is reported too. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagekit.llm.common import fresh_name, unit_hash

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (
    "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Matches that are placed together; keeps the work on a text with very many matches low.
BLOCK = 512
SPAN = "struct<start:int,rank:int,end:int>"
MASK = "[SECRET]"


def labelled_strings(docs: DataFrame, id_col: str, text_col: str, most_docs: int = 4000) -> DataFrame:
    """Strings (``token``) with a label (``random``) to train on, from about ``most_docs`` texts.

    Ordinary ones are the texts' own words and decimal numbers; random ones are digests of the
    texts' ids in the hexadecimal and base-64 alphabets.
    """
    rate = most_docs / max(docs.count(), 1)
    near = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    near = near.where(unit_hash(F.coalesce("id", F.lit("")), F.lit("secret sample")) < rate)
    digest = F.sha2(F.coalesce("id", F.lit("")), 256)
    random = F.array(digest, F.substring(F.upper(digest), 1, 20), F.base64(F.unhex(digest)))
    number = F.array(F.abs(F.xxhash64("id")).cast("string"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[A-Za-z0-9]{4,19}"), F.lit(0))
    return near.select(F.explode(random).alias("token"), F.lit(True).alias("random")).unionAll(
        near.select(F.explode(F.concat(words, number)).alias("token"), F.lit(False).alias("random"))
    )


def train_ratios(labelled: DataFrame) -> list[int]:
    """Log-likelihood ratios (in hundredths of a bit) of each pair of characters in ALPHABET.

    ``labelled`` has the columns ``token`` and ``random``. The counts that reach the Spark driver
    are at most two for each pair of characters. Without samples all ratios are 0.
    """
    chars = F.split("token", "")
    pairs = F.zip_with(chars, F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.concat(a, b))
    counted = labelled.select("random", F.explode(pairs).alias("pair")).where(F.col("pair").rlike("^[A-Za-z0-9]{2}$"))
    seen = {(r["random"], r["pair"]): r["n"] for r in counted.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    after = {}
    for (random, pair), n in seen.items():
        after[random, pair[0]] = after.get((random, pair[0]), 0) + n

    def bits(random: bool, a: str, b: str) -> float:
        return log2((seen.get((random, a + b), 0) + 0.5) / (after.get((random, a), 0) + 0.5 * len(ALPHABET)))

    return [round(100 * (bits(True, a, b) - bits(False, a, b))) for a in ALPHABET for b in ALPHABET]


def _gain(ratios: list[int]) -> Callable[[Column, Column], Column]:
    """Ratio of a character after the one at place ``last`` of ALPHABET; others count nothing."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    return lambda last, here: F.when((last > 0) & (here > 0), F.get(table, (last - 1) * len(ALPHABET) + here - 1)).otherwise(0)


def randomness(token: Column, ratios: list[int]) -> Column:
    """Bits by which the random model explains the best stretch of ``token`` better."""
    gain = _gain(ratios)
    start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("sum"), F.lit(0).alias("best"))

    def step(state: Column, char: Column) -> Column:
        here = F.instr(F.lit(ALPHABET), char)
        total = F.greatest(state["sum"] + gain(state["last"], here), F.lit(0))
        return F.struct(here.alias("last"), total.alias("sum"), F.greatest(state["best"], state["sum"]).alias("best"))

    return F.aggregate(F.split(token, ""), start, step, lambda state: F.greatest(state["best"], state["sum"]) / 100.0)


def random_stretches(token: Column, ratios: list[int], least_bits: float) -> Column:
    """All stretches of ``token`` that score ``least_bits``, as (start, end) in order.

    A stretch ends where the characters after its best end speak against it by as many bits, or by
    all it had. It is widened to whole runs of letters and digits, so that no end of a secret stays.
    """
    gain, least = _gain(ratios), 100 * least_bits
    none = F.array().cast("array<struct<start:int,end:int>>")
    zeros = [F.lit(0).alias(n) for n in ("last", "at", "sum", "start", "best", "end")]

    def add(state: Column) -> Column:
        own = F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))
        return F.when(state["best"] >= least, F.concat(state["spans"], own)).otherwise(state["spans"])

    def step(state: Column, char: Column) -> Column:
        def move(x: Column) -> Column:
            over = (x["sum"] <= 0) | (x["sum"] <= state["best"] - least)
            better = ~over & (x["sum"] > state["best"])
            return F.struct(
                x["here"].alias("last"), (state["at"] + 1).alias("at"), F.when(over, 0).otherwise(x["sum"]).alias("sum"),
                F.when(over, state["at"]).otherwise(state["start"]).alias("start"),
                F.when(over, 0).when(better, x["sum"]).otherwise(state["best"]).alias("best"),
                F.when(better, state["at"] + 1).otherwise(state["end"]).alias("end"),
                F.when(over, add(state)).otherwise(state["spans"]).alias("spans"),
            )

        here = F.instr(F.lit(ALPHABET), char)
        return _let(F.struct(here.alias("here"), (state["sum"] + gain(state["last"], here)).alias("sum")), move)

    def widen(s: Column) -> Column:
        before = F.regexp_extract(F.reverse(F.substring(token, F.lit(1), s["start"])), "^[A-Za-z0-9]*", 0)
        after = F.regexp_extract(F.substring(token, s["end"] + 1, F.length(token)), "^[A-Za-z0-9]*", 0)
        return F.struct((s["start"] - F.length(before)).alias("start"), (s["end"] + F.length(after)).alias("end"))

    found = F.aggregate(F.split(token, ""), F.struct(*zeros, none.alias("spans")), step, add)
    return F.array_distinct(F.transform(found, widen))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often it is needed."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items, so that no step handles all of a very long one."""
    count = F.ceil(F.size(items) / BLOCK).cast("int")
    numbers = F.slice(F.sequence(F.lit(0), count), F.lit(1), count)
    return F.transform(numbers, lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))


def _located(df: DataFrame, text: str, pattern: str, out: str) -> DataFrame:
    """Add ``out``: the matches of ``pattern`` in order, each with start, end and found.

    Positions count code points. They follow from the lengths of the matches and of what lies
    between them.
    """
    found = df.withColumn(out, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(out))
    steps = F.zip_with(out, gaps, lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    none = F.array().cast("array<struct<found:string,gap:int>>")
    stepped = found.withColumn(out, F.when(F.size(out) > 0, steps).otherwise(none))
    blocked = stepped.withColumn(out, _blocks(F.col(out)))

    def wide(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, s: n + s["gap"] + F.length(s["found"]))

    def place(block: Column, offset: Column) -> Column:
        spans = F.array().cast("array<struct<start:int,end:int,found:string>>")

        def step(state: Column, s: Column) -> Column:
            start = state["at"] + s["gap"]
            end = start + F.length(s["found"])
            span = F.struct(start.alias("start"), end.alias("end"), s["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        first = F.struct(offset.alias("at"), spans.alias("spans"))
        return F.aggregate(block, first, step, lambda state: state["spans"])

    widths = fresh_name(blocked, f"{out}_widths")
    measured = blocked.withColumn(widths, F.transform(out, wide))
    offsets = F.transform(
        widths, lambda _, i: F.aggregate(F.slice(F.col(widths), F.lit(1), i), F.lit(0), lambda a, b: a + b)
    )
    return measured.withColumn(out, F.flatten(F.zip_with(out, offsets, place))).drop(widths)


def find_secrets(docs: DataFrame, ratios: list[int], text_col: str = "text", out: str = "secrets",
                 least_bits: float = 25.0) -> DataFrame:
    """Add ``out``: each text's secrets as an array of (start, rank, end), ordered.

    ``rank`` indexes KINDS; positions count code points and ``end`` is exclusive. Matches of a
    fixed pattern never overlap others of that pattern. ``random`` spans are stretches of what the
    fixed patterns leave that score at least ``least_bits``. A null text has no secrets. All columns
    of ``docs`` stay; ``out`` must not be one of them.
    """
    names = []
    text = fresh_name(docs, "secret_text")
    found = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    for kind, pattern in zip(KINDS, [ASSIGN, ACCESS, HEX], strict=False):
        names.append(fresh_name(found, f"secret_{kind}"))
        found = _located(found, text, pattern, names[-1])

    def ranked(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    long_enough = F.filter(names[0], lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    base = F.concat(ranked(long_enough, 0), ranked(F.col(names[1]), 1), ranked(F.col(names[2]), 2))
    found = found.withColumn(names[0], F.array_sort(base))
    # Shorter tokens cannot reach the threshold, whatever their characters.
    token = f"{TOKEN}{{{max(2, ceil(100 * least_bits / max(1, *ratios)) + 1)},}}"
    found = found.withColumn(text, mask_secrets(F.col(text), F.col(names[0]), keep_length=True))
    scored = F.exists(F.regexp_extract_all(text, F.lit(token), F.lit(0)), lambda t: randomness(t, ratios) >= least_bits)
    names += [fresh_name(found, "secret_rest"), fresh_name(found, "secret_random")]
    # Few texts have such tokens; only those are searched for their places.
    found = _located(found.withColumn(names[3], F.when(scored, F.col(text)).otherwise("")), names[3], token, names[4])

    def placed(s: Column) -> Column:
        stretches = random_stretches(s["found"], ratios, least_bits)
        return F.transform(stretches, lambda x: F.struct((s["start"] + x["start"]).alias("start"), (s["start"] + x["end"]).alias("end")))

    likely = F.filter(names[4], lambda s: randomness(s["found"], ratios) >= least_bits)
    random = ranked(F.flatten(F.transform(likely, placed)), KINDS.index("random"))
    return found.withColumn(out, F.array_sort(F.concat(names[0], random))).drop(text, *names)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def mask_secrets(text: Column, spans: Column, keep_length: bool = False) -> Column:
    """The text with every span, or run of overlapping spans, replaced by MASK.

    With ``keep_length``, spaces replace each character instead.
    """

    def hide(block: Column, own: Column) -> Column:
        """The part of the text from ``own.begin`` to the last end in a block."""

        def step(state: Column, s: Column) -> Column:
            between = F.substring(own["text"], state["at"] - own["begin"] + 1, s["start"] - state["at"])
            apart = (s["start"] > state["at"]) | (s["start"] == 0)
            if keep_length:
                blank = F.repeat(F.lit(" "), s["end"] - F.greatest(state["at"], s["start"]))
                parts = F.concat(state["parts"], F.array(between, blank))
            else:
                parts = F.when(apart, F.concat(state["parts"], F.array(between, F.lit(MASK)))).otherwise(state["parts"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

        start = F.struct(own["begin"].alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(block, start, step, lambda state: F.array_join(state["parts"], ""))

    def hide_all(x: Column) -> Column:
        def part(block: Column, i: Column) -> Column:
            begin = F.aggregate(F.slice(x["ends"], F.lit(1), i), F.lit(0), lambda a, b: F.greatest(a, b))
            size = F.greatest(F.get(x["ends"], i) - begin, F.lit(0))
            own = F.struct(begin.alias("begin"), F.substring(text, begin + 1, size).alias("text"))
            return _let(own, lambda own: hide(block, own))

        rest = F.substring(text, F.array_max(x["ends"]) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(x["blocks"], part), ""), rest)

    ends = _let(_blocks(spans), lambda blocks: F.struct(
        blocks.alias("blocks"), F.transform(blocks, lambda b: F.array_max(F.transform(b, lambda s: s["end"]))).alias("ends")
    ))
    return F.when(F.size(spans) > 0, _let(ends, hide_all)).otherwise(text)
