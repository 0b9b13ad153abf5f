"""Ready-made corpus jobs: each takes (spark, data_dir) and returns one row per input row.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.llm.common import held_out
from stagekit.llm.extraction import learn_pages, main_text, training_pages
from stagekit.llm.filter_audit import audit_filters, repeats_earlier
from stagekit.llm.imatch import build_lexicon, compare_edits
from stagekit.llm.languages import identify_language, learn_languages
from stagekit.llm.mixing import mix_sources
from stagekit.llm.onebit import nearest_by_product
from stagekit.llm.pieces import encode_pieces
from stagekit.llm.secrets import KINDS, find_secrets, labelled_strings, spans_text, train_ratios
from stagekit.llm.sharding import shard_documents
from stagekit.llm.simhash import near_duplicate_groups, simhash
from stagekit.llm.tokens import count_tokens
from stagekit.llm.urls import host_rule, host_token_rule, judge_urls
from stagekit.session import read_table

#: Tokens that a training example may have.
TOKEN_LIMIT = 1024
#: Words that name such a site when they stand alone in its host, by category.
BLOCKED_HOST_WORDS = {
    "gambling": "casino casinos gambling betting bets bet365 1xbet sportsbet sportsbook bookmaker bookmakers poker "
    "slots slot roulette blackjack baccarat jackpot bingo lotto togel",
    "pharmacy": "pills pill viagra cialis levitra sildenafil tadalafil tramadol xanax meds cheapmeds rx "
    "onlinepharmacy canadianpharmacy",
    "adult": "porn porno porntube pornhub xvideos xnxx xhamster xxx sex sexcam sexcams nude nudes hentai milf "
    "escort escorts camgirls webcamsex",
    "advertising": "ad ads adserver adservers adservice adserving adclick adtrack adtracker adtracking advertising "
    "tracking clicktrack clicktracker popads popunder popup doubleclick googlesyndication adnxs spam",
    "malware": "malware phishing spyware adware ransomware botnet warez keygen keygens cracks",
}
URL_RULES = [
    host_rule("net/", "block"),
    host_rule("example.net/en/", "allow"),
    host_rule("example.com/de/", "block"),
    host_rule("org/fr/", "allow"),
    *[host_token_rule(word, "block") for words in BLOCKED_HOST_WORDS.values() for word in words.split()],
]


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models that never saw a held-out document."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(F.col("text"), model and spark.sparkContext.broadcast(model))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted",
        "found.bits_per_char",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of the fixed patterns, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = train_ratios(labelled_strings(docs, "doc_id", "text"))
    found = find_secrets(docs, ratios).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < KINDS.index("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS if k != "random"],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document, repeats counted."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training example."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), _tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    found = ("host", "path", "rule", "verdict", "pattern")
    return judge_urls(pages, "url", URL_RULES).select("page_id", *[f"judged.{c}" for c in found])


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into pieces and back; digests of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", encode_pieces(F.col("text"), _tokenizer_file("piece_bpe_32k.model")).alias("x"))
    return coded.select(
        "doc_id",
        F.size("x.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("x.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("x.decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    docs = read_table(spark, data_dir, "documents")
    prints = docs.select(F.col("doc_id").alias("id"), simhash(F.col("text")).alias("print")).checkpoint()
    return near_duplicate_groups(prints).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = compare_edits(docs, build_lexicon(docs, "text"))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    found = nearest_by_product(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 shards of even sizes, equal texts together."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each language, for all orders of the filters.

    A: under 200 words; B: under half of the words are distinct; C: over 3% capitals; D: holds a character
    of markup; E: the text of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = docs.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("same"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * capitals > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    ).checkpoint()
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = repeats_earlier(judged, "doc_id", "same", "E").join(labels, "doc_id", "left")
    return audit_filters(marked, ["A", "B", "C", "D", "E"], "part", ["good", "toxic"])


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page, without what surrounds it."""
    model = learn_pages(training_pages(spark))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html"), model).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
