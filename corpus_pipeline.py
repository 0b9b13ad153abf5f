"""Turn a table of documents into token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. ``docs`` has the
columns doc_id, text, lang, source and n_chars, and may have more; all stages but the last keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.llm.common import fresh_name
from stagekit.llm.languages import identify_language, learn_languages
from stagekit.llm.mixing import mix_sources, take_mix
from stagekit.llm.pieces import encode_pieces
from stagekit.llm.secrets import find_secrets, labelled_strings, mask_secrets, train_ratios
from stagekit.llm.simhash import keep_one_of_each
from stagekit.session import new_run_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that no learned language explains.

    The languages are learned from the rows that have a label. Without any, all rows stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs
    name = fresh_name(docs, "judged")
    judged = docs.withColumn(name, identify_language(F.col("text"), spark.sparkContext.broadcast(model)))
    return judged.where(F.col(name)["accepted"]).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in all texts by a mark; every row stays."""
    name = fresh_name(docs, "found_secrets")
    found = find_secrets(docs, train_ratios(labelled_strings(docs, "doc_id", "text")), out=name)
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col(name)))
    size = F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", size).drop(name)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their target weights."""
    return take_mix(docs, mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, an end id last: (doc_id, lang, source, ids, n_tokens)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "lang", "source", encode_pieces(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"))


STAGES = [
    ("language id", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
