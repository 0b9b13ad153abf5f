"""The whole pipeline, stage by stage, on given and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd, sf0001, scratch):
    for k, folder in enumerate((odd, sf0001)):
        docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'x' as judged")
        sizes = [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            path = f"{scratch}/{k}/{name}"
            stage(spark, docs, folder).write.parquet(path)
            after = spark.read.parquet(path)
            assert after.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
            docs = after
            sizes.append(docs.count())
        assert sizes[1] > 0.95 * sizes[0] and sizes[2] > 0.85 * sizes[1] and sizes[3] == sizes[2]


def test_stages_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.count() > 0 and rows.where("n_tokens != size(ids) or element_at(ids, -1) != 2").count() == 0
