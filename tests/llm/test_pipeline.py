"""The pipeline over a small and an odd set of documents."""

import os
from collections import Counter

import corpus_pipeline
from bazaar.llm.queries import table


def test_stages_keep_columns_and_rows_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count() and kept.select("doc_id").distinct().count() == kept.count(), name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("size(pieces) = 0").count() == 0


def test_odd_documents_pass_through(spark, texts, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = texts.withColumnRenamed("score", "source")
    for rows in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, folder).count()


def test_rows_without_an_id_of_their_own(spark, data_root):
    # Made-up texts.
    cat = "The cat sat on the mat and looked at the rain outside the kitchen window."
    ship = "A ship left the harbour at noon with forty barrels of salt and two passengers."
    bread = "Fresh bread needs flour, water, yeast, a little salt and several hours of patience."
    rows = [(None, cat, "en"), (1, ship, "en"), (1, "too short", "en"), (2, bread, "en"), (2, bread, "en"), (None, bread, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    folder = os.path.join(data_root, "sf0.001")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert Counter(map(tuple, good.collect())) == Counter(row for row in rows if row[1] != "too short")
    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder)
    assert Counter(map(tuple, single.collect())) == Counter([(None, cat, "en"), (1, ship, "en"), (2, bread, "en")])


def test_other_columns_stay_as_they_are(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents").selectExpr("*", "42 as score", "doc_id as n_tokens", "'old' as topic", "source as drawn", "array(lang) as languages", "7 as copies")
    before = {row.doc_id: row for row in docs.drop("lang").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.drop("lang").collect()
        assert rows and all(row == before[row.doc_id] for row in rows), name
