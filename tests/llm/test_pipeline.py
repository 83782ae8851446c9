from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_do_their_work(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, data_dir), "test")
        left[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert name == "tokens" or docs.columns == columns
    bad = [i for i in left["quality"] if labels.get(i) == 0]
    assert len(bad) <= 0.1 * sum(q == 0 for q in labels.values())
    assert len([i for i in left["quality"] if labels.get(i) == 1]) >= 0.98 * sum(q == 1 for q in labels.values())
    assert left["quality"].total() > left["near_duplicates"].total() > left["decontamination"].total()
    assert max(left["mixing"].values()) == 2 and left["tokens"] == left["mixing"]


def test_one_of_equal_rows_stays_with_or_without_an_id(spark, odd_documents, data_dir):
    left = corpus_pipeline.keep_one_of_each(spark, odd_documents, data_dir)
    assert left.columns == odd_documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (5, "alpha beta gamma delta epsilon"), (6, "")]


def test_every_stage_takes_odd_rows(spark, odd_documents, no_documents, data_dir):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, data_dir).count()


def test_columns_with_any_name_survive(spark, corpus, odd_documents, data_dir):
    for docs in (corpus, odd_documents):
        named = docs.selectExpr("*", "'kept' AS _score", "'kept' AS accepted", "'kept' AS row")
        for _, stage in corpus_pipeline.STAGES[:2]:
            left = stage(spark, named, data_dir)
            assert left.columns == named.columns
            assert all(r["_score"] == r["accepted"] == r["row"] == "kept" for r in left.collect())
