from lagcast.llm.quality import fit_quality, rate_documents, score_quality


def test_held_out_labels_are_predicted(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = rate_documents(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_odd_rows_and_missing_labels(spark, corpus, odd_documents, no_documents):
    labels = spark.createDataFrame([(3, 1), (6, 0), (9, 1), (None, 1), (12, None)], "doc_id long, quality int")
    model = fit_quality(corpus, labels)
    got = score_quality(odd_documents, model)
    assert got.columns.count("score") == 1 and got.count() == 5 and score_quality(no_documents, model).count() == 0
    unlearned = fit_quality(corpus, labels.limit(0))
    assert score_quality(corpus, unlearned).where("predicted = 0").count() == 0
