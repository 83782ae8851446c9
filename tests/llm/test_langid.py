from pyspark.sql import functions as F

from lagcast.llm.langid import identify_languages, learn_languages, predict_languages


def test_held_out_documents_are_told_apart(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, data_dir).join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_texts_without_letters_and_odd_rows(spark, corpus, odd_documents, no_documents):
    learned = learn_languages(corpus)
    rows = {r.doc_id: r for r in predict_languages(corpus, learned).collect()}
    for doc_id, text in corpus.select("doc_id", "text").collect():
        assert (rows[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= rows[doc_id].score <= 1
    assert predict_languages(odd_documents, learned).count() == 5 and predict_languages(no_documents, learned).count() == 0
    nothing = learn_languages(no_documents)
    assert predict_languages(corpus, nothing).where(F.col("lang_pred") != "und").count() == 0


def test_many_languages_share_one_filter(spark):
    rows = [(i, chr(97 + i % 20) * 3 + chr(98 + i % 5) * 4, f"l{i % 20:02}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, learn_languages(docs)).collect()}
    assert sum(got[i] == lang for i, _, lang in rows) > 150
