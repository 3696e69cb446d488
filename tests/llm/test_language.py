"""Language profiles: accuracy on held-out documents, and odd rows."""

from pyspark.sql import functions as F

from itinera.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98


def test_odd_rows(spark):
    rows = [("the thing with that", "en"), ("der und die schule", "de"), (None, "de"), ("", None), ("12 !", "en"), ("ñ", None)]
    docs = spark.createDataFrame([(1, *r, 7) for r in rows], "doc_id long, text string, lang string, score int")
    judged = language.predict(docs, language.learn_prototypes(docs)).collect()
    assert [r.lang_pred for r in judged][:5] == ["en", "de", "und", "und", "und"]
    assert judged[5].lang_pred in {"de", "en"} and all(0 <= r.score <= 1 for r in judged)
    empty = docs.limit(0)
    assert language.predict(empty, language.learn_prototypes(empty)).count() == 0
