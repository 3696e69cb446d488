"""The whole pipeline over a small table, and over odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    passages = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    first = {}
    for row in docs.orderBy("doc_id").collect():
        leaked = any(p in row.text for p in passages)
        assert not (leaked and row.doc_id in kept)
        assert first.setdefault(row.text, row.doc_id) == row.doc_id or row.doc_id not in kept
    assert len(kept) > 0.75 * len(first)


def test_stages_take_odd_rows(spark, data_root):
    """Texts and the credential are made up for the test."""
    rows = [(1, None), (2, ""), (3, "12 34"), (4, 'the key token="abc123def" of the house'), (5, "la casa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, f"{data_root}/sf0.001")
            assert table.schema.names == docs.schema.names
        texts = {r.doc_id: r.text for r in table.collect()}
        assert texts in ({4: 'the key <secret>" of the house', 5: "la casa"}, {})


def test_repeated_ids_and_missing_labels(spark, data_root):
    """Rows are judged one by one, and an unlabelled corpus is kept. The texts are made up."""
    one, two = (" ".join(f"{stem}{k}" for k in range(40)) for stem in ("sun", "moon"))
    rows = [(0, one), (1, one + " end"), (1, two), (None, "no id"), (None, "nor here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("a"), "n_chars": F.length("text").cast("long")}
    )
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, f"{data_root}/sf0.001")
    assert {r.text for r in table.collect()} == {one, two, "no id", "nor here"}


def test_short_benchmark_items_delete_nothing(spark, tmp_path):
    """A one-word item occurs in clean texts; a long one still counts."""
    item = "which of the seven rivers in this old country runs from south to north"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "he said yes and left"), (2, f"asked {item} again")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()] == [1]


def test_chosen_languages(spark, monkeypatch):
    """Only the chosen language stays, and a missing label is filled in."""
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ("en",))
    rows = [("the thing with that", "en"), ("der und die schule", "de"), ("the thing with this", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert [r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == ["en", "en"]
