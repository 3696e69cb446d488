"""Licence notices among ordinary text."""

from itinera.llm import licenses


def test_notices_are_named_and_clean_documents_are_left_alone(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = dict(docs.toArrow().to_pandas().itertuples(index=False))
    cues = {"apache": "Apache License", "mit": "MIT License", "gpl": "GNU General", "cc-by-nc": "CC BY-NC", "proprietary": "All rights reserved"}
    for row in licenses.document_licenses(docs).collect():
        true = {family for family, cue in cues.items() if cue.lower() in texts[row.doc_id].lower()}
        assert set(filter(None, row.families.split(","))) == true, (row, texts[row.doc_id][:300])


def test_odd_rows(spark):
    rows = [(1, None), (1, "x\nReleased under the MIT License."), (2, ""), (3, "the licence of the driver " * 5000), (None, "y")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, paragraph int")
    model = licenses.train(docs)
    assert [(r.doc_id, r.paragraph, r.family) for r in licenses.find_notices(docs, model).collect()] == [(1, 1, "mit")]
    assert licenses.document_licenses(docs).count() == 5 and licenses.document_licenses(docs.limit(0)).count() == 0


def test_notices_wrapped_over_lines_and_next_to_each_other(spark):
    gnu = "This {} is free software: you can redistribute it and/or\n# modify it under the terms of the GNU {}General Public\n# License as published by the Free Software Foundation, either\n# version 3 of the License, or (at your option) any later version."
    filler = "the river runs past old mills and slow green fields " * 300
    texts = {
        1: ("x = 1\n# " + gnu.format("program", ""), "gpl"),
        2: ("# " + gnu.format("library", "Lesser "), "lgpl"),
        3: ("# " + gnu.format("program", "Affero "), "agpl"),
        4: ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", "apache,mit"),
        5: (f"{filler}Released under the MIT License. {filler}Licensed under CC BY-NC 4.0. {filler}", "cc-by-nc,mit"),
        6: (filler, ""),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.families for r in licenses.document_licenses(docs).collect()} == {i: f for i, (_, f) in texts.items()}
