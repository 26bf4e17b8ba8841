"""The stages one after another on a small folder of tables."""

import os

import corpus_pipeline
from quarry.session import load


def test_stages_keep_the_schema_and_only_remove(spark, sf001):
    docs = load(spark, os.path.join(os.path.dirname(sf001), "sf0.001"), "documents")
    folder = os.path.join(os.path.dirname(sf001), "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in result.collect()}
    assert 0 < len(kept) < docs.count()


def test_documents_emptied_by_the_line_stage_are_dropped(spark):
    rows = [(1, "same\n", "a", 5), (2, "same\n", "b", 5), (3, "same\n", "c", 5), (4, "same\nown", "d", 8), (5, "", "a", 0), (6, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    left = corpus_pipeline.widespread_lines(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in left} == {1: ("same\n", 5), 4: ("own", 3), 5: ("", 0), 6: (None, None)}
