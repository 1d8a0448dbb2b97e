"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == [*docs.columns, "copies"]
    assert mix.join(docs, "doc_id", "left_anti").count() == 0
    assert 0 < mix.count() < docs.count() and mix.where("copies NOT BETWEEN 1 AND 3").count() == 0
