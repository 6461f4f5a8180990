"""Text operators and the whole pipeline on tables without rows, without labels, and with odd columns."""

from __future__ import annotations

import numpy as np
import pytest

from crease.llm import quality_classifier

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, quality_score double"
LABELS, ITEMS = "doc_id long, quality int, toxic int", "item_id string, text string"


def store(spark, folder, docs: list, labels: list) -> str:
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", [], ITEMS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_the_pipeline_without_documents(spark, tmp_path):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, store(spark, tmp_path, [], [])).count() == 0


def test_the_pipeline_keeps_other_columns_and_all_documents_without_labels(spark, tmp_path):
    import corpus_pipeline

    docs = [(k, f"text number {k}", "en", None, 13, 0.5 * k) for k in range(3)]
    source = store(spark, tmp_path, docs, [])
    assert quality_classifier.score_quality(spark, source).select("score", "predicted").distinct().collect() == [(0.5, 1)]
    good = corpus_pipeline.keep_good_text(spark, spark.createDataFrame(docs, DOCUMENTS), source)
    assert sorted(r["quality_score"] for r in good.collect()) == [0, 0.5, 1]
    assert corpus_pipeline.run(spark, source).count() == 3


@pytest.mark.parametrize(("label", "expected"), [(1, 1), (0, 0)])
def test_labels_of_one_class_give_one_score(label, expected):
    x = np.random.default_rng(1).normal(size=(50, 3))
    scores = quality_classifier.QuadraticDiscriminant.fit(x, np.full(50, label)).score(x)
    assert len(set(scores)) == 1 and round(scores[0]) == expected
