"""The quality classifier without anything to learn from."""

from __future__ import annotations

from omnimetrics.llm import quality


def test_without_examples_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (2, "")], "doc_id bigint, text string")
    statistics = quality.text_statistics(docs)
    nothing = statistics.selectExpr("*", "1 AS label").limit(0)
    model = quality.fit(nothing)
    assert [r["score"] for r in quality.score(statistics, model).collect()] == [0.5] * 3
    assert quality.score(statistics.limit(0), model).isEmpty()
