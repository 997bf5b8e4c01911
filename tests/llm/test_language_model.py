"""The language model's probabilities before any training, when they must follow from the counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from omnimetrics.llm import language_model
from omnimetrics.llm.gated_network import Network


def test_untrained_network_scores_like_the_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "train_network", lambda docs, numbers, shares: Network.initial(shares))
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(0, 80))))
            for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id bigint, text string")
    for r in language_model.score_documents(docs, F.col("doc_id") % 4 != 0).collect():
        assert abs(r["score"] - r["base_score"]) < 1e-3 * r["n_tokens"]
