"""Stages of the corpus pipeline on rows that are delivered more than once."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_similar_group_is_kept(spark):
    # Made-up texts; "a" has a near copy, and ids are repeated or missing.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a + " more"), (None, a), (None, b), (None, b), (None, c), (3, d), (3, c + " more"), (1, d)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found == sorted([(1, a), (0, b), (3, c + " more"), (1, d)])
