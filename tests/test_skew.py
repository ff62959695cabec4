"""The salted join returns what a plain join returns, heavy keys included."""

from __future__ import annotations

from collections import Counter

from cardlake.operators.joins import heavy_keys, salted_join


def test_salted_equals_plain(spark):
    # One key carries most rows, others few, some NULL.
    fact = spark.range(0, 5000).selectExpr(
        "id", "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 97 = 0 THEN NULL ELSE id % 50 END AS k")
    dim = spark.range(0, 40).selectExpr("id AS dk", "concat('v', id) AS label")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = salted_join(fact, dim, "k", "dk", how, rows_per_task=100)
        plain = fact.join(dim, fact.k == dim.dk, how)
        if how in ("inner", "left"):
            plain = plain.select("id", "k", "label")
        assert Counter(salted.collect()) == Counter(plain.collect()), how


def test_heavy_keys_bounded(spark):
    fact = spark.range(0, 10000).selectExpr("id % 3 AS k")
    assert heavy_keys(fact, "k", min_share=0.2).count() == 3
    assert heavy_keys(fact, "k", min_share=0.5).count() == 0
