"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardlake.operators import sketches as K
from cardlake.plans.warehouse import Warehouse


def test_quantiles_within_rank_error(spark, root):
    tx = Warehouse.from_raw(spark, f"{root}/sf0.01").transactions
    approx = {r.category: r for r in K.approx_spend_quantiles(tx).collect()}
    exact = (tx.where("transaction_value IS NOT NULL")
             .selectExpr("concat(upper(substring(trim(transaction_type),1,1)), lower(substring(trim(transaction_type),2))) AS c",
                         "CAST(transaction_value AS DOUBLE) AS v")
             .groupBy("c").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect())
    for row in exact:
        vs, a = row.vs, approx[row.c]
        n = len(vs)
        assert a.n == n
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            r, e = math.ceil(q * n), math.floor(0.01 * n)
            assert vs[max(1, r - e) - 1] <= got <= vs[min(n, r + e) - 1]


def test_distinct_cards_within_five_percent(spark, root):
    tx = Warehouse.from_raw(spark, f"{root}/sf0.01").transactions
    est = {r.branch_code: r.distinct_cards for r in K.approx_distinct_cards(tx).collect()}
    exact = (tx.where("branch_code IS NOT NULL").groupBy("branch_code")
             .agg(F.countDistinct("cust_cc_no").alias("d")).collect())
    for r in exact:
        assert abs(est[r.branch_code] - r.d) <= math.ceil(0.05 * r.d)


def test_top_cards_bounds(spark, root):
    tx = Warehouse.from_raw(spark, f"{root}/sf0.01").transactions
    share = 0.005
    got = {r.cust_cc_no: r.est_count for r in K.approx_top_cards(tx, share).collect()}
    counts = tx.where("cust_cc_no IS NOT NULL").groupBy("cust_cc_no").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= share * n:
            assert r.cust_cc_no in got
        if r.cust_cc_no in got:
            assert r["count"] >= (share - 0.001) * n
            assert abs(got[r.cust_cc_no] - r["count"]) <= 0.001 * n
