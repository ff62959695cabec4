"""Approximate summaries of the transactions: quantiles, distinct cards and
heavy-hitter cards.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``'s Greenwald-Khanna summaries and HyperLogLog++), which
are built per partition and merged, so each group costs a small fixed amount
of memory however many rows it has. Heavy hitters are an exact partial
aggregate filtered by the share threshold: at most ``1 / share`` cards can
pass, so the result stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import sql as S

# percentile_approx's relative rank error is 1 / accuracy; 1e4 gives 0.01%,
# well inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1% keeps the estimate within 5%
# of the exact count with a wide margin.
DISTINCT_RSD = 0.01


def approx_spend_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact count of non-NULL values and approximate p50, p90
    and p99 as doubles."""
    valued = transactions.where("transaction_value IS NOT NULL").selectExpr(
        f"{S.canonical_type('transaction_type')} AS category",
        "CAST(transaction_value AS DOUBLE) AS v")
    return (valued.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .selectExpr("category", "n", "_q[0] AS p50", "_q[1] AS p90", "_q[2] AS p99"))


def approx_distinct_cards(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per branch: exact transaction count and estimated distinct cards."""
    return (transactions.where("branch_code IS NOT NULL")
            .groupBy("branch_code")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("cust_cc_no", rsd).alias("distinct_cards")))


def approx_top_cards(transactions: DataFrame, share: float = 0.005) -> DataFrame:
    """Every card carrying at least ``share`` of the transactions with a
    card, with its count."""
    carded = transactions.where("cust_cc_no IS NOT NULL").select("cust_cc_no")
    total = carded.selectExpr("count(1)").scalar()
    counts = carded.groupBy("cust_cc_no").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= total * F.lit(share))
