"""Customers linked through shared card numbers, phones or e-mail addresses,
grouped into connected components.

Edges are built as stars, not as all pairs: every customer sharing a value
is linked to the smallest SSN holding that value, so a value held by k
customers yields k - 1 edges. Components are then found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each step is a grouped minimum and a join
over the edge list, the edge count never grows, and the number of rounds is
O(log^2 n) even for long chains of customers (plain label propagation needs
one round per link). The loop ends when the edges form stars centred on each
component's smallest id. Edges are checkpointed to the shared work folder
after every step, so lineage stays short and a lost executor costs at most
one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import ensure_checkpoint_dir


def link_edges(customers: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between customers sharing a non-NULL card
    number, phone (as loaded) or lower-cased e-mail address."""
    values = customers.selectExpr(
        "ssn", "explode(array("
        "named_struct('k', 'card', 'v', credit_card_no), "
        "named_struct('k', 'phone', 'v', cust_phone), "
        "named_struct('k', 'email', 'v', lower(cust_email)))) AS a"
    ).selectExpr("ssn", "a.k AS k", "a.v AS v").where("v IS NOT NULL")
    anchors = (values.groupBy("k", "v").agg(F.min("ssn").alias("anchor"), F.count(F.lit(1)).alias("_n"))
               .where("_n >= 2").drop("_n"))
    star = values.join(anchors, ["k", "v"]).where("ssn <> anchor").selectExpr("ssn AS src", "anchor AS dst")
    return star.unionByName(star.selectExpr("dst AS src", "src AS dst")).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct (lo, hi) pairs with lo < hi from (src, dst) edges."""
    return (edges.selectExpr("least(src, dst) AS lo", "greatest(src, dst) AS hi")
            .where("lo < hi").distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id in the
    node's closed neighbourhood."""
    sym = e.selectExpr("lo AS u", "hi AS v").unionByName(e.selectExpr("hi AS u", "lo AS v"))
    low = sym.groupBy("u").agg(F.min("v").alias("_mv"))
    return (sym.join(low, "u").where("v > u")
            .selectExpr("least(u, _mv) AS lo", "v AS hi").distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    low = e.groupBy("hi").agg(F.min("lo").alias("_m"))
    moved = e.join(low, "hi").where("lo <> _m").selectExpr("_m AS lo", "lo AS hi")
    return moved.unionByName(low.selectExpr("_m AS lo", "hi")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger endpoint has one partner and no smaller
    endpoint is also a larger one: each component is then a star whose
    centre is its smallest id."""
    roles = e.selectExpr("hi AS node", "1 AS as_hi", "0 AS as_lo").unionByName(
        e.selectExpr("lo AS node", "0 AS as_hi", "1 AS as_lo"))
    bad = (roles.groupBy("node").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
           .where("h > 1 OR (h > 0 AND l > 0)"))
    return bad.limit(1).count() == 0


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns src, dst): label
    is the smallest node id of its component."""
    ensure_checkpoint_dir(spark)
    e = _undirected(edges).checkpoint()
    while True:  # every round shortens what is not yet a star
        e = _large_star(e).checkpoint()
        e = _small_star(e).checkpoint()
        if _is_star_forest(e):
            return (e.selectExpr("hi AS node", "lo AS label")
                    .unionByName(e.selectExpr("lo AS node", "lo AS label").distinct()))


def linked_customer_groups(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more linked customers:
    group_id is the group's smallest SSN, group_size its member count."""
    labels = connected_components(spark, link_edges(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .selectExpr("CAST(node AS INT) AS ssn", "CAST(label AS INT) AS group_id",
                        "group_size"))
