"""Connected components of linked customers, and the approval model."""

from __future__ import annotations

from decimal import Decimal

from cardlake.operators import graph as G

CUST = ("ssn int, credit_card_no string, cust_phone string, cust_email string")


def test_components_chain_through_different_links(spark):
    # Made-up customers: 1-2 share a card, 2-3 an e-mail (case differs),
    # 3-4 a phone; 5 and 6 share nothing; 7 has only NULLs.
    rows = [(1, "c1", "p1", "a@x"), (2, "c1", "p2", "B@x"), (3, "c3", "p3", "b@X"),
            (4, "c4", "p3", "d@x"), (5, "c5", "p5", "e@x"), (6, "c6", "p6", "f@x"),
            (7, None, None, None)]
    out = {r.ssn: (r.group_id, r.group_size) for r in
           G.linked_customer_groups(spark, spark.createDataFrame(rows, CUST)).collect()}
    assert out == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_components_long_chain_converge(spark):
    # Made-up customers forming one chain of 300 links, alternating shared
    # cards and phones, with SSNs shuffled so labels must travel both ways;
    # plain propagation would need one round per link.
    import random
    n = 300
    ssns = list(range(1, n + 1))
    random.Random(7).shuffle(ssns)
    rows = []
    for i, s in enumerate(ssns):
        # Positions (0, 1), (2, 3), ... share a card; (1, 2), (3, 4), ... a phone.
        rows.append((s, f"c{i // 2}", f"p{(i + 1) // 2}", None))
    customers = spark.createDataFrame(rows, CUST)
    parent = {s: s for s in ssns}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key in ("card", "phone"):
        first = {}
        for s, card, phone, _ in rows:
            v = card if key == "card" else phone
            if v in first:
                a, b = find(s), find(first[v])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = s
    groups = {}
    for s in ssns:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}
    out = {r.ssn: (r.group_id, r.group_size)
           for r in G.linked_customer_groups(spark, customers).collect()}
    assert len(set(v[0] for v in want.values())) == 1
    assert out == want
