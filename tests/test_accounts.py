"""Account queries: ordering, parameter checks and inquiry answering."""

from __future__ import annotations

import pytest

from cardlake.operators import accounts as A
from cardlake.plans import accounts as PA
from cardlake.plans.warehouse import Warehouse


def test_zip_month_order(spark, root):
    rows = PA.transactions_by_zip_month(spark, f"{root}/sf0.01").collect()
    keys = [(-r.day, r.transaction_id) for r in rows]
    assert keys == sorted(keys) and rows


def test_bill_order_and_total(spark, root):
    rows = PA.monthly_bill_total(spark, f"{root}/sf0.01").collect()
    assert [(-r.amount, r.category) for r in rows] == sorted((-r.amount, r.category) for r in rows)
    assert len({r.bill_total for r in rows}) == 1
    assert sum(r.amount for r in rows) == rows[0].bill_total


def test_month_without_spend_has_no_bill(spark, root):
    assert PA.monthly_bill(spark, f"{root}/sf0.01", year=1999, month=1).count() == 0


def test_range_order_and_bounds(spark, root):
    rows = PA.transactions_in_range(spark, f"{root}/sf0.01").collect()
    assert all("20200601" <= r.timeid <= "20210331" for r in rows)
    keys = [(r.timeid, -r.transaction_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    with pytest.raises(ValueError):
        PA.transactions_in_range(spark, f"{root}/sf0.01", start="20200601", end="20200601")


def test_customer_lookup_text(spark, root):
    path = f"{root}/sf0.01"
    assert PA.customer_by_ssn(spark, path, " 987654321\t").count() == 1
    assert PA.customer_by_ssn(spark, path, "98765432").count() == 0
    assert PA.customer_by_ssn(spark, path, "-98765432").count() == 0


def test_inquiry_answers_equal_single_queries(spark, root):
    path = f"{root}/sf0.01"
    w = Warehouse.from_raw(spark, path)
    inq = w.raw("inquiries")
    answers = PA.answer_bill_inquiries(spark, path)
    sample = (inq.where("kind = 'bill'").join(answers.select("inquiry_id").distinct(), "inquiry_id")
              .orderBy("inquiry_id").limit(3).collect())
    for r in sample:
        day = spark.createDataFrame([(r.start_text,)], "t string").selectExpr(
            "to_date(regexp_replace(regexp_replace(t, r'^\\s+|\\s+$', ''), r'\\s+', ' '), 'yyyy MM dd') AS d").first().d
        single = {(x.category, x.amount, x.bill_total) for x in
                  A.monthly_bill_total(w.transactions, r.card_text.strip(), day.year, day.month).collect()}
        mine = {(x.category, x.amount, x.bill_total) for x in
                answers.where(f"inquiry_id = {r.inquiry_id}").collect()}
        assert single == mine
