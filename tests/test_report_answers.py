"""Spending reports on a few rows with answers worked out by hand: ties, NULL
groups, refunds and impossible dates. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardlake.operators import reports as R


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [(1, 1, "20200105", "FUEL ", "10.00"), (1, 1, "20210120", "fuel", "-4.00"), (2, 2, "20200301", "Healthcare", "6.00"),
            (2, 9001, "20200302", "Healthcare", "7.50"), (None, None, "20200430", "Healthcare", "2.50"),
            (3, 1, "20200431", "Healthcare", "6.00"), (3, 1, None, None, None)]
    return spark.createDataFrame([(i, *r[:4], r[4] and Decimal(r[4])) for i, r in enumerate(rows)],
                                 "transaction_id bigint, cust_ssn int, branch_code int, timeid string, "
                                 "transaction_type string, transaction_value decimal(10,2)")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1, "Ann", "Lee", "NY"), (2, "Bo", None, "CT"), (4, "Cy", "Orr", "NY"), (5, "Di", "Poe", None),
                                  (6, "Ed", "Roe", "CT")], "ssn int, first_name string, last_name string, cust_state string")


def _rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_types_with_fewest_transactions_first(transactions):
    assert _rows(R.transaction_type_summary(transactions)) == [(None, 1, None), ("Fuel", 2, 6.0), ("Healthcare", 4, 22.0)]


def test_states_with_equal_counts_are_in_order(customers):
    assert _rows(R.top_states(customers)) == [("CT", 2), ("NY", 2), (None, 1)]
    assert _rows(R.top_states(customers, 1)) == [("CT", 2)]


def test_customers_by_spend(transactions, customers):
    # Customers 1 and 3 spent the same; 3 and NULL have no record.
    assert _rows(R.top_customers(transactions, customers)) == [
        (2, "Bo", None, 13.5, None), (1, "Ann", "Lee", 6.0, "Ann Lee"), (3, None, None, 6.0, None), (None, None, None, 2.5, None)]


def test_months_pool_years_and_leave_out_impossible_dates(transactions):
    assert _rows(R.top_months(transactions)) == [(1, "January", 2), (3, "March", 2), (4, "April", 1)]


def test_branches_in_one_category(spark, transactions):
    # The unknown branch 9001 and the missing one form one group.
    branches = spark.createDataFrame([(1,), (2,)], "branch_code int")
    assert _rows(R.top_branches(transactions, branches)) == [(None, 10.0, True), (1, 6.0, False), (2, 6.0, False)]


def test_totals_by_month_and_category(transactions):
    assert _rows(R.monthly_category_totals(transactions)) == [
        (1, "Jan", "Fuel", 6.0), (3, "Mar", "Healthcare", 13.5), (4, "Apr", "Healthcare", 2.5)]
