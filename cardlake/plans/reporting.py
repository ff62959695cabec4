"""Report jobs: read a raw folder, load the warehouse, return a report.

Each job takes ``(spark, raw_dir, **parameters)`` and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.operators import loan_reports as LR
from cardlake.operators import reports as R
from cardlake.plans.loading import write_tables
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import tables as TB


def transaction_type_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and total spend per category, fewest transactions first."""
    return R.transaction_type_summary(Warehouse.from_raw(spark, raw_dir).transactions)


def top_states(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The states with the most customers."""
    return R.top_states(Warehouse.from_raw(spark, raw_dir).customers, n)


def top_customers(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The biggest spenders by SSN, with their names."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.top_customers(w.transactions, w.customers, n)


def top_months(spark: SparkSession, raw_dir: str, n: int = 3) -> DataFrame:
    """The busiest calendar months, pooled across years."""
    return R.top_months(Warehouse.from_raw(spark, raw_dir).transactions, n)


def top_branches(spark: SparkSession, raw_dir: str, category: str = "Healthcare",
                 n: int = 10) -> DataFrame:
    """Branches with the highest spend in one category, leader flagged."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.top_branches(w.transactions, w.branches, category, n)


def monthly_category_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend per calendar month and category."""
    return R.monthly_category_totals(Warehouse.from_raw(spark, raw_dir).transactions)


def customer_spend_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer spending profile."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.customer_spend_profile(w.transactions, w.customers)


def branch_monthly_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend, count and monthly share per branch and month."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.branch_monthly_totals(w.transactions, w.branches)


def state_category_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend per home state and category with shares."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.state_category_spend(w.transactions, w.customers)


def daily_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily count, spend and refunds."""
    return R.daily_volume(Warehouse.from_raw(spark, raw_dir).transactions)


def weekday_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend and count per ISO weekday and category."""
    return R.weekday_spend(Warehouse.from_raw(spark, raw_dir).transactions)


def category_month_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month growth of spend per category."""
    return R.category_month_growth(Warehouse.from_raw(spark, raw_dir).transactions)


def branch_leaders_by_category(spark: SparkSession, raw_dir: str, n: int = 3) -> DataFrame:
    """Top branches by spend in every category."""
    return R.branch_leaders_by_category(Warehouse.from_raw(spark, raw_dir).transactions, n)


def top_customers_per_state(spark: SparkSession, raw_dir: str, n: int = 3) -> DataFrame:
    """Top spenders per home state."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.top_customers_per_state(w.transactions, w.customers, n)


def spend_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transactions far above their customer's usual spend."""
    w = Warehouse.from_raw(spark, raw_dir)
    return R.spend_outliers(w.transactions, heavy=w.heavy_customer_keys)


def rolling_30day_card_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing 30-day spend and count per card and active day."""
    return R.rolling_30day_card_spend(Warehouse.from_raw(spark, raw_dir).transactions)


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly retention per first-transaction cohort."""
    return R.customer_cohort_retention(Warehouse.from_raw(spark, raw_dir).transactions)


# ---------------------------------------------------------------- loans

def self_employed_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split of applications by self-employment."""
    return LR.self_employed_share(Warehouse.from_raw(spark, raw_dir).loans)


def self_employed_approval_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome split among self-employed applicants."""
    return LR.self_employed_approval_rate(Warehouse.from_raw(spark, raw_dir).loans)


def married_male_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome split for married male applicants."""
    return LR.married_male_outcomes(Warehouse.from_raw(spark, raw_dir).loans)


def approval_by_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approval counts and shares per income band."""
    return LR.approval_by_income(Warehouse.from_raw(spark, raw_dir).loans)


def approval_rates_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approval and denial shares per income band, long form."""
    return LR.approval_rates_long(Warehouse.from_raw(spark, raw_dir).loans)


def area_income_crosstab(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applications per property area and income band."""
    return LR.area_income_crosstab(Warehouse.from_raw(spark, raw_dir).loans)


def area_share_by_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Property-area shares within each income band."""
    return LR.area_share_by_income(Warehouse.from_raw(spark, raw_dir).loans)


def approval_by_credit_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approval rate per credit-history flag."""
    return LR.approval_by_credit_history(Warehouse.from_raw(spark, raw_dir).loans)


def loan_outcome_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome counts for every subset of gender, marital status and education."""
    return LR.loan_outcome_cube(Warehouse.from_raw(spark, raw_dir).loans)


# ---------------------------------------------------------- whole run

def figures(report: DataFrame, name: str, key: list[str]) -> DataFrame:
    """A report in long form: one row for each of its rows and measures, which
    are the counts, amounts and percentages outside its ``key``."""
    measures = [f.name for f in report.schema
                if f.name not in key and isinstance(f.dataType, (T.LongType, T.DecimalType, T.DoubleType))]
    item, subitem = [F.col(k).cast("string") for k in key] + [F.lit(None).cast("string")] * (2 - len(key))
    return report.select(F.lit(name).alias("report"), item.alias("item"), subitem.alias("subitem"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))


def report_run(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the warehouse once, write the ten chart reports from it as tables
    beneath ``target_dir``, and return all their figures in one long table."""
    target = target_dir or f"{work_dir(spark)}/reports-{uuid.uuid4().hex[:12]}"
    w = write_tables(spark, raw_dir, f"{target}/warehouse")
    reports = {
        "transaction_type_summary": (R.transaction_type_summary(w.transactions), ["category"]),
        "top_states": (R.top_states(w.customers), ["state"]),
        "top_customers": (R.top_customers(w.transactions, w.customers), ["cust_ssn"]),
        "self_employed_share": (LR.self_employed_share(w.loans), ["self_employed"]),
        "married_male_outcomes": (LR.married_male_outcomes(w.loans), ["status"]),
        "top_months": (R.top_months(w.transactions), ["month"]),
        "top_branches": (R.top_branches(w.transactions, w.branches), ["branch_code"]),
        "monthly_category_totals": (R.monthly_category_totals(w.transactions), ["month", "category"]),
        "approval_rates_long": (LR.approval_rates_long(w.loans), ["income", "status"]),
        "area_share_by_income": (LR.area_share_by_income(w.loans), ["income_group", "property_area"]),
    }
    for name, (report, _) in reports.items():
        TB.publish(report, target, name)
    return reduce(DataFrame.unionByName, [figures(TB.read_current(spark, target, name), name, key)
                                          for name, (_, key) in reports.items()])
