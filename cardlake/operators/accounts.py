"""Account queries: a ZIP's monthly transactions, customer lookup, monthly
bills and date-range statements.

Every query takes warehouse DataFrames. Filters are written on stored
columns (``year_month``, ``cust_cc_no``, ``timeid``, ``ssn``) so that, over
the written warehouse, they reach the Parquet scan as pushed filters and
``year_month`` partition pruning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import canonical_type, real_date
from cardlake.operators.joins import salted_join

_DIGITS = re.compile(r"[0-9]+")


def zip_number(c) -> Column:
    """The ZIP as a number when its text, trimmed of spaces, is all ASCII
    digits; otherwise NULL, so it never matches ('06103' and '6103' give
    6103)."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(38,0)"))


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name; NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def transactions_by_zip_month(transactions: DataFrame, customers: DataFrame,
                              zip_text: str, year: int, month: int,
                              heavy: DataFrame | None = None) -> DataFrame:
    """One month's transactions by customers whose ZIP equals ``zip_text`` as
    a number, latest day first, then by transaction id.

    Columns: full_name, transaction_id, day."""
    t = zip_text.strip(" ")
    if not _DIGITS.fullmatch(t):
        return _empty_zip_month(transactions)
    people = (customers.where(zip_number("cust_zip") == F.lit(int(t)).cast("decimal(38,0)"))
                       .select("ssn", full_name().alias("full_name")))
    month_txns = transactions.where(F.col("year_month") == year * 100 + month) \
                             .select("transaction_id", "cust_ssn", "timeid")
    joined = salted_join(month_txns, people, "cust_ssn", "ssn", "inner", heavy=heavy)
    return (joined.select("full_name", "transaction_id",
                          F.dayofmonth(real_date("timeid")).alias("day"))
                  .orderBy(F.col("day").desc(), F.col("transaction_id").asc()))


def _empty_zip_month(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.lit(False)).select(
        F.lit(None).cast("string").alias("full_name"), "transaction_id",
        F.lit(None).cast("int").alias("day"))


def valid_ssn(ssn_text: str) -> int | None:
    """The SSN typed as text: nine ASCII digits after stripping white space."""
    s = ssn_text.strip()
    return int(s) if re.fullmatch(r"[0-9]{9}", s) else None


def customer_by_ssn(customers: DataFrame, ssn_text: str) -> DataFrame:
    """The customer row whose ssn equals the typed SSN; zero or one row."""
    ssn = valid_ssn(ssn_text)
    if ssn is None:
        return customers.where(F.lit(False))
    return customers.where(F.col("ssn") == F.lit(ssn))


def bill_lines(transactions: DataFrame) -> DataFrame:
    """Monthly bill lines of every card: per card, year, month and canonical
    type, the summed value (NULLs ignored) and the number of transactions,
    with the card-month total on every line.

    Only transactions with a real date and a card are billed. The sum is a
    partial aggregate, so a card with a huge number of transactions is
    combined map-side; the total is a window over the (at most one per
    category) lines of one bill."""
    lines = (transactions
             .where(F.col("year_month").isNotNull() & F.col("cust_cc_no").isNotNull())
             .groupBy("cust_cc_no",
                      (F.col("year_month") / 100).cast("int").alias("year"),
                      (F.col("year_month") % 100).cast("int").alias("month"),
                      canonical_type("transaction_type").alias("category"))
             .agg(F.sum("transaction_value").cast("decimal(20,2)").alias("amount"),
                  F.count(F.lit(1)).alias("lines")))
    bill = Window.partitionBy("cust_cc_no", "year", "month")
    return lines.withColumn("bill_total", F.sum("amount").over(bill).cast("decimal(20,2)"))


def billed_late(grace_days: int) -> Column:
    """True for a transaction that arrived after its month was billed: at 00:00
    UTC, ``grace_days`` after the first day of the next month."""
    issued = (f"unix_date(add_months(make_date(year_month DIV 100, year_month % 100, 1), 1)) + {int(grace_days)}")
    return F.expr(f"coalesce(unix_micros(received_at) >= CAST({issued} AS BIGINT) * 86400000000, false)")


def restated_bills(transactions: DataFrame, grace_days: int = 5) -> DataFrame:
    """Bills with transactions that arrived after billing: lines and totals as
    issued, of the late transactions, and of both together."""
    late = billed_late(grace_days)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("transaction_value"))).cast("decimal(20,2)")

    return (transactions.where("year_month IS NOT NULL AND cust_cc_no IS NOT NULL")
            .groupBy("cust_cc_no", F.expr("CAST(year_month DIV 100 AS INT)").alias("year"),
                     F.expr("CAST(year_month % 100 AS INT)").alias("month"))
            .agg(F.count_if(~late).alias("issued_lines"), total(~late).alias("issued_total"),
                 F.count_if(late).alias("late_lines"), total(late).alias("late_total"),
                 total(F.lit(True)).alias("bill_total"))
            .where("late_lines > 0"))


def _bill_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("amount").desc_nulls_last(), F.col("category").asc_nulls_last())


def monthly_bill(transactions: DataFrame, card: str, year: int, month: int) -> DataFrame:
    """Spend per category for one card and month, largest first."""
    return _bill_order(_one_bill(transactions, card, year, month).select("category", "amount"))


def monthly_bill_total(transactions: DataFrame, card: str, year: int, month: int) -> DataFrame:
    """:func:`monthly_bill` with the bill total on each line; a month without
    transactions has no rows."""
    return _bill_order(_one_bill(transactions, card, year, month)
                       .select("category", "amount", "bill_total"))


def _one_bill(transactions: DataFrame, card: str, year: int, month: int) -> DataFrame:
    one = transactions.where((F.col("cust_cc_no") == F.lit(card.strip(" ")))
                             & (F.col("year_month") == F.lit(year * 100 + month)))
    return bill_lines(one)


def transactions_in_range(transactions: DataFrame, card: str, start: str, end: str) -> DataFrame:
    """One card's transactions whose day key lies between ``start`` and
    ``end`` (text comparison, both ends included), newest first.

    Raises ``ValueError`` unless start is strictly before end."""
    if not start < end:
        raise ValueError(f"start {start!r} must be before end {end!r}")
    return (transactions
            .where((F.col("cust_cc_no") == F.lit(card.strip(" ")))
                   & F.col("timeid").between(F.lit(start), F.lit(end)))
            .select("transaction_id", "transaction_type", "transaction_value", "timeid")
            .orderBy(F.col("timeid").desc(), F.col("transaction_id").asc()))
