"""Account-query and inquiry jobs over a raw folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.operators import accounts as A
from cardlake.operators import inquiries as Q
from cardlake.operators import summaries as SM
from cardlake.operators.joins import heavy_keys
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import arranging
from cardlake.sources import tables as TB
from cardlake.streaming.upserts import read_parts, touched_parts, upsert_parts

HOUSE_CARD = "4999000000000001"
BILL_MONTH = ["year", "month"]
BILL_KEY = ["cust_cc_no", *BILL_MONTH]


def _of_card(card: str) -> Column:
    return F.col("CREDIT_CARD_NO") == card.strip(" ")


def _of_month(year: int, month: int) -> Column:
    return (F.col("YEAR") == year) & (F.col("MONTH") == month)


def transactions_by_zip_month(spark: SparkSession, raw_dir: str, zip_text: str = "06103",
                              year: int = 2021, month: int = 3) -> DataFrame:
    """One month's transactions by customers living in a ZIP."""
    w = Warehouse.from_raw(spark, raw_dir).narrowed(_of_month(year, month))
    return A.transactions_by_zip_month(w.transactions, w.customers, zip_text, year, month,
                                       heavy=w.heavy_customer_keys)


def customer_by_ssn(spark: SparkSession, raw_dir: str, ssn_text: str = "987654321") -> DataFrame:
    """One customer's record by SSN typed as text."""
    return A.customer_by_ssn(Warehouse.from_raw(spark, raw_dir).customers, ssn_text)


def monthly_bill(spark: SparkSession, raw_dir: str, card: str = HOUSE_CARD,
                 year: int = 2021, month: int = 3) -> DataFrame:
    """Spend per category for one card and month."""
    w = Warehouse.from_raw(spark, raw_dir).narrowed(_of_card(card) & _of_month(year, month))
    return A.monthly_bill(w.transactions, card, year, month)


def monthly_bill_total(spark: SparkSession, raw_dir: str, card: str = HOUSE_CARD,
                       year: int = 2021, month: int = 3) -> DataFrame:
    """Bill lines with the bill total for one card and month."""
    w = Warehouse.from_raw(spark, raw_dir).narrowed(_of_card(card) & _of_month(year, month))
    return A.monthly_bill_total(w.transactions, card, year, month)


def bill_all_cards(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the statements of every card, partitioned by year and month, and
    return their lines and totals."""
    lines = A.bill_lines(Warehouse.from_raw(spark, raw_dir).transactions).select(
        "cust_cc_no", "year", "month", "category", "amount", "lines", "bill_total")
    target = target_dir or f"{work_dir(spark)}/statements-{uuid.uuid4().hex[:12]}"
    TB.publish(TB.spread_partitions(lines, ["year", "month"], ["cust_cc_no"]), target, "statements", ["year", "month"])
    return TB.read_current(spark, target, "statements").select(*lines.columns)


def restate_bills(spark: SparkSession, raw_dir: str, grace_days: int = 5, target_dir: str | None = None) -> DataFrame:
    """Write the statements as they were issued, then new ones for the bills
    that late transactions change; returns those bills with old and new totals.
    :func:`current_statements` reads the outcome."""
    target = target_dir or f"{work_dir(spark)}/restated-{uuid.uuid4().hex[:12]}"
    TB.publish(Warehouse.from_raw(spark, raw_dir).transactions, target, "billed_transactions")
    transactions = TB.read_current(spark, target, "billed_transactions")

    def write(lines: DataFrame, name: str) -> None:
        TB.publish(TB.spread_partitions(lines, BILL_MONTH, ["cust_cc_no"]), target, name, BILL_MONTH)

    write(A.bill_lines(transactions.where(~A.billed_late(grace_days))), "issued_statements")
    TB.publish(A.restated_bills(transactions, grace_days), target, "restated_bills")
    changed = TB.read_current(spark, target, "restated_bills")
    write(A.bill_lines(transactions).join(changed.select(*BILL_KEY), BILL_KEY, "left_semi"), "restated_statements")
    return changed


def current_statements(spark: SparkSession, target_dir: str) -> DataFrame:
    """The statements that :func:`restate_bills` left: the restated ones in
    place of those issued before, and all others as issued."""
    columns = ["cust_cc_no", "year", "month", "category", "amount", "lines", "bill_total"]
    schema = StructType.fromDDL("cust_cc_no string, category string, amount decimal(20,2), lines bigint, "
                                "bill_total decimal(20,2), year int, month int")
    issued, restated = (TB.read_current(spark, target_dir, name, schema) for name in ("issued_statements", "restated_statements"))
    kept = issued.join(restated.select(*BILL_KEY).distinct(), BILL_KEY, "left_anti")
    return kept.select(*columns).unionByName(restated.select(*columns))


def transactions_in_range(spark: SparkSession, raw_dir: str, card: str = HOUSE_CARD,
                          start: str = "20200601", end: str = "20210331") -> DataFrame:
    """One card's transactions between two day keys inclusive."""
    w = Warehouse.from_raw(spark, raw_dir).narrowed(_of_card(card))
    return A.transactions_in_range(w.transactions, card, start, end)


def validate_inquiry_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check typed ZIPs, SSNs and card numbers."""
    return Q.validate_inquiry_ids(Warehouse.from_raw(spark, raw_dir).raw("inquiries"))


def parse_inquiry_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parse typed dates."""
    return Q.parse_inquiry_dates(Warehouse.from_raw(spark, raw_dir).raw("inquiries"))


def validate_inquiry_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check typed date ranges."""
    return Q.validate_inquiry_ranges(Warehouse.from_raw(spark, raw_dir).raw("inquiries"))


def answer_zip_month_inquiries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answer every valid ZIP-and-month inquiry."""
    w = Warehouse.from_raw(spark, raw_dir)
    # Counted in the raw columns, so the load need not run for it.
    months = w.raw("raw_credit").selectExpr("CUST_SSN AS cust_ssn", "YEAR * 100 + MONTH AS year_month")
    return Q.answer_zip_month_inquiries(w.raw("inquiries"), w.transactions, w.customers,
                                        heavy=heavy_keys(months, ["cust_ssn", "year_month"]))


def answer_customer_inquiries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answer every valid customer lookup."""
    w = Warehouse.from_raw(spark, raw_dir)
    return Q.answer_customer_inquiries(w.raw("inquiries"), w.customers)


def answer_bill_inquiries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answer every valid monthly bill inquiry."""
    w = Warehouse.from_raw(spark, raw_dir)
    return Q.answer_bill_inquiries(w.raw("inquiries"), w.transactions)


def answer_range_inquiries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answer every valid date-range inquiry."""
    w = Warehouse.from_raw(spark, raw_dir)
    return Q.answer_range_inquiries(w.raw("inquiries"), w.transactions)


def add_to_summaries(new_transactions: DataFrame, summaries_dir: str, load: int) -> None:
    """Add a load's transactions to the stored daily summaries. Only the months
    that hold its days are written again; a repeated ``load`` adds nothing."""
    month = F.year("day") * 100 + F.month("day")
    fresh = SM.daily_summaries(new_transactions)
    staged = fresh.sparkSession.read.schema(SM.SCHEMA).parquet(TB.write_once(fresh, f"{summaries_dir}/new/epoch={load}"))
    before = read_parts(fresh.sparkSession, summaries_dir, SM.SCHEMA, load, touched_parts(staged, month))
    upsert_parts(SM.merged(before.unionByName(staged), "day", "category"), month, summaries_dir, load)


def answer_range_statistics(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """How many cards were used and what was typically spent in the range of
    every valid range inquiry, from stored daily summaries."""
    w = Warehouse.from_raw(spark, raw_dir)
    target = target_dir or f"{work_dir(spark)}/summaries-{uuid.uuid4().hex[:12]}"
    add_to_summaries(w.transactions, target, 1)
    ranges = Q.validate_inquiry_ranges(w.raw("inquiries")).where("valid")
    return SM.range_statistics(ranges, read_parts(spark, target, SM.SCHEMA))


def arrange_transactions(spark: SparkSession, raw_dir: str, files: int = 64, target_dir: str | None = None) -> DataFrame:
    """Write the transactions anew, so that questions about one card and about
    one month read few of the ``files``. Returns the answer to every valid range
    inquiry and every month, and how many files each must read."""
    w = Warehouse.from_raw(spark, raw_dir)
    target = target_dir or f"{work_dir(spark)}/arranged-{uuid.uuid4().hex[:12]}"
    TB.publish(w.transactions, target, "loaded_transactions")
    loaded = TB.read_current(spark, target, "loaded_transactions")
    TB.publish(arranging.arranged(loaded, files), target, "transactions")
    table = TB.read_current(spark, target, "transactions", loaded.schema)

    counted = [F.count("transaction_id").alias("rows"), F.sum("transaction_value").cast("decimal(20,2)").alias("total")]
    asked = Q.range_questions(w.raw("inquiries")).distinct()
    # Summed by card and day first, so a busy card's transactions are not repeated for every question about it.
    daily = table.groupBy("cust_cc_no", "timeid").agg(*counted)
    found = (Q.answer_range_inquiries(w.raw("inquiries"), daily, ("rows", "total")).distinct().groupBy("inquiry_id")
             .agg(F.sum("rows").alias("rows"), F.sum("total").cast("decimal(20,2)").alias("total")))
    ranges = asked.join(found, "inquiry_id", "left").selectExpr(
        "'range' AS kind", "inquiry_id AS question", "coalesce(rows, 0L) AS rows", "total", "_card AS card", "_start AS start", "_end AS end")
    months = table.where("year_month IS NOT NULL").groupBy("year_month").agg(*counted).selectExpr(
        "'month' AS kind", "CAST(year_month AS BIGINT) AS question", "rows", "total", "CAST(NULL AS STRING) AS card",
        "lpad(year_month, 6, '0') || '01' AS start", "lpad(year_month, 6, '0') || '31' AS end")
    return arranging.files_to_read(ranges.unionByName(months), arranging.file_ranges(table)).select(
        "kind", "question", "rows", "total", "files_read")
