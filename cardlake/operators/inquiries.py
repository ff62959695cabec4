"""Account inquiries typed by staff: checking the typed identifiers and
dates, and answering every valid inquiry of a kind in one distributed job.

Answering joins the inquiries to the warehouse instead of looping over them,
so thousands of inquiries cost one scan of the transactions. What several
inquiries ask for is looked up once; the inquiries are joined to it last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import (
    canonical_type,
    day_key_of_date,
    digits_of_width,
    parse_typed_date,
    real_date,
    strip_white_space,
)
from cardlake.operators.accounts import full_name, zip_number
from cardlake.operators.joins import salted_join

ID_WIDTHS = {"zip_text": 5, "ssn_text": 9, "card_text": 16}


def validate_inquiry_ids(inquiries: DataFrame) -> DataFrame:
    """One row per inquiry and non-NULL identifier field: valid when the
    stripped text is exactly the field's number of ASCII digits; ``clean`` is
    the stripped digits when valid."""
    long = (inquiries.unpivot(["inquiry_id"], list(ID_WIDTHS), "field", "raw")
                     .where(F.col("raw").isNotNull()))
    valid = F.lit(None).cast("boolean")
    for field, width in ID_WIDTHS.items():
        valid = F.when(F.col("field") == field, digits_of_width("raw", width)).otherwise(valid)
    return (long.withColumn("valid", valid)
                .withColumn("clean", F.when(F.col("valid"), strip_white_space("raw"))))


def parse_inquiry_dates(inquiries: DataFrame) -> DataFrame:
    """One row per inquiry and non-NULL date field with the parsed day."""
    long = (inquiries.unpivot(["inquiry_id"], ["start_text", "end_text"], "field", "raw")
                     .where(F.col("raw").isNotNull()))
    return long.select("inquiry_id", "field",
                       parse_typed_date("raw").isNotNull().alias("valid"),
                       parse_typed_date("raw").alias("day"))


def validate_inquiry_ranges(inquiries: DataFrame) -> DataFrame:
    """Range inquiries: 'bad_date' when a date is missing or invalid, else
    'not_before' unless the start is strictly before the end."""
    r = inquiries.where(F.col("kind") == "range").select(
        "inquiry_id",
        parse_typed_date("start_text").alias("start_day"),
        parse_typed_date("end_text").alias("end_day"))
    reason = (F.when(F.col("start_day").isNull() | F.col("end_day").isNull(), F.lit("bad_date"))
               .when(~(F.col("start_day") < F.col("end_day")), F.lit("not_before")))
    return (r.withColumn("reason", reason)
             .withColumn("valid", F.col("reason").isNull())
             .select("inquiry_id", "start_day", "end_day", "valid", "reason"))


def _valid_kind(inquiries: DataFrame, kind: str, id_field: str) -> DataFrame:
    width = ID_WIDTHS[id_field]
    return (inquiries.where((F.col("kind") == kind) & digits_of_width(id_field, width))
                     .withColumn("_id", strip_white_space(id_field)))


def answer_zip_month_inquiries(inquiries: DataFrame, transactions: DataFrame,
                               customers: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Transactions of the month by customers in the ZIP, per valid
    zip-and-month inquiry. ``heavy`` may give the customers' months with many
    transactions (see :func:`cardlake.operators.joins.salted_join`)."""
    asks = (_valid_kind(inquiries, "zip_month", "zip_text")
            .withColumn("_d", parse_typed_date("start_text"))
            .where(F.col("_d").isNotNull())
            .select("inquiry_id", F.col("_id").try_cast("decimal(38,0)").alias("_zip"),
                    (F.year("_d") * 100 + F.month("_d")).alias("_ym")))
    people = customers.select("ssn", zip_number("cust_zip").alias("_zip"),
                              full_name().alias("full_name")).where(F.col("_zip").isNotNull())
    wanted = people.join(asks.select("_zip", "_ym").distinct(), "_zip")
    txns = transactions.where(F.col("year_month").isNotNull()) \
                       .select("transaction_id", "cust_ssn", "year_month", "timeid")
    joined = salted_join(txns, wanted, ["cust_ssn", "year_month"], ["ssn", "_ym"], "inner", heavy=heavy)
    return (joined.join(asks.withColumnRenamed("_ym", "year_month"), ["_zip", "year_month"])
            .select("inquiry_id", "full_name", "transaction_id",
                    F.dayofmonth(real_date("timeid")).alias("day")))


def answer_customer_inquiries(inquiries: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer record per valid customer inquiry; unknown SSNs give no row."""
    asks = _valid_kind(inquiries, "customer", "ssn_text") \
        .select("inquiry_id", F.col("_id").try_cast("int").alias("_ssn"))
    joined = asks.join(customers, F.col("_ssn") == F.col("ssn"), "inner")
    return joined.select("inquiry_id", *customers.columns)


def answer_bill_inquiries(inquiries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bill lines and total per valid bill inquiry; no spend gives no rows.

    Every inquired card and month is summed once, however many inquiries
    name it; the inquiries are joined to the finished bills."""
    asks = (_valid_kind(inquiries, "bill", "card_text")
            .withColumn("_d", parse_typed_date("start_text"))
            .where(F.col("_d").isNotNull())
            .select("inquiry_id", F.col("_id").alias("_card"),
                    (F.year("_d") * 100 + F.month("_d")).alias("_ym")))
    txns = transactions.where(F.col("year_month").isNotNull() & F.col("cust_cc_no").isNotNull()) \
        .select("cust_cc_no", "year_month", "transaction_type", "transaction_value")
    bills = asks.select(F.col("_card").alias("cust_cc_no"), F.col("_ym").alias("year_month")).distinct()
    lines = (txns.join(bills, ["cust_cc_no", "year_month"])
             .groupBy("cust_cc_no", "year_month", canonical_type("transaction_type").alias("category"))
             .agg(F.sum("transaction_value").cast("decimal(20,2)").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("cust_cc_no", "year_month")).cast("decimal(20,2)")
    billed = lines.withColumn("bill_total", total)
    return (asks.join(billed, (F.col("_card") == F.col("cust_cc_no")) & (F.col("_ym") == F.col("year_month")))
            .select("inquiry_id", "category", "amount", "bill_total"))


def range_questions(inquiries: DataFrame) -> DataFrame:
    """The card and both day keys of every valid range inquiry."""
    ranges = validate_inquiry_ranges(inquiries).where(F.col("valid"))
    return (_valid_kind(inquiries, "range", "card_text").select("inquiry_id", "_id")
            .join(ranges, "inquiry_id")
            .select("inquiry_id", F.col("_id").alias("_card"),
                    day_key_of_date("start_day").alias("_start"),
                    day_key_of_date("end_day").alias("_end")))


def answer_range_inquiries(inquiries: DataFrame, transactions: DataFrame,
                           columns: tuple[str, ...] = ("transaction_id", "transaction_type", "transaction_value")) -> DataFrame:
    """A card's transactions between the two typed days, per valid range
    inquiry. ``transactions`` may also be sums by ``cust_cc_no`` and ``timeid``,
    with other ``columns``."""
    asks = range_questions(inquiries)
    txns = transactions.where(F.col("timeid").isNotNull()).select("cust_cc_no", *columns, "timeid")
    hits = txns.join(asks, F.col("cust_cc_no") == F.col("_card"))
    return (hits.where(F.col("timeid").between(F.col("_start"), F.col("_end")))
                .select("inquiry_id", *columns, "timeid"))
