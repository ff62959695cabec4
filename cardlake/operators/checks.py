"""Integrity checks and data-quality findings on raw input and loaded tables.

The checks return offending rows with a reason instead of failing, so a load
can report everything in one pass. Counting checks are partial aggregates;
reference checks reuse the salted customer join of the transaction load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import fill_zip, guard_zip, pad_zip, real_date
from cardlake.operators.joins import salted_join
from cardlake.operators.load import loan_objects
from cardlake.schemas import MONEY_LIMIT, RAW_CREDIT, TEXT_WIDTHS, WAREHOUSE_KEYS

# --------------------------------------------------------------- keys

RAW_KEYS = {
    "raw_branch": "BRANCH_CODE",
    "raw_customer": "SSN",
    "raw_credit": "TRANSACTION_ID",
    "loan_feed": "APPLICATION_ID",
}


def _key_text(c: Column) -> Column:
    return c.cast("string")


def primary_key_findings(table_name: str, batch: DataFrame, key: str,
                         existing: DataFrame | None = None,
                         existing_key: str | None = None) -> DataFrame:
    """NULL, repeated and already-loaded keys of one batch.

    Columns: table_name, key_value, reason, rows."""
    counts = batch.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    out = counts.where(F.col("_k").isNull() | (F.col("rows") >= 2)).select(
        F.lit(table_name).alias("table_name"), _key_text(F.col("_k")).alias("key_value"),
        F.when(F.col("_k").isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("reason"),
        "rows")
    if existing is not None:
        ek = existing.select(F.col(existing_key or key).alias("_e")).distinct()
        loaded = counts.where(F.col("_k").isNotNull()).join(ek, F.col("_k") == F.col("_e"), "left_semi")
        out = out.unionByName(loaded.select(
            F.lit(table_name).alias("table_name"), _key_text(F.col("_k")).alias("key_value"),
            F.lit("already_loaded").alias("reason"), "rows"))
    return out


def check_primary_keys(raw_branch: DataFrame, raw_customer: DataFrame, raw_credit: DataFrame,
                       loan_feed: DataFrame, existing: dict[str, DataFrame] | None = None,
                       objects: DataFrame | None = None) -> DataFrame:
    """Key findings of the four raw inputs; ``existing`` maps a source name to
    its already-loaded warehouse table. ``objects`` are those of the loan pages,
    where they have been parsed before."""
    existing = existing or {}
    warehouse_of = {"raw_branch": "branches", "raw_customer": "customers",
                    "raw_credit": "transactions", "loan_feed": "loans"}
    apps = (loan_objects(loan_feed) if objects is None else objects).select(F.col("application_id").alias("APPLICATION_ID"))
    batches = {"raw_branch": raw_branch, "raw_customer": raw_customer,
               "raw_credit": raw_credit, "loan_feed": apps}
    parts = []
    for name, df in batches.items():
        ex = existing.get(name)
        parts.append(primary_key_findings(
            name, df, RAW_KEYS[name], ex, WAREHOUSE_KEYS[warehouse_of[name]] if ex is not None else None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(classified_refs: DataFrame) -> DataFrame:
    """Transactions whose customer or branch reference has no parent.

    ``classified_refs`` is raw transaction rows flagged by
    :func:`cardlake.operators.load.reference_flags`. One row per
    TRANSACTION_ID, column and missing value, with the number of raw rows."""
    cust = classified_refs.where(F.col("_orphan_customer")).select(
        "TRANSACTION_ID", F.lit("CUST_SSN").alias("fk_column"), F.col("CUST_SSN").alias("fk_value"))
    branch = classified_refs.where(F.col("_orphan_branch")).select(
        "TRANSACTION_ID", F.lit("BRANCH_CODE").alias("fk_column"), F.col("BRANCH_CODE").alias("fk_value"))
    return (cust.unionByName(branch)
            .groupBy(F.col("TRANSACTION_ID").alias("transaction_id"), "fk_column", "fk_value")
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------ limits

def _limit_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    widths = TEXT_WIDTHS[table_name]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                               F.length(F.col(c)).alias("length"))
                      for c, w in widths.items()])
    return (df.select(_key_text(F.col(key)).alias("key_value"), F.inline(cells))
              .where(F.col("length") > F.col("width"))
              .select(F.lit(table_name).alias("table_name"), "key_value", "column_name",
                      F.col("length").cast("int").alias("length")))


def check_column_limits(branches: DataFrame, customers: DataFrame, transactions: DataFrame,
                        loans: DataFrame, transaction_values: DataFrame | None = None) -> DataFrame:
    """Cleansed values longer than the declared widths, and money outside
    the declared range. ``transaction_values`` (transaction_id,
    TRANSACTION_VALUE as delivered) lets the money check see values that do
    not fit the stored decimal. NULL never breaks a limit."""
    out = (_limit_rows(branches, "branches", "branch_code")
           .unionByName(_limit_rows(customers, "customers", "ssn"))
           .unionByName(_limit_rows(transactions, "transactions", "transaction_id"))
           .unionByName(_limit_rows(loans, "loans", "application_id")))
    values = transaction_values if transaction_values is not None else transactions.select(
        "transaction_id", F.col("transaction_value").alias("TRANSACTION_VALUE"))
    money = values.where(F.abs(F.col("TRANSACTION_VALUE").cast("double"))
                         > F.lit(float(MONEY_LIMIT))).select(
        F.lit("transactions").alias("table_name"), _key_text(F.col("transaction_id")).alias("key_value"),
        F.lit("transaction_value").alias("column_name"), F.lit(None).cast("int").alias("length"))
    return out.unionByName(money)


# ------------------------------------------------------- transactions

def invalid_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Loaded transactions whose day key is missing or not a real date."""
    reason = (F.when(F.col("timeid").isNull(), F.lit("missing_part"))
               .when(real_date("timeid").isNull(), F.lit("impossible_date")))
    return (transactions.select("transaction_id", "timeid", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_transactions(raw_credit: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: 'redelivery' when every row
    is equal apart from RECEIVED_AT, else 'conflict'.

    Two partial aggregates: distinct versions per id, then per id."""
    compare = [f.name for f in RAW_CREDIT.fields if f.name not in ("TRANSACTION_ID", "RECEIVED_AT")]
    per_version = (raw_credit.groupBy("TRANSACTION_ID", *compare)
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("RECEIVED_AT").alias("_first"),
                        F.max("RECEIVED_AT").alias("_last")))
    per_id = (per_version.groupBy(F.col("TRANSACTION_ID").alias("transaction_id"))
              .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                   F.min("_first").alias("first_received"), F.max("_last").alias("last_received"))
              .where(F.col("rows") >= 2))
    kind = F.when(F.col("versions") == 1, F.lit("redelivery")).otherwise(F.lit("conflict"))
    return per_id.select("transaction_id", "rows", "versions", kind.alias("kind"),
                         "first_received", "last_received")


def late_arrivals(transactions: DataFrame, lag_hours: int = 48) -> DataFrame:
    """Transactions received more than ``lag_hours`` after 00:00 UTC of their
    real date, with the whole days of delay."""
    day = real_date("timeid")
    micros = F.unix_micros("received_at") - F.unix_date(day).cast("bigint") * 86_400_000_000
    return (transactions.where(day.isNotNull() & (micros > lag_hours * 3_600_000_000))
            .select("transaction_id", day.alias("day"), "received_at",
                    F.floor(micros / 86_400_000_000).cast("int").alias("delay_days")))


def card_mismatch(transactions: DataFrame, customers: DataFrame,
                  heavy: DataFrame | None = None) -> DataFrame:
    """Transactions made with a card other than the customer's (exactly one
    NULL side counts as different)."""
    cards = customers.select(F.col("ssn"), F.col("credit_card_no").alias("customer_card"))
    txns = transactions.select("transaction_id", "cust_ssn", "cust_cc_no")
    joined = salted_join(txns, cards, "cust_ssn", "ssn", "inner", heavy=heavy)
    return (joined.where(~F.col("cust_cc_no").eqNullSafe(F.col("customer_card")))
            .select("transaction_id", "cust_ssn", "cust_cc_no", "customer_card"))


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers with no transactions at all. Transaction SSNs are reduced to
    distinct values (map-side) before the anti join."""
    used = transactions.where(F.col("cust_ssn").isNotNull()).select("cust_ssn").distinct()
    return (customers.join(used, F.col("ssn") == F.col("cust_ssn"), "left_anti")
            .select("ssn", "first_name", "last_name", "cust_state"))


def idle_branches(branches: DataFrame, transactions: DataFrame) -> DataFrame:
    """Branches at which no transaction was made."""
    used = transactions.where(F.col("branch_code").isNotNull()).select(
        F.col("branch_code").alias("_used")).distinct()
    return (branches.join(used, F.col("branch_code") == F.col("_used"), "left_anti")
            .select("branch_code", "branch_state", "branch_city"))


def shared_cards(customers: DataFrame) -> DataFrame:
    """Card numbers recorded for two or more customers, with their SSNs."""
    return (customers.where(F.col("credit_card_no").isNotNull())
            .groupBy("credit_card_no")
            .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("ssn")).alias("ssns"))
            .where(F.col("customers") >= 2))


def branch_zip_variants(branch_detail: DataFrame) -> DataFrame:
    """The three ZIP rules side by side per loaded branch, from the raw ZIP
    of its winning row."""
    return branch_detail.select(
        "branch_code", guard_zip("_raw_zip").alias("zip_strict"),
        fill_zip("_raw_zip").alias("zip_fill"), pad_zip("_raw_zip").alias("zip_pad"))
