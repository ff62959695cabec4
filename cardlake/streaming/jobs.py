"""Streaming versions of the transaction load and the upsert jobs.

Every job reads arriving files with ``readStream`` and handles each
micro-batch in ``foreachBatch``. The stream's checkpoint records which files
each epoch consumed, and every epoch writes its output once
(:func:`cardlake.sources.tables.write_once`), so an epoch replayed after a
crash never duplicates rows.

What a micro-batch costs follows from the batch, not from the history:

* Which transaction ids have arrived before is kept for good, as no redelivery
  is too late, but only as a set of bits (:mod:`cardlake.operators.id_sets`),
  which each micro-batch writes anew. A run of ids takes a quarter byte for each.
* Transactions and quarantined rows are appended, one ``epoch=<n>`` folder
  per micro-batch.
* Bills and customers are kept in parts (months, and groups of customers), and
  a batch rewrites only the parts that it touches
  (:mod:`cardlake.streaming.upserts`). Running monthly spend has one row per
  month and category and is rewritten whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.functions import sql as S
from cardlake.functions.sql import q
from cardlake.operators import edits as E
from cardlake.operators import id_sets
from cardlake.operators import load as L
from cardlake.schemas import CUSTOMER_COLUMNS, CUSTOMER_EDITS, RAW_CREDIT, TRANSACTION_COLUMNS
from cardlake.sources import tables as TB
from cardlake.streaming.upserts import read_parts, touched_parts, upsert_parts

RAW_COLS = [f.name for f in RAW_CREDIT.fields]
# Files that one micro-batch reads at most. Its rows are sorted and held for a
# while, so this bounds the memory of a task.
FILES_PER_BATCH = 20


# ------------------------------------------------------------ plumbing

def committed_epochs(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """``{epoch: data folder}`` of the epochs committed under ``table_dir``."""
    return TB.committed_folders(spark, table_dir, "epoch")


def read_epochs(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """Rows of all committed epochs of an appended table."""
    paths = list(committed_epochs(spark, table_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, table_dir: str, schema: StructType | str,
                below: int | None = None) -> DataFrame:
    """The latest committed version of an upserted table (below ``below``)."""
    path = TB.latest_folder(spark, table_dir, "epoch", below)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_epoch(df: DataFrame, table_dir: str, epoch: int) -> str:
    """Write an epoch's output once; a replayed epoch keeps its first
    committed output."""
    return TB.write_once(df, f"{table_dir}/epoch={epoch}")


def file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first, a few per
    micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source_dir))


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint_dir: str) -> None:
    """Process everything available now, micro-batch by micro-batch, and
    stop. Re-running with the same checkpoint resumes where it stopped."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------ transactions

def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest-arriving row of each id (ties: the smaller value, NULL last)."""
    order = F.expr("struct(RECEIVED_AT, TRANSACTION_VALUE IS NULL, TRANSACTION_VALUE)")
    return rows.groupBy("TRANSACTION_ID").agg(F.min_by(F.struct(*RAW_COLS), order).alias("row")).select("row.*")


def load_new_ids(spark: SparkSession, source_dir: str, files_per_batch: int, out_dir: str,
                 handler: Callable[[DataFrame, int], None],
                 before: Callable[[DataFrame, int], None] | None = None) -> None:
    """Give ``handler`` the first arrivals among each micro-batch of the raw
    transaction files in ``source_dir`` whose ids no earlier one had. ``before``
    is first given all rows of the batch.

    The ids seen are written last in an epoch, and an epoch looks only at those
    of earlier ones, so a replay finds the same rows new."""
    ids_dir = f"{out_dir}/seen_ids"

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch and TB.latest_folder(spark, ids_dir, "epoch", epoch) is None:
            raise FileNotFoundError(f"{out_dir} has a checkpoint but no record of the ids seen; start in a new folder")
        if before:
            before(batch, epoch)
        seen = read_latest(spark, ids_dir, id_sets.SCHEMA, epoch)
        fresh = id_sets.outside(first_arrivals(batch), "TRANSACTION_ID", seen).persist()
        try:
            handler(fresh, epoch)
            write_epoch(id_sets.union(seen.unionByName(id_sets.id_set(fresh, "TRANSACTION_ID"))), ids_dir, epoch)
        finally:
            fresh.unpersist()

    run_to_end(file_stream(spark, source_dir, RAW_CREDIT, files_per_batch), handle, f"{out_dir}/_checkpoint")


def written_keys(customers: DataFrame, branches: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The keys of both tables, written once for all micro-batches of a run."""
    keys = {"customers": customers.select("ssn"), "branches": branches.select("branch_code")}
    return tuple(df.sparkSession.read.schema(df.schema).parquet(TB.publish(df, f"{out_dir}/references", name))
                 for name, df in keys.items())


def ingest(fresh: DataFrame, customers: DataFrame, branches: DataFrame, table_dir: str, quarantine_dir: str,
           epoch: int) -> None:
    """Append first arrivals to the transactions table, or to the quarantine
    when a reference is missing."""
    raw = [q(c) for c in RAW_COLS]
    checked = L.reference_flags(fresh, customers, branches).persist()
    try:
        good = checked.where("NOT _orphan_customer AND NOT _orphan_branch").selectExpr(*raw)
        write_epoch(L.transaction_columns(good), table_dir, epoch)
        bad = checked.where("_orphan_customer OR _orphan_branch").selectExpr(
            *raw, f"CASE WHEN _orphan_customer THEN '{L.ORPHAN_CUSTOMER}' ELSE '{L.ORPHAN_BRANCH}' END AS reason")
        write_epoch(bad, quarantine_dir, epoch)
    finally:
        checked.unpersist()


_TXN_SCHEMA = ", ".join(f"{c} {t}" for c, t in TRANSACTION_COLUMNS)
_SPEND_SCHEMA = "year_month int, category string, transactions bigint, total decimal(20,2)"
_BILL_SCHEMA = "cust_cc_no string, year int, month int, lines bigint, bill_total decimal(20,2)"


def stream_transactions_ingest(spark: SparkSession, source_dir: str, customers: DataFrame,
                               branches: DataFrame, out_dir: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest raw transaction files arriving in ``source_dir`` into
    ``<out_dir>/transactions`` (quarantine in ``<out_dir>/quarantine``),
    checkpointed in ``<out_dir>/_checkpoint``. Returns the table."""
    table_dir, quarantine_dir = f"{out_dir}/transactions", f"{out_dir}/quarantine"
    customers, branches = written_keys(customers, branches, out_dir)
    load_new_ids(spark, source_dir, files_per_batch, out_dir, lambda fresh, epoch: ingest(
        fresh, customers, branches, table_dir, quarantine_dir, epoch))
    return read_epochs(spark, table_dir, _TXN_SCHEMA)


def stream_dedup_transactions(spark: SparkSession, source_dir: str, out_dir: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the first arrival of every transaction id from the stream."""
    table_dir = f"{out_dir}/first_arrivals"
    load_new_ids(spark, source_dir, files_per_batch, out_dir,
                 lambda fresh, epoch: write_epoch(fresh, table_dir, epoch))
    return read_epochs(spark, table_dir, RAW_CREDIT)


# ------------------------------------------------------------ upserts

def monthly_spend_update(previous: DataFrame, new_rows: DataFrame, lateness_days: int) -> DataFrame:
    """Merge a batch of newly loaded transactions into running spend per
    month and category. Rows received more than ``lateness_days`` after
    their day starts are not counted."""
    day = S.real_date("timeid")
    counted = new_rows.where(
        f"year_month IS NOT NULL AND unix_micros(received_at) - CAST(unix_date({day}) AS BIGINT) * 86400000000 "
        f"<= {int(lateness_days)} * 86400000000")
    delta = (counted.groupBy("year_month", F.expr(S.canonical_type("transaction_type")).alias("category"))
             .agg(F.count(F.lit(1)).alias("transactions"),
                  F.sum("transaction_value").cast("decimal(20,2)").alias("total")))
    merged = previous.unionByName(delta)
    return (merged.groupBy("year_month", "category")
            .agg(F.sum("transactions").alias("transactions"),
                 F.sum("total").cast("decimal(20,2)").alias("total")))


def update_bills(new_rows: DataFrame, table_dir: str, epoch: int) -> None:
    """Upsert the bills touched by a batch of newly loaded transactions,
    rewriting the months that they belong to."""
    changes = (new_rows.where("year_month IS NOT NULL AND cust_cc_no IS NOT NULL")
               .groupBy("cust_cc_no", F.expr("CAST(year_month DIV 100 AS INT)").alias("year"),
                        F.expr("CAST(year_month % 100 AS INT)").alias("month"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("transaction_value").cast("decimal(20,2)").alias("bill_total")))
    part = F.col("year") * 100 + F.col("month")
    before = read_parts(new_rows.sparkSession, table_dir, _BILL_SCHEMA, epoch, touched_parts(changes, part))
    merged = (before.unionByName(changes).groupBy("cust_cc_no", "year", "month")
              .agg(F.sum("lines").alias("lines"), F.sum("bill_total").cast("decimal(20,2)").alias("bill_total")))
    upsert_parts(merged, part, table_dir, epoch)


def stream_with_upserts(spark: SparkSession, source_dir: str, customers: DataFrame,
                        branches: DataFrame, out_dir: str, lateness_days: int = 180,
                        files_per_batch: int = FILES_PER_BATCH) -> dict[str, str]:
    """Ingest the transaction stream and, in the same micro-batch, upsert
    running monthly category spend and monthly bills. Returns the folders."""
    table_dir, quarantine_dir = f"{out_dir}/transactions", f"{out_dir}/quarantine"
    spend_dir, bills_dir = f"{out_dir}/monthly_spend", f"{out_dir}/bills"
    customers, branches = written_keys(customers, branches, out_dir)

    def handle(fresh: DataFrame, epoch: int) -> None:
        ingest(fresh, customers, branches, table_dir, quarantine_dir, epoch)
        new_rows = spark.read.schema(_TXN_SCHEMA).parquet(TB.committed_attempt(spark, f"{table_dir}/epoch={epoch}"))
        spend = monthly_spend_update(read_latest(spark, spend_dir, _SPEND_SCHEMA, below=epoch),
                                     new_rows, lateness_days)
        write_epoch(spend, spend_dir, epoch)
        update_bills(new_rows, bills_dir, epoch)

    load_new_ids(spark, source_dir, files_per_batch, out_dir, handle)
    return {"transactions": table_dir, "quarantine": quarantine_dir,
            "monthly_spend": spend_dir, "bills": bills_dir}


def stream_monthly_category_spend(spark: SparkSession, source_dir: str, customers: DataFrame,
                                  branches: DataFrame, out_dir: str,
                                  lateness_days: int = 180, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running spend per month and category, kept up to date from the
    transaction stream."""
    dirs = stream_with_upserts(spark, source_dir, customers, branches, out_dir, lateness_days, files_per_batch)
    return read_latest(spark, dirs["monthly_spend"], _SPEND_SCHEMA)


def stream_bill_upsert(spark: SparkSession, source_dir: str, customers: DataFrame,
                       branches: DataFrame, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly bill totals per card, upserted from the transaction stream."""
    dirs = stream_with_upserts(spark, source_dir, customers, branches, out_dir, files_per_batch=files_per_batch)
    return read_parts(spark, dirs["bills"], _BILL_SCHEMA)


# ---------------------------------------------------- customer edits

_CUSTOMER_SCHEMA = ", ".join(f"{c} {t}" for c, t in CUSTOMER_COLUMNS)
# Groups of customers; a batch rewrites those of the customers it edits.
CUSTOMER_PARTS = 256


def apply_edit_batch(customers: DataFrame, batch: DataFrame) -> DataFrame:
    """The customers after one batch of edits, applied in edited_at order
    (ties by edit_id); a row whose values change gets the edited_at of the
    last instant that changed it."""
    history = E.customer_history_scd2(customers, batch)
    current = history.where("is_current").select("ssn", "valid_from", *E.CUSTOMER_FIELDS)
    base = customers.select("ssn", "last_updated")
    return (current.join(base, "ssn")
            .selectExpr("ssn", *E.CUSTOMER_FIELDS,
                        "CASE WHEN valid_from = last_updated THEN last_updated ELSE valid_from END "
                        "AS last_updated"))


def stream_customer_edits(spark: SparkSession, source_dir: str, customers: DataFrame, out_dir: str,
                          files_per_batch: int = FILES_PER_BATCH, parts: int = CUSTOMER_PARTS) -> DataFrame:
    """Apply customer edits arriving in ``source_dir`` to the customers
    table, with rejected edits kept with their reasons. Edits of one instant
    must arrive in the same file. ``customers`` is written as the first
    version of the table, with its rows dealt into ``parts``."""
    table_dir, rejected_dir = f"{out_dir}/customers", f"{out_dir}/rejected_edits"
    part = F.pmod(F.xxhash64(F.col("ssn").cast("bigint")), F.lit(parts))
    upsert_parts(customers, part, table_dir, -1)

    def handle(batch: DataFrame, epoch: int) -> None:
        current = read_parts(spark, table_dir, _CUSTOMER_SCHEMA, epoch, touched_parts(batch, part))
        write_epoch(E.rejected_customer_edits(batch, current), rejected_dir, epoch)
        upsert_parts(apply_edit_batch(current, batch), part, table_dir, epoch)

    run_to_end(file_stream(spark, source_dir, CUSTOMER_EDITS, files_per_batch), handle, f"{out_dir}/_checkpoint")
    return read_parts(spark, table_dir, _CUSTOMER_SCHEMA)
