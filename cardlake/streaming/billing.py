"""Bills that are issued once, when a month closes, from the transaction stream.

A month closes on the 6th of the next one, at 00:00 UTC. Each card then gets one
bill over what has been received; what arrives later goes into one correction
for each day of arrival. Files must arrive in the order of RECEIVED_AT: once a
row of a later instant has been seen, a document is complete and is issued.

Transactions are summed up by document as they arrive, so a micro-batch handles
the documents that are still open and the balances of the months it bills, and
never earlier transactions. Every table is written once for each epoch, so a
replayed epoch issues nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import sql as S
from cardlake.sources import tables as TB
from cardlake.streaming.jobs import _TXN_SCHEMA, FILES_PER_BATCH, ingest, load_new_ids, read_epochs, read_latest, write_epoch, written_keys
from cardlake.streaming.upserts import read_parts, touched_parts, upsert_parts

CLOSING_DAY = 6
_MONTH = ["cust_cc_no", "year", "month"]
_OPEN = "cust_cc_no string, year int, month int, issued_at timestamp, kind string, lines bigint, amount decimal(20,2)"
_BALANCE = "cust_cc_no string, year int, month int, balance decimal(20,2)"
_DAY_MICROS = 86_400_000_000


def documents(transactions: DataFrame) -> DataFrame:
    """The bills and corrections that cover ``transactions``, with their sums.
    Transactions without a card or a real date are billed nowhere."""
    closing = f"unix_date(add_months(trunc({S.real_date('timeid')}, 'MM'), 1)) + {CLOSING_DAY - 1}"
    return (transactions.where("year_month IS NOT NULL AND cust_cc_no IS NOT NULL")
            .selectExpr("*", f"CAST({closing} AS BIGINT) AS _closing", f"unix_micros(received_at) DIV {_DAY_MICROS} AS _received")
            .selectExpr("cust_cc_no", "CAST(year_month DIV 100 AS INT) AS year", "CAST(year_month % 100 AS INT) AS month",
                        f"timestamp_micros(greatest(_closing, CASE WHEN _received < _closing THEN 0 ELSE _received + 1 END) * {_DAY_MICROS}) AS issued_at",
                        "CASE WHEN _received < _closing THEN 'bill' ELSE 'correction' END AS kind", "transaction_value")
            .groupBy(*_MONTH, "issued_at", "kind")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("transaction_value").cast("decimal(20,2)").alias("amount")))


def issue(new_rows: DataFrame, latest: DataFrame, out_dir: str, epoch: int) -> None:
    """Issue the documents that are complete now that all rows before the one
    instant in ``latest`` have arrived, and keep the others open."""
    spark = new_rows.sparkSession
    merged = (read_latest(spark, f"{out_dir}/open", _OPEN, epoch).unionByName(documents(new_rows))
              .groupBy(*_MONTH, "issued_at", "kind").agg(F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(20,2)").alias("amount")))
    seen = latest.first()[0]
    complete = F.col("issued_at") <= F.lit(seen)
    staged = spark.read.schema(_OPEN).parquet(TB.write_once(merged, f"{out_dir}/summed/epoch={epoch}"))
    write_epoch(staged.where(~complete), f"{out_dir}/open", epoch)

    due, part = staged.where(complete), F.col("year") * 100 + F.col("month")
    before = read_parts(spark, f"{out_dir}/balances", _BALANCE, epoch, touched_parts(due, part))
    carried = due.unionByName(before.withColumnRenamed("balance", "amount"), allowMissingColumns=True)
    # What was billed before has no issued_at and comes first.
    balance = f"CAST(sum(amount) OVER (PARTITION BY {', '.join(_MONTH)} ORDER BY issued_at ASC NULLS FIRST) AS DECIMAL(20,2)) AS balance"
    write_epoch(carried.selectExpr("*", balance).where("kind IS NOT NULL"), f"{out_dir}/documents", epoch)
    upsert_parts(carried.groupBy(*_MONTH).agg(F.sum("amount").cast("decimal(20,2)").alias("balance")), part, f"{out_dir}/balances", epoch)


def stream_issue_bills(spark: SparkSession, source_dir: str, customers: DataFrame, branches: DataFrame, out_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load the raw transaction files arriving in ``source_dir`` and append the
    bills and corrections that fall due to ``<out_dir>/documents``; returns them."""
    table, clock = f"{out_dir}/transactions", f"{out_dir}/latest"
    instant = "latest timestamp"
    customers, branches = written_keys(customers, branches, out_dir)

    def note_latest(batch: DataFrame, epoch: int) -> None:
        # Redelivered rows tell the time as well.
        known = read_latest(spark, clock, instant, epoch)
        write_epoch(batch.selectExpr("RECEIVED_AT AS latest").unionByName(known).agg(F.max("latest").alias("latest")), clock, epoch)

    def handle(fresh: DataFrame, epoch: int) -> None:
        ingest(fresh, customers, branches, table, f"{out_dir}/quarantine", epoch)
        new_rows = spark.read.schema(_TXN_SCHEMA).parquet(TB.committed_attempt(spark, f"{table}/epoch={epoch}"))
        issue(new_rows, read_latest(spark, clock, instant, epoch + 1), out_dir, epoch)

    load_new_ids(spark, source_dir, files_per_batch, out_dir, handle, note_latest)
    return read_epochs(spark, f"{out_dir}/documents", f"{_OPEN}, balance decimal(20,2)")
