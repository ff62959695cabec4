"""Ids seen by the transaction stream, kept as bits from one micro-batch to the next."""

from __future__ import annotations

import os

import pytest

from cardlake.schemas import RAW_CREDIT
from cardlake.sources import tables as TB
from cardlake.streaming import jobs


def arrive(spark, feed, day: int, ids: range) -> None:
    """One more file of transactions, made up for the test, received on ``day``."""
    made = {"TRANSACTION_ID": "id", "TRANSACTION_VALUE": f"{day}.5D", "RECEIVED_AT": f"timestamp'2020-01-0{day} 00:00:00Z'"}
    rows = spark.range(ids.start, ids.stop).selectExpr(*[
        f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_CREDIT.fields])
    rows.coalesce(1).write.mode("append").parquet(feed)


def test_seen_ids_stay_few_bits(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    arrive(spark, feed, 1, range(-640, 6400))
    jobs.stream_dedup_transactions(spark, feed, out)
    arrive(spark, feed, 2, range(6000, 6464))
    got = jobs.stream_dedup_transactions(spark, feed, out)
    assert {(r["TRANSACTION_VALUE"], r["count"]) for r in got.groupBy("TRANSACTION_VALUE").count().collect()} == {(1.5, 7040), (2.5, 64)}
    assert spark.read.parquet(TB.latest_folder(spark, f"{out}/seen_ids", "epoch")).count() == 7104 // 64
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_a_checkpoint_without_seen_ids_is_refused(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    arrive(spark, feed, 1, range(10))
    jobs.run_to_end(jobs.file_stream(spark, feed, RAW_CREDIT), lambda batch, epoch: None, f"{out}/_checkpoint")
    arrive(spark, feed, 2, range(10))
    with pytest.raises(Exception, match="no record of the ids seen"):
        jobs.stream_dedup_transactions(spark, feed, out)


def test_a_micro_batch_reads_a_bounded_number_of_files(spark, tmp_path):
    """What a task holds follows from the micro-batch, so a long feed takes more of them."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    # One row a file, made up for the test.
    columns = [f"CAST({'id' if f.name == 'TRANSACTION_ID' else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_CREDIT.fields]
    spark.range(0, 41, 1, 1).selectExpr(*columns).write.option("maxRecordsPerFile", 1).parquet(feed)
    got = jobs.stream_transactions_ingest(spark, feed, spark.range(1).selectExpr("CAST(id AS INT) AS ssn"),
                                          spark.range(1).selectExpr("CAST(id AS INT) AS branch_code"), out)
    assert got.count() == 41
    assert len(jobs.committed_epochs(spark, f"{out}/transactions")) == 3
