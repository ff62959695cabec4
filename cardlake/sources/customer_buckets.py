"""Transactions stored by customer, for joins that leave them where they are.

The table is divided into buckets by customer and ``part``. Most customers have
the single part 0. The transactions of a customer with very many, and those
without a customer, are spread over several parts, so that no bucket holds them
all. A second table, ``<name>_parts``, lists the customers with several parts;
:func:`with_parts` gives rows about customers one copy for each part, which is
what they must be joined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.joins import DEFAULT_ROWS_PER_TASK, heavy_keys

KEY = ["cust_ssn", "part"]


def store(transactions: DataFrame, table: str, folder: str, *, buckets: int = 64,
          rows_per_part: int = DEFAULT_ROWS_PER_TASK) -> None:
    """Create the catalog table ``table`` with its files in the new ``folder``.

    Choose ``buckets`` so that one task can sort a bucket."""
    spark = transactions.sparkSession
    parts = (heavy_keys(transactions, "cust_ssn", rows_per_task=rows_per_part)
             .select("cust_ssn", F.ceil(F.col("_n") / rows_per_part).cast("int").alias("parts")).where("parts > 1"))
    parts.write.format("parquet").option("path", f"{folder}/parts").saveAsTable(f"{table}_parts")
    number = F.pmod(F.xxhash64("transaction_id"), F.when(F.col("cust_ssn").isNull(), buckets).otherwise(F.coalesce("parts", F.lit(1))))
    # At most one row for each rows_per_part transactions, and usually none.
    (transactions.join(spark.table(f"{table}_parts"), "cust_ssn", "left")
     .select(*transactions.columns, number.cast("int").alias("part"))
     .repartition(buckets, *KEY)
     .write.format("parquet").option("path", f"{folder}/transactions")
     .bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(table))


def with_parts(customers: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """``customers`` (by ``ssn``) with ``cust_ssn`` and each ``part`` of theirs."""
    parts = spark.table(f"{table}_parts")
    return (customers.join(parts, F.col("ssn") == F.col("cust_ssn"), "left")
            .select(*customers.columns, F.col("ssn").alias("cust_ssn"),
                    F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")))
