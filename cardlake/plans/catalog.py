"""The warehouse as tables of Spark's catalog, which readers find by name."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.sql import q
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import customer_buckets
from cardlake.sources import tables as TB
from cardlake.sources.compaction import TARGET_FILE_BYTES, compact, data_files

TABLES = ["branches", "customers", "transactions", "loans"]


def create_warehouse(spark: SparkSession, raw_dir: str, database: str | None = None) -> DataFrame:
    """Create the four tables in ``database`` where they are absent, filled
    with the rows of their loads, and describe their columns. Existing tables
    keep their definition and rows. Without a name, a new database is made in
    the shared work folder.

    A table's files are written to a new folder first and the catalog learns
    of it afterwards, so a table exists only with all of its rows."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {q(database)}")
    else:
        database = f"cardlake_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark)}/{database}'")
    home = spark.catalog.getDatabase(database).locationUri
    w = Warehouse.from_raw(spark, raw_dir)
    for name in TABLES:
        if spark.catalog.tableExists(f"{q(database)}.{name}"):
            continue
        rows = getattr(w, name)
        if name == "transactions":
            rows = TB.spread_partitions(rows, ["year_month"], ["cust_cc_no"])
        writer = rows.write.format("parquet").mode("ignore").option("path", f"{home}/{name}-{uuid.uuid4().hex}")
        (writer.partitionBy("year_month") if name == "transactions" else writer).saveAsTable(f"{q(database)}.{name}")
    return describe_columns(spark, database)


def describe_columns(spark: SparkSession, database: str) -> DataFrame:
    """One row for each column of the four tables: its place and type, the
    table's rows, and how many of them are NULL there."""

    def described(name: str) -> DataFrame:
        table = spark.table(f"{q(database)}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(q(c)).alias(f"_{c}") for c in table.columns])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(n).alias("position"),
                     F.lit(kind).alias("data_type"), F.col("rows"), (F.col("rows") - F.col(f"_{column}")).alias("nulls"))
            for n, (column, kind) in enumerate(table.dtypes, 1)])))

    return reduce(DataFrame.unionByName, map(described, TABLES))


def compact_transactions(spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge the small files of a catalog table of transactions and report, for
    each month, its rows and total after merging and its files before and after."""
    def files() -> DataFrame:
        return data_files(spark.table(table), "year_month").groupBy("year_month").agg(F.count(F.lit(1)).alias("files"))

    report = f"{work_dir(spark)}/compaction-{uuid.uuid4().hex[:12]}"
    files().write.parquet(report)
    compact(spark, table, "year_month", sort_by=("cust_cc_no",), target_bytes=target_bytes)
    before = spark.read.schema("year_month int, files bigint").parquet(report)
    rows = spark.table(table).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_value").cast("decimal(20,2)").alias("total"))
    same = lambda other: F.col("m.year_month").eqNullSafe(F.col(f"{other}.year_month"))
    return (rows.alias("m").join(before.alias("b"), same("b")).join(files().alias("a"), same("a"))
            .select("m.year_month", "rows", "total", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after")))


def store_by_customer(spark: SparkSession, raw_dir: str, database: str | None = None, **sizes) -> DataFrame:
    """Store the transactions by customer in ``database`` (default: a new one),
    and join them with the customers there: the transactions, spend and last
    day of every customer who has any. Only the customers move for the join."""
    if not database:
        database = f"by_customer_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark)}/{database}'")
    table = f"{q(database)}.transactions_by_customer"
    w = Warehouse.from_raw(spark, raw_dir)
    folder = f"{spark.catalog.getDatabase(database).locationUri}/by-customer-{uuid.uuid4().hex}"
    TB.publish(w.transactions, folder, "loaded")
    customer_buckets.store(TB.read_current(spark, folder, "loaded"), table, folder, **sizes)
    return customer_spend(spark, table, w.customers)


def customer_spend(spark: SparkSession, table: str, customers: DataFrame) -> DataFrame:
    """Customers with the number, total and last real day of their transactions
    in ``table``, which :func:`store_by_customer` has made."""
    people = customer_buckets.with_parts(customers.select("ssn", "first_name", "last_name", "cust_state"), spark, table)
    spent = (spark.table(table).where("cust_ssn IS NOT NULL").groupBy(*customer_buckets.KEY)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_value").alias("spend"),
                  F.max(F.when(F.col("year_month").isNotNull(), F.col("timeid"))).alias("last")))
    return (spent.join(people.hint("merge"), customer_buckets.KEY)
            .groupBy("ssn", "first_name", "last_name", "cust_state")
            .agg(F.sum("n").alias("transactions"), F.sum("spend").cast("decimal(20,2)").alias("total"), F.max("last").alias("last_timeid")))
