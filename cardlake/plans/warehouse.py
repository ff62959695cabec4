"""The four warehouse tables, built from a folder of raw tables or read from
written tables.

``Warehouse.from_raw`` derives branches, customers, transactions and loans
lazily from the raw inputs with the cleansing loads, so a job that needs only
loans never touches the card data. ``Warehouse.from_tables`` reads the tables
written by a load: those of the newest release, which all belong to one load and
stay the same for this reader whatever is released later, or else the current
version of each. Transactions are partitioned by ``year_month``, so month
filters prune partitions there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.operators import load as L
from cardlake.operators.joins import heavy_keys
from cardlake.schemas import TABLE_COLUMNS
from cardlake.session import ensure_checkpoint_dir, work_dir
from cardlake.sources.raw import read_raw
from cardlake.sources.releases import Release, latest
from cardlake.sources.tables import read_current


class Warehouse:
    """Lazily built warehouse tables over one raw folder."""

    def __init__(self, spark: SparkSession, raw_dir: str | None = None,
                 tables_dir: str | None = None, inputs: dict[str, DataFrame] | None = None,
                 settle: Callable[[str, DataFrame], DataFrame] | None = None, **salt_options):
        """``inputs`` replace raw tables of these names; ``loan_objects`` are the
        objects of the loan pages, parsed before. ``settle`` is given each
        load's name and resolved rows, and returns the rows to go on with."""
        self.spark = spark
        self.raw_dir = raw_dir
        self.tables_dir = tables_dir
        self.salt_options = salt_options
        self._inputs = dict(inputs or {})
        self._settle = settle or (lambda name, resolved: resolved)

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, **salt_options) -> "Warehouse":
        """The warehouse over the files that ``raw_dir`` holds now."""
        return cls(spark, raw_dir=raw_dir, **salt_options)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        return cls(spark, tables_dir=tables_dir)

    def raw(self, name: str) -> DataFrame:
        if name in self._inputs:
            return self._inputs[name]
        if self.raw_dir is None:
            raise ValueError("this warehouse has no raw folder")
        return read_raw(self.spark, self.raw_dir, name)

    def narrowed(self, rows: Column) -> "Warehouse":
        """This warehouse with only the transactions that have a raw row
        meeting ``rows``, a condition on the columns of raw_credit.

        The condition reaches the scan. All raw rows of the ids found are
        kept, so versions that name another card or day still count as
        conflicts, and only these rows are shuffled and checked. The ids are
        written first: Spark then knows their size when it picks the join."""
        raw = self.raw("raw_credit")
        ids = self._written(raw.where(rows).select("TRANSACTION_ID").distinct())
        few = self._written(raw.join(ids, "TRANSACTION_ID", "left_semi").select(*raw.columns))
        return Warehouse.from_raw(self.spark, self.raw_dir, inputs={**self._inputs, "raw_credit": few}, **self.salt_options)

    def _written(self, df: DataFrame) -> DataFrame:
        path = f"{work_dir(self.spark)}/narrowed/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _table(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name]))
        if self._release and name in self._release.folders:
            return self._release.table(self.spark, name, schema)
        current = read_current(self.spark, self.tables_dir, name, schema)
        if current is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.tables_dir}")
        return current

    @cached_property
    def _release(self) -> Release | None:
        return latest(self.spark, self.tables_dir)

    # loads from raw
    @cached_property
    def branch_load(self) -> L.LoadResult:
        return L.load_branches(self.raw("raw_branch"), partial(self._settle, "branches"))

    @cached_property
    def customer_load(self) -> L.LoadResult:
        return L.load_customers(self.raw("raw_customer"), partial(self._settle, "customers"))

    @cached_property
    def classified_transactions(self) -> DataFrame:
        options = {"heavy": self.heavy_customer_keys, **self.salt_options}
        return self._settle("transactions", L.classify_transactions(
            self.raw("raw_credit"), self.customers, self.branches, **options))

    @cached_property
    def transaction_load(self) -> L.LoadResult:
        return L.transactions_from_classified(self.classified_transactions)

    @cached_property
    def loan_load(self) -> L.LoadResult:
        return L.load_loans(self.raw("loan_feed"), partial(self._settle, "loans"), self._inputs.get("loan_objects"))

    @cached_property
    def heavy_customer_keys(self) -> DataFrame:
        """Customer SSNs carrying a large share of the raw transactions
        (bounded list, see :func:`cardlake.operators.joins.heavy_keys`),
        materialised once and shared by the salted joins of one job."""
        ensure_checkpoint_dir(self.spark)
        raw = self.raw("raw_credit").selectExpr("CUST_SSN AS cust_ssn")
        return heavy_keys(raw, "cust_ssn").checkpoint(eager=True)

    # warehouse tables
    @property
    def branches(self) -> DataFrame:
        return self._table("branches") if self.tables_dir else self.branch_load.table

    @property
    def customers(self) -> DataFrame:
        return self._table("customers") if self.tables_dir else self.customer_load.table

    @property
    def transactions(self) -> DataFrame:
        return self._table("transactions") if self.tables_dir else self.transaction_load.table

    @property
    def loans(self) -> DataFrame:
        return self._table("loans") if self.tables_dir else self.loan_load.table
