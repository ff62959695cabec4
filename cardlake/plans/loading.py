"""Load, check and export jobs, and the whole warehouse load.

The whole load (:func:`etl_run`) resolves every source once and writes the
resolved rows; the checks, the table, the quarantine and the extract all read
those. All tables of a load are released together, so a stopped run leaves the
tables of the last release readable, and a run over input that has already been
released writes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.functions import sql as S
from cardlake.operators import asof
from cardlake.operators import checks as C
from cardlake.operators import id_sets
from cardlake.operators import load as L
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import (
    BRANCH_COLUMNS,
    CUSTOMER_COLUMNS,
    LOAN_COLUMNS,
    RAW_CREDIT,
    TABLE_COLUMNS,
    TRANSACTION_COLUMNS,
    WAREHOUSE_KEYS,
)
from cardlake.session import work_dir
from cardlake.sources import releases
from cardlake.sources import tables as TB
from cardlake.sources.csv_export import export_csv, read_csv_text

BRANCH_HEADER = [c.upper() for c, _ in BRANCH_COLUMNS]
CUSTOMER_HEADER = [c.upper() for c, _ in CUSTOMER_COLUMNS]
TRANSACTION_HEADER = ["TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE",
                      "TRANSACTION_TYPE", "TRANSACTION_VALUE"]
LOAN_HEADER = [c.upper() for c, _ in LOAN_COLUMNS]
HEADERS = {"branches": BRANCH_HEADER, "customers": CUSTOMER_HEADER, "transactions": TRANSACTION_HEADER, "loans": LOAN_HEADER}


def _scratch(spark: SparkSession, what: str) -> str:
    return f"{work_dir(spark)}/{what}-{uuid.uuid4().hex[:12]}"


# ------------------------------------------------------------ loads

def _settled(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse over a raw folder, for jobs that write more than one result
    of a load: its resolved rows are written once and read again for each."""
    def keep(name: str, resolved: DataFrame) -> DataFrame:
        path = _scratch(spark, f"resolved/{name}")
        resolved.write.parquet(path)
        return spark.read.schema(resolved.schema).parquet(path)

    return Warehouse.from_raw(spark, raw_dir, settle=keep)


def _written(spark: SparkSession, load: L.LoadResult, name: str, target_dir: str | None,
             quarantined: bool = False) -> DataFrame:
    """Publish a load's table and quarantine beneath ``target_dir`` (default: a
    new folder in the work folder) and return one of them as written."""
    target = target_dir or _scratch(spark, name)
    months = ["year_month"] if name == "transactions" else None
    TB.publish(TB.spread_partitions(load.table, months, ["cust_cc_no"]) if months else load.table, target, name, months)
    TB.publish(load.quarantine, target, f"{name}_quarantine")
    wanted = load.quarantine if quarantined else load.table
    return TB.read_current(spark, target, f"{name}_quarantine" if quarantined else name, wanted.schema)


def write_tables(spark: SparkSession, raw_dir: str, target_dir: str) -> Warehouse:
    """Write the four warehouse tables beneath ``target_dir``, for jobs that
    read them several times, and return the warehouse over them."""
    w = Warehouse.from_raw(spark, raw_dir)
    for name in ("branches", "customers", "loans"):
        TB.publish(getattr(w, name), target_dir, name)
    written = Warehouse.from_tables(spark, target_dir)
    loaded = L.load_transactions(w.raw("raw_credit"), written.customers, written.branches, heavy=w.heavy_customer_keys)
    TB.publish(TB.spread_partitions(loaded.table, ["year_month"], ["cust_cc_no"]), target_dir, "transactions", ["year_month"])
    return written


def load_branches(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the cleansed branches table and its quarantine; returns the table."""
    return _written(spark, _settled(spark, raw_dir).branch_load, "branches", target_dir)


def load_customers(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the cleansed customers table and its quarantine; returns the table."""
    return _written(spark, _settled(spark, raw_dir).customer_load, "customers", target_dir)


def load_transactions(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the checked transactions by month and their quarantine; returns the table."""
    return _written(spark, _settled(spark, raw_dir).transaction_load, "transactions", target_dir)


def load_loans(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the loans parsed from the fetched pages and their quarantine; returns the table."""
    return _written(spark, _settled(spark, raw_dir).loan_load, "loans", target_dir)


def transaction_quarantine(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """As :func:`load_transactions`; returns the raw rows held back, with reasons."""
    return _written(spark, _settled(spark, raw_dir).transaction_load, "transactions", target_dir, quarantined=True)


def branch_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw branch rows held back by the branch load, with reasons."""
    return Warehouse.from_raw(spark, raw_dir).branch_load.quarantine


def customer_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customer rows held back by the customer load, with reasons."""
    return Warehouse.from_raw(spark, raw_dir).customer_load.quarantine


def loan_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Application objects held back by the loan load, with reasons."""
    return Warehouse.from_raw(spark, raw_dir).loan_load.quarantine


def loan_feed_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan feed fetches that yield no applications."""
    return L.loan_feed_errors(Warehouse.from_raw(spark, raw_dir).raw("loan_feed"))


# ----------------------------------------------------------- checks

def check_primary_keys(spark: SparkSession, raw_dir: str,
                       existing: dict[str, DataFrame] | None = None) -> DataFrame:
    """NULL, repeated and already-loaded keys in the raw inputs."""
    w = Warehouse.from_raw(spark, raw_dir)
    return C.check_primary_keys(w.raw("raw_branch"), w.raw("raw_customer"), w.raw("raw_credit"),
                                w.raw("loan_feed"), existing)


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transactions referencing no loaded customer or branch."""
    return C.check_foreign_keys(Warehouse.from_raw(spark, raw_dir).classified_transactions)


def check_column_limits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed values breaking the declared widths or money range."""
    w = Warehouse.from_raw(spark, raw_dir)
    values = (w.classified_transactions.where(F.col("reason").isNull() & F.col(L.KEEP))
              .select(F.col("TRANSACTION_ID").alias("transaction_id"), "TRANSACTION_VALUE"))
    return C.check_column_limits(w.branches, w.customers, w.transactions, w.loans, values)


def invalid_transaction_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded transactions with a missing or impossible day key."""
    return C.invalid_transaction_dates(Warehouse.from_raw(spark, raw_dir).transactions)


def duplicate_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return C.duplicate_transactions(Warehouse.from_raw(spark, raw_dir).raw("raw_credit"))


def late_arrivals(spark: SparkSession, raw_dir: str, lag_hours: int = 48) -> DataFrame:
    """Transactions that arrived long after their day."""
    return C.late_arrivals(Warehouse.from_raw(spark, raw_dir).transactions, lag_hours)


def card_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transactions made with a card other than the customer's."""
    w = Warehouse.from_raw(spark, raw_dir)
    return C.card_mismatch(w.transactions, w.customers, heavy=w.heavy_customer_keys)


def card_mismatch_as_of(spark: SparkSession, raw_dir: str, **sizes) -> DataFrame:
    """Transactions made with a card that was not the customer's on that day."""
    w = Warehouse.from_raw(spark, raw_dir)
    return asof.card_mismatch_as_of(w.transactions, w.raw("card_changes"), w.raw("raw_credit"), **sizes)


def inactive_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers without transactions."""
    w = Warehouse.from_raw(spark, raw_dir)
    return C.inactive_customers(w.customers, w.transactions)


def idle_branches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Branches without transactions."""
    w = Warehouse.from_raw(spark, raw_dir)
    return C.idle_branches(w.branches, w.transactions)


def shared_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Card numbers held by several customers."""
    return C.shared_cards(Warehouse.from_raw(spark, raw_dir).customers)


def branch_zip_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Strict, fill-only and padding ZIP rules per branch."""
    return C.branch_zip_variants(Warehouse.from_raw(spark, raw_dir).branch_load.detail)


# ---------------------------------------------------------- exports

def _export(spark: SparkSession, df: DataFrame, header: list[str], out_dir: str | None) -> DataFrame:
    path = out_dir or _scratch(spark, "extract")
    export_csv(df, path, header)
    return read_csv_text(spark, path, header)


def export_branch_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the branches extract and return it read back as text."""
    w = Warehouse.from_raw(spark, raw_dir)
    return _export(spark, w.branch_load.export, BRANCH_HEADER, out_dir)


def export_customer_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customers extract and return it read back as text."""
    w = Warehouse.from_raw(spark, raw_dir)
    return _export(spark, w.customer_load.export, CUSTOMER_HEADER, out_dir)


def export_transaction_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transactions extract and return it read back as text."""
    w = Warehouse.from_raw(spark, raw_dir)
    return _export(spark, w.transaction_load.export, TRANSACTION_HEADER, out_dir)


def export_loan_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loans extract and return it read back as text."""
    w = Warehouse.from_raw(spark, raw_dir)
    return _export(spark, w.loan_load.export, LOAN_HEADER, out_dir)


# ------------------------------------------------------- whole load

RAW_INPUTS = ["raw_branch", "raw_customer", "raw_credit", "loan_feed"]
LOAN_OBJECTS = "resolved/loan_objects"


def input_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """A digest of the raw input files (paths, sizes, modification times)."""
    parts = []
    for name in RAW_INPUTS:
        fs, p, jvm = TB._fs(spark, f"{raw_dir.rstrip('/')}/{name}.parquet")
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def write_load(w: Warehouse, folder: str, extracts: str | None = None) -> dict[str, str]:
    """Write the four tables of ``w``, their quarantines and the findings of all
    checks beneath ``folder``, and CSV extracts beneath ``extracts``; returns the
    folder of each table.

    Every source is read, resolved and checked once, and everything else is
    taken from its written rows. Of the loan pages these are the parsed objects, as
    parsing is the long part there. All checks have ended when the first table is
    written. What an earlier, stopped load has written there is used again."""
    spark, folders = w.spark, {}

    def keep(name: str, df: DataFrame, parts: list[str] | None = None) -> DataFrame:
        folders[name] = TB.write_once(df, f"{folder}/{name}", parts)
        return spark.read.schema(df.schema).parquet(folders[name])

    # Parsing is long work on few bytes, by which Spark would make only a few tasks.
    pages = w.raw("loan_feed").repartition(4 * spark.sparkContext.defaultParallelism)
    objects = keep(LOAN_OBJECTS, L.loan_objects(pages))
    once = Warehouse(spark, w.raw_dir, inputs={name: w.raw(name) for name in RAW_INPUTS} | {"loan_objects": objects},
                     settle=lambda name, resolved: resolved if name == "loans" else keep(f"resolved/{name}", resolved))
    loads = {"branches": once.branch_load, "customers": once.customer_load,
             "transactions": once.transaction_load, "loans": once.loan_load}
    checked = once.classified_transactions
    values = (checked.where(F.col("reason").isNull() & F.col(L.KEEP))
              .select(F.col("TRANSACTION_ID").alias("transaction_id"), "TRANSACTION_VALUE"))
    keep("column_limit_findings", C.check_column_limits(*(load.table for load in loads.values()), values))
    keep("primary_key_findings", C.check_primary_keys(*(once.raw(name) for name in RAW_INPUTS), objects=objects))
    keep("foreign_key_findings", C.check_foreign_keys(checked))

    for name, load in loads.items():
        if name == "transactions":
            keep(name, TB.spread_partitions(load.table, ["year_month"], ["cust_cc_no"]), ["year_month"])
        else:
            keep(name, load.table)
        keep(f"{name}_quarantine", load.quarantine)
        if extracts:
            export_csv(load.export, f"{extracts}/{name}", HEADERS[name])
    return folders


def etl_run(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate, cleanse and load the four raw sources into ``target_dir``
    (tables, quarantines, CSV extracts), release them together, and return
    counts per table.

    A run over the input that the newest release was loaded from writes
    nothing and reports the same counts. A stopped run is never seen by readers;
    the next one goes on with what it has written."""
    source = input_fingerprint(spark, raw_dir)
    target = (target_dir or f"{work_dir(spark)}/warehouse").rstrip("/")
    last = releases.latest(spark, target)
    if last and last.source == source:
        return last.table(spark, "runs")

    w = Warehouse.from_raw(spark, raw_dir)
    folders = write_load(w, f"{target}/loads/{source}", f"{target}/extracts")
    read_rows = {"branches": w.raw("raw_branch"), "customers": w.raw("raw_customer"),
                 "transactions": w.raw("raw_credit"), "loans": spark.read.parquet(folders[LOAN_OBJECTS])}
    counts = []
    for name, read in read_rows.items():
        rows, loaded, rejected = read.count(), *_rows_of(spark, folders, name)
        counts.append((name, rows, loaded, rejected, rows - loaded - rejected))
    result = spark.createDataFrame(
        counts, "table_name string, read_rows bigint, loaded_rows bigint, rejected_rows bigint, collapsed_rows bigint")
    folders["runs"] = TB.write_once(result.coalesce(1), f"{target}/loads/{source}/runs")
    return releases.release(spark, target, folders, source).table(spark, "runs")


def _rows_of(spark: SparkSession, folders: dict[str, str], name: str) -> tuple[int, int]:
    """The rows of a table and of its quarantine, from the footers of their files."""
    key = f"{WAREHOUSE_KEYS[name]} {dict(TABLE_COLUMNS[name])[WAREHOUSE_KEYS[name]]}"
    return (spark.read.schema(key).parquet(folders[name]).count(),
            spark.read.parquet(folders[f"{name}_quarantine"]).count())


_ARRIVED = {"raw_branch": S.parse_instant("LAST_UPDATED"), "raw_customer": S.parse_instant("LAST_UPDATED"),
            "raw_credit": "RECEIVED_AT", "loan_feed": "fetched_at"}


def publish_warehouse(spark: SparkSession, raw_dir: str, cutoff: str = "2020-07-01 00:00:00Z",
                      target_dir: str | None = None) -> DataFrame:
    """Release the load of all input that arrived before ``cutoff``, then that of
    all input, whose first run stops before its release. Returns what readers
    find of each table: after the first release, after the stop, and after the
    second release with and without having begun before it."""
    target = (target_dir or _scratch(spark, "releases")).rstrip("/")
    w = Warehouse.from_raw(spark, raw_dir)
    early = Warehouse(spark, raw_dir, inputs={
        name: w.raw(name).where(F.expr(arrived) < F.lit(cutoff).cast("timestamp")) for name, arrived in _ARRIVED.items()})
    releases.release(spark, target, write_load(early, f"{target}/loads/early"), "early")
    views = {"first": releases.latest(spark, target)}
    write_load(w, f"{target}/loads/all")
    views["stopped"] = views["pinned"] = releases.latest(spark, target)
    releases.release(spark, target, write_load(w, f"{target}/loads/all"), "all")
    views["second"] = releases.latest(spark, target)

    rows_of = cache(lambda number, name: _rows_of(spark, next(r for r in views.values() if r.number == number).folders, name))
    rows = [(view, name, seen.number, *rows_of(seen.number, name)) for view, seen in views.items() for name in HEADERS]
    return spark.createDataFrame(rows, "view string, table_name string, release int, rows bigint, rejected bigint")


# ---------------------------------------------------- restartable append

def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """``{batch: data folder}`` of a batch-appended table's committed batches."""
    return TB.committed_folders(spark, table_dir, "batch")


def read_batches(spark: SparkSession, table_dir: str, below: int | None = None, above: int = 0) -> DataFrame | None:
    """The committed batches of a batch-appended table (those numbered above
    ``above`` and, when given, below ``below``), or None when there are none."""
    paths = [p for b, p in committed_batches(spark, table_dir).items() if b > above and (below is None or b < below)]
    if not paths:
        return None
    schema = ", ".join(f"{c} {t}" for c, t in TRANSACTION_COLUMNS)
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_new_transactions(spark: SparkSession, raw_credit: DataFrame, customers: DataFrame,
                            branches: DataFrame, table_dir: str) -> int:
    """Append to the batch-appended transactions table the ids not yet in it,
    loaded by the transaction rules over their raw rows. Returns the batch
    number written.

    Each run writes one new batch folder (``batch=<n>``) once; a run that
    stops before committing its batch leaves it uncommitted, and the next run
    writes that batch number again in a fresh attempt. Stored rows are never
    rewritten."""
    batches = committed_batches(spark, table_dir)
    batch = max(batches, default=0) + 1
    rows = id_sets.outside(raw_credit, "TRANSACTION_ID", loaded_ids(spark, table_dir)) if batches else raw_credit
    new = L.load_transactions(rows, customers, branches).table
    spread = TB.spread_partitions(new, ["year_month"], ["cust_cc_no"])
    TB.write_once(spread, f"{table_dir}/batch={batch}", partition_by=["year_month"])
    loaded_ids(spark, table_dir)  # writes the new batch's record
    return batch


def loaded_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """The set of transaction ids in a batch-appended table, from the record
    kept beside each batch. Where a run stopped before it wrote the record of
    its batch, the record is written now."""
    schema = ", ".join(f"{c} {t}" for c, t in TRANSACTION_COLUMNS)
    records = [TB.write_once(id_sets.id_set(spark.read.schema(schema).parquet(path), "transaction_id"),
                             f"{table_dir}/loaded_ids/batch={batch}")
               for batch, path in committed_batches(spark, table_dir).items()]
    return id_sets.union(spark.read.schema(id_sets.SCHEMA).parquet(*records))


def already_loaded_ids(spark: SparkSession, raw_dir: str, cutoff: str = "2021-07-01 00:00:00Z",
                       table_dir: str | None = None) -> DataFrame:
    """Load the rows received before ``cutoff``, then take all later rows as a
    new batch: which of its ids are loaded already, and how many of its rows
    have them. The answer comes from the stored record of loaded ids; the
    transactions table is not read for it."""
    w = Warehouse.from_raw(spark, raw_dir)
    table = table_dir or _scratch(spark, "transactions")
    raw, limit = w.raw("raw_credit"), F.lit(cutoff).cast("timestamp")
    append_new_transactions(spark, raw.where(F.col("RECEIVED_AT") < limit), w.customers, w.branches, table)
    batch = (raw.where(F.col("RECEIVED_AT") >= limit).groupBy(F.col("TRANSACTION_ID").alias("transaction_id"))
             .agg(F.count(F.lit(1)).alias("batch_rows")))
    return id_sets.within(batch, "transaction_id", loaded_ids(spark, table))


def rerun_skip_existing(spark: SparkSession, raw_dir: str, cutoff: str = "2021-07-01 00:00:00Z",
                        table_dir: str | None = None) -> DataFrame:
    """Load the rows received before ``cutoff``, then run again over all
    rows: the second run appends only ids not yet loaded. Returns the table
    after the second run."""
    w = Warehouse.from_raw(spark, raw_dir)
    table = table_dir or _scratch(spark, "transactions")
    raw = w.raw("raw_credit")
    first = raw.where(F.col("RECEIVED_AT") < F.lit(cutoff).cast("timestamp"))
    append_new_transactions(spark, first, w.customers, w.branches, table)
    append_new_transactions(spark, raw, w.customers, w.branches, table)
    return read_batches(spark, table).select(*[c for c, _ in TRANSACTION_COLUMNS])


# ------------------------------------------------- releasing held rows

def _held(spark: SparkSession, quarantine_dir: str, before: int) -> DataFrame:
    """The quarantine as the last batch below ``before`` left it."""
    versions = [path for batch, path in TB.committed_folders(spark, quarantine_dir, "batch").items() if batch < before]
    return spark.read.schema(_HELD).parquet(versions[-1])


_HELD = StructType([*RAW_CREDIT.fields, StructField("reason", StringType())])


def load_with_quarantine(spark: SparkSession, raw_credit: DataFrame, customers: DataFrame, branches: DataFrame,
                         target_dir: str) -> None:
    """Start a batch-appended transactions table and its quarantine beneath
    ``target_dir``; what an earlier run has committed stays."""
    checked = TB.write_once(L.classify_transactions(raw_credit, customers, branches), f"{target_dir}/checked/batch=1")
    load = L.transactions_from_classified(spark.read.parquet(checked))
    TB.write_once(TB.spread_partitions(load.table, ["year_month"], ["cust_cc_no"]),
                  f"{target_dir}/transactions/batch=1", partition_by=["year_month"])
    TB.write_once(load.quarantine, f"{target_dir}/quarantine/batch=1")


def release_held(spark: SparkSession, customers: DataFrame, branches: DataFrame, target_dir: str) -> int:
    """Check the quarantined transactions again and append those that pass.
    Returns the batch number written.

    The released rows are committed first. What stays held is then told from
    the ids in that batch, so a run that stopped in between goes on with the
    same batch and neither loses nor repeats a row, even if more customers
    have arrived since. Loaded rows are never rewritten."""
    batch = max(TB.committed_folders(spark, f"{target_dir}/quarantine", "batch")) + 1
    held = _held(spark, f"{target_dir}/quarantine", batch).drop("reason")
    checked = L.classify_transactions(held, customers, branches).alias("checked")
    passing = L.transactions_from_classified(checked).table
    released = TB.write_once(TB.spread_partitions(passing, ["year_month"], ["cust_cc_no"]),
                             f"{target_dir}/transactions/batch={batch}", partition_by=["year_month"])
    ids = spark.read.schema("transaction_id bigint").parquet(released).selectExpr("transaction_id AS _released")
    # A row that passes only now, after a stop, is released by the next run.
    still = (checked.join(ids, F.expr("TRANSACTION_ID = _released"), "left_anti")
             .select(*[f.name for f in RAW_CREDIT.fields], F.coalesce("reason", F.lit(L.ORPHAN_CUSTOMER)).alias("reason")))
    TB.write_once(still, f"{target_dir}/quarantine/batch={batch}")
    return batch


def release_quarantine(spark: SparkSession, raw_dir: str, cutoff: str = "2020-07-01 00:00:00Z",
                       target_dir: str | None = None) -> DataFrame:
    """Load all transactions against the customers updated before ``cutoff``,
    then release the held ones that the whole customer feed lets pass.
    Returns the released rows."""
    w = Warehouse.from_raw(spark, raw_dir)
    target = target_dir or _scratch(spark, "release")
    early = w.raw("raw_customer").where(F.expr(S.parse_instant("LAST_UPDATED")) < F.lit(cutoff).cast("timestamp"))
    load_with_quarantine(spark, w.raw("raw_credit"), L.load_customers(early).table, w.branches, target)
    release_held(spark, w.customers, w.branches, target)
    return read_batches(spark, f"{target}/transactions", above=1)
