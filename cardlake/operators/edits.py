"""Customer edits from the service desk: rejecting unusable edits, applying
the last edit per column in bulk, and keeping a versioned (SCD type 2)
customer history.

Edits are one row per (customer, column, value). Applying them is a
partial aggregate per (ssn, column) followed by one join with the customers
table; the history is built with windows over the edits of one customer,
whose size is bounded by that customer's edits, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.schemas import EDITABLE_CUSTOMER_COLUMNS, TEXT_WIDTHS

CUSTOMER_FIELDS = [c.lower() for c in EDITABLE_CUSTOMER_COLUMNS]


def stripped_value(c="new_value") -> Column:
    """An edit's value without leading and trailing blanks."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def _width_of(column_name: Column) -> Column:
    widths = TEXT_WIDTHS["customers"]
    out = F.lit(None).cast("int")
    for name in EDITABLE_CUSTOMER_COLUMNS:
        out = F.when(column_name == F.lit(name), F.lit(widths[name.lower()])).otherwise(out)
    return out


def review_edits(edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Every edit with ``value`` (stripped) and ``reason`` (NULL when usable).

    Reasons, first applying: not_editable, unknown_customer, null_value,
    too_long, tied (another otherwise-usable edit of the same customer,
    column and instant with a different value)."""
    known = customers.select(F.col("ssn").cast("bigint").alias("_known"))
    e = (edits.join(known, F.col("ssn") == F.col("_known"), "left")
              .withColumn("value", stripped_value()))
    early = (F.when(~F.col("column_name").isin(*EDITABLE_CUSTOMER_COLUMNS)
                    | F.col("column_name").isNull(), F.lit("not_editable"))
              .when(F.col("_known").isNull(), F.lit("unknown_customer"))
              .when(F.col("new_value").isNull(), F.lit("null_value"))
              .when(F.length("value") > _width_of(F.col("column_name")), F.lit("too_long")))
    e = e.withColumn("_early", early)
    same = Window.partitionBy("ssn", "column_name", "edited_at")
    candidate = F.when(F.col("_early").isNull(), F.col("value"))
    lo = F.min(candidate).over(same)
    hi = F.max(candidate).over(same)
    tied = F.col("_early").isNull() & (lo != hi)
    return (e.withColumn("reason", F.when(tied, F.lit("tied")).otherwise(F.col("_early")))
             .drop("_known", "_early"))


def rejected_customer_edits(edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Edits that may not be applied, with the first reason."""
    return (review_edits(edits, customers).where(F.col("reason").isNotNull())
            .select("edit_id", "ssn", "column_name", "reason"))


def usable_edits(edits: DataFrame, customers: DataFrame) -> DataFrame:
    """Edits that may be applied: edit_id, ssn, column (warehouse name),
    value (stripped), edited_at."""
    return (review_edits(edits, customers).where(F.col("reason").isNull())
            .select("edit_id", F.col("ssn").cast("int").alias("ssn"),
                    F.lower("column_name").alias("column"), "value", "edited_at"))


def _changed(before: list[Column], after: list[Column]) -> Column:
    out = F.lit(False)
    for b, a in zip(before, after):
        out = out | ~b.eqNullSafe(a)
    return out


def apply_customer_edits(customers: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """The customers table after the usable edits: per customer and column
    the latest edit wins (ties by the larger edit_id); rows whose values
    change get ``last_updated = as_of``. Rows are neither added nor removed,
    and applying the same edits again changes nothing further."""
    usable = usable_edits(edits, customers)
    last = (usable.groupBy("ssn", "column")
            .agg(F.max_by("value", F.struct("edited_at", "edit_id")).alias("value")))
    changes = (last.groupBy(F.col("ssn").alias("_ssn"))
               .agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_m")))
    joined = customers.join(changes, F.col("ssn") == F.col("_ssn"), "left")
    new_vals = [F.when(F.col("_m").isNotNull() & F.map_contains_key("_m", c), F.col("_m")[c])
                 .otherwise(F.col(c)) for c in CUSTOMER_FIELDS]
    changed = _changed([F.col(c) for c in CUSTOMER_FIELDS], new_vals)
    stamp = F.when(changed, F.lit(as_of).cast("timestamp")).otherwise(F.col("last_updated"))
    return joined.select("ssn", *[v.alias(c) for v, c in zip(new_vals, CUSTOMER_FIELDS)],
                         stamp.alias("last_updated"))


def customer_history_scd2(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Versioned history: version 1 is the loaded row (valid from its
    ``last_updated``); every edit instant that changes a value starts a new
    version holding all current values. ``valid_to`` is the next version's
    start; the last version is current."""
    usable = usable_edits(edits, customers)
    # The value each column takes at each instant (larger edit_id last).
    at_instant = (usable.groupBy("ssn", "column", "edited_at")
                  .agg(F.max_by("value", "edit_id").alias("value")))
    edited = customers.join(usable.select("ssn").distinct(), "ssn", "left_semi")
    base = edited.select("ssn", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in CUSTOMER_FIELDS]),
        F.array(*[F.col(c) for c in CUSTOMER_FIELDS]))).alias("column", "base_value"))
    with_base = at_instant.join(base, ["ssn", "column"], "left")
    per_col = Window.partitionBy("ssn", "column").orderBy("edited_at")
    before = F.coalesce(F.lag("value").over(per_col), F.lit(None))
    first = F.row_number().over(per_col) == 1
    prior = F.when(first, F.col("base_value")).otherwise(before)
    flagged = with_base.withColumn("_changed", ~F.col("value").eqNullSafe(prior))
    instants = (flagged.groupBy("ssn", "edited_at")
                .agg(F.max(F.col("_changed").cast("int")).alias("_any"),
                     F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_m"))
                .where(F.col("_any") == 1))
    starts = instants.select("ssn", F.col("edited_at").alias("valid_from"), "_m")
    firsts = customers.select("ssn", F.col("last_updated").alias("valid_from"),
                              F.map_from_arrays(F.array(*[F.lit(c) for c in CUSTOMER_FIELDS]),
                                                F.array(*[F.col(c) for c in CUSTOMER_FIELDS])).alias("_m"),
                              F.lit(0).alias("_base"))
    rows = firsts.unionByName(starts.withColumn("_base", F.lit(1)))
    order = Window.partitionBy("ssn").orderBy("_base", "valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Carry each column forward: the base row holds real values (NULLs
    # included); edit instants hold only the columns they touched.
    cols = []
    for c in CUSTOMER_FIELDS:
        touched = F.when(F.map_contains_key("_m", c), F.struct(F.col("_base"), F.col("valid_from"), F.col("_m")[c].alias("v")))
        cols.append(F.max(touched).over(so_far)["v"].alias(c))
    versions = rows.select("ssn", "valid_from", F.row_number().over(order).alias("version"), *cols)
    nxt = Window.partitionBy("ssn").orderBy("version")
    return versions.select(
        "ssn", F.col("version").cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.lead("valid_from").over(nxt).isNull().alias("is_current"),
        *CUSTOMER_FIELDS)


def merge_history(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a freshly built history into a stored one: versions are keyed
    by (ssn, valid_from), fresh rows win, and version numbers, ``valid_to``
    and ``is_current`` are recomputed over the merged versions of each
    customer."""
    seen = fresh.select(F.col("ssn").alias("_ssn"), F.col("valid_from").alias("_from"))
    # NULL-safe: a loaded row without an update time still names its version.
    same = F.col("ssn").eqNullSafe(F.col("_ssn")) & F.col("valid_from").eqNullSafe(F.col("_from"))
    kept = existing.join(seen, same, "left_anti")
    # The loaded row comes first, even if it was updated later than an edit.
    loaded = (F.col("version") == 1).alias("_loaded")
    merged = fresh.select("ssn", "valid_from", loaded, *CUSTOMER_FIELDS).unionByName(
        kept.select("ssn", "valid_from", loaded, *CUSTOMER_FIELDS))
    order = Window.partitionBy("ssn").orderBy(F.desc("_loaded"), F.col("valid_from").asc_nulls_first())
    nxt = F.lead("valid_from").over(order)
    return merged.select(
        "ssn", F.row_number().over(order).cast("int").alias("version"), "valid_from",
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"), *CUSTOMER_FIELDS)
