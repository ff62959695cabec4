"""Cleansing loads from raw records into the four warehouse tables.

Each loader returns a :class:`LoadResult`: the warehouse table (exact
columns and types), the quarantine (rejected raw rows with the first reason
that applies), and the CSV export projection. Everything is lazy; the
callers decide what to write. All three come from the raw rows with their
repeated keys resolved. A caller that needs more than one of them passes
``settle``, which is given these resolved rows and returns them, for example
written and read again, so that they are computed once.

Shuffles per load:

* branches, customers: one hash shuffle on the key (window per key).
* transactions: one hash shuffle on TRANSACTION_ID (redelivery window), one
  salted shuffle on CUST_SSN (customer reference check); the branch check is
  a broadcast join while the branches table is small.
* loans: one hash shuffle on APPLICATION_ID.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import sql as S
from cardlake.functions.sql import q
from cardlake.operators.joins import salted_join
from cardlake.operators.versions import CONFLICT, KEEP, collapse_redeliveries, latest_versions
from cardlake.schemas import (
    BRANCH_COLUMNS,
    CUSTOMER_COLUMNS,
    LOAN_COLUMNS,
    RAW_BRANCH,
    RAW_CREDIT,
    RAW_CUSTOMER,
    TRANSACTION_COLUMNS,
)

CONFLICTING_KEY = "conflicting_key"
NULL_KEY = "null_key"
ORPHAN_CUSTOMER = "orphan_customer"
ORPHAN_BRANCH = "orphan_branch"
MISSING_KEY = "missing_key"

LOAN_FIELDS = [c for c, _ in LOAN_COLUMNS]


@dataclass
class LoadResult:
    """A loaded warehouse table, its quarantine, and its CSV projection."""

    table: DataFrame
    quarantine: DataFrame
    export: DataFrame
    detail: DataFrame | None = None


Settle = Callable[[DataFrame], DataFrame]


def _as_is(resolved: DataFrame) -> DataFrame:
    return resolved


def _typed(df: DataFrame, columns) -> DataFrame:
    return df.selectExpr(*[f"CAST({q(c)} AS {t}) AS {q(c)}" for c, t in columns])


def _export_text(columns) -> list[str]:
    return [f"CAST({q(c)} AS STRING) AS {q(c.upper())}" for c in columns]


# ---------------------------------------------------------------- branches

def load_branches(raw_branch: DataFrame, settle: Settle = _as_is) -> LoadResult:
    """One row per BRANCH_CODE, latest LAST_UPDATED winning.

    ZIP: NULL or not five characters of decimal text becomes '99999'. Phone:
    '(AAA)BBB-CCCC' from the raw text. Names, street, city and state are
    copied with their blanks. ``last_updated`` is the instant of the ISO text;
    the export keeps the source text."""
    raw_cols = [f.name for f in RAW_BRANCH.fields]
    nulls = raw_branch.where("BRANCH_CODE IS NULL")
    keyed = raw_branch.where("BRANCH_CODE IS NOT NULL").selectExpr(
        "*", f"{S.parse_instant('LAST_UPDATED')} AS _instant")
    flagged = settle(latest_versions(keyed, "BRANCH_CODE", "_instant", raw_cols))
    clean = flagged.where(KEEP).selectExpr(
        "try_cast(BRANCH_CODE AS INT) AS branch_code",
        "BRANCH_NAME AS branch_name",
        "BRANCH_STREET AS branch_street",
        "BRANCH_CITY AS branch_city",
        "BRANCH_STATE AS branch_state",
        f"{S.guard_zip('BRANCH_ZIP')} AS branch_zip",
        f"{S.format_phone('BRANCH_PHONE')} AS branch_phone",
        "_instant AS last_updated",
        "LAST_UPDATED AS _last_updated_text",
        "BRANCH_ZIP AS _raw_zip",
    )
    table = _typed(clean, BRANCH_COLUMNS)
    quarantine = _quarantine(flagged, nulls, raw_cols)
    export = clean.selectExpr(*_export_text([c for c, _ in BRANCH_COLUMNS if c != "last_updated"]),
                              "_last_updated_text AS LAST_UPDATED")
    return LoadResult(table, quarantine, export, clean)


def _quarantine(flagged: DataFrame, nulls: DataFrame, raw_cols) -> DataFrame:
    cols = [q(c) for c in raw_cols]
    return (flagged.where(CONFLICT).selectExpr(*cols, f"'{CONFLICTING_KEY}' AS reason")
            .unionByName(nulls.selectExpr(*cols, f"'{NULL_KEY}' AS reason")))


# --------------------------------------------------------------- customers

def load_customers(raw_customer: DataFrame, settle: Settle = _as_is) -> LoadResult:
    """One row per non-NULL SSN, latest LAST_UPDATED winning.

    Names are stripped of spaces and title-cased word by word (middle name
    lower-cased); the street address joins stripped street and apartment with
    ', '; the phone is X-padded to ten characters and formatted. NULL SSNs
    and SSNs whose latest rows differ are quarantined."""
    raw_cols = [f.name for f in RAW_CUSTOMER.fields]
    nulls = raw_customer.where("SSN IS NULL")
    keyed = raw_customer.where("SSN IS NOT NULL").selectExpr(
        "*", f"{S.parse_instant('LAST_UPDATED')} AS _instant")
    flagged = settle(latest_versions(keyed, "SSN", "_instant", raw_cols))
    clean = flagged.where(KEEP).selectExpr(
        "try_cast(SSN AS INT) AS ssn",
        f"{S.title_case('FIRST_NAME')} AS first_name",
        f"{S.lower_name('MIDDLE_NAME')} AS middle_name",
        f"{S.title_case('LAST_NAME')} AS last_name",
        "CREDIT_CARD_NO AS credit_card_no",
        f"{S.street_address('STREET_NAME', 'APT_NO')} AS full_street_address",
        "CUST_CITY AS cust_city",
        "CUST_STATE AS cust_state",
        "CUST_COUNTRY AS cust_country",
        "CUST_ZIP AS cust_zip",
        f"{S.format_customer_phone('CUST_PHONE')} AS cust_phone",
        "CUST_EMAIL AS cust_email",
        "_instant AS last_updated",
        "LAST_UPDATED AS _last_updated_text",
    )
    table = _typed(clean, CUSTOMER_COLUMNS)
    quarantine = _quarantine(flagged, nulls, raw_cols)
    export = clean.selectExpr(*_export_text([c for c, _ in CUSTOMER_COLUMNS if c != "last_updated"]),
                              "_last_updated_text AS LAST_UPDATED")
    return LoadResult(table, quarantine, export, clean)


# ------------------------------------------------------------ transactions

TIMEID_SQL = S.day_key("YEAR", "MONTH", "DAY")


def transaction_columns(raw: DataFrame) -> DataFrame:
    """Warehouse columns of raw transaction rows (no checks): day key from
    the zero-padded parts, ``year_month`` only for real dates, money as
    decimal(10,2)."""
    return raw.selectExpr(
        "CAST(TRANSACTION_ID AS BIGINT) AS transaction_id",
        "CREDIT_CARD_NO AS cust_cc_no",
        f"{TIMEID_SQL} AS timeid",
        "try_cast(CUST_SSN AS INT) AS cust_ssn",
        "try_cast(BRANCH_CODE AS INT) AS branch_code",
        "TRANSACTION_TYPE AS transaction_type",
        "try_cast(TRANSACTION_VALUE AS DECIMAL(10,2)) AS transaction_value",
        "CAST(RECEIVED_AT AS TIMESTAMP) AS received_at",
        f"{S.year_month_of(TIMEID_SQL, 'YEAR', 'MONTH')} AS year_month",
    )


def reference_flags(raw: DataFrame, customers: DataFrame, branches: DataFrame,
                    **salt_options) -> DataFrame:
    """Add ``_orphan_customer`` and ``_orphan_branch`` to raw transaction rows:
    a non-NULL CUST_SSN with no customer, a non-NULL BRANCH_CODE with no
    branch. NULL references are allowed.

    The customer check is a salted join (one customer may own a large share
    of the rows); the branch check is a plain join that Catalyst broadcasts
    while the branches table is small."""
    cols = [q(c) for c in raw.columns]
    cust_keys = customers.selectExpr("CAST(ssn AS BIGINT) AS _cust_key", "true AS _cust_found")
    branch_keys = branches.selectExpr("CAST(branch_code AS BIGINT) AS _branch_key",
                                      "true AS _branch_found")
    with_cust = salted_join(raw, cust_keys, "CUST_SSN", "_cust_key", "left", **salt_options)
    with_branch = with_cust.join(branch_keys, F.expr("BRANCH_CODE = _branch_key"), "left")
    return with_branch.selectExpr(
        *cols,
        "(CUST_SSN IS NOT NULL AND _cust_found IS NULL) AS _orphan_customer",
        "(BRANCH_CODE IS NOT NULL AND _branch_found IS NULL) AS _orphan_branch")


def classify_transactions(raw_credit: DataFrame, customers: DataFrame, branches: DataFrame,
                          **salt_options) -> DataFrame:
    """Every raw transaction row with ``reason`` (NULL when loadable) and
    ``_keep`` (the one row to load per id).

    Rows of an id differing only in RECEIVED_AT collapse to the earliest
    arrival; the first reason is conflicting_key, then orphan_customer, then
    orphan_branch."""
    raw_cols = [f.name for f in RAW_CREDIT.fields]
    compare = [c for c in raw_cols if c != "RECEIVED_AT"]
    flagged = collapse_redeliveries(raw_credit, "TRANSACTION_ID", "RECEIVED_AT", compare)
    checked = reference_flags(flagged, customers, branches, **salt_options)
    return checked.selectExpr(
        *[q(c) for c in raw_cols],
        f"CASE WHEN {CONFLICT} THEN '{CONFLICTING_KEY}' "
        f"WHEN _orphan_customer THEN '{ORPHAN_CUSTOMER}' "
        f"WHEN _orphan_branch THEN '{ORPHAN_BRANCH}' END AS reason",
        KEEP, "_orphan_customer", "_orphan_branch")


def load_transactions(raw_credit: DataFrame, customers: DataFrame, branches: DataFrame,
                      **salt_options) -> LoadResult:
    """One row per TRANSACTION_ID that passes the checks, with its day key,
    ``year_month`` partition value and decimal money."""
    classified = classify_transactions(raw_credit, customers, branches, **salt_options)
    return transactions_from_classified(classified)


EXPORTED_TRANSACTION_COLUMNS = ["transaction_id", "cust_cc_no", "timeid", "cust_ssn",
                                "branch_code", "transaction_type", "transaction_value"]


def transactions_from_classified(classified: DataFrame) -> LoadResult:
    """Split classified raw rows into the table, quarantine and export."""
    raw_cols = [q(f.name) for f in RAW_CREDIT.fields]
    table = transaction_columns(classified.where(f"reason IS NULL AND {KEEP}"))
    quarantine = classified.where("reason IS NOT NULL").selectExpr(*raw_cols, "reason")
    # decimal(10,2) as text is plain with two places: '12.30', '-4.05'.
    export = table.selectExpr(*_export_text(EXPORTED_TRANSACTION_COLUMNS))
    return LoadResult(table, quarantine, export)


def with_category(transactions: DataFrame) -> DataFrame:
    """Add ``category`` (canonical type) and ``day`` (real date or NULL)."""
    return transactions.selectExpr("*", f"{S.canonical_type('transaction_type')} AS category",
                                   f"{S.real_date('timeid')} AS day")


# ------------------------------------------------------------------- loans

# The body as the only element of an array: text before or after the body's
# own array then makes the whole invalid, and white space does not.
_PARSED_BODY = "from_json(concat('[', body, ']'), 'array<array<map<string,string>>>')"
_WELL_FORMED = f"coalesce(size({_PARSED_BODY}) = 1 AND forall({_PARSED_BODY}[0], o -> o IS NOT NULL), false)"


def _valid_pages(loan_feed: DataFrame) -> DataFrame:
    """Fetches whose status is 200 and whose body is a JSON array of
    objects, with the array parsed as ``_objects``, and as ``_typed`` with the
    values' own types."""
    return (loan_feed.where("http_status = 200")
                     .selectExpr("fetch_id", f"CASE WHEN {_WELL_FORMED} THEN {_PARSED_BODY}[0] END AS _objects",
                                 "from_json(body, 'array<map<string,variant>>') AS _typed")
                     .where("_objects IS NOT NULL"))


def usable_pages(loan_feed: DataFrame) -> DataFrame:
    """The fetches that yield applications, as fetched."""
    return loan_feed.where(f"http_status = 200 AND {_WELL_FORMED}")


def loan_feed_errors(loan_feed: DataFrame) -> DataFrame:
    """Fetches that yield no applications: 'http_status' when the status is
    not 200, else 'invalid_json' when the body is not a JSON array whose
    elements are all objects."""
    reason = (f"CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status' "
              f"WHEN NOT {_WELL_FORMED} "
              f"THEN 'invalid_json' END")
    return (loan_feed.selectExpr("fetch_id", "url", "http_status", f"{reason} AS reason")
                     .where("reason IS NOT NULL"))


def _field_ignoring_case(obj: str, name: str) -> str:
    """Value of the first key of ``obj`` equal to ``name`` ignoring case."""
    return f"get(filter(map_entries({obj}), e -> lower(e.key) = '{name.lower()}'), 0).value"


def loan_objects(loan_feed: DataFrame) -> DataFrame:
    """One row per application object inside the usable fetches: fetch_id,
    position, and the ten fields as sent (text), keys matched ignoring case.
    ``credit_is_text`` tells a quoted credit history from a JSON number."""
    objs = _valid_pages(loan_feed).selectExpr("fetch_id", "posexplode(arrays_zip(_objects, _typed)) AS (position, _both)")
    return objs.selectExpr("fetch_id", "position",
                           *[f"{_field_ignoring_case('_both._objects', c)} AS {c}" for c in LOAN_FIELDS],
                           f"coalesce(schema_of_variant({_field_ignoring_case('_both._typed', 'credit_history')}) = 'STRING', false) AS credit_is_text")


def load_loans(loan_feed: DataFrame, settle: Settle = _as_is, objects: DataFrame | None = None) -> LoadResult:
    """One row per distinct application_id from the usable loan pages.

    Objects repeated with equal content collapse; ids with differing content
    and objects without an id are quarantined. Values are kept as sent;
    ``credit_history`` is the integer of digit text or a JSON number.
    ``objects`` are those of :func:`loan_objects`, where they are at hand."""
    objs = loan_objects(loan_feed) if objects is None else objects
    keyless = objs.where("application_id IS NULL")
    keyed = objs.where("application_id IS NOT NULL")
    flagged = settle(collapse_redeliveries(keyed, "application_id", None, LOAN_FIELDS,
                                           tie_break=["fetch_id", "position"]))
    winners = flagged.where(KEEP).selectExpr(
        *[("CASE WHEN credit_history RLIKE if(credit_is_text, '^[0-9]+$', '^-?[0-9]+([.]0*)?$') THEN CAST(try_cast(credit_history AS DECIMAL(20,2)) AS INT) END "
           "AS credit_history") if c == "credit_history" else c for c in LOAN_FIELDS])
    table = _typed(winners, LOAN_COLUMNS)
    q_cols = ["fetch_id", "position", *LOAN_FIELDS]
    quarantine = (flagged.where(CONFLICT).selectExpr(*q_cols, f"'{CONFLICTING_KEY}' AS reason")
                  .unionByName(keyless.selectExpr(*q_cols, f"'{MISSING_KEY}' AS reason")))
    export = table.selectExpr(*_export_text(LOAN_FIELDS))
    return LoadResult(table, quarantine, export)
