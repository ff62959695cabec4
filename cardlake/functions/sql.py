"""The cleansing and parsing rules as Spark SQL expression text.

Each builder takes the SQL text of its input column(s) and returns SQL
text, so a whole projection is handed to Spark as one ``selectExpr`` and
analysed once. The Column-returning wrappers in the sibling modules are
``F.expr`` over these.
"""

from __future__ import annotations

DEFAULT_ZIP = 99999

# White space at either end of a text: spaces, tabs, line breaks.
_EDGE_SPACE = r"r'^\s+|\s+$'"


def q(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def strip_spaces(c: str) -> str:
    return f"trim({c})"


def strip_white_space(c: str) -> str:
    return f"regexp_replace({c}, {_EDGE_SPACE}, '')"


def guard_zip(c: str, default: int = DEFAULT_ZIP) -> str:
    t = f"CAST({c} AS STRING)"
    return f"CASE WHEN {t} IS NULL OR length({t}) <> 5 THEN '{default}' ELSE {t} END"


def fill_zip(c: str, default: int = DEFAULT_ZIP) -> str:
    return f"coalesce(CAST({c} AS STRING), '{default}')"


def pad_zip(c: str, default: int = DEFAULT_ZIP) -> str:
    t = f"CAST({c} AS STRING)"
    return (f"CASE WHEN {c} BETWEEN 1000 AND 9999 THEN lpad({t}, 5, '0') "
            f"WHEN {c} BETWEEN 10000 AND 99999 THEN {t} ELSE '{default}' END")


def format_phone(c: str) -> str:
    t = f"CAST({c} AS STRING)"
    return (f"concat('(', substring({t}, 1, 3), ')', substring({t}, 4, 3), '-', "
            f"substring({t}, 7, 4))")


def format_customer_phone(c: str) -> str:
    return format_phone(f"lpad(CAST({c} AS STRING), 10, 'X')")


def title_case(c: str) -> str:
    return f"initcap(trim({c}))"


def lower_name(c: str) -> str:
    return f"lower(trim({c}))"


def street_address(street: str, apt: str) -> str:
    return f"concat_ws(', ', trim({street}), trim({apt}))"


def parse_instant(c: str) -> str:
    return f"try_to_timestamp({c})"


def day_key(year: str, month: str, day: str) -> str:
    return (f"concat(lpad(CAST({year} AS STRING), 4, '0'), lpad(CAST({month} AS STRING), 2, '0'), "
            f"lpad(CAST({day} AS STRING), 2, '0'))")


def real_date(timeid: str) -> str:
    return f"try_to_date({timeid}, 'yyyyMMdd')"


def year_month_of(timeid: str, year: str, month: str) -> str:
    return (f"CASE WHEN {real_date(timeid)} IS NOT NULL "
            f"THEN try_cast({year} * 100 + {month} AS INT) END")


def day_key_of_date(d: str) -> str:
    return f"date_format({d}, 'yyyyMMdd')"


def parse_typed_date(text: str) -> str:
    t = strip_white_space(text)
    return (f"CASE WHEN {t} RLIKE r'^[0-9]{{4}}\\s+[0-9]{{2}}\\s+[0-9]{{2}}$' "
            f"THEN try_to_date(regexp_replace({t}, r'\\s+', ' '), 'yyyy MM dd') END")


def canonical_type(c: str) -> str:
    t = f"trim({c})"
    return f"concat(upper(substring({t}, 1, 1)), lower(substring({t}, 2)))"


def digits_of_width(c: str, width: int) -> str:
    return f"({strip_white_space(c)} RLIKE '^[0-9]{{{width}}}$')"


def equals_ignore_case(c: str, value: str) -> str:
    v = value.lower().replace("'", "\\'")
    return f"(lower({c}) = '{v}')"
