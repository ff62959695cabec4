"""Cleansing rules for branch and customer records, as Column expressions.

Every rule is a pure projection, so a whole table is cleansed in one
``select`` with no shuffle and stays inside whole-stage code generation.
Arguments are column names (or SQL expression text).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions import sql as S

DEFAULT_ZIP = S.DEFAULT_ZIP


def strip_spaces(c: str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs are kept."""
    return F.expr(S.strip_spaces(c))


def guard_zip(c: str, default: int = DEFAULT_ZIP) -> Column:
    """Strict ZIP rule as text: NULL, or a number whose decimal text is not
    exactly five characters, becomes the default; otherwise the number."""
    return F.expr(S.guard_zip(c, default))


def fill_zip(c: str, default: int = DEFAULT_ZIP) -> Column:
    """Fill-only ZIP rule: NULL becomes the default, any number is kept."""
    return F.expr(S.fill_zip(c, default))


def pad_zip(c: str, default: int = DEFAULT_ZIP) -> Column:
    """Restore a ZIP that lost its leading zero: 1000-9999 gain one zero,
    five-digit numbers are kept, anything else becomes the default."""
    return F.expr(S.pad_zip(c, default))


def format_phone(c: str) -> Column:
    """'(AAA)BBB-CCCC' from characters 1-3, 4-6 and 7-10 of the text.

    Short text gives short pieces, longer text is cut, NULL stays NULL."""
    return F.expr(S.format_phone(c))


def format_customer_phone(c: str) -> Column:
    """Left-pad the number's text with 'X' to ten characters (longer text is
    cut to ten), then format as :func:`format_phone`."""
    return F.expr(S.format_customer_phone(c))


def title_case(c: str) -> Column:
    """Strip spaces, then upper-case the first letter of every
    space-separated word and lower-case the rest ('o'neil' -> 'O'neil',
    'anne-marie' -> 'Anne-marie')."""
    return F.expr(S.title_case(c))


def lower_name(c: str) -> Column:
    """Strip spaces and lower-case."""
    return F.expr(S.lower_name(c))


def street_address(street: str, apt: str) -> Column:
    """Stripped street and apartment joined by ', '; a NULL part is skipped
    and two NULLs give ''."""
    return F.expr(S.street_address(street, apt))


def parse_instant(c: str) -> Column:
    """The instant named by ISO-8601 text with an offset; unparseable text
    gives NULL."""
    return F.expr(S.parse_instant(c))
