"""Text rules: canonical categories, typed identifiers, case-insensitive tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions import sql as S


def canonical_type(c: str) -> Column:
    """Transaction category as reports group it: the type text trimmed of
    spaces, first letter upper case, the rest lower case. NULL stays NULL."""
    return F.expr(S.canonical_type(c))


def strip_white_space(c: str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.expr(S.strip_white_space(c))


def digits_of_width(c: str, width: int) -> Column:
    """True when the text, stripped of white space, is exactly ``width``
    ASCII digits; signs, inner blanks, dashes and letters fail. NULL gives
    NULL."""
    return F.expr(S.digits_of_width(c, width))


def equals_ignore_case(c: str, value: str) -> Column:
    """Case-insensitive comparison with a constant."""
    return F.expr(S.equals_ignore_case(c, value))
