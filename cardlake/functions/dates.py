"""Day keys and typed dates, as Column expressions over column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions import sql as S


def day_key(year: str, month: str, day: str) -> Column:
    """'yyyyMMdd' from year, month and day zero-padded to 4, 2 and 2 digits.

    There is no calendar check ('20180431' stays); any NULL part gives NULL."""
    return F.expr(S.day_key(year, month, day))


def real_date(timeid: str) -> Column:
    """The calendar date of a day key, NULL when it names no real date."""
    return F.expr(S.real_date(timeid))


def year_month_of(timeid: str, year: str, month: str) -> Column:
    """year * 100 + month when the day key is a real date, else NULL."""
    return F.expr(S.year_month_of(timeid, year, month))


def day_key_of_date(d: str) -> Column:
    """'yyyyMMdd' text of a date."""
    return F.expr(S.day_key_of_date(d))


def parse_typed_date(text: str) -> Column:
    """A date typed as year, month and day separated by white space.

    The text is stripped and split on runs of white space; it is valid when
    it has exactly three parts of 4, 2 and 2 ASCII digits forming a real
    Gregorian date. Invalid text gives NULL."""
    return F.expr(S.parse_typed_date(text))
