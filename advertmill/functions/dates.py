"""Parse the date formats used by job boards and historical exports. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName
from advertmill.functions.text import WHITESPACE_CHARS

DAY_FIRST_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

_YEAR = "(?!0000)[0-9]{4}"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or null if it is invalid, regardless of the session's time parser policy."""
    return F.concat_ws("-", year, month, day).try_cast("date")


def leading_iso_date(text: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd date at the start of a string."""
    return F.regexp_extract(text, rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", 0).try_cast(
        "date"
    )


def day_first_date(text: ColumnOrName) -> Column:
    """Parse the date from a timestamp formatted exactly as dd/MM/yyyy HH:mm:ss."""
    pattern = rf"\A([0-9]{{2}})/([0-9]{{2}})/({_YEAR}) {_TIME_OF_DAY}\z"
    day, month, year = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return _try_make_date(year, month, day)


def parse_posted_date(text: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Parse an absolute posting date, or resolve a relative one against `seen_at`.

    '5m ago' and '30h ago' resolve to the date of `seen_at`, '3d ago' to three days earlier, and
    '1 Feb 2024' to that date. Other formats, such as '30d+ ago' or '2 days ago', return null.
    """
    text = F.lower(text)
    seen_date = F.to_date(seen_at)
    days_ago = F.regexp_extract(
        text, rf"(?<![0-9])([0-9]++)[{WHITESPACE_CHARS}]?d", 1
    ).try_cast("int")
    max_days_ago = F.datediff(seen_date, F.expr("DATE '0001-01-01'"))
    date_pattern = rf"\A([0-9]{{1,2}}) ([a-z]{{3}}) ({_YEAR})\z"
    day, month, year = (
        F.regexp_extract(text, date_pattern, group) for group in (1, 2, 3)
    )
    return (
        F.when(text.rlike("[hm] ago"), seen_date)
        .when(
            text.contains("d ago"),
            F.when(days_ago <= max_days_ago, F.date_sub(seen_date, days_ago)),
        )
        .otherwise(_try_make_date(year, F.find_in_set(month, F.lit(_MONTHS)), day))
    )


def month_key(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")
