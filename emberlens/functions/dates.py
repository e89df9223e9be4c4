"""Date parsing that gives the same answer under every session setting.

Spark's own parsers depend on `spark.sql.legacy.timeParserPolicy` and ANSI mode.
These helpers match the text with one regular expression first.  Under Spark's
default parsing rules they then use `try_to_date`; under the legacy rules they
split the text into integer parts and build the date with
`try_make_timestamp_ntz`.  Either way impossible dates such as 2/30/14 give NULL
and no time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/two-digit year, one or two digits for month and day.
MONTH_DAY_YEAR2 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"

# ISO date, optionally followed by a time of day (and a zone).
ISO_DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def _date_of(year: Column, month: Column, day: Column) -> Column:
    """The date of integer parts, NULL when they name no real day (such as 2/30)."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def _default_parser() -> bool:
    """True when the active session parses datetimes with Spark's default (non-legacy) rules.

    Under those rules `try_to_date(text, "M/d/yy")` reads two-digit years as 20yy
    and rejects impossible days, which is what the parsers here promise, and it is
    about twice as fast as building the date from its parts.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.legacy.timeParserPolicy", "CORRECTED").upper() == "CORRECTED"


def parse_month_day_year(text: Column | str, century: int = 2000) -> Column:
    """`M/d/yy` text as a date, years meaning `century + yy`; anything else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    if century == 2000 and _default_parser():
        return F.when(c.rlike(MONTH_DAY_YEAR2), F.try_to_date(c, "M/d/yy"))
    parts = F.split(c, "/")
    year = F.lit(century) + F.get(parts, 2).try_cast("int")
    return F.when(
        c.rlike(MONTH_DAY_YEAR2),
        _date_of(year, F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")),
    )


def year_suffix_possible(text: Column | str, lo: int, hi: int) -> Column | None:
    """A cheap necessary test that `M/d/yy` text can name a year in [lo, hi].

    Checked before the full parse, it lets most out-of-range lines skip it.  None
    when the range is too wide for the two-digit suffix to say anything.
    """
    if hi - lo >= 99:
        return None
    c = F.col(text) if isinstance(text, str) else text
    return F.substring_index(c, "/", -1).isin([f"{y % 100:02d}" for y in range(lo, hi + 1)])


def parse_iso_date(text: Column | str) -> Column:
    """`yyyy-MM-dd` text, with any time of day ignored, as a date; anything else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring(c, 1, 10)
    if _default_parser():
        return F.when(c.rlike(ISO_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))
    parts = F.split(head, "-")
    return F.when(
        c.rlike(ISO_DATE_PREFIX),
        _date_of(F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int"), F.get(parts, 2).try_cast("int")),
    )


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(date: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on the date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.unix_date(c).cast("long") * F.lit(86_400_000_000)
