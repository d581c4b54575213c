"""Date parsing and calendar expressions.

Dates on the case forms are free text in three layouts.  Parsing goes through
a strict regular expression and ``try_make_timestamp_ntz``, so impossible
dates (``2019-02-30``, ``00/00/0000``) and junk (``SIN DATO``) become null
without depending on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveil.functions.text import _col, trim_all

_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_DMY_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
_ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _num(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def _ts(y, m, d, hh=None, mm=None, ss=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d, hh if hh is not None else zero, mm if mm is not None else zero,
        ss if ss is not None else zero,
    )


def parse_date_text(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD``, ``DD/MM/YYYY`` or ``YYYY-MM-DD HH:MM:SS``.

    Surrounding white space is ignored.  Anything else, or a value that does
    not name a real calendar date and time, gives null.  Returns
    ``timestamp_ntz``.  Once a layout matches, its fields sit at fixed
    positions, so they are read with ``substring`` rather than more
    regular expressions.
    """
    s = trim_all(_col(c))
    iso = _ts(_num(s, 1, 4), _num(s, 6, 2), _num(s, 9, 2))
    dmy = _ts(_num(s, 7, 4), _num(s, 4, 2), _num(s, 1, 2))
    sec = _num(s, 18, 2)
    isodt = F.when(sec < 60, _ts(_num(s, 1, 4), _num(s, 6, 2), _num(s, 9, 2),
                                 _num(s, 12, 2), _num(s, 15, 2), sec))
    return (
        F.when(s.rlike(_ISO_DATE), iso)
        .when(s.rlike(_DMY_DATE), dmy)
        .when(s.rlike(_ISO_DATETIME), isodt)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def days_between(end: str | Column, start: str | Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0 days; the reverse is -1.  ``datediff``
    would count midnights instead.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    day = F.lit(86_400_000_000)
    return ((micros - F.pmod(micros, day)) / day).cast("int")


def days_between_exact(end: str | Column, start: str | Column) -> Column:
    """Elapsed time in days as a double, with microsecond precision."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(86_400_000_000.0)


def period_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 on or before ``ts`` (timestamp_ntz)."""
    return F.date_trunc("week", _col(ts)).cast("timestamp_ntz")
