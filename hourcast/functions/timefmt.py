"""Wall-clock time handling.

Reading times are local wall-clock texts with no zone, ``yyyy-MM-dd HH:mm:ss``,
sometimes with ``T`` in place of the space or with padding.  They are parsed
into Spark ``timestamp`` values in the session time zone; run sessions in UTC so
that every wall-clock time exists and hour arithmetic never meets a DST jump.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# White space removed around texts: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# The only accepted shape: a date, a space or upper-case T, then a time.
_WALL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty text or one made only of white space."""
    return _col(c).rlike(r"^\s*$")


def parse_wall_time(c: Column | str) -> Column:
    """Parse a reading-time text strictly; null when the form or the date is invalid.

    The text is stripped, must have exactly the ``yyyy-MM-dd HH:mm:ss`` shape
    (``T`` allowed as separator), and must name a real date and time, so
    ``2024-02-30 10:00:00`` and hour 25 give null.  Never raises.
    """
    s = strip_space(c)
    # Once the shape is checked, Spark's own cast reads both separators and
    # returns null for dates or times that do not exist.
    return F.when(s.rlike(_WALL_TIME_SHAPE), s.try_cast("timestamp")).cast("timestamp")


def format_wall_time(c: Column | str, fmt: str = WALL_TIME_FORMAT) -> Column:
    """Write a timestamp back as wall-clock text."""
    return F.date_format(_col(c), fmt)


def hour_floor(c: Column | str) -> Column:
    """Truncate a timestamp to its hour."""
    return F.date_trunc("hour", _col(c)).cast("timestamp")


def plus_hours(c: Column | str, hours: Column | int) -> Column:
    """Shift a timestamp by a whole number of hours."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return (_col(c) + F.make_dt_interval(F.lit(0), n.cast("int"))).cast("timestamp")
