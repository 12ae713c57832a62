"""Column expressions shared by the readers and operators."""

from hourcast.functions.timefmt import (
    WALL_TIME_FORMAT,
    format_wall_time,
    hour_floor,
    is_blank,
    parse_wall_time,
    plus_hours,
    strip_space,
)

__all__ = [
    "WALL_TIME_FORMAT",
    "format_wall_time",
    "hour_floor",
    "is_blank",
    "parse_wall_time",
    "plus_hours",
    "strip_space",
]
