"""Time parsing and time-zone handling that does not depend on the session time zone.

Source systems deliver times as text in a known zone. Layers keep two forms:
an instant (``timestamp``) where the value is a point in time, and a wall-clock
time (``timestamp_ntz``) in a business zone where the value is shown to people.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Business zone that silver wall-clock twins are shown in.
DEFAULT_TARGET_ZONE = "Australia/Melbourne"

#: Open end of a version's validity.
END_OF_TIME = datetime(9999, 12, 31, 0, 0, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall(text: str | Column, pattern: str) -> Column:
    """Text in ``pattern`` as a zone-less wall time; NULL when it does not parse.

    ``to_timestamp_ntz`` raises on bad input under ANSI mode, so it only runs
    where the tolerant parser has accepted the text.
    """
    t = _col(text)
    return F.when(
        F.try_to_timestamp(t, F.lit(pattern)).isNotNull(),
        F.to_timestamp_ntz(t, F.lit(pattern)),
    )


def parse_utc_instant(text: str | Column, pattern: str) -> Column:
    """Text in ``pattern`` read as a UTC wall time, returned as an instant."""
    t = _col(text)
    return F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_date(text: str | Column, pattern: str) -> Column:
    """Text in ``pattern`` as a date; NULL when invalid."""
    return F.try_to_date(_col(text), pattern)


def shift_zone(wall: str | Column, from_zone: str, to_zone: str) -> Column:
    """Re-express a wall time of ``from_zone`` as the wall time of ``to_zone``."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), _col(wall))


def instant_text(instant: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant written as UTC wall-clock text."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(instant)), pattern)


def file_time(file_name: str | Column, regex: str = r"_(\d{14})", pattern: str = "yyyyMMddHHmmss") -> Column:
    """Extract time embedded in a file name (group 1 of ``regex``), as a UTC instant."""
    digits = F.regexp_extract(_col(file_name), regex, 1)
    return F.when(digits != "", parse_utc_instant(digits, pattern))


def year_month_of(instant: datetime) -> int:
    """Ingestion month ``yyyyMM`` of a run start, in UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    u = instant.astimezone(timezone.utc)
    return u.year * 100 + u.month


def utc_date(instant: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(instant)))


def utc_wall(instant: str | Column) -> Column:
    """An instant as zone-less UTC wall time."""
    return F.convert_timezone(None, F.lit("UTC"), _col(instant))


def wall_literal(value: datetime) -> Column:
    """A zone-less wall-time literal, independent of process and session zones."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
