"""Typing of text fields as they arrive in the feed files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time text: a space or a T between date and time, optional fraction.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Batch time carried in a file name: YYYY_MM_DD_HHMMSS (the first such group).
BATCH_TIME_REWRITE = r"^.*?(\d{4})_(\d{2})_(\d{2})_(\d{2})(\d{2})(\d{2}).*$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def iso_datetime(c) -> Column:
    """Zone-free timestamp from ISO date-time text; NULL for any other text.

    The cast rejects impossible calendar times (Feb 30, hour 99), so they are
    NULL too. Callers tell "empty" from "unreadable" with ``unreadable_time``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def unreadable_time(c) -> Column:
    """True where a time field holds text that is not a readable date-time."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & iso_datetime(c).isNull()


def whole_price(c) -> Column:
    """Whole-unit price from numeric text, rounded half away from zero.

    Text such as ``n/a`` or ``1,250`` gives NULL; the row itself is kept.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,0)"))


def batch_time_from_name(c) -> Column:
    """The first ``YYYY_MM_DD_HHMMSS`` group of a file name as a zone-free time.

    NULL when the name has no such group or it is not a real calendar time.
    One regular-expression rewrite per row turns the group into ISO text
    (a name without a group stays as it is and fails the cast); the session
    time zone plays no part.
    """
    iso = F.regexp_replace(_col(c), BATCH_TIME_REWRITE, "$1-$2-$3 $4:$5:$6")
    return iso.try_cast("timestamp_ntz")


def ntz(value) -> Column:
    """A zone-free timestamp literal from a naive datetime, text or Column.

    A Python datetime is passed as text, so neither the Python process zone
    nor the session zone shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
