"""Strict parsing of publication times and calendar dates.

The news API gives ``publishedAt`` as text. Only the exact ISO 8601 form
``YYYY-MM-DDThh:mm:ss[.fraction](Z|+hh:mm|-hh:mm)`` is accepted; anything
else (and any impossible calendar value) parses to null instead of failing
the job.
"""

from pyspark.sql import Column, functions as F

_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """UTC instant of an exact ISO 8601 timestamp with offset, else null.

    A fraction longer than six digits is cut to microseconds. The shape is
    checked by one regex; the calendar, clock and offset ranges by the
    parser, which gives null instead of failing.
    """
    c = _col(text)
    micros = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")
    parsed = F.try_to_timestamp(micros, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(c.rlike(_INSTANT), parsed)


def utc_day(instant) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    micros_per_day = F.lit(86_400_000_000)
    micros = F.unix_micros(_col(instant))
    whole_days = (micros - F.pmod(micros, micros_per_day)).cast("decimal(20,0)") / micros_per_day
    return F.date_from_unix_date(whole_days.cast("int"))


def parse_calendar_date(text) -> Column:
    """Date of exact ``YYYY-MM-DD`` text naming a real calendar day, else null."""
    c = _col(text)
    return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))
