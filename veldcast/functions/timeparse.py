"""Strict parsing of the time texts carried in the API arrays.

Hourly times, sunrise and sunset are ``YYYY-MM-DDTHH:MM``; daily times are
``YYYY-MM-DD``.  A regular expression fixes the shape (``try_cast`` alone
accepts ``2026-6-3``) and ``try_cast`` rejects impossible calendar values
such as ``2026-02-30``.  Readings are local wall time without a zone, so
they parse to ``timestamp_ntz`` and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_minute(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM`` text to ``timestamp_ntz``; NULL when malformed or NULL."""
    return F.when(text.rlike(MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """``YYYY-MM-DD`` text to ``date``; NULL when malformed or NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
