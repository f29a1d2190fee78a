"""Date parsing and formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

COMPACT_DATE = r"^[0-9]{8}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: Column | str) -> Column:
    """A date from ``yyyyMMdd`` or ``yyyy-MM-dd`` text; null for other shapes or invalid days."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def format_date(d: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
