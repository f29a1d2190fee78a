"""Observation values: NaN to null."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def nan_to_null(value: Column | str) -> Column:
    """NaN is a missing value here, as null is."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v), v)
