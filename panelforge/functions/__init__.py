"""Column functions for series keys, tickers, dates, values and file paths.

Every function maps columns to a column with built-in Spark expressions, so they
stay inside whole-stage code generation and need no Python at run time.
"""

from panelforge.functions.dates import format_date, parse_date, utc_date
from panelforge.functions.keys import (
    expression_parts,
    format_expression,
    key_from_file_name,
    split_ticker,
    wide_file_path,
    flat_file_path,
    file_name_of,
    page_file_keys,
    page_file_path,
    normalize_slashes,
)
from panelforge.functions.values import nan_to_null

__all__ = [
    "format_date",
    "parse_date",
    "utc_date",
    "expression_parts",
    "format_expression",
    "key_from_file_name",
    "split_ticker",
    "wide_file_path",
    "flat_file_path",
    "file_name_of",
    "page_file_keys",
    "page_file_path",
    "normalize_slashes",
    "nan_to_null",
]
