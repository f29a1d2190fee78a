"""Series keys, tickers and file paths as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DEFAULT_GROUP = "MACRO"
# The four metrics a ticker is requested with by default.
DEFAULT_METRICS = ("value", "grading", "eop_lag", "mop_lag")

# A well-formed key: DB( then three non-empty parts without commas or parentheses, then ).
EXPRESSION_PATTERN = r"^DB\(([^,()]+),([^,()]+),([^,()]+)\)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_expression(ticker: Column | str, metric: Column | str, group: Column | str = DEFAULT_GROUP) -> Column:
    """``DB(<group>,<ticker>,<metric>)``; a null part gives a null key."""
    group_col = F.lit(group) if isinstance(group, str) else group
    return F.concat(F.lit("DB("), group_col, F.lit(","), _col(ticker), F.lit(","), _col(metric), F.lit(")"))


def expression_parts(expression: Column | str) -> tuple[Column, Column, Column]:
    """(group, ticker, metric) of a key; all three null when the key has another shape."""
    e = _col(expression)
    return tuple(F.nullif(F.regexp_extract(e, EXPRESSION_PATTERN, i), F.lit("")) for i in (1, 2, 3))


def split_ticker(ticker: Column | str) -> tuple[Column, Column]:
    """(cid, xcat) split at the first underscore; xcat is null without one."""
    parts = F.split(_col(ticker), "_", 2)
    return F.get(parts, 0), F.get(parts, 1)


def wide_file_path(xcat: Column | str, ticker: Column | str) -> Column:
    """Relative path of a ticker's wide file, ``<xcat>/<ticker>.csv``; null without xcat."""
    return F.concat(_col(xcat), F.lit("/"), _col(ticker), F.lit(".csv"))


def flat_file_path(expression: Column | str) -> Column:
    """Relative path of a per-expression file: the key itself plus ``.csv``."""
    return F.concat(_col(expression), F.lit(".csv"))


def normalize_slashes(path: Column | str) -> Column:
    """Turn every backslash of a path into a forward slash."""
    return F.replace(_col(path), F.lit("\\"), F.lit("/"))


def file_name_of(path: Column | str) -> Column:
    """Text after the last slash of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def key_from_file_name(file_name: Column | str) -> Column:
    """Ticker or expression from a file name: strip only a final ``.csv``."""
    return F.regexp_replace(_col(file_name), r"\.csv$", "")


def page_file_path(request_id: Column | str, page_ref: Column | str, group_id: Column | str, landed_at: Column | str, body: Column | str) -> Column:
    """Where a response page is saved: its keys are folders, escaped as in links.

    ``request=R/landed=<microseconds>/page=P/<checksum>.json``, with ``group=G`` before the
    file name of a catalogue page. The checksum tells apart pages that share all keys.
    """
    keys = [("request", _col(request_id)), ("landed", F.unix_micros(_col(landed_at)).cast("string")), ("page", _col(page_ref)), ("group", _col(group_id))]
    folders = [F.concat(F.lit(f"{name}="), F.url_encode(value)) for name, value in keys]
    return F.concat_ws("/", *folders, F.concat(F.lower(F.hex(F.xxhash64(_col(body)))), F.lit(".json")))


def page_file_keys(path: Column | str) -> dict[str, Column]:
    """``request_id, page_ref, group_id, landed_at`` from a path of :func:`page_file_path`."""

    def key(name: str) -> Column:
        pattern = f"(?:^|/){name}=([^/]*)/"
        return F.when(_col(path).rlike(pattern), F.url_decode(F.regexp_extract(_col(path), pattern, 1)))

    return {
        "request_id": key("request"),
        "page_ref": key("page"),
        "group_id": key("group"),
        "landed_at": F.timestamp_micros(key("landed").cast("bigint")),
    }
