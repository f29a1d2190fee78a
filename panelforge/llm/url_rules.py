"""Allow and block lists of hosts and paths, applied to URLs.

A rule names a host and the start of a path. It holds for the host, for all its
subdomains and for every path that begins with the rule's path. The longest rule that
fits a URL decides.

Lists may hold millions of rules, so no URL is compared with every rule. A URL is
expanded into its host suffixes times its path prefixes, as far as rules of that depth exist.
The expansions are joined to the rules on the first digits of a SHA-256 digest, and the full
digest confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelforge.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 10  # hex digits of the digest that are joined on


def url_host(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _count(text: str, mark: str) -> Column:
    """How often a character occurs in a column."""
    return F.length(text) - F.length(F.translate(text, mark, ""))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Digests of ``rules(host, path, verdict)``; rows with a null are left out.

    Rules are looked up by their path up to its last slash, which every URL that they fit
    has among its own prefixes. Repeated rules count once; of two verdicts for the same
    host and path, the alphabetically last holds, so ``block`` wins over ``allow``.
    """
    return (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.substring(_digest(F.col("host"), F.regexp_extract("path", r"(?s)^.*/", 0)), 1, SHORT).alias("_short"),
            _digest(F.col("host"), F.col("path")).alias("_full"),
            F.length("path").alias("_reach"),
            _count("host", ".").alias("_labels"),
            _count("path", "/").alias("_slashes"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A null URL or one without ``://`` has an empty host and path. Where no rule fits,
    ``rule`` is null and ``verdict`` is ``default``. Among fitting rules of one length,
    that with the longer host wins. Rows keep their number and other columns; columns of
    ``pages`` with the four names above are replaced.
    """
    named = pages.withColumns({"host": F.coalesce(url_host(F.col(url)), F.lit("")), "path": F.coalesce(url_path(F.col(url)), F.lit(""))})
    named = named.drop("rule", "verdict")
    known = stored(prepare_rules(rules), "url-rules")
    depths = known.select("_labels", "_slashes").distinct().collect()  # hosts have at most 127 labels, and rules few slashes
    if not depths:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    own_depth = F.struct(_count("host", ".").alias("labels"), _count("path", "/").alias("slashes"))
    depth = F.array(*(F.struct(F.lit(d["_labels"]).alias("labels"), F.lit(d["_slashes"]).alias("slashes")) for d in depths))
    fitting = (
        named.select("host", "path", own_depth.alias("_own"))
        .withColumn("_depth", F.explode(F.filter(depth, lambda d: (d["labels"] <= F.col("_own.labels")) & (d["slashes"] <= F.col("_own.slashes")))))
        .withColumn("_suffix", F.expr("substring_index(host, '.', -1 - _depth.labels)"))
        .withColumn("_prefix", F.expr("if(_depth.slashes = 0, '', substring_index(path, '/', _depth.slashes) || '/')"))
        .withColumn("_short", F.substring(_digest(F.col("_suffix"), F.col("_prefix")), 1, SHORT))
        .join(known, "_short")
        .where(_digest(F.col("_suffix"), F.expr("substring(path, 1, _reach)")) == F.col("_full"))
    )
    judged = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("_suffix"))).alias("_won")
    )
    return (
        named.join(stored(judged, "url-verdicts"), ["host", "path"], "left")
        .withColumns({"rule": F.col("_won.rule"), "verdict": F.coalesce("_won.verdict", F.lit(default))})
        .drop("_won")
    )
