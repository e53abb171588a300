"""Allowing and blocking web pages by rules on host and path.

Like the lookup of a browser's list of unsafe sites: a URL is expanded into every host suffix and
path prefix that a rule could consist of, the short hashes of these expressions are joined with
those of the rules, and the full digests confirm what the short ones propose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is not given."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judges ``pages`` ``(page_id, url)`` by ``rules`` ``(host, path, verdict)``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path. Of the
    rules that fit, the longest wins; of equal rules, the verdict that comes last in the alphabet.
    Where none fits, ``rule`` is null and ``verdict`` is ``default``. Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict`` for every row, repeated ones included; null URLs
    and URLs without ``://`` have an empty host and path.

    The driver reads which sizes the rules have: at most one row for each number of host labels
    and each length of path, however many rules there are.
    """
    labels = F.split("host", r"\.")
    rules = rules.select("verdict", F.concat("host", "path").alias("rule"), F.size(labels).alias("labels"),
                         F.length("path").alias("letters"), _digest(F.col("host"), F.col("path")).alias("digest"))
    sizes = [F.struct(F.lit(s.labels).alias("labels"), F.lit(s.letters).alias("letters"))
             for s in rules.select("labels", "letters").distinct().collect()]
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not sizes:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    expressions = (parts.select("host", "path").where("host <> ''").distinct()
                   .select("host", "path", labels.alias("names"), F.inline(F.array(*sizes)))
                   .where((F.size("names") >= F.col("labels")) & (F.length("path") >= F.col("letters")))
                   .select("host", "path", _digest(
                       F.array_join(F.slice("names", -F.col("labels"), F.col("labels")), "."),
                       F.left("path", F.col("letters"))).alias("full")))
    fitting = (expressions.withColumn("prefix", F.left("full", F.lit(8)))
               .join(rules.select("rule", "verdict", "digest", F.left("digest", F.lit(8)).alias("prefix")), "prefix")
               .where("full = digest")
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")))
    return parts.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
