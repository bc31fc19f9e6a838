"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path. It fits that host and all its subdomains
when the URL's path starts with the rule's path, and the longest rule wins.
Each URL is expanded into its host suffixes crossed with its path folders;
each rule is filed under its own host and folder. Both sides meet on the
first 4 bytes of SHA-256, and a pair counts only if the whole digest of the
rule equals that of the URL's own host suffix and path start.

The host runs from after the first ``://`` to ``/``, ``?``, ``#`` or the end,
A-Z lower-cased; the path runs on to ``?``, ``#`` or the end. A null URL or
one without ``://`` has neither and fits no rule. Rows that repeat are
judged once and returned as often as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.llm.exact_dedup import normalised

#: Host, path prefix and verdict.
RULE_SCHEMA = "host string, path string, verdict string"


def host_of(url: Column) -> Column:
    return normalised(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def _folder(path: Column) -> Column:
    """``path`` up to and including its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has the columns of :data:`RULE_SCHEMA`. ``rule`` is the winning
    rule's host and path, or null where none fits; such URLs get ``default``.
    Rules of equal length are ranked by host length, then block before allow.
    """
    filed = rules.select(
        F.substring(_digest(F.col("host"), _folder(F.col("path"))), 1, 8).alias("short"),
        _digest(F.col("host"), F.col("path")).alias("full"),
        F.length("path").alias("path_length"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            "verdict",
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
    )
    deepest = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))
    ).first()
    labels_most, folders_most = (deepest[0] or 1), (deepest[1] or 1)

    urls = (
        pages.groupBy(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    )
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(labels_most))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(folders), F.lit(folders_most))),
        lambda n: F.when(n == 1, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.lit("/"))
        ),
    )
    expressions = urls.withColumn("suffix", F.explode(hosts)).withColumn("prefix", F.explode(paths))
    matched = expressions.withColumn("short", F.substring(_digest(F.col("suffix"), F.col("prefix")), 1, 8)).join(
        filed, "short", "left"
    )
    start = F.expr("substring(path, 1, path_length)")
    fits = (F.length(start) == F.col("path_length")) & (_digest(F.col("suffix"), start) == F.col("full"))
    judged = matched.groupBy("id", "url", "host", "path", "copies").agg(
        F.max(F.when(fits & F.col("url").contains("://"), F.col("found"))).alias("found")
    )
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
