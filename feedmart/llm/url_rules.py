"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path.  It fits a URL when the URL's host is the rule's host
or one of its subdomains and the URL's path starts with the rule's path.  Each distinct
(host, path) is expanded into the expressions that could equal a rule, these meet the
rules in an equi-join on the first digits of their SHA-256, and the full digest then
confirms the match.  The longest fitting rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.lookup import checked_broadcast

SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    authority = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(authority, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a path."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _digests(host: Column, path: Column) -> list[Column]:
    digest = F.sha2(F.concat(host, path), 256)
    return [digest.alias("digest"), F.substring(digest, 1, SHORT_DIGITS).alias("short")]


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``; the path is
    empty or starts with ``/``.  Rules without a host fit nothing, and of two verdicts on
    the same host and path ``block`` holds.  ``rule`` is null and ``verdict`` is ``default``
    where no rule fits, which includes null URLs and URLs without ``://`` (host and path
    are empty for both).  Repeated rows are judged alike; other columns are ignored.
    """
    parsed = pages.select(
        F.col(id_column),
        F.coalesce(url_host(F.col(url_column)), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(url_column)), F.lit("")).alias("path"),
    )
    rules = rules.select("verdict", "host", F.coalesce("path", F.lit("")).alias("path")).where("host != ''")
    # Only host and path lengths that some rule has can match, so only those are expanded.
    shapes = rules.select(
        (F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"),
        F.length("path").alias("chars"),
    )
    lengths = shapes.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("chars"))).first()
    label_counts, path_lengths = (F.array(*[F.lit(n) for n in found]).cast("array<int>") for found in lengths)

    distinct = parsed.select("host", "path").where("host != ''").distinct()
    expanded = (
        distinct.withColumn("labels", F.size(F.split("host", r"\.")))
        .withColumn("n", F.explode(F.filter(label_counts, lambda n: n <= F.col("labels"))))
        .withColumn("suffix", F.expr("substring_index(host, '.', -n)"))
        .withColumn("chars", F.explode(F.filter(path_lengths, lambda n: n <= F.length("path"))))
        .select("host", "path", *_digests(F.col("suffix"), F.expr("substring(path, 1, chars)")))
    )
    keyed_rules = checked_broadcast(
        rules.select(
            "verdict", F.concat("host", "path").alias("rule"), *_digests(F.col("host"), F.col("path"))
        ).withColumnsRenamed({"digest": "rule_digest", "short": "rule_short"})
    )
    fits = expanded.join(keyed_rules, (F.col("short") == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest")))
    rank = F.struct(F.length("rule"), (F.col("verdict") == "block"), F.col("rule"), F.col("verdict"))
    decided = fits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    decided = decided.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return parsed.join(decided, ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
