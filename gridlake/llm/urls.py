"""URL filter: host and path rules, matched by hashed expressions.

A rule names a host and the start of a path. Every URL is expanded into the
expressions that could match it (its host's suffixes joined to its path's
beginnings), and expressions meet rules in one equi-join on a short hash
prefix; the full digest then confirms the match.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def with_url_parts(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both empty without ``://``."""
    part = lambda group: F.coalesce(
        F.regexp_extract(F.col(url_col), r"^(?s).*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return df.withColumns({
        "host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase),
        "path": part(2)})


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all hosts below it, for paths that begin
    with the rule's path. The longest rule wins; of equally long ones, the one
    with the longer host, then ``block``. Without a rule, ``rule`` is null and
    the verdict is ``default``; this also holds for null and malformed URLs.
    Columns of ``urls`` with the added names are replaced. Each distinct URL is
    judged once, so a repeated one costs no more than its row.

    The driver collects one row per distinct pair of label count and path
    length among the rules, never rules or URLs.
    """
    hashed = rules.where("host is not null and verdict is not null").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.col("verdict").alias("rule_verdict"),
        F.length("host").alias("host_chars"), F.size(F.split("host", r"\.")).alias("labels"),
        F.length(F.coalesce("path", F.lit(""))).alias("chars"),
    ).withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    shapes = hashed.select("labels", "chars").distinct().collect()

    distinct = with_url_parts(urls.select(F.col(url_col).alias("_url")).where("_url is not null").distinct(), "_url")
    labels = F.split("host", r"\.")
    expressions = [
        F.when((F.size(labels) >= n) & (F.length("path") >= chars),
               F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, chars)))
        for n, chars in shapes]
    if not expressions:
        expressions = [F.lit(None).cast("string")]
    expanded = distinct.select("_url", F.explode(F.array(*expressions)).alias("expression")).where(
        "expression is not null").withColumn("full", F.sha2("expression", 256)).select(
        "_url", "full", F.substring("full", 1, PREFIX_DIGITS).alias("prefix"))
    best = expanded.join(hashed, "prefix").where("full = digest").groupBy("_url").agg(
        F.max(F.struct(F.length("rule"), "host_chars", F.col("rule_verdict") == "block", "rule", "rule_verdict")
              ).alias("_best"))
    judged = with_url_parts(urls, url_col)
    return judged.join(best, judged[url_col] == best["_url"], "left").withColumns({
        "rule": F.col("_best.rule"), "verdict": F.coalesce("_best.rule_verdict", F.lit(default)),
    }).drop("_url", "_best")
