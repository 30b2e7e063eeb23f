"""URL filters: judge URLs by allow and block rules on hosts and paths.

A rule is a host and the start of a path. Each URL is expanded into the
expressions that could be rules: host suffixes at label boundaries, each with
path prefixes. Only shapes (number of host labels, length of path) that occur
among the rules are expanded, so a URL yields as many expressions as the rule
list has shapes, however long it is. Expressions and rules meet in an equi-join
on the first four bytes of their SHA-256 digests; the full digests then confirm
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.text import column_ref

#: (host, start of path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, A-Z in lower case. Empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # a host holds no "/" and a path starts with one, so the pair reads back uniquely
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with digest, digest prefix and shape.

    Rows with a null are dropped. Of rules that repeat with both verdicts, the
    blocking one stays.
    """
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict")))
    digest = _digest(F.col("host"), F.col("path"))
    return rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_chars"),
        digest.alias("rule_digest"), F.substring(digest, 1, 8).alias("short"),
        F.struct(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).alias("shape"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: list[str] | None = None,
               default: str = "allow") -> DataFrame:
    """``keep`` columns of each row with host, path, rule and verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's path. Among fitting rules the longest wins, then the one with the
    longer host. Where none fits, ``rule`` is null and ``default`` the verdict.
    Rows are judged by their URL alone: null URLs, null or repeated ids and
    repeated rows all keep their row. Kept columns called like a result are
    dropped in its favour.
    """
    results = ("host", "path", "rule", "verdict")
    columns = [c for c in (pages.columns if keep is None else keep) if c not in results]
    ready = prepare_rules(rules)
    # distinct (label count, path length) pairs: small numbers, however many rules there are
    shapes = [r["shape"] for r in ready.select("shape").distinct().collect()]

    urls = pages.select(*[column_ref(c).alias(c) for c in columns],
                        host_of(column_ref(url)).alias("host"), path_of(column_ref(url)).alias("path"))
    if not shapes:
        return urls.select(*columns, "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))
    host, path = F.col("host"), F.col("path")
    fits = lambda s: (_labels(host) >= s["labels"]) & (F.length(path) >= s["chars"])
    expressions = F.array_compact(F.array(*[
        F.when(fits(s), _digest(F.substring_index(host, ".", -s["labels"]), F.substring(path, 1, s["chars"])))
        for s in shapes]))
    # distinct URLs are matched once, so a page that repeats a million times costs one lookup
    asked = urls.select("host", "path").where("host <> ''").distinct()
    hits = (asked.select("host", "path", F.explode(expressions).alias("digest"))
            .withColumn("short", F.substring("digest", 1, 8))
            .join(ready, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("chars"), "host_chars", "verdict", "rule")).alias("best")))
    return urls.join(hits, ["host", "path"], "left").select(
        *columns, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the standing rules on every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, keep=["page_id"])
