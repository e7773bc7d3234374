"""Allow and block web addresses by host and path rules, found through short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PREFIX_DIGITS = 8

#: Host, path and verdict of the site rules that the page crawl obeys.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def rule_table(spark: SparkSession, rules=SITE_RULES) -> DataFrame:
    """A rule list as a table of ``host``, ``path`` and ``verdict``."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules])))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def _before(text: Column, end: str, count: Column) -> Column:
    """``substring_index`` with a count that differs by row."""
    return F.call_function("substring_index", text, F.lit(end), count)


def _first_parts(text: Column, end: str, most: int) -> Column:
    """The pieces of ``text`` up to its first, second ... ``most``-th ``end``."""
    found = F.least(F.length(text) - F.length(F.replace(text, F.lit(end))), F.lit(most))
    return F.when(found > 0, F.transform(F.sequence(F.lit(1), found),
                                         lambda k: F.concat(_before(text, end, k), F.lit(end)))) \
        .otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the ``page_id`` of every page.

    A rule holds for its host and all subdomains when the page's path starts with the rule's
    path. The longest fitting rule wins; of equally long ones the longer host, then a block.
    Every address is expanded into its host suffixes and the parts of its path that end in
    ``/``; these meet the rules on a short hash prefix, and the full digest and the rest of the
    rule's path confirm a match. Each distinct address is judged once. Null addresses, those
    without ``://`` and those that no rule fits get ``otherwise`` and a null rule. Repeated pages
    keep a row each.
    """
    anchor = F.regexp_extract("path", r"(?s)^(.*/)", 1)
    digest = F.sha2(F.concat("host", anchor), 256)
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict") \
        .select(F.substring(digest, 1, _PREFIX_DIGITS).alias("short"), digest.alias("rule_digest"),
                F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    depth = rules.agg(F.max(F.length("rule_host") - F.length(F.replace("rule_host", F.lit(".")))),
                      F.max(F.length("rule_path") - F.length(F.replace("rule_path", F.lit("/"))))).first()
    labels, folders = (depth[0] or 0) + 1, depth[1] or 0

    host, path = url_parts(F.col("url"))
    urls = pages.select("url").where("url IS NOT NULL").distinct().select("url", host.alias("host"), path.alias("path"))
    count = F.least(F.length("host") - F.length(F.replace("host", F.lit("."))) + 1, F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), count), lambda k: _before(F.col("host"), ".", -k))
    prefixes = F.concat(F.array(F.lit("")), _first_parts(F.col("path"), "/", folders))
    met = urls.where("host <> ''").select("url", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes")) \
        .select("url", "path", "suffix", F.explode("prefixes").alias("prefix")) \
        .select("url", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")) \
        .withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS)).join(rules, "short") \
        .where("digest = rule_digest AND startswith(path, rule_path)")
    best = met.groupBy("url").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
        "verdict")).alias("best"))
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
