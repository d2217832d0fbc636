"""Allow and block urls by host and path rules.

Each url is expanded into expressions: every suffix of its host joined with the start
of its path. Expressions meet the rules in an equi-join on a short prefix of their
SHA-256 digest; the full digest then confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclens.session import broadcast_if_small

RULE_SCHEMA = "host string, path string, verdict string"
#: Hex digits of a digest that form the join key.
PREFIX_DIGITS = 8
RULE_BYTES = 200


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The input's rows with columns host, path, rule and verdict.

    ``rules`` has the columns of ``RULE_SCHEMA``. A rule fits its host and all subdomains
    if the url's path starts with the rule's path. Of several fitting rules the one with
    the longest host wins, then the longest path, then ``block``. Without one, rule is null
    and the verdict is ``default``. Urls that are null or have no ``://`` get an empty host
    and path, which no rule fits. Repeated rows are judged one by one; input columns named
    like the new ones are replaced.
    """
    rules = (rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
                  .filter("host <> ''").distinct())
    size = rules.agg(F.count(F.lit(1)), F.collect_set(F.length("path")), F.max(F.size(F.split("host", r"\.")))).first()
    # Only path starts as long as some rule's path can match; their number is bounded by a url's length.
    lengths = F.array(*[F.lit(n) for n in sorted(size[1])]) if size[1] else F.array().cast("array<int>")
    known = rules.select(
        F.struct(F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                 (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("_found"),
        _digest(F.col("host"), F.col("path")).alias("_rule_digest"))
    known = known.withColumn("_prefix", F.substring("_rule_digest", 1, PREFIX_DIGITS))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_page"),
                        host_of(F.col(url)).alias("_host"), path_of(F.col(url)).alias("_path"))
    # Nor can host suffixes of more labels than some rule's host.
    labels = F.split(F.substring_index("_host", ".", -(size[2] or 1)), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("_path")),
                         lambda n: F.substring(F.col("_path"), F.lit(1), n))
    digests = (rows.withColumn("_suffix", F.explode(suffixes)).withColumn("_start", F.explode_outer(starts))
                   .withColumn("_digest", _digest(F.col("_suffix"), F.col("_start")))
                   .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS)))
    met = digests.join(broadcast_if_small(known, size[0] * RULE_BYTES), "_prefix", "left")
    confirmed = F.when(F.col("_digest") == F.col("_rule_digest"), F.col("_found"))
    best = met.groupBy("_row").agg(F.first("_page").alias("_page"), F.first("_host").alias("host"),
                                   F.first("_path").alias("path"), F.max(confirmed).alias("_best"))
    return best.select("_page.*", "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
