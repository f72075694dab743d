"""Allowing and blocking web addresses by host and path rules.

Each address is expanded into the expressions a rule could have: its host or a parent domain, with a
beginning of its path.  Only the shapes that occur among the rules are expanded (how many labels the
host has and how long the path is), so any rule is found and long addresses cost no more.  Expressions
meet the rules by a 32-bit prefix of their SHA-256 digest; then the full digests are compared, and of
the fitting rules the one with the longest host, then the longest path, decides.  Hosts and paths are
judged once each, not once per page.

Defined results: NULL addresses and those without ``://`` have an empty host and path; addresses that no
rule fits get ``default``; an empty table gives an empty result.  Only ``page_id`` and ``url`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, beginning of the path, verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict for every page; ``rules`` has host, path and verdict."""
    labels = F.size(F.split("host", r"\."))
    rules = rules.select(F.struct(F.length("host").alias("host_length"), F.length("path").alias("path_length"))
                         .alias("strength"), F.concat("host", "path").alias("rule"), "verdict", labels.alias("labels"),
                         _digest(F.col("host"), F.col("path")).alias("digest"))
    rules = rules.withColumn("prefix", F.substring("digest", 1, 8))
    shapes = [(r.labels, r.path_length) for r in
              rules.select("labels", "strength.path_length").distinct().toLocalIterator()]
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    host_labels = F.size(F.split("host", r"\."))
    fits = [F.when((host_labels >= n) & (F.length("path") >= length),
                   _digest(F.substring_index("host", ".", -n), F.substring("path", 1, length)))
            for n, length in shapes]
    matched = (judged.select("host", "path").distinct()
               .withColumn("digest", F.explode(F.array_compact(F.array(*fits))))
               .withColumn("prefix", F.substring("digest", 1, 8)).alias("u")
               .join(rules.alias("r"), F.col("u.prefix") == F.col("r.prefix"))
               .where(F.col("u.digest") == F.col("r.digest"))
               .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), "strength").alias("found")))
    return (judged.join(matched, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
