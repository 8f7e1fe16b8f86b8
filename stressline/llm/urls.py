"""URL filtering by host and path rules.

Each URL is expanded into host-suffix and path-prefix expressions, as blocklist services do. The
expressions meet the rules on a short hash prefix; the full digest then confirms a match, and the
longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path prefix, verdict): a rule covers its host and all subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a DataFrame (host, path, verdict)."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def _keyed(df: DataFrame, expression) -> DataFrame:
    """Adds the expression's digest and its first four bytes, the join key."""
    return df.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path goes on to ``?``, ``#`` or the end. Both are empty for a NULL URL or one
    without ``://``. A rule fits when the host equals its host or ends in a dot and its host, and the
    path starts with its path. The longest host and path together win, then the longer host, then
    ``block``. Without a fitting rule, ``rule`` is NULL and the verdict is ``default``. Rules with a
    NULL part are ignored. One row returns per input row, repeated rows included; columns of
    ``pages`` that are named like a result column are replaced.

    Only the path lengths and label counts that occur in the rules are expanded, so a URL has few
    expressions; the two sets reach the driver and are bounded by the longest rule.
    """
    results = ["host", "path", "rule", "verdict"]
    rules = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict")
    shape = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    pages = pages.select(
        *[c for c in pages.columns if c not in results],
        F.coalesce(F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")).alias("path"),
    )
    places = pages.select("host", "path").distinct()
    # An empty path is one that no rule starts with, unless the rule's own path is empty.
    expressions = (
        places.withColumn("labels", F.explode(F.array(*[F.lit(n) for n in sorted(shape["labels"])]).cast("array<int>")))
        .where(F.size(F.split("host", r"\.")) >= F.col("labels"))
        .withColumn("length", F.explode(F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")))
        .where(F.length("path") >= F.col("length"))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("prefix", F.expr("substring(path, 1, length)"))
    )
    expressions = _keyed(expressions, F.concat("suffix", F.lit("\n"), "prefix")).select("host", "path", "digest", "short")
    keyed_rules = _keyed(rules, F.concat("host", F.lit("\n"), "path")).select(
        "short", F.col("digest").alias("rule_digest"), F.concat("host", "path").alias("rule"), "verdict",
        F.struct(F.length(F.concat("host", "path")), F.length("host"), F.col("verdict") == "block").alias("rank"),
    )
    decided = (
        expressions.join(keyed_rules, "short").where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best"))
    )
    return pages.join(decided, ["host", "path"], "left").select(
        *[c for c in pages.columns if c not in results], "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict under the standing rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")
