"""Allow and block rules over hosts and paths, as a sort-merge range join.

A rule is a host and the start of a path. It fits its host and all subdomains.
Writing hosts with their labels reversed, ``com.example?/en/``, makes a rule a
prefix of the keys it fits, so it covers one interval of the sorted keys, and
the intervals of two rules are nested or apart. Every URL is looked up under its
host and each parent domain.

Rules and URL keys are sorted together in ranges. Sweeping a range, the rules
open at a key are among those that enclose the last rule passed; that short
stack is kept with each rule. Ranges without a rule before a key continue with
the stack of the ranges before them. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.llm.texts import stored

ALLOW, BLOCK = "allow", "block"

RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) host behind the first ``://``; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    # Neither hosts nor paths hold a question mark.
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("?"), path)


def _open_rules(rules: DataFrame) -> DataFrame:
    """(key, stack): each rule with the rules around it, itself last."""
    keyed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _key(F.split("host", r"\."), F.col("path")).alias("outer"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    )
    inner = keyed.select(F.col("outer").alias("key"), F.explode(
        F.sequence(F.instr("outer", "?"), F.char_length("outer"))).alias("n"))
    around = inner.join(keyed, F.substring("key", F.lit(1), F.col("n")) == F.col("outer"))
    return around.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "outer", "found"))).alias("stack"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct (host, path), as (host, path, rule, verdict).

    Pairs without a rule are left out. Of rules equally long the one with the
    longer host wins, and of contradicting copies of a rule the blocking one.
    """
    labels = F.split("host", r"\.")
    parents = urls.select("host", "path").distinct().select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                              lambda i: F.slice(labels, i, F.size(labels)))).alias("parent"))
    looked_up = parents.select(_key(F.col("parent"), F.col("path")).alias("key"), F.lit(1).alias("is_url"), "host", "path")
    events = looked_up.unionByName(_open_rules(rules).withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    # Host and path as well: the home pages of all hosts under one parent share a key.
    ranges = stored(events.repartitionByRange("key", "is_url", "host", "path").withColumn("range", F.spark_partition_id()), "url-ranges")

    # The stack that each range starts with: one row for each range.
    ends = ranges.groupBy(F.col("range").alias("_range")).agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("end"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_range", F.last("end", ignorenulls=True).over(before).alias("start"))

    passed = Window.partitionBy("range").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranges.withColumn("stack", F.last("stack", ignorenulls=True).over(passed)).where("is_url = 1")
    swept = swept.join(starts, F.col("range") == F.col("_range")).withColumn("stack", F.coalesce("stack", "start"))
    fitting = F.filter("stack", lambda rule: F.col("key").startswith(rule["outer"]))
    best = swept.withColumn("best", F.try_element_at(fitting, F.lit(-1))["found"]).where("best is not null")
    return best.groupBy("host", "path").agg(F.max("best").alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page by its ``url``.

    ``rules`` has the columns host, path and verdict. A URL that no rule fits,
    null and malformed ones among them, has a null rule and the ``default``
    verdict. Repeated pages keep their rows; input columns named like an added
    one are replaced; without rules every page gets the default.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() in ("host", "path", "rule", "verdict")])
    parsed = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    return parsed.join(match_rules(parsed, rules), ["host", "path"], "left").select(
        *pages.columns, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of each stored page by the standard rules."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in RULES])))
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
