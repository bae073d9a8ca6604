"""Which request hosts may receive trace headers, by host and regex rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.routes import host_of


def _valid_regex(spark, pattern: str) -> bool:
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def _host_suffixes(host: F.Column) -> F.Column:
    """The host and every suffix of it that starts after a dot."""
    parts = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )


def match_trace_targets(requests: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per request: its lower-cased host and whether any rule allows trace headers to it."""
    return with_trace_targets(requests, targets).select("span_id", "host", "allowed")


def trace_id_exposure(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Per host: requests that carry trace ids without a rule table and with ``targets``.

    A request that already has a traceparent is never changed.
    """
    gets_header = F.col("trace_id").isNotNull() & F.col("traceparent").isNull()
    return with_trace_targets(requests, targets).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("traceparent").isNotNull()).alias("preset"),
        F.count_if(gets_header).alias("without_list"),
        F.count_if(gets_header & F.col("allowed")).alias("with_list"),
    )


def with_trace_targets(requests: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Requests with their lower-cased ``host`` and whether a rule has it ``allowed``.

    A host rule matches the host or any subdomain of it on a dot boundary,
    ignoring case and one leading dot; an empty host rule matches nothing.
    A regex rule searches the lower-cased host; an invalid one matches
    nothing.  An empty rule table allows nothing; without a table every host
    is allowed.

    Each distinct host is judged once, whatever the number of rules: host
    rules meet its dot suffixes in a join, and regex rules, which are
    configuration and checked in the JVM, are tried on it in turn.
    """
    spark = requests.sparkSession
    with_host = requests.withColumn("host", F.lower(host_of(F.col("url"))))
    if targets is None:
        return with_host.withColumn("allowed", F.col("host").isNotNull())

    rules = targets.filter(F.col("rule").isNotNull())
    host_rules = rules.filter(F.col("rule_kind") == "host").select(F.regexp_replace(F.lower("rule"), r"\A\.", "").alias("suffix"))
    regex_rules = rules.filter(F.col("rule_kind") == "regex").select("rule").distinct().collect()
    patterns = sorted(r["rule"] for r in regex_rules if _valid_regex(spark, r["rule"]))

    hosts = with_host.select("host").dropna().distinct()
    suffixes = hosts.select("host", F.explode(_host_suffixes(F.col("host"))).alias("suffix")).filter("suffix != ''")
    allowed = suffixes.join(host_rules, "suffix", "left_semi").select("host")
    if patterns:
        any_pattern = F.exists(F.lit(patterns), lambda p: F.rlike(F.col("host"), p))
        allowed = allowed.union(hosts.filter(any_pattern))
    allowed = allowed.distinct().withColumn("allowed", F.lit(True))
    return with_host.join(allowed, "host", "left").withColumn("allowed", F.coalesce("allowed", F.lit(False)))
