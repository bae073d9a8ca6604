"""Judging URLs by site rules, and by boosted trees where no rule fits.

URLs that a rule decides are the labelled examples; trees over lexical
features carry their verdicts to all others.  Everything is DataFrame
functions and Spark's own tree learner.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.staging import stage
from fleetlens.sources.tables import read_table

#: Labelled URLs that the trees are trained on, at most about so many.
SAMPLE_URLS = 20_000
#: Top-level names are counted in so many buckets.
SUFFIX_BUCKETS = 512
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        """Whether the row's host and path fall under the rule."""
        host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return host & F.startswith("path", F.lit(self.path))


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty where it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path`` and the longest fitting ``rule`` with its ``rule_verdict``."""
    host, path = split_url(F.col(url))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.fits(), F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(r.fits(), F.lit(r.verdict)).otherwise(verdict)
    return urls.withColumn("host", host).withColumn("path", path).withColumns({"rule": rule, "rule_verdict": verdict})


def _lexical(rows: DataFrame, url: str) -> DataFrame:
    """The features that a URL's own text gives."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def count(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    letters = F.array_distinct(F.split(text, ""))
    each = F.transform(letters, lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
    spread = F.aggregate(each, F.lit(0.0), lambda total, n: total + n * F.log2(F.greatest(n, F.lit(1)).cast("double")))
    return rows.withColumns(
        {
            "length": F.length(text).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double"),
            "digit_ratio": count(string.digits) / length,
            "entropy": F.log2(length.cast("double")) - spread / length,
            "parameters": count("?&=").cast("double"),
            "bucket": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)),
        }
    )


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one, trees trained on the URLs
    that rules decide.  Null URLs and texts that are no URL have an empty host
    and path, and the trees judge them like any other.  Where the rules give
    one verdict only, it holds for all, and where none fits, all are allowed.
    Columns of these names are replaced, all others stay.  Repeated rows stay,
    and an empty table gives an empty one.
    """
    # The caller's columns travel as one, so that none meets a feature of its name.
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    ruled = apply_rules(urls.select(F.struct("*").alias("row"), F.col(url).alias("url")), rules)
    url = "url"
    blocked = F.col("rule_verdict") == "block"
    # One row for each bucket of top-level names.
    suffixes = F.broadcast(
        stage(
            _lexical(ruled, url)
            .groupBy("bucket")
            .agg(
                ((F.count_if(blocked) + 1) / (F.count("rule_verdict") + 2)).alias("suffix_blocked"),
                F.count(F.lit(1)).alias("urls"),
                F.count("rule_verdict").alias("labelled"),
                F.count_if(blocked).alias("blocked"),
            ),
            "suffixes",
        )
    )
    total = suffixes.agg(F.sum("urls"), F.sum("labelled"), F.sum("blocked")).first()
    everything, labelled, n_blocked = (n or 0 for n in total)
    share = (F.col("urls") / F.lit(max(everything, 1))).alias("suffix_share")
    rows = _lexical(ruled, url).join(suffixes.select("bucket", "suffix_blocked", share), "bucket")
    if n_blocked in (0, labelled):
        guess = F.lit("block" if n_blocked else "allow")
        return rows.select(*kept, "host", "path", "rule", F.coalesce("rule_verdict", guess).alias("verdict"))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    drawn = F.pmod(F.xxhash64(url), F.lit(1 << 20)) < min(1.0, SAMPLE_URLS / labelled) * (1 << 20)
    examples = rows.where(F.col("rule").isNotNull() & drawn).select(*FEATURES, blocked.cast("double").alias("label"))
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=11, featuresCol="features", labelCol="label")
    model = trees.fit(assembler.transform(stage(examples, "url_examples")))
    judged = model.transform(assembler.transform(rows))
    guess = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(*kept, "host", "path", "rule", F.coalesce("rule_verdict", guess).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
