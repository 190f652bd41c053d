"""URL filtering by curated rules and by association rules mined from them.

Curated rules decide the URLs they fit.  Those verdicts label the URLs, and
FP-growth finds combinations of URL tokens that go with a verdict.  Mined
rules above a support and a confidence judge all other URLs: an inverted index
from token to rule finds the rules whose tokens a URL has in full.

Defined cases: a null URL or one without ``://`` has an empty host and path;
URLs that no rule fits are allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlake.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*\?([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``) that fits the host or its parents and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def query_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _QUERY, 1)


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Distinct tokens: words of the host, its top level, each part of the path with its place, names in the query."""
    words = F.transform(F.split(host, r"[.\-]"), lambda word: F.concat(F.lit("host:"), word))
    top = F.concat(F.lit("top:"), F.substring_index(host, ".", -1))
    parts = F.transform(F.filter(F.split(path, "/"), lambda part, i: i > 0),
                        lambda part, i: F.concat(F.lit("path"), (i + 1).cast("string"), F.lit(":"), part))
    names = F.transform(F.filter(F.split(query, "&"), lambda pair: pair != ""),
                        lambda pair: F.concat(F.lit("query:"), F.substring_index(pair, "=", 1)))
    return F.array_sort(F.array_distinct(F.concat(words, F.array(top), parts, names)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens``, ``verdict``, ``confidence`` and ``support`` of the rules found in
    rows of ``tokens`` and ``verdict``."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return (model.associationRules.where(verdict.startswith("="))
            .where(~F.exists("antecedent", lambda item: item.startswith("=")))
            .select(F.col("antecedent").alias("tokens"), F.substring(verdict, 2, 10).alias("verdict"),
                    "confidence", "support"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """``row`` (the input row), ``host``, ``path``, ``rule`` and ``verdict`` of every page."""
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    split = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"),
                         query_of(F.col(url_column)).alias("query"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = (split.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
              .withColumn("listed", F.element_at(verdicts, F.col("rule")))
              .withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col("query"))))
    listed = judged.where("rule is not null").select("tokens", F.col("listed").alias("verdict"))
    if listed.isEmpty():
        return judged.select("row", "host", "path", "rule", F.lit(ALLOW).alias("verdict"))
    ensure_checkpoint_dir(pages.sparkSession)
    mined = mine_rules(listed).withColumn("mined_id", F.monotonically_increasing_id()).checkpoint()
    # Tokens of rules are frequent, so they are few, whatever the number of pages.
    used = [r.token for r in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    judged = judged.withColumn("tokens", F.array_intersect("tokens", F.lit(used) if used else F.array().cast("array<string>")))

    # Each combination of tokens is judged once, however many pages share it.
    open_sets = judged.where("rule is null").select("tokens").distinct()
    index = mined.select("mined_id", "verdict", "confidence", "support", F.size("tokens").alias("needs"),
                         F.explode("tokens").alias("token"))
    fitted = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
              .groupBy("tokens", "mined_id", "verdict", "confidence", "support", "needs").count()
              .where("count = needs"))
    best = fitted.groupBy("tokens").agg(F.max_by(
        "verdict", F.struct("confidence", "needs", "support", "verdict")).alias("mined")).checkpoint()
    return judged.join(best, "tokens", "left").select(
        "row", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(ALLOW)).alias("verdict"))
