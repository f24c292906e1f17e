"""Judging URLs by lists of hosts and by rules mined from what these decide.

URLs that a list rule fits are labelled by it.  FP-growth finds the
combinations of host and path tokens that occur often with a label; those
with enough confidence become rules for all other URLs.  Rules are found by
an inverted index on their rarest token.

A URL that is null or has no `://` has an empty host and path, fits no rule
and is allowed.  Repeated rows are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import corpus_table, nested, stored

# A rule fits its host and all subdomains, where the path starts alike.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, each with where it stands."""
    def words(part: Column, place: str) -> Column:
        found = F.regexp_extract_all(F.lower(part), F.lit(r"(\p{L}[\p{L}\d]+)"), F.lit(1))
        return F.transform(found, lambda word: F.concat(F.lit(place), word))
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from `tokens` and `label`: `tokens`, `label`, `confidence`,
    `support` and the `rarest` of the tokens, by which to find the rule."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("label:"), F.col("label")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.select(
        F.col("antecedent").alias("tokens"), F.col("consequent")[0].alias("label"), "confidence", "support").filter(
        F.col("label").startswith("label:") & ~F.exists("tokens", lambda t: t.startswith("label:")))
    counts = model.freqItemsets.filter("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest")))
    return rules.join(rarest, "tokens").select("tokens", F.substring_index("label", ":", -1).alias("label"),
                                               "confidence", "support", "rarest")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """`row` (the input's columns), `host`, `path`, `rule`, `verdict` and the
    `confidence` of a mined rule."""
    address = F.col(f"row.`{url}`")
    split = nested(pages).select("row", host_of(address).alias("host"), path_of(address).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item))
    urls = stored(split.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
                  .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    labelled = urls.filter("rule is not null").select("tokens", verdicts[F.col("rule")].alias("label"))
    if labelled.isEmpty():
        return urls.select("row", "host", "path", "rule", F.lit(DEFAULT).alias("verdict"),
                           F.lit(None).cast("double").alias("confidence"))
    mined = stored(mine_rules(labelled), "url-rules")
    # URLs differ in rare tokens that no rule has; without these there are few
    # combinations, and each is judged once.  The support bounds the words in rules.
    words = [row["token"] for row in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    known = F.array(*(F.lit(word) for word in sorted(words))).cast("array<string>")
    urls = urls.withColumn("known", F.array_sort(F.array_intersect("tokens", known)))
    combinations = urls.filter("rule is null and size(known) > 0").select("known").distinct()
    hits = combinations.select("known", F.explode("known").alias("rarest")).join(mined, "rarest").filter(
        F.size(F.array_except("tokens", "known")) == 0)
    strength = F.struct("confidence", "support", F.size("tokens"), "label")
    best = stored(hits.groupBy("known").agg(F.max(strength).alias("best")).select(
        "known", "best.label", "best.confidence"), "url-rules")
    # Only URLs with a known word and without a list rule need the join.
    open_ones = F.col("rule").isNull() & (F.size("known") > 0)
    settled = urls.filter(~open_ones).select("row", "host", "path", "rule", F.coalesce(
        verdicts[F.col("rule")], F.lit(DEFAULT)).alias("verdict"), F.lit(None).cast("double").alias("confidence"))
    return settled.union(urls.filter(open_ones).join(best, "known", "left").select(
        "row", "host", "path", "rule", F.coalesce("label", F.lit(DEFAULT)).alias("verdict"), "confidence"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every stored page's URL."""
    judged = judge_urls(corpus_table(spark, tables_dir, "pages", "page_id", "url"), LISTED)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "confidence")
