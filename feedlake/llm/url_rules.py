"""Allow and block verdicts for URLs: listed rules, and rules mined from what those decide.

A listed rule is a host and a path prefix; it fits the host and its subdomains,
and the longest rule that fits wins.  URLs that a listed rule decides are
labelled examples: FP-growth finds the token combinations frequent among them,
and combinations that point to one verdict with enough confidence become
association rules.  Combinations that URLs with many tokens hold are found level by
level instead, without those that a smaller one stands for.  URLs without a listed rule are judged by the most confident
mined rule whose tokens they all hold, found through an inverted index from
token to rule; without any, by the more frequent verdict of the examples.

A null URL, or one without ``://``, has an empty host and path.  Every row is
judged, repeated rows too, and URLs of any length.  Without examples the verdict
is ``allow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import stored

MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.6
# Frequent tokens of a URL that FP-growth combines at most; the number of combinations doubles with each.
COMBINED_TOKENS = 8
_VERDICT = "verdict="


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path, of a URL."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``h:``) and path segments (``p:``) of a URL."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: F.length(x) > 2))


def frequent_tokens(examples: DataFrame, least: float) -> list[str]:
    """The tokens that at least so many examples hold.

    Their number is bounded by the tokens of a URL and the share of examples asked for.
    """
    counts = examples.select(F.explode("tokens").alias("token")).groupBy("token").count()
    return [r.token for r in counts.where(F.col("count") >= least).collect()]


def _rule_id(tokens: str | Column, verdict: Column) -> Column:
    return F.xxhash64(F.array_sort(tokens), F.array(F.concat(F.lit(_VERDICT), verdict)))


def mine_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """rule_id, tokens, alike, mined, confidence, support from examples of tokens and verdict.

    ``alike`` are the tokens that make no difference to the examples a rule stands on,
    its own among them.  FP-growth combines the tokens of URLs that hold few frequent
    ones.  What the others hold as well is counted over all examples by ``rules_of_long_urls``.
    """
    total = examples.count()
    known = F.array(*map(F.lit, frequent_tokens(examples, min_support * total))).cast("array<string>")
    telling = examples.select(F.array_sort(F.array_intersect("tokens", known)).alias("tokens"), "listed")
    long = F.size("tokens") > COMBINED_TOKENS
    combined = F.when(long, F.array().cast("array<string>")).otherwise(F.col("tokens"))
    baskets = telling.select(F.concat(combined, F.array(F.concat(F.lit(_VERDICT), "listed"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT)).withColumn(
        "mined", F.substr(F.col("consequent")[0], F.lit(len(_VERDICT) + 1))
    )
    rules = found.select(
        _rule_id("antecedent", F.col("mined")).alias("rule_id"), F.col("antecedent").alias("tokens"),
        F.col("antecedent").alias("alike"), "mined", "confidence", "support",
    )
    long_sets = telling.where(long).select("tokens").distinct()
    if long_sets.isEmpty():
        return rules
    # A combination that a long URL holds too was counted without it.
    counted = rules.join(fitting(long_sets, rules).select("rule_id").distinct(), "rule_id", "left_anti")
    sets = telling.groupBy("tokens", "listed").agg(F.count("*").alias("n")).withColumn("long", long)
    return counted.unionByName(rules_of_long_urls(sets, total, min_support, min_confidence))


def rules_of_long_urls(sets: DataFrame, total: int, min_support: float, min_confidence: float) -> DataFrame:
    """The rules whose tokens some long URL holds, counted over all examples.

    ``sets`` are the distinct ``tokens`` and verdicts (``listed``) of the examples, with
    their number ``n`` and whether they are ``long``.  Combinations grow by one token a
    level.  One that the same examples hold as a smaller one is left out, and so is all
    that contains it: the smaller one has its counts, and ``alike`` has its tokens.  So
    the segments of a deep path, each implying those above it, are not combined.
    """
    sets = stored(sets)
    held = sets.withColumn("rule", F.explode(F.transform("tokens", lambda t: F.array(t))))
    smaller, rules = None, None
    while True:
        per_verdict = held.groupBy("rule", "listed").agg(F.sum("n").alias("n"), F.max("long").alias("long"))
        level = per_verdict.groupBy("rule").agg(
            F.sum("n").alias("holders"), F.max("n").alias("most"), F.max("long").alias("long")
        ).where(F.col("long") & (F.col("most") >= min_support * total)).select("rule", "holders")
        if smaller is not None:
            parts = level.withColumn("part", F.explode(F.transform("rule", lambda t: F.array_except("rule", F.array(t)))))
            fewer = parts.join(smaller, "part").where("holders < part_holders").groupBy("rule", "holders").count()
            level = fewer.where(F.col("count") == F.size("rule")).select("rule", "holders")
        level = stored(level)
        if level.isEmpty():
            return rules
        held = held.join(level, "rule")
        alike = held.select("rule", "holders", "n", F.explode("tokens").alias("token")).groupBy("rule", "holders", "token").agg(
            F.sum("n").alias("n")
        ).where("n = holders").groupBy("rule").agg(F.collect_list("token").alias("alike"))
        found = stored(per_verdict.join(level, "rule").join(alike, "rule").select(
            _rule_id("rule", F.col("listed")).alias("rule_id"), F.col("rule").alias("tokens"), "alike",
            F.col("listed").alias("mined"), (F.col("n") / F.col("holders")).alias("confidence"),
            (F.col("n") / F.lit(total)).alias("support"),
        ).where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)))
        rules = found if rules is None else rules.unionByName(found)
        smaller = level.select(F.col("rule").alias("part"), F.col("holders").alias("part_holders"))
        # Tokens are in order, so every combination is reached in one way.
        more = F.filter("tokens", lambda t: t > F.element_at("rule", -1))
        held = held.drop("holders").withColumn("rule", F.explode(F.transform(more, lambda t: F.concat("rule", F.array(t)))))


def fitting(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """tokens, rule_id, rule: every token set with the rules whose tokens it holds."""
    index = rules.select("rule_id", F.explode("tokens").alias("token"), F.size("tokens").alias("needed"),
                         F.struct("confidence", "support", "alike", "mined").alias("rule"))
    held = token_sets.select("tokens", F.explode("tokens").alias("token"))
    return held.join(index, "token").groupBy("tokens", "rule_id").agg(
        F.count("*").alias("n"), F.first("needed").alias("needed"), F.first("rule").alias("rule")
    ).where("n = needed").select("tokens", "rule_id", "rule")


def mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """tokens, mined: the verdict of the best rule for every token set that one fits."""
    shared = F.size(F.array_intersect("tokens", "rule.alike")).alias("shared")
    best = F.max(F.struct("rule.confidence", "rule.support", shared, "rule.mined"))
    return fitting(token_sets, rules).groupBy("tokens").agg(best["mined"].alias("mined"))


def judge_urls(pages: DataFrame, listed: Sequence[Rule], min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule (of the list, or null), verdict for every row."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest = sorted(listed, key=lambda r: (len(r.text), r.text), reverse=True)
    choices = [F.when(_fits(r), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("listed"))) for r in longest]
    choice = F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,listed:string>")
    judged = split.withColumn("choice", choice).select(
        "page_id", "host", "path", "choice.rule", "choice.listed", tokens(F.col("host"), F.col("path")).alias("tokens")
    )
    examples = judged.where("listed is not null")
    counts = examples.groupBy("listed").count().orderBy(F.desc("count"), "listed").collect()
    if not counts:
        return judged.select("page_id", "host", "path", "rule", F.lit("allow").alias("verdict"))
    rules = mine_rules(examples, min_support, min_confidence)
    # Tokens of some rule are few (each is frequent); URLs alike in these share a verdict.
    known = [r.token for r in rules.select(F.explode("alike").alias("token")).distinct().collect()]
    alike = judged.withColumn("tokens", F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>"))))
    mined = mined_verdicts(alike.where("listed is null").select("tokens").distinct(), rules)
    return alike.join(mined, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(counts[0].listed)).alias("verdict")
    )
