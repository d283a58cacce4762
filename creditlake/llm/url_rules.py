"""Blocking and allowing pages by their address.

Listed rules name a host and the start of a path; the longest that fits
decides.  Most addresses fit none.  For them, rules are mined: frequent
pattern growth finds combinations of address parts that go along with one
verdict among the pages the list decides.  Combinations that say nothing new
are dropped.  The others are found through an index of their rarest parts, once
per different set of parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table, stored

BLOCK, ALLOW = "block", "allow"
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
# A mined rule needs this share of the decided pages, and must be right this often on them.
SUPPORT, CONFIDENCE = 0.005, 0.9

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """The path behind the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = []
    for rule, _ in sorted(rules, key=lambda rule: -len(rule[0])):
        name, slash, start = rule.partition("/")
        same = (F.col("host") == name) | F.col("host").endswith(f".{name}")
        found.append(F.when(same & F.col("path").startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def address_parts(url: Column) -> Column:
    """The set of parts that mined rules combine, digits shown as 0.

    Host labels with their distance from the end, path segments with their
    depth, and, where present, the file ending, query names and a fragment.
    """
    labels = F.reverse(F.split(F.col("host"), r"\."))
    segments = F.array_remove(F.split(F.regexp_replace(F.col("path"), r"\.\w+$", ""), "/"), "")
    numbered = lambda kind, parts: F.transform(parts, lambda part, i: F.concat(F.lit(kind), i.cast("string"), F.lit(":"), part))
    query = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]*)"), F.lit(1))
    others = F.array(
        F.concat(F.lit("ending:"), F.regexp_extract("path", r"(\.\w+)$", 1)),
        F.when(url.contains("#"), F.lit("fragment")),
        F.concat(F.lit("scheme:"), F.regexp_extract(url, r"^(\w*)://", 1)),
    )
    parts = F.concat(numbered("host", labels), numbered("path", segments), F.transform(query, lambda name: F.concat(F.lit("query:"), name)), others)
    # What an address lacks says little, and every part that most have doubles the combinations.
    present = F.filter(F.coalesce(parts, F.array()), lambda part: part.isNotNull() & ~part.endswith(":"))
    kind, value = (lambda part: F.substring_index(part, ":", 1)), (lambda part: F.substring(part, F.instr(part, ":"), F.length(part)))
    return F.array_sort(F.array_distinct(F.transform(present, lambda part: F.concat(kind(part), F.regexp_replace(value(part), r"\d+", "0")))))


def _rank() -> Column:
    """What decides between rules that fit the same page."""
    return F.struct("confidence", "support", "mined_verdict")


def mined_rules(decided: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Combinations of parts that imply a verdict: rule_parts, mined_verdict, confidence, support.

    ``decided`` holds ``parts`` and the ``verdict`` of each decided page.
    """
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = decided.select(F.concat("parts", F.array(verdict)).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    consequent = F.element_at("consequent", 1)
    chosen = rules.filter(consequent.startswith("verdict:"))
    return chosen.select(
        F.array_sort("antecedent").alias("rule_parts"), F.substring_index(consequent, ":", -1).alias("mined_verdict"), "confidence", "support"
    )


def telling_rules(rules: DataFrame) -> DataFrame:
    """``rules`` without those that can never decide.

    A rule fits only pages that it also fits with one part less.  If that is a
    rule too and ranks as high, the longer one is never needed.
    """
    shorter = rules.select(F.col("rule_parts").alias("_shorter"), _rank().alias("_rank"))
    fewer = rules.select("rule_parts", _rank().alias("rank"), F.explode("rule_parts").alias("part"))
    fewer = fewer.withColumn("fewer", F.array_except("rule_parts", F.array("part")))
    needless = fewer.join(shorter, (F.col("fewer") == F.col("_shorter")) & (F.col("_rank") >= F.col("rank"))).select("rule_parts").distinct()
    return rules.join(needless, "rule_parts", "left_anti")


def mined_verdicts(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict ``mined`` of the best rule that fits each row of ``sets`` (parts); rows without one are left out."""
    listed = rules.select("*", F.explode("rule_parts").alias("part"))
    common = listed.groupBy("part").agg(F.count(F.lit(1)).alias("rules"))
    rarest = F.min_by("part", F.struct("rules", "part"))
    index = listed.join(common, "part").groupBy("rule_parts", "mined_verdict", "confidence", "support").agg(rarest.alias("part"))
    fits = sets.select("parts", F.explode("parts").alias("part")).join(index, "part").filter(F.size(F.array_except("rule_parts", "parts")) == 0)
    return fits.groupBy("parts").agg(F.max(_rank())["mined_verdict"].alias("mined"))


def judge(pages: DataFrame, list_of_rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages`` (page_id, url).

    ``rule`` is the listed rule that decides, else null.  Other pages take the
    verdict of the most confident mined rule (then the best supported one) that
    fits, or are allowed if none does.  Null urls and those without ``://``
    have an empty host and path and fit no listed rule.  Repeated rows stay;
    other columns are left out.  An empty table gives no rows.
    """
    split = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    listed = F.create_map(*[F.lit(x) for rule in list_of_rules for x in rule])
    judged = split.withColumn("rule", fitting_rule(list_of_rules)).withColumn("listed", listed[F.col("rule")])
    judged = stored(judged.select("page_id", "host", "path", "rule", "listed", address_parts(F.col("url")).alias("parts")), "addresses")
    decided = judged.filter("listed is not null").select("parts", F.col("listed").alias("verdict"))
    rules = stored(telling_rules(stored(mined_rules(decided), "address-rules")), "telling-rules")
    verdicts = mined_verdicts(judged.filter("listed is null").select("parts").distinct(), rules)
    return judged.join(verdicts, "parts", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit(ALLOW)).alias("verdict")
    )


def judge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the table ``pages``."""
    return judge(read_table(spark, folder, "pages"))
