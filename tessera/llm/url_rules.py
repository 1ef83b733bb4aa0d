"""URL filtering by listed rules and by rules mined from labelled URLs.

A URL is read as a set of tokens.  Frequent-pattern growth finds the token sets
that go with a bad label often enough.  Those that also mark bad URLs among labels
set aside then block other URLs that hold them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.tables import load


class HostRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


LISTED = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)
#: A mined rule holds for at least this share of the labelled URLs, and this share of them is bad.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.002, 0.7
#: A rule must match this many labelled URLs set aside, and its share of bad ones must lie so many standard errors above theirs.
LEAST_MATCHES, SURE = 5, 4.0
_BAD = "label=bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(rules: tuple[HostRule, ...] = LISTED) -> Column:
    """(rule, verdict) of the longest listed rule that fits the columns ``host`` and ``path``, or null."""

    def case(rule: HostRule) -> Column:
        name = F.concat(F.lit("."), F.col("host"))
        fits = name.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    return F.coalesce(*map(case, sorted(rules, key=lambda r: -len(r.host + r.path))))


def tokens(url: Column | str) -> Column:
    """Distinct tokens of a URL: its scheme, host labels, path words and query keys; numbers are left out."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    labels = F.transform(F.split(host(text), r"\."), lambda t: F.concat(F.lit("host="), t))
    words = F.transform(F.split(path(text), r"[^\p{L}]+"), lambda t: F.concat(F.lit("path="), t))
    keys = F.transform(F.regexp_extract_all(text, F.lit(r"[?&]([^=&#]+)="), 1), lambda t: F.concat(F.lit("query="), t))
    scheme = F.array(F.concat(F.lit("scheme="), F.regexp_extract(text, "^([a-z]+):", 1)))
    return F.array_distinct(F.filter(F.concat(scheme, labels, words, keys), lambda t: ~t.endswith("=")))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """(tokens, confidence, support) of the token sets that mark bad URLs in ``labelled`` (url, bad).

    Rows without a url or label are left out.  Half of the URLs, by their hash,
    are mined; a set stays only if it holds on the other half, too.  It is
    dropped if a smaller one inside it is as sure.
    """
    known = labelled.where("url IS NOT NULL AND bad IS NOT NULL").select("url", "bad", (F.xxhash64("url") % 2 == 0).alias("mined"))
    known = stored(known, "labelled-urls")
    items = F.when(F.col("bad"), F.array_append(tokens("url"), F.lit(_BAD))).otherwise(tokens("url"))
    baskets = stored(known.where("mined").select(items.alias("items")), "url-baskets")
    if baskets.isEmpty():
        return baskets.select(F.col("items").alias("tokens"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD)
    rules = stored(rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    rules = stored(holding(rules, known.where("NOT mined")), "holding-rules")
    # A set with n tokens can only be covered by one of those it leaves when some tokens go.
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("gone"))
    smaller = parts.select(
        "tokens", "confidence", F.array_except("tokens", F.array("gone")).alias("part")
    ).join(rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("sure")), "part")
    covered = smaller.where("sure >= confidence").select("tokens").distinct()
    return rules.join(covered, "tokens", "left_anti")


def holding(rules: DataFrame, aside: DataFrame) -> DataFrame:
    """The ``rules`` whose matches in ``aside`` (url, bad) are bad often enough, and not by chance."""
    bad = F.col("bad").cast("double")
    usual = aside.agg(F.avg(bad)).scalar()
    tried = matches(aside, rules, "bad").groupBy("tokens").agg(F.count("*").alias("n"), F.avg(bad).alias("share"))
    error = F.sqrt(usual * (1 - usual) / F.col("n"))
    sound = (F.col("n") >= LEAST_MATCHES) & (F.col("share") >= LEAST_CONFIDENCE) & (F.col("share") > usual + SURE * error)
    return rules.join(tried.where(sound), "tokens", "left_semi")


def matches(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(``key``, tokens): the rows of ``urls`` (key, url) with each rule whose tokens they all hold.

    Each rule is indexed under its least frequent token only, so that tokens of
    most URLs bring up few rules; what the index finds is then checked in full.
    """
    frequency = urls.select(F.explode(tokens("url")).alias("token")).groupBy("token").count()
    words = rules.select("tokens", F.explode("tokens").alias("token"))
    index = (
        words.join(frequency, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    posted = urls.select(key, tokens("url").alias("own")).withColumn("token", F.explode("own"))
    found = posted.join(stored(index, "url-index"), "token").where(F.size(F.array_except("tokens", "own")) == 0)
    return found.select(key, "tokens")


def judge(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    A listed rule decides where one fits; elsewhere ``rule`` is null, and the
    rules mined from ``labelled`` (url, bad) block or allow.  A null url has an
    empty host and path and is allowed.
    """
    blocked = matches(pages.where("url IS NOT NULL").select("url").distinct(), mine_rules(labelled), "url").select("url").distinct()
    named = pages.select("page_id", "url", host("url").alias("host"), path("url").alias("path")).withColumn("listed", listed_rule())
    mined = F.when(F.col("bad_url").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return named.join(blocked.withColumnRenamed("url", "bad_url"), F.col("url") == F.col("bad_url"), "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", mined).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the stored pages.

    A page's url ends with the number of the document taken from it; the page is
    bad if the labels call that document toxic or poor.
    """
    pages = load(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"/(\d{1,18})(?:[/.?#]|$)", 1)
    numbered = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    labels = load(spark, root, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge(pages, numbered.join(labels, "doc_id").select("url", "bad"))
