"""Allow or block urls by given rules, and by rules mined from labelled urls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; both empty for null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """The distinct words of a host and a path; numbers say nothing about a page."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: ~w.rlike(r"^\d*$")))


def given_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``.

    A rule is a host and the start of a path. It fits that host and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def telling_tokens(labelled: DataFrame, least: int) -> DataFrame:
    """Each row's tokens that speak for a blocked url, in order of the alphabet.

    Those are in ``least`` rows or more, and more often blocked than all rows are.
    """
    words = labelled.withColumn("_row", F.monotonically_increasing_id()).select("_row", "blocked", F.explode("tokens").alias("token"))
    usual = labelled.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    share = words.groupBy("token").agg(F.count("*").alias("n"), F.avg(F.col("blocked").cast("double")).alias("share"))
    kept = words.join(share.where((F.col("n") >= least) & (F.col("share") > usual)).select("token"), "token")
    return kept.groupBy("_row", "blocked").agg(F.array_sort(F.collect_list("token")).alias("tokens")).drop("_row")


def frequent_combinations(baskets: DataFrame, least: int) -> DataFrame:
    """Combinations of ``tokens`` in at least ``least`` baskets, with ``n`` and ``confidence``, the share blocked.

    They grow by one token at a time. One that is in as many baskets as a smaller one that it holds
    is in the very same baskets and says nothing new, and neither does any that holds it. The same
    goes for one that holds a combination of which all are blocked. So long urls that occur often
    end after pairs of their tokens, and no token has to be left out.
    """
    baskets = stored(baskets.groupBy("tokens").agg(F.count("*").alias("rows"), F.count_if("blocked").alias("bad")), "telling-tokens")
    growing = baskets.select("*", F.explode("tokens").alias("last")).withColumn("combination", F.array("last"))
    found, smaller = [], None
    while True:
        counts = growing.groupBy("combination").agg(F.sum("rows").alias("n"), (F.sum("bad") / F.sum("rows")).alias("confidence"))
        counts = counts.where(F.col("n") >= least)
        if smaller is not None:
            without = F.transform("combination", lambda token: F.array_remove("combination", token))
            parts = counts.select("combination", "n", F.explode(without).alias("part")).join(smaller, "part")
            new = parts.where("n < part_n").groupBy("combination").count().where(F.col("count") == F.size("combination"))
            counts = counts.join(new.select("combination"), "combination", "left_semi")
        counts = stored(counts, "token-combinations")
        found.append(counts)
        smaller = counts.where("confidence < 1").select(F.col("combination").alias("part"), F.col("n").alias("part_n"))
        if smaller.isEmpty():
            return reduce(DataFrame.unionByName, found).withColumnRenamed("combination", "tokens")
        growing = growing.join(smaller.select(F.col("part").alias("combination")), "combination", "left_semi")
        growing = growing.withColumn("last", F.explode(F.filter("tokens", lambda token: token > F.col("last"))))
        growing = growing.withColumn("combination", F.array_append("combination", F.col("last")))


def mined_rules(labelled: DataFrame, *, min_support: float = 0.001, min_count: int = 10, min_confidence: float = 0.9) -> DataFrame:
    """Combinations of tokens that mark blocked urls.

    ``labelled`` has ``tokens``, an array without repeats, and ``blocked``; rows with a null there
    don't count. Combinations of ``telling_tokens`` count that are in at least ``min_support`` of
    the rows and in ``min_count`` of them; those stay of which at least ``min_confidence`` are
    blocked. Returns ``anchor``, the rarest token of each, ``tokens`` and ``confidence``. A
    combination that holds a smaller one of as much confidence is left out.
    """
    known = labelled.where("tokens is not null and blocked is not null").select("tokens", "blocked")
    least = max(min_count, int(min_support * known.count()))
    frequent = frequent_combinations(telling_tokens(known, least), least)
    rules = frequent.where(F.col("confidence") >= min_confidence).select("tokens", "confidence")
    single = frequent.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"), F.col("n").alias("freq"))
    rare = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(single, "token")
    rules = rare.groupBy("tokens").agg(F.max("confidence").alias("confidence"), F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    rules = stored(rules, "url-rules")
    part = rules.select("anchor", F.col("tokens").alias("part"), F.col("confidence").alias("as_sure"))
    smaller = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("as_sure") >= F.col("confidence"))
    needless = rules.select("tokens", "confidence", F.explode("tokens").alias("anchor")).join(part, "anchor").where(smaller)
    return rules.join(needless.select("tokens").distinct(), "tokens", "left_anti").select("anchor", "tokens", "confidence")


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """Allow or block each page's ``url``.

    Returns all columns of ``pages`` but ``html``, with ``host``, ``path``, ``rule`` (the given one
    that decided, else null), ``confidence`` (of the mined rule that matched, else null) and
    ``verdict``. Urls without a given rule are blocked if a mined rule matches, else allowed; so are
    null and broken ones. Mined rules are looked up by their anchor, once per distinct host and path.
    """
    host, path = url_parts()
    given = pages.drop("html", "host", "path", "rule", "confidence", "verdict").withColumns({"host": host, "path": path})
    given = given.withColumn("_given", given_rule(rules))
    addresses = given.where("_given is null").select("host", "path").distinct().withColumn("_tokens", url_tokens())
    matched = (
        addresses.withColumn("anchor", F.explode("_tokens"))
        .join(mined, "anchor")
        .where(F.size(F.array_except("tokens", "_tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max("confidence").alias("_sure"))
    )
    found = given.join(matched, ["host", "path"], "left").withColumn("confidence", F.when(F.col("_given").isNull(), F.col("_sure")))
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return found.withColumns({"rule": F.col("_given.rule"), "verdict": F.coalesce("_given.verdict", learned)}).drop("_given", "_sure")
