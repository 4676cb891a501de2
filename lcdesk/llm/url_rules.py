"""URL filtering: listed rules first, then association rules mined from labelled URLs.

Every URL is a set of tokens: host labels, path segments, query keys. FP-growth finds
the combinations that are frequent among the URLs labelled bad. A combination
becomes a blocking rule if it also has the wanted confidence: of all labelled URLs
that contain it, nearly all are bad. A rule with a shorter rule inside it is pruned.

Rules are matched through an inverted index: each is filed under its rarest token,
so a URL is only compared with the rules filed under one of its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))


def host_of(url: str | Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else ``''``."""
    rest = _after_scheme(F.col(url) if isinstance(url, str) else url)
    return F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else ``''``."""
    rest = _after_scheme(F.col(url) if isinstance(url, str) else url)
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest listed rule that fits, or null.

    A rule such as ``example.org/es/`` fits the host and its subdomains where the path
    starts with the rule's path. The list is written into the plan, so it is meant for
    policies of up to some hundred rules.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(slash + rest))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(url: str | Column) -> Column:
    """Distinct tokens of a URL; digits are read as ``0``, so that numbered pages are alike."""
    url = F.col(url) if isinstance(url, str) else url
    alike = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"\d+", "0")

    def kind(name: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(name), x))

    keys = F.regexp_extract_all(alike, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(F.concat(kind("host:", F.split(host_of(alike), r"\.")), kind("path:", F.split(path_of(alike), r"[/.]")), kind("key:", keys)))


def frequent_tokens(known: DataFrame, min_support: int) -> DataFrame:
    """Column ``token``: the tokens of at least ``min_support`` bad URLs; of tokens that always occur together, only one.

    ``known`` has ``tokens``, sorted, and ``bad``. Tokens occur together if the hashes of the sets they are in add up alike.
    """
    sets = known.groupBy("tokens", "bad").agg(F.count(F.lit(1)).alias("n"))
    each = sets.select(F.xxhash64("tokens", "bad").alias("h"), F.explode("tokens").alias("token"), F.when(F.col("bad"), F.col("n")).otherwise(0).alias("n"))
    alike = each.groupBy("token").agg(F.sum("n").alias("support"), F.count(F.lit(1)).alias("sets"), F.bit_xor("h").alias("x"), F.sum(F.col("h") % 2**31).alias("s"))
    return alike.where(F.col("support") >= min_support).groupBy("sets", "x", "s").agg(F.min("token").alias("token")).select("token")


def mine_rules(labelled: DataFrame, min_support: int = 20, min_confidence: float = 0.9) -> DataFrame:
    """Blocking rules (``tokens``, ``support``, ``confidence``) from rows of ``tokens`` and ``bad`` (boolean).

    ``min_support`` is the least number of bad URLs that contain the combination, which may have any number of tokens.
    Rows with a null label are left out. Without enough bad URLs there are no rules.
    """
    known = saved(labelled.where(F.col("bad").isNotNull() & (F.size("tokens") > 0)).select(F.array_sort("tokens").alias("tokens"), "bad"))
    numbered = known.where("bad").withColumn("row", F.monotonically_increasing_id()).select("row", F.explode("tokens").alias("token"))
    bad = saved(join_small(numbered, saved(frequent_tokens(known, min_support)), ["token"]).groupBy("row").agg(F.collect_list("token").alias("tokens")))
    n = bad.count()
    if n < min_support:
        return known.select("tokens", F.lit(0).cast("bigint").alias("support"), F.lit(0.0).alias("confidence")).limit(0)
    # Half a URL less, so that rounding cannot ask for one more than the least support.
    model = FPGrowth(itemsCol="tokens", minSupport=(min_support - 0.5) / n, minConfidence=1.0).fit(bad)
    frequent = saved(model.freqItemsets.select(F.array_sort("items").alias("rule"), F.col("freq").alias("support")))
    good = matches(known.where("not bad").select("tokens"), frequent.select(F.col("rule")))
    counts = good.groupBy("rule").agg(F.sum("n").alias("wrong"))
    sure = join_small(frequent, counts, ["rule"], "left").withColumn("confidence", F.col("support") / (F.col("support") + F.coalesce("wrong", F.lit(0))))
    sure = saved(sure.where(F.col("confidence") >= min_confidence).select("rule", "support", "confidence"))
    # A rule that contains another rule blocks nothing more.
    inner = matches(sure.select(F.col("rule").alias("tokens")), sure.select("rule")).where(F.size("rule") < F.size("tokens")).select(F.col("tokens").alias("rule")).distinct()
    return join_small(sure, inner, ["rule"], "left_anti").select(F.col("rule").alias("tokens"), "support", "confidence")


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct token set of ``urls``: the rules (column ``rule``) inside it, and ``n``, its rows."""
    sets = saved(urls.groupBy("tokens").agg(F.count(F.lit(1)).alias("n")))
    posted = rules.select("rule", F.explode("rule").alias("token"))
    common = join_small(sets.select("n", F.explode("tokens").alias("token")), posted.select("token").distinct(), ["token"]).groupBy("token").agg(F.sum("n").alias("seen"))
    # The index: each rule under its rarest token.
    index = saved(posted.join(common, "token").groupBy("rule").agg(F.min_by("token", F.struct("seen", "token")).alias("token")))
    found = join_small(sets.select("tokens", "n", F.explode("tokens").alias("token")), index, ["token"])
    return found.where(F.size(F.array_except("rule", "tokens")) == 0).select("tokens", "rule", "n")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` of every page.

    A listed rule decides first. Otherwise the page is blocked if a mined rule matches. A null or
    malformed URL has an empty host and path, matches nothing and is allowed.
    """
    rows = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), url_tokens("url").alias("tokens"))
    rows = rows.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    if mined.limit(1).count():
        hits = matches(rows.where("listed is null").select("tokens"), mined.select(F.col("tokens").alias("rule")))
        best = saved(hits.groupBy("tokens").agg(F.min("rule").alias("mined_rule")))
        rows = join_small(rows, best, ["tokens"], "left")
    else:
        rows = rows.withColumn("mined_rule", F.lit(None).cast("array<string>"))
    own = F.when(F.col("mined_rule").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    hit = F.when(F.col("listed").isNull(), F.col("mined_rule"))
    return rows.select("page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", own).alias("verdict"), hit.alias("mined_rule"))
