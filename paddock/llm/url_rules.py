"""URL filters: many pattern rules, of which each URL meets only a few.

Every rule is indexed by one literal token that any matching URL must contain, namely the one
that the fewest URLs have. A URL's tokens fetch its candidate rules, and only their regular
expressions run. Rules without such a token are candidates for every URL, so nothing is missed.

Rules are of two kinds. An address rule is ``host/path``: it fits the host and all its
subdomains where the URL's path starts with the rule's; the longest one that fits decides. A
pattern rule fits anywhere in host and path; ``^`` stands for a separator or an end and ``*``
for any characters; it decides where no address rule does. URLs without any rule are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, staged

ADDRESS_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Words that mark adverts, tracking, adult content, gambling and spam in hosts and paths.
PATTERN_RULES = [
    (f"^{word}^", "block")
    for word in (
        "ad", "ads", "adserver", "advert", "banner", "doubleclick", "track", "tracker", "tracking", "adult", "porn", "sex",
        "xxx", "escort", "casino", "betting", "poker", "spam", "malware", "phishing", "warez", "viagra",
    )
]
TOKEN = "[0-9A-Za-z]+"


def rule_table(spark: SparkSession, address: list[tuple[str, str]], patterns: list[tuple[str, str]]) -> DataFrame:
    """Rules as a table of ``rule``, ``action`` and ``is_address``; longer lists can be read as one instead."""
    rows = [(r, a, True) for r, a in address] + [(r, a, False) for r, a in patterns]
    return spark.createDataFrame(rows, "rule string, action string, is_address boolean")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lowered = F.when(host.rlike("[^\\x00-\\x7F]"), F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(host))
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def compiled(rules: DataFrame) -> DataFrame:
    """Adds to each rule its regular expression and the literal tokens that a matching URL must have."""
    escaped = F.regexp_replace("rule", "([\\\\.\\[\\]{}()+?$|])", "\\\\$1")
    free = F.regexp_replace(F.regexp_replace(escaped, "\\*", ".*"), "\\^", "(?:[^0-9A-Za-z]|^|\\$)")
    regex = F.when(F.col("is_address"), F.concat(F.lit("(?s)^(?:[^/]*\\.)?"), F.regexp_replace(escaped, "([*^])", "\\\\$1"))).otherwise(
        F.concat(F.lit("(?s)"), free)
    )
    # Only a token with a separator on both sides is whole in the URL too: an address starts at one but may end inside a token.
    bounded = F.concat(F.when(F.col("is_address"), F.lit("^")).otherwise(F.lit("*")), F.col("rule"), F.lit("*"))
    tokens = F.regexp_extract_all(bounded, F.lit(f"(?<![0-9A-Za-z*])({TOKEN})(?![0-9A-Za-z*])"), F.lit(1))
    return rules.where("rule is not null").distinct().withColumns({"regex": regex, "tokens": F.array_distinct(tokens)})


def indexed(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Each rule with its ``token`` that the fewest targets have (ties: the first in order; none: the empty token)."""
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    counts = targets.select(F.explode("tokens").alias("token")).join(wanted, "token").groupBy("token").count()
    rarest = (
        rules.select("rule", "is_address", F.explode("tokens").alias("token"))
        .join(counts, "token", "left")
        .groupBy("rule", "is_address")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )
    return rules.join(rarest, ["rule", "is_address"], "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` for each row of ``urls``, whose columns are in ``page``.

    Each distinct address is judged once, however many rows have it. Null URLs have an empty
    host and path and are judged as such.
    """
    host, path = split_url(F.col("page")[url])
    pages = urls.select(F.struct("*").alias("page")).withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    tokens = F.array_union(F.array(F.lit("")), F.regexp_extract_all(address, F.lit(f"({TOKEN})"), F.lit(1)))
    targets = staged(pages.select("host", "path").distinct().withColumn("tokens", tokens), "url-addresses")
    index = staged(indexed(compiled(rules), targets).drop("tokens"), "url-rules")
    fits = F.struct(F.length("rule").alias("length"), "rule", "action")
    found = (
        targets.select("host", "path", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.expr("concat(host, path) rlike regex"))
        .groupBy("host", "path")
        .agg(F.max(F.when(F.col("is_address"), fits)).alias("by_address"), F.max(F.when(~F.col("is_address"), fits)).alias("by_pattern"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page", "host", "path", F.col("by_address.rule").alias("rule"), F.col("by_pattern.rule").alias("pattern"),
        F.coalesce("by_address.action", "by_pattern.action", F.lit("allow")).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, ADDRESS_RULES, PATTERN_RULES)).select("page.page_id", "host", "path", "rule", "verdict", "pattern")
