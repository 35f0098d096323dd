"""Allow and block decisions for web pages, shared by addresses that mean the same page.

A rule names a host and the start of a path, and fits the host's subdomains
too; the longest fitting rule decides.  A page without a rule takes the
decision of its aliases: pages linked with it by redirects or canonical links,
directly or over others.  One explicitly allowed alias allows them all; failing
that, one blocked alias blocks them; otherwise the page is allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.session import read_table

#: (rule, verdict)
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*\?([^#]*)"
#: Parameters that tell where a visitor came from, never which page is meant.
_TRACKING = r"(?i)(?:^|&)(?:utm_[^=&]*|gclid|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(?:=[^&]*)?(?=&|$)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = (
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\bcontent\s*=\s*"""
    r"""(?:"[^">]*?\burl\s*=\s*'?|'[^'>]*?\burl\s*=\s*"?|[^"'\s>]*?\burl=)\s*([^"'\s>]+)"""
)


def host_of(url: Column) -> Column:
    """Lower-case host after the first `://`; empty for null or other urls."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of a short list of rules that fits, or null."""
    tests = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def verdict_of(rule: Column, rules: list[tuple[str, str]]) -> Column:
    """The rule's verdict; null without a rule."""
    return reduce(lambda done, r: done.when(rule == r[0], r[1]), rules[1:], F.when(rule == rules[0][0], rules[0][1]))


def page_key(url: Column) -> Column:
    """One address for the forms that servers redirect to each other.

    Scheme, fragment, tracking parameters, a leading `www.`, a closing slash
    and an `.html` ending make no difference.  Null where there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/+|/?index\.html?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _QUERY, 1), _TRACKING, ""), r"^&+|&+$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def without_dots(path: Column) -> Column:
    """A path with its `.` and `..` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    # The first step is the empty one before the leading slash, which `..` never leaves.
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.array_join(taken, "/")).otherwise(path)


def absolute(target: Column, url: Column) -> Column:
    """The address that `target` means on the page `url`; null if it is empty or no web address."""
    host = F.concat(F.lit("http://"), host_of(url))
    page = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    whole = (
        F.when(target == "", None)
        .when(target.rlike(r"(?i)^https?://"), target)
        .when(target.rlike(_SCHEME), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(host, target))
        .when(target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(host, page, target))
        .otherwise(F.concat(host, F.regexp_replace(page, r"[^/]*$", ""), target))
    )
    rest = F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1)
    return F.concat(F.lit("http://"), host_of(whole), without_dots(path_of(whole)), rest)


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Return page_id, host, path, rule and verdict of each row of `pages` (page_id, url, html).

    Repeated rows stay repeated; a null or malformed url has no host, no
    rule and no aliases, and is allowed.  Null html holds no links.
    """
    judged = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        page_key(F.col("url")).alias("key"),
    ).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))

    links = pages.select(
        "url", F.explode(F.array(*(F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH)))).alias("found")
    ).where("found <> ''")
    # In html an ampersand within an address is written `&amp;`.
    target = absolute(F.regexp_replace("found", "&(?:amp|#38);", "&"), F.col("url"))
    links = links.select(page_key(F.col("url")).alias("a"), target.alias("target")).where("a is not null and target is not null")
    links = links.withColumn("b", page_key(F.col("target"))).where("b is not null")
    components = connected_components(links).select(F.col("node").alias("key"), "component")

    # Link targets that are no pages themselves have a say in the decision too.
    targets = links.select(
        F.col("b").alias("key"), fitting_rule(host_of(F.col("target")), path_of(F.col("target")), rules).alias("rule")
    )
    said = judged.select("key", "rule").unionByName(targets).where("key is not null and rule is not null")
    said = said.withColumn("allows", verdict_of(F.col("rule"), rules) == "allow")
    said = said.groupBy("key").agg(F.max("allows").alias("allows"))
    group = F.coalesce("component", "key")
    decided = said.join(components, "key", "left").groupBy(group.alias("group")).agg(F.max("allows").alias("allows"))
    shared = F.when(F.col("allows"), "allow").when(~F.col("allows"), "block").otherwise("allow")
    return (
        judged.join(components, "key", "left")
        .withColumn("group", group)
        .join(decided, "group", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(verdict_of(F.col("rule"), rules), shared).alias("verdict"))
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page of the folder's pages table."""
    return judge_pages(read_table(spark, data_dir, "pages"))
