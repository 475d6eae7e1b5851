"""Allow and block rules for web pages, carried over to the other addresses of a page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import saved, table

#: (decision, host and path): the rules applied to crawled pages.
PAGE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'>\s]+)"""
_REFRESH = r"""(?is)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'>\s]+)"""


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as rows (rule, decision) for ``judge_pages``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(decision).alias("decision")) for decision, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """Host, path and query of a url: the same page whatever the scheme or fragment."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(url_host(url), rest))


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps are taken; none leads above the root."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.array_join(
        F.aggregate(
            parts,
            F.array().cast("array<string>"),
            lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
            .when(part == ".", done)
            .otherwise(F.concat(done, F.array(part))),
        ),
        "/",
    )


def absolute_url(target: Column, url: Column) -> Column:
    """The url that a link target stands for on the page ``url``."""
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    full = F.when(path == "", url_path(url)).otherwise(_without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))))
    return (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("#"), url)
        .otherwise(F.concat(F.lit("http://"), url_host(url), full, rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between addresses of one page: canonical links and redirects in its HTML."""
    targets = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    found = pages.select("url", F.explode(F.filter(targets, lambda t: t != "")).alias("target"))
    absolute = absolute_url(F.col("target"), F.col("url"))
    return found.select(address(F.col("url")).alias("a"), address(absolute).alias("b")).where("a <> b").distinct()


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest rule that fits (rule, decision; null without one) to rows with a distinct url.

    A rule fits its host and all subdomains where the path starts with the rule's path. Of two
    equal rules with different decisions, allow holds.
    """
    rules = rules.select("rule", "decision", F.substring_index("rule", "/", 1).alias("rule_host"))
    rules = rules.withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)"))
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    labels = F.slice(F.reverse(F.split(F.col("host"), r"\.")), 1, deepest)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, 1, n)), "."))
    fits = (
        urls.select("url", "path", F.explode(suffixes).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), F.col("decision") == "allow", "rule", "decision")).alias("best"))
    )
    return urls.join(fits, "url", "left").select(*urls.columns, "best.rule", "best.decision")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per row of pages.

    A page's own longest rule decides. A page without one is blocked when another address of it
    (connected by redirects or canonical links, crawled or not) is blocked and none is expressly
    allowed; else it is allowed. ``links`` holds further pairs of addresses (a, b), such as a
    crawler's redirect log. A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed. Repeated rows are judged alike and stay; other columns are not read.
    """
    urls = pages.select("url").where("url is not null").distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = matched_rules(urls, rules)

    found = page_links(pages)
    links = saved(found if links is None else reduce(DataFrame.unionByName, [found, links.select("a", "b")]))
    if not links.isEmpty():
        members = connected_components(links)
        ends = members.select(F.concat(F.lit("http://"), "node").alias("url"))
        ends = ends.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        decided = matched_rules(ends, rules).select(address(F.col("url")).alias("node"), "decision")
        blocked = (
            decided.join(members, "node")
            .groupBy("component")
            .agg(F.max(F.col("decision") == "block").alias("blocks"), F.max(F.col("decision") == "allow").alias("allows"))
            .where("blocks and not coalesce(allows, false)")
        )
        aliases = members.join(blocked, "component").select("node", F.lit("block").alias("inherited"))
        judged = judged.join(aliases, address(F.col("url")) == F.col("node"), "left")
    else:
        judged = judged.withColumn("inherited", F.lit(None).cast("string"))
    judged = judged.select("url", "host", "path", "rule", F.coalesce("decision", "inherited").alias("verdict"))
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page by ``PAGE_RULES``."""
    return judge_pages(table(spark, folder, "pages"), rule_table(spark, PAGE_RULES))
