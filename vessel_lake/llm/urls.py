"""URL allow and block rules, carried over redirects and canonical links to every alias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name where a visitor came from and not what the page is.
_TRACKING = r"(^|&)(utm_[^&=]*|gclid|fbclid|ref)(=[^&]*)?(?=&|$)"
_CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """Lower-cased host, with its port if the URL names one; empty for a null or relative URL."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, up to a query or fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def normal_form(url: Column) -> Column:
    """One text for the spellings of an address.

    Scheme, fragment, last slash and tracking parameters don't count. Null where there is no host.
    """
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&+", "")
    page = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source`` and ``target`` address of every canonical link and refresh redirect in the pages."""
    linked = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    sent = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>;]+)", 1)
    found = pages.select(F.col(url).alias("source"), F.explode(F.array(linked, sent)).alias("target"))
    found = stored(found.where("target != ''"), "url-links")
    target = F.col("target")
    site = F.concat(F.lit("http://"), host_of(F.col("source")))
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.regexp_replace(path_of(F.col("source")), "[^/]*$", ""), target))
    )
    return found.select("source", absolute.alias("target"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on the URL of every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains where the path starts with the rule's; the one with the longest host, then path, wins.
    ``links`` (``source``, ``target``) tie addresses that are the same page. A URL without a rule
    takes the verdict of its aliases: allow if a rule allows any of them, else block if one is blocked.
    All other URLs, null ones too, are allowed.

    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``basis`` (rule, alias or default).
    """
    named = pages.select(F.col(key).alias("id"), F.col(url).alias("url"))
    named = named.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), normal_form(F.col("url")).alias("node"))
    ends = stored(links.select(normal_form(F.col("source")).alias("a"), normal_form(F.col("target")).alias("b")), "url-ends")
    outside = links.select(F.explode(F.array("source", "target")).alias("u"))
    outside = outside.select(host_of(F.col("u")).alias("host"), path_of(F.col("u")).alias("path"), normal_form(F.col("u")).alias("node"))
    places = named.select("host", "path", "node").union(outside).distinct()

    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    policy = rules.select(F.col("host").alias("parent"), F.col("path").alias("start"), F.col("verdict").alias("ruled"))
    rank = F.struct(F.length("parent"), F.length("start"), F.col("ruled") == "allow", F.concat("parent", "start").alias("rule"), "ruled")
    matched = stored(
        places.where("host != ''").select("host", "path", "node", F.explode(parents).alias("parent"))
        .join(policy, "parent").where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path", "node").agg(F.max(rank).alias("best"))
        .select("host", "path", "node", "best.rule", "best.ruled"),
        "url-rules",
    )
    groups = stored(connected_components(ends, "a", "b"), "url-aliases")
    group = F.coalesce("component", "node")
    votes = matched.join(groups, "node", "left").groupBy(group.alias("group")).agg(F.min("ruled").alias("shared"))
    own = named.join(matched.drop("node").distinct(), ["host", "path"], "left")
    placed = own.join(groups, "node", "left").withColumn("group", group).join(votes, "group", "left")
    return placed.select(
        F.col("id").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("ruled", "shared", F.lit("allow")).alias("verdict"),
        F.when(F.col("ruled").isNotNull(), "rule").when(F.col("shared").isNotNull(), "alias").otherwise("default").alias("basis"),
    )
