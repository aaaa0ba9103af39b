"""Block and allow rules for URLs, carried over to the aliases of a page.

Redirects and canonical links connect URLs that stand for one page.  A blocked
URL blocks all URLs connected with it, unless a rule allows one of them.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules (host and path, verdict); a rule covers the host's subdomains and all longer paths.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased for A-Z, and path; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add host, path and the longest fitting rule with its verdict (``rule``, ``ruling``), null without one."""
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumn("host", host).withColumn("path", path)
    rule = ruling = F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda pair: len(pair[0])):
        domain, slash, rest = text.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))) & F.startswith("path", F.lit(slash + rest))
        rule, ruling = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    return urls.withColumn("rule", rule).withColumn("ruling", ruling)


def resolved(target: Column, base: Column) -> Column:
    """The absolute URL that ``target`` means on the page ``base``; null if that has no ``://``."""
    site = F.regexp_extract(base, r"^[^/?#]*://[^/?#]*", 0)
    page = F.regexp_extract(base, r"^[^?#]*", 0)
    folder = F.concat(site, F.regexp_extract(F.substr(page, F.length(site) + 1), r"^.*/", 0))
    joined = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"^[^/?#]*:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(page, target))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), target))
    )
    # Steps up and to the same folder, in the path alone.
    head = F.regexp_extract(joined, r"^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(F.substr(joined, F.length(head) + 1), r"^[^?#]*", 0)
    rest = F.substr(joined, F.length(head) + F.length(path) + 1)
    up = lambda parts: F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    step = lambda parts, part: F.when(part == "..", up(parts)).when(part == ".", parts).otherwise(F.concat(parts, F.array(part)))
    kept = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    folder_end = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    plain = F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(head, F.array_join(kept, "/"), folder_end, rest)).otherwise(joined)
    return F.when(F.contains(base, F.lit("://")), plain)


def links_in_pages(pages: DataFrame) -> DataFrame:
    """Links (source, target) that pages declare: canonical links and refresh redirects.

    Attributes may come in any order and case; relative targets are resolved
    against the page's URL.  Pages without URL or html declare none.
    """
    tags = pages.where("url is not null").select(F.col("url").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*(?:canonical|refresh)[^>]*>"), F.lit(0))).alias("tag"))
    value = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    attribute = lambda name: F.concat(*(F.regexp_extract("tag", rf"(?i)\s{name}{value}", group) for group in (1, 2, 3)))
    canonical = F.when(F.col("tag").rlike(r"(?i)^<link") & attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), attribute("href"))
    refresh = F.when(F.col("tag").rlike(r"(?i)^<meta") & (F.lower(attribute("http-equiv")) == "refresh"), F.regexp_extract(attribute("content"), r"""(?i)\burl\s*=\s*["']?([^"']*)""", 1))
    target = F.replace(F.trim(F.regexp_replace(F.coalesce(canonical, refresh), "#.*", "")), F.lit("&amp;"), F.lit("&"))
    found = tags.select("source", target.alias("target")).where("target != ''")
    return found.select("source", resolved(F.col("target"), F.col("source")).alias("target")).where("target is not null")


def filter_urls(pages: DataFrame, redirects: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every row of ``pages``.

    ``redirects`` has the columns (source, target).  A page with a rule gets the
    rule's verdict.  Any other is blocked if a URL connected with it is blocked
    and none is allowed; else it is allowed.  Null URLs have no host or path.
    """
    links = redirects.select("source", "target").unionByName(links_in_pages(pages))
    nodes = connected_components(links)
    ruled = judged(nodes.withColumnRenamed("node", "url"), rules)
    groups = ruled.groupBy("component").agg(F.max(F.col("ruling") == "allow").alias("allowed"), F.max(F.col("ruling") == "block").alias("blocked"))
    blocked = ruled.join(groups.where("blocked and not coalesce(allowed, false)"), "component").select("url", F.lit("block").alias("by_alias"))
    pages = judged(pages.select("page_id", "url"), rules).join(blocked, "url", "left")
    return pages.select("page_id", "host", "path", "rule", F.coalesce("ruling", "by_alias", F.lit("allow")).alias("verdict"))
