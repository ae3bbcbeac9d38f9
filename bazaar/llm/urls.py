"""Allow and block decisions for web pages that also reach a page's other addresses.

Pages that redirect to each other, or name the same canonical page, are one page under
several addresses. A rule decides for the addresses it fits. The others take over what
the rules say about their aliases, and an explicit allow outweighs any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .aliases import alias_groups

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[\d.]*\s*[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
#: Sites redirect these hosts and endings to the plain address, or the other way round.
MIRROR_HOST, MIRROR_ENDING = r"^(www|m)\.(?=[^.]+\.)", r"(/|/index\.html?|\.html?)$"


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """From behind the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def link_address(link: Column, host: Column, path: Column) -> Column:
    """Address (host and path) that a link on a page leads to; null for no link or one that isn't to a web page."""
    plain = F.regexp_extract(link, r"^([^?#]*)", 1)
    return (
        F.when(link.isNull() | (link == ""), None)
        .when(link.rlike("(?i)^https?://"), F.concat(host_of(link), path_of(link)))
        .when(link.startswith("//"), F.concat(host_of(F.concat(F.lit("http:"), link)), path_of(F.concat(F.lit("http:"), link))))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("/"), F.concat(host, plain))
        .otherwise(F.concat(host, F.regexp_replace(path, "[^/]*$", ""), plain))
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``, with its ``decision``.

    A rule fits its host and all subdomains if the path starts with the rule's. Of equally long rules the
    one with the longer host counts, then an allow.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("decision"))
    fits = addresses.select("host", "path", F.explode(suffixes).alias("rule_host")).join(listed, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule), F.length("rule_host"), F.col("decision") == "allow")
    best = F.max_by(F.struct(rule.alias("rule"), "decision"), order).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.*")


def plain_address() -> Column:
    """The address that a mirror of ``host`` and ``path`` stands for."""
    return F.concat(F.regexp_replace("host", MIRROR_HOST, ""), F.regexp_replace("path", MIRROR_ENDING, ""))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Without a rule of its own a page is blocked
    if a rule blocks one of its aliases and none allows one, and allowed otherwise. Aliases come from canonical links
    and refresh redirects in the HTML, from the usual redirects between www, mobile and plain addresses, and from
    ``redirects``, if given: what a crawler was sent from (``source``, a url) and to (``target``, a url or a path).
    A page without a url has an empty host and path, no aliases, and is allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    found = [link_address(F.regexp_extract(html, pattern, 1), F.col("host"), F.col("path")) for pattern in (CANONICAL, REFRESH)]
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.col(html).alias(html)).select(
        key, "host", "path", plain_address().alias("plain"), F.array_compact(F.array(*found)).alias("links")
    )
    parsed = cut_lineage(parsed, "addresses")
    known = parsed.drop(key)
    if redirects is not None:
        sent = redirects.select(host_of(F.col("source")).alias("host"), path_of(F.col("source")).alias("path"), "target")
        target = link_address(F.col("target"), F.col("host"), F.col("path"))
        known = known.unionByName(sent.select("host", "path", plain_address().alias("plain"), F.array_compact(F.array(target)).alias("links")))
    address = F.concat("host", "path")
    linked = known.select(F.explode("links").alias("link")).select(
        F.substring_index("link", "/", 1).alias("host"), F.regexp_extract("link", r"(?s)^[^/]*(.*)$", 1).alias("path")
    )
    ruled = cut_lineage(match_rules(known.select("host", "path").unionByName(linked).distinct(), rules), "ruled")
    groups = alias_groups(known.where("host != ''").select(address.alias("a"), F.explode(F.array_append("links", F.col("plain"))).alias("b")))
    said = (
        ruled.select(address.alias("address"), "decision").join(groups, "address").groupBy("group")
        .agg(F.bool_or(F.col("decision") == "allow").alias("allowed"))
    )
    blocked = groups.join(said.where("not allowed"), "group").select("address", F.lit("block").alias("inherited"))
    return (
        parsed.select(key, "host", "path", address.alias("address")).join(ruled, ["host", "path"], "left").join(blocked, "address", "left")
        .select(key, "host", "path", "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict"))
    )
