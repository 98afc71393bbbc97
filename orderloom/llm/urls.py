"""Block and allow lists for URLs that also reach a page's aliases.

Redirects and canonical links say that two addresses show the same page. A block decision for
one address of such a group holds for all of them, unless a rule allows one of them outright.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components
from orderloom.llm.pages import page_tags, read_attributes
from orderloom.llm.saved import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# What every page with a canonical link or redirect has, though maybe in other places.
_NAMES_TARGETS = re.compile("canonical|refresh|&", re.I)
# What follows the delay of a refresh: an address, which may stand in quotes.
_REFRESH = re.compile(r"""\s*[\d.]*[\s;,]*(?:url\s*=\s*)?(?:'([^']*)|"([^"]*)|(.*))""", re.I | re.S)
_ABSOLUTE = re.compile(r"[a-z][a-z0-9+.-]*:", re.I)


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Host in lower case; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rule_for(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name, r.verdict))
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest])


def page_targets(url: str, page: str) -> list[str]:
    """Absolute addresses the page at ``url`` names as its canonical link or redirects to.

    Tags inside comments and scripts don't count.
    """
    base, found = None, []
    if not _NAMES_TARGETS.search(page):
        return found
    for tag, text in page_tags(page):
        if tag not in ("base", "link", "meta"):
            continue
        has = read_attributes(text)
        if tag == "base" and base is None:
            base = has.get("href")
        elif tag == "link" and "canonical" in has.get("rel", "").lower().split():
            found.append(has.get("href", ""))
        elif tag == "meta" and has.get("http-equiv", "").strip().lower() == "refresh":
            found.append("".join(_REFRESH.match(has.get("content", "")).groups("")))
    return [_resolved(_resolved(url, base or ""), target) for target in found if target.strip()]


def _resolved(base: str, target: str) -> str:
    target = target.strip()
    if _ABSOLUTE.match(target):
        return target
    try:
        return urljoin(base, target)
    except ValueError:
        return target


def alias_targets(url: Column, html: Column) -> Column:
    """``page_targets`` of each page."""
    @F.arrow_udf("array<string>")
    def targets(urls: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array([page_targets(u.as_py() or "", p.as_py() or "") for u, p in zip(urls, pages)], pa.list_(pa.string()))

    return targets(url, html)


def _address(url: Column) -> Column:
    """Id of the page an address shows: scheme and fragment make no difference."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    return F.xxhash64(host_of(url), F.regexp_replace(path_of(url), "^/$", ""), query)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``id, host, path, rule, verdict`` for every page.

    A fitting rule decides; of several the longest. Otherwise the page is blocked if an address
    of the same page is blocked and none is explicitly allowed. A null URL or one without
    ``://`` has no host, fits no rule and is allowed. Rows that repeat are judged alike.
    """
    url, html = F.col(url_col), F.col(html_col)
    parts = pages.select(F.col(id_col), url.alias("url"), html.alias("html"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parts.select(id_col, "host", "path", rule_for(rules, F.col("host"), F.col("path")).alias("own"),
                          F.when(F.col("host") != "", _address(F.col("url"))).alias("address"),
                          alias_targets(F.col("url"), F.col("html")).alias("targets"))
    judged = saved(judged, "judged")
    target = judged.filter("address IS NOT NULL").select("address", F.explode("targets").alias("url"))
    target = target.select("address", "url", rule_for(rules, host_of(F.col("url")), path_of(F.col("url")))["verdict"].alias("verdict"),
                           _address(F.col("url")).alias("target")).filter(host_of(F.col("url")) != "")
    roots = connected_components(target, "address", "target")
    known = judged.select("address", F.col("own.verdict").alias("verdict")).unionByName(
        target.select(F.col("target").alias("address"), "verdict")).dropna().distinct()
    decided = known.join(roots.withColumnRenamed("node", "address"), "address", "left") \
        .groupBy(F.coalesce("root", "address").alias("root")).agg(F.min("verdict").alias("spread"))
    # "allow" sorts before "block", so the smallest verdict lets explicit permission win.
    spread = roots.select(F.col("node").alias("address"), "root").unionByName(
        roots.select(F.col("root").alias("address"), "root").distinct()).join(decided, "root").select("address", "spread")
    return judged.join(saved(spread, "spread"), "address", "left").select(
        id_col, "host", "path", "own.rule", F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict"))
