"""URL rules that hold for every address of a page.

A rule names a host with its subdomains and the beginning of a path, and allows
or blocks what it fits; the longest fitting rule decides. Pages without a
fitting rule follow the addresses that are the same page: redirects and
canonical links join addresses into components. A component that holds an
explicitly allowed address is allowed, else one that holds a blocked address is
blocked, and everything else is allowed.

A null URL, or one without a scheme, has an empty host and path, fits no rule
and is allowed. Rules of equal length that both fit allow if either does. Each
row is judged, repeated or not. Null and empty HTML declare no links.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_LINK_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _address(url: Column) -> Column:
    """What two URLs of one document share: host, path and query."""
    return F.concat(url_host(url), url_path(url), F.regexp_extract(url, _PARTS, 3))


def declared_links(pages: DataFrame) -> DataFrame:
    """``address, target`` for the canonical links and immediate redirects that
    the HTML of ``pages`` (``url``, ``html``) declares."""
    tags = pages.where(F.col("url").contains("://")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(_LINK_TAGS), 0)).alias("tag")
    )
    quoted = r"""(?is)\b%s\s*=\s*["']?\s*([^"'>\s]+)"""
    canonical = F.col("tag").rlike(r"""(?is)^<link\b.*\brel\s*=\s*["']?[^"'>]*\bcanonical\b""")
    redirect = F.col("tag").rlike(r"""(?is)^<meta\b.*\bhttp-equiv\s*=\s*["']?\s*refresh\b""")
    found = F.when(canonical, F.regexp_extract("tag", quoted % "href", 1)).when(redirect, F.regexp_extract("tag", quoted % "url", 1))
    url, link = F.col("url"), F.col("link")
    absolute = (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(F.lit("http://"), url_host(url), link))
        .otherwise(F.concat(F.lit("http://"), url_host(url), F.regexp_replace(url_path(url), "[^/]*$", ""), link))
    )
    return tags.select("url", F.replace(found, F.lit("&amp;"), F.lit("&")).alias("link")).where("link != ''").select(
        _address(url).alias("address"), _address(absolute).alias("target")
    )


def _fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the rule that decides and its verdict; null if none fits."""
    fits = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        of, slash, start = rule.partition("/")
        own = (host == of) | host.endswith(f".{of}")
        case = own & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(*case) if fits is None else fits.when(*case)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fits is None else fits


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host, path, rule, verdict``.

    ``links`` are pairs ``address, target`` as from ``declared_links``. ``rules``
    are pairs of a verdict and a host with the beginning of a path, such as
    ``("block", "example.org/private/")``.
    """
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address")
    ).withColumn("own", _fitting_rule(F.col("host"), F.col("path"), rules))

    aliases = connected_components(links, "address", "target")
    node = F.concat(F.lit("http://"), "node")
    ruled = aliases.withColumn("verdict", _fitting_rule(url_host(node), url_path(node), rules)["verdict"])
    shared = ruled.groupBy("component").agg(F.min("verdict").alias("shared"))
    by_address = aliases.join(shared.where("shared is not null"), "component").select(F.col("node").alias("address"), "shared")
    return judged.join(by_address, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "shared", F.lit(ALLOW)).alias("verdict")
    )
