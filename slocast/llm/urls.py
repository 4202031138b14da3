"""Block and allow rules for web pages, extended to other addresses of the same page.

Redirects and canonical links say which addresses stand for one page.  All addresses
that such links connect, over any number of steps, form one component; where a rule
blocks one of them, the others are blocked too, unless a rule allows one.  A rule that
fits an address itself always decides for it.
"""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.llm.batches import quoted
from slocast.llm.components import connected_components
from slocast.session import ship_package
from slocast.sources.sinks import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def absolute_address(page: str | None, base: str | None, target: str) -> str | None:
    """Where a link of a page leads, by the page's own address and that of its base element, if it has one."""
    try:
        return urljoin(urljoin(page or "", base or ""), target)
    except ValueError:
        return None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` of canonical links and of redirects in the pages' own HTML, as whole addresses."""
    ship_package(pages.sparkSession)
    tags = F.regexp_extract_all(F.col(quoted(html_col)), F.lit(r"(?is)(<(?:link|meta|base)\s[^>]*>)"), 1)
    tag, href = F.col("tag"), r"(?i)\shref\s*=\s*[\"']?\s*([^\"'\s>]+)"
    base = F.get(F.filter("tags", lambda x: x.rlike("(?i)^<base") & x.rlike(href)), F.lit(0))
    target = F.when(tag.rlike(r"(?is)^<link.*rel\s*=\s*[\"']?canonical"), F.regexp_extract(tag, href, 1)) \
        .when(tag.rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh"),
              F.regexp_extract(tag, r"(?i)url\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    # Other tags are left out first, so that a page's base is looked for once and among few.
    tags = F.filter(tags, lambda x: x.rlike("(?i)canonical|refresh|^<base"))
    links = pages.select(F.col(quoted(url_col)).alias("source"), tags.alias("tags")) \
        .withColumn("base", F.regexp_extract(base, href, 1)).select("source", "base", F.explode("tags").alias("tag")) \
        .select("source", "base", target.alias("target")).where("target <> ''")
    resolve = F.udf(absolute_address, "string", useArrow=True)
    return links.select("source", resolve("source", "base", "target").alias("target")) \
        .where("target like '%://%'")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``node, rule, verdict``: the longest rule that fits each address (``node, host, path``), if any does."""
    labels = F.split("host", r"\.")
    # No rule fits more labels than the longest rule host has, however long the address is.
    most = max(rules.agg(F.max(F.size(labels))).first()[0] or 0, 1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("suffix"), F.coalesce("path", F.lit("")).alias("start"),
                         F.lower("verdict").alias("verdict")).withColumn("rule", F.concat("suffix", "start"))
    # Among equal rules the one that allows comes first.
    rank = F.struct(F.length("rule").alias("n"), (F.col("verdict") == ALLOW).alias("allows"), "rule", "verdict")
    return addresses.where("host <> ''").withColumn("suffix", F.explode(suffixes)) \
        .join(broadcast_if_small(rules), "suffix").where(F.startswith("path", "start")) \
        .groupBy("node").agg(F.max(rank).alias("best")).select("node", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id",
                url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``id_col, host, path, rule, verdict``: one row per page.

    ``links`` has ``source, target`` addresses that stand for one page, ``rules`` has
    ``host, path, verdict``: a rule fits its host and all subdomains where the path starts with
    the rule's, and the longest one decides.  Pages that no rule fits get the verdict of
    their component: ``allow`` if a rule allows one of its addresses, else ``block`` if one is
    blocked, else ``default``.  A null address, or one without ``://``, has an empty host and
    path, fits no rule and is linked to nothing.  Scheme, query and fragment make no
    difference.  Repeated rows are judged alike.
    """
    def address(url: str) -> Column:
        host, path = host_and_path(F.col(url))
        return F.struct(host.alias("host"), path.alias("path"))

    judged = pages.select(F.col(quoted(id_col)).alias("id"), address(quoted(url_col)).alias("at"))
    judged = stored(judged.select("id", "at.*").withColumn("node", F.xxhash64("host", "path")), "page-addresses")
    pairs = links.select(address("source").alias("a"), address("target").alias("b"))
    pairs = stored(pairs.where("a.host <> '' and b.host <> ''"), "page-links")
    addresses = judged.select("node", "host", "path").union(
        pairs.select(F.explode(F.array("a", "b")).alias("x")).select(F.xxhash64("x.host", "x.path"), "x.*")).distinct()
    ruled = stored(fitting_rules(addresses, rules), "ruled-addresses")
    same = stored(connected_components(pairs.select(F.xxhash64("a.host", "a.path").alias("a"),
                                                    F.xxhash64("b.host", "b.path").alias("b"))), "page-components")
    spread = same.join(ruled, "node").groupBy("component").agg(
        F.when(F.bool_or(F.col("verdict") == ALLOW), ALLOW).otherwise(BLOCK).alias("inherited"))
    inherited = stored(same.join(spread, "component").select("node", "inherited"), "inherited-verdicts")
    return judged.join(broadcast_if_small(ruled), "node", "left").join(broadcast_if_small(inherited), "node", "left") \
        .select(F.col("id").alias(id_col), "host", "path", "rule",
                F.coalesce("verdict", "inherited", F.lit(default)).alias("verdict"))
