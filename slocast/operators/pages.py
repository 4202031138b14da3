"""Text extraction from captured HTML replies, as the load-test clients parse them.

* assets: every ``<IMG SRC="...">`` path (case-sensitive); the path runs to the
  next double quote searched from its second character, so it is never empty;
* parameters: the text after a literal key such as ``itemId=``, ``&page=``,
  ``name=minBid value=`` or ``name=maxQty value=``, up to the first ``"``,
  ``?``, ``&`` or ``>``; every occurrence counts, overlapping ones included.

All matching runs in the JVM (``regexp_extract_all``); ``posexplode`` gives the
1-based position of each match in its page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slocast.functions.parsing import DECIMAL_TEXT, strict_int, strict_long

ASSET_PREFIX = '<IMG SRC="'
PARAM_END = '"?&>'


def asset_pattern(prefix: str = ASSET_PREFIX) -> str:
    return "(?s)" + re.escape(prefix) + '(.[^"]*)"'


def param_pattern(key: str) -> str:
    # A look-ahead match is zero-width, so overlapping occurrences are all found.
    return "(?=" + re.escape(key) + "([^" + re.escape(PARAM_END) + "]*))"


def all_assets(html: Column, prefix: str = ASSET_PREFIX) -> Column:
    return F.regexp_extract_all(html, F.lit(asset_pattern(prefix)), 1)


def extract_assets(captures: DataFrame, prefix: str = ASSET_PREFIX) -> DataFrame:
    """``capture_id, pos, asset`` for every embedded image path."""
    df = captures.where(F.col("html").isNotNull()).select(
        "capture_id", F.posexplode(all_assets(F.col("html"), prefix)).alias("p", "asset"))
    return df.select("capture_id", (F.col("p") + 1).cast("int").alias("pos"), "asset")


def extract_param(captures: DataFrame, key: str) -> DataFrame:
    """``capture_id, pos, raw`` for every occurrence of ``key`` in the page."""
    df = captures.where(F.col("html").isNotNull()).select(
        "capture_id",
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(param_pattern(key)), 1)).alias("p", "raw"))
    return df.select("capture_id", (F.col("p") + 1).cast("int").alias("pos"), "raw")


def extract_item_ids(captures: DataFrame) -> DataFrame:
    return extract_param(captures, "itemId=").withColumn("item_id", strict_long(F.col("raw")))


def extract_page_numbers(captures: DataFrame) -> DataFrame:
    return extract_param(captures, "&page=").withColumn("page", strict_int(F.col("raw")))


def extract_min_bids(captures: DataFrame) -> DataFrame:
    raw = F.col("raw")
    return extract_param(captures, "name=minBid value=").withColumn(
        "min_bid", F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double")))


def extract_max_qty(captures: DataFrame) -> DataFrame:
    return extract_param(captures, "name=maxQty value=").withColumn("max_qty", strict_int(F.col("raw")))


def most_linked_items(item_ids: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` items linked from the most pages (then most links, then lowest id)."""
    per_page = (item_ids.where(F.col("item_id").isNotNull())
                .groupBy("item_id", "capture_id").agg(F.count(F.lit(1)).alias("n")))
    per_item = per_page.groupBy("item_id").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("links"))
    # orderBy + limit plans as a per-partition top-k followed by a tiny merge.
    best = per_item.orderBy(F.col("pages").desc(), F.col("links").desc(), F.col("item_id").asc()).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(
            F.col("pages").desc(), F.col("links").desc(), F.col("item_id").asc())).cast("int").alias("rank"),
        "item_id", "pages", "links")


def capture_size_by_type(captures: DataFrame, request_types: DataFrame) -> DataFrame:
    """Captured page counts, losses, sizes (code points) and asset totals per page type."""
    # Measure pages before the join so only numbers cross the shuffle, not the HTML.
    c = captures.select("request_id", F.col("html").isNull().alias("_lost"),
                        F.length("html").alias("_chars"),
                        F.coalesce(F.size(all_assets(F.col("html"))), F.lit(0)).alias("_assets"))
    j = c.join(request_types, "request_id", "left")
    return j.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if("_lost").alias("lost"),
        F.avg("_chars").cast("double").alias("avg_chars"),
        F.max("_chars").cast("bigint").alias("max_chars"),
        F.sum(F.when(~F.col("_lost"), F.col("_assets")).otherwise(0)).cast("bigint").alias("assets"),
    )
