"""Removal of lines that are boilerplate on their site.

A page's lines are its texts between HTML tags.  For every host, the pages that contain a line are
divided by all pages of the host, and lines above a ratio are dropped from its pages: menus,
notices and footers go, whatever their wording, and lines that merely occur on many sites stay.

Only hashes of lines are counted, one per page and line, summed before they are shuffled.  A host
has at most its pages' average number of lines over the ratio to drop, so its list stays small.

Edge cases: pages without a readable host form one group; a line that
only one page of a host has stays, however few pages there are; NULL or empty HTML has no lines;
repeated rows count as pages of their own; lines are compared without white space at their ends;
columns named ``host``, ``text``, ``n_lines`` or ``n_dropped`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored


def host(url: Column) -> Column:
    """The host of a URL in lower case, without ``www.``; empty text if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1)
    return F.coalesce(found, F.lit(""))


def lines(html: Column) -> Column:
    """The non-empty texts between tags, scripts and styles left out."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "<>")
    parts = F.transform(F.split(visible, r"<[^>]*>|\n"), lambda x: F.trim(x))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))


def without_site_lines(pages: DataFrame, ratio: float = 0.3) -> DataFrame:
    """``pages`` with ``host``, ``text`` (the lines kept), ``n_lines`` and ``n_dropped``."""
    names = [c for c in pages.columns if c not in ("host", "text", "n_lines", "n_dropped", "html")]
    page = F.struct(*[F.col(f"`{c}`") for c in names]).alias("page")  # apart from the columns made here
    rows = stored(pages.select(page, host(F.col("url")).alias("host"), lines(F.col("html")).alias("lines")), "page_lines")
    totals = rows.groupBy("host").agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    seen = rows.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    common = seen.where("n > 1").join(totals, "host").where(F.col("n") / F.col("pages") > ratio)
    common = stored(common.groupBy("host").agg(F.collect_list("line").alias("common")), "site_lines")
    kept = F.filter("lines", lambda x: ~F.array_contains(F.col("common"), F.xxhash64(x)))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept)
    joined = rows.join(common, "host", "left").withColumn("kept", kept)
    return joined.select(
        *[F.col(f"page.`{c}`") for c in names],
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every page without its site's boilerplate."""
    return without_site_lines(spark.read.parquet(f"{sf_dir}/pages.parquet"))
