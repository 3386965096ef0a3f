"""Boilerplate lines by their frequency within a site.

Menus, notices and footers stand on many pages of one site, while a line that is common on the web
as a whole may be content on each page. So the pages that contain a line are counted per site and
set against the number of pages of that site. Copies of a page count as one page: a text is no
boilerplate because it was collected often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

#: Share of a site's pages from which a line counts as boilerplate.
RATIO = 0.1

_BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|nav|header|footer|body)\b[^>]*>"
_UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<!doctype[^>]*>"


def html_text(html: Column) -> Column:
    """Visible text of a page with a line for each block element."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), _BREAKS, "\n")
    return F.regexp_replace(text, r"<[^>]*>", "")


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, without user and port; null if there is none."""
    host = F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = RATIO) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of the column ``text``, and two more columns:
    ``n_lines``, the lines that are not blank, and ``n_dropped``, how many of them went.

    A line, without the spaces around it, is boilerplate on a site if more than ``ratio`` of all pages
    of that site contain it, whatever their number. No line is common to a single page, so a line that
    no other page has always stays. Pages of a site with the same lines count as one page, and so do
    all its pages without lines. Blank lines stay. Pages without a site form one site of their own; a
    null text stays null and has no lines. All other columns and repeated rows pass unchanged, but for
    columns named like the two new ones, which are replaced. An empty table gives an empty one.
    """
    sites = F.coalesce(F.col(site).cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    keys = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_key))
    keys = F.coalesce(keys, F.array().cast("array<bigint>"))
    distinct = write_stage(pages.select(sites.alias("_site"), keys.alias("_keys")).distinct(), "page-lines")
    totals = distinct.groupBy("_site").agg(F.count("*").alias("_pages"))
    common = (
        distinct.select("_site", F.explode("_keys").alias("_key"))
        .groupBy("_site", "_key")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .join(totals, "_site")
        .where(F.col("_n") > ratio * F.col("_pages"))
    )
    # At most (lines of an average page) / ratio keys for each site. Stored, so that the join below has
    # nothing to aggregate and Spark can send this side to all tasks or divide the pages of a large site.
    by_site = write_stage(common.groupBy("_site").agg(F.collect_list("_key").alias("_common")), "common-lines")
    shown = F.size(F.filter(lines, lambda x: F.trim(x) != ""))
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_common", _line_key(x)))
    left = F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return (
        pages.withColumn("_site", sites)
        .join(by_site, "_site", "left")
        .withColumn("n_lines", F.coalesce(F.when(F.col(text).isNotNull(), shown), F.lit(0)))
        .withColumn("n_dropped", F.when(F.col("_common").isNull() | F.col(text).isNull(), 0).otherwise(F.size(lines) - F.size(kept)))
        .withColumn(text, left)
        .drop("_site", "_common")
    )
