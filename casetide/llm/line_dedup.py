"""Removing the lines that a site repeats on many of its pages, with SQL functions alone.

A line is boilerplate where the pages of a site that hold it, divided by all pages of that site,
exceed a ratio. The same line stays on sites that use it rarely.

Only hashes of lines are shuffled, and counts are summed before they are. A site has fewer
boilerplate lines than ``1 / ratio`` of its average pages have lines, however many pages it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import attach, whole_text, unpack_with_text
from casetide.llm.spans import let
from casetide.operators.skew import join_lookup
from casetide.workspace import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3
PADDING = " \t\r\f\v"


def url_host(url: Column) -> Column:
    """The host of a URL, in lower case, to serve as ``site``. It is null if there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_hash(line: Column) -> Column:
    """What identifies a line, apart from its padding. A blank line has null."""
    content = F.btrim(line, F.lit(PADDING))
    return F.when(content != "", F.xxhash64(content))


def _find_boilerplate(
    docs: DataFrame, site: Column, ratio: float, fewest_pages: int
) -> DataFrame:
    """``site`` and the hashes of its ``boilerplate`` lines, for the sites that have any."""
    lines = F.array_distinct(F.transform(F.split(whole_text(), "\n"), _line_hash))
    pages = docs.select(
        site, F.xxhash64(whole_text()).alias("content"), lines.alias("lines")
    )
    pages = materialize(pages.distinct())
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    repeated = (
        pages.select("site", F.explode("lines").alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= fewest_pages)
    )
    return (
        join_lookup(repeated, totals, ["site"], "inner")
        .filter(F.col("pages") / F.col("site_pages") > ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def _with_kept_lines(
    docs: DataFrame, site: Column | str, ratio: float, fewest_pages: int
) -> DataFrame:
    """Each ``row`` with all its ``lines`` and the ``kept`` ones."""
    name = F.col(site) if isinstance(site, str) else site
    site = F.struct(name.cast("string").alias("name")).alias("site")
    rows = attach(
        docs, _find_boilerplate(docs, site, ratio, fewest_pages), [site], "left"
    )
    text = whole_text("row.text")
    lines = F.col("lines")
    split = F.when(text != "", F.split(text, "\n")).otherwise(F.array())

    def without(found: Column) -> Column:
        def stays(line: Column) -> Column:
            return ~F.array_contains(found, _line_hash(line)).eqNullSafe(True)

        return F.when(F.size(found) > 0, F.filter(lines, stays)).otherwise(lines)

    kept = let(
        F.array_intersect(F.transform(lines, _line_hash), "boilerplate"), without
    )
    return rows.withColumn("lines", split).select("row", "lines", kept.alias("kept"))


def report_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    fewest_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` without boilerplate.

    A line must be on more than ``ratio`` of a site's pages, and on ``fewest_pages`` at least, so
    that a small site keeps its content. A line exactly at the ratio stays. Lines are compared
    without their padding, and blank ones always stay.

    Pages of a site with the same text, such as repeated rows, count as one page: copying an
    article does not make it boilerplate. Rows without a site form one site. A null or empty text
    has no lines, and a long one is read whole. Other columns are ignored. An empty table gives an
    empty result.
    """
    return _with_kept_lines(docs, site, ratio, fewest_pages).select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"),
    )


def drop_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    fewest_pages: int = MIN_PAGES,
) -> DataFrame:
    """All rows of ``docs``, with the text of `report_boilerplate`. A null text stays null."""
    rows = _with_kept_lines(docs, site, ratio, fewest_pages)
    return unpack_with_text(rows, F.array_join("kept", "\n"))
