"""Remove boilerplate lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.frames import row_key
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import materialize

MAX_RATIO = 0.01
MIN_PAGES = 5


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each (`host`, `line_hash`) whose `pages` / `host_pages` ratio exceeds `max_ratio`.

    A line must also appear in at least two distinct texts of the site, regardless of site size, or
    in at least `min_pages` duplicates of one text. Every row counts as a page, including duplicate
    and empty rows, and a line is counted once per page. Rows with a null host form one site. Lines
    are split on line feeds and compared exactly; blank lines are never boilerplate.
    """
    frequent_lines = _find_frequent_lines(_hash_lines(docs, host), max_ratio, min_pages)
    return frequent_lines.withColumn("host", F.col("host.name"))


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str = "n_lines_dropped",
) -> DataFrame:
    """Remove each site's boilerplate from `text`, as defined by `find_boilerplate_lines`.

    All rows are kept. Null text stays null, and text that is entirely boilerplate becomes empty.
    The number of removed lines is written to `count_column`, overwriting any existing column of
    that name. Other columns pass through.

    Lines are counted and matched by hash. Texts are shuffled once, by document rather than host,
    so a large site or a line on every page does not cause skew. Lines are removed by index, so the
    cost is linear in text length regardless of how many are removed.
    """
    pages = materialize(_hash_lines(docs, host))
    frequent_lines = _find_frequent_lines(pages, max_ratio, min_pages).select(
        "host", "line_hash"
    )
    lines = pages.select(
        "page", "page.host", F.posexplode("hashes").alias("number", "line_hash")
    )
    boilerplate_by_page = (
        lookup_join(lines, frequent_lines, ["host", "line_hash"], "left_semi")
        .groupBy("page")
        .agg(F.collect_set("number").alias("unwanted"))
    )
    joined = lookup_join(
        docs.select(_page_join_key(host), F.struct("*").alias("row")),
        boilerplate_by_page,
        "page",
        "left",
    )
    joined = joined.withColumn(
        "lines", F.when(F.isnotnull("unwanted"), F.split("row.text", "\n"))
    )
    content_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "unwanted"
    )
    content_lines = F.transform(content_indices, lambda index: F.get("lines", index))
    text = F.coalesce(F.array_join("kept", "\n"), "row.text")
    dropped_count = F.coalesce(
        F.array_size("lines") - F.array_size("kept"), F.lit(0)
    ).cast("long")
    cleaned_row = (
        F.col("row").withField("text", text).withField(count_column, dropped_count)
    )
    return (
        joined.withColumn("kept", content_lines)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _page_join_key(host: Column | str) -> Column:
    """Build a page's join key. The host is wrapped in a struct to make the join null-safe."""
    host_col = F.col(host) if isinstance(host, str) else host
    return F.struct(row_key(), F.struct(host_col.alias("name")).alias("host")).alias(
        "page"
    )


def _hash_lines(docs: DataFrame, host: Column | str) -> DataFrame:
    """Return each `page` key with its line `hashes` in order, using null for blank lines."""
    lines = F.split("text", "\n")
    hashes = F.transform(
        lines, lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line))
    )
    return docs.select(_page_join_key(host), hashes.alias("hashes"))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    host_totals = pages.groupBy("page.host").agg(F.count("*").alias("host_pages"))
    line_hash = F.explode(F.array_distinct("hashes")).alias("line_hash")
    in_multiple_texts = F.min("text_hash") != F.max("text_hash")
    repeated_lines = (
        pages.select("page.host", "page.row_key.text_hash", line_hash)
        .filter(F.isnotnull("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"), in_multiple_texts.alias("shared"))
        .filter(F.col("shared") | (F.col("pages") >= min_pages))
        .drop("shared")
    )
    return lookup_join(repeated_lines, host_totals, "host").filter(
        F.col("pages") / F.col("host_pages") > max_ratio
    )
