"""Decode the XML change feed and the JSON snapshot into a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.text import field_key
from hemicycle.sources.atom import parse_atom_page
from hemicycle.sources.pages import FEED

# Name prefix for feed fields that reference another record.
LINK_MARKER = "@"

_SKIPTOKEN = r"^[^?#]*\?(?:[^#]*?&)??skiptoken=([^&#]*)"
_SNAPSHOT_PAGE_SCHEMA = "struct<value array<map<string, string>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and add `next_token` and `entries`, which are null if parsing fails.

    An entry holds its `element` name, `id`, `deleted`, `resume_token` and both timestamps as
    strings. Its fields are in the parallel arrays `names` (lowercased, without punctuation) and
    `values`. These are in reverse order, because the last field takes precedence when a name is
    duplicated.
    """
    feed, snapshot = _split_and_repartition(pages)
    return _decode_feed(feed).unionByName(_decode_snapshot(snapshot))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(expression))


def _split_and_repartition(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into feed and snapshot, each with enough partitions to use all cores.

    Pages compress so well that a single input split can take minutes to parse. A snapshot is also
    fetched all at once, so its pages are skewed into a few splits regardless of the split count.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_splits = pages.rdd.getNumPartitions()
    feed = pages.filter(F.col("api") == FEED)
    snapshot = pages.filter(F.col("api") != FEED)
    if num_splits < parallelism:
        feed = feed.repartition(parallelism, "page_id")
    return feed, snapshot.repartition(max(parallelism, num_splits), "page_id")


def _decode_feed(pages: DataFrame) -> DataFrame:
    def build_field_name(child: Column) -> Column:
        return F.concat(
            F.when(child["is_ref"], LINK_MARKER).otherwise(""), field_key(child["name"])
        )

    def decode_entry(item: Column) -> Column:
        record = item["record"]
        deleted = record["verwijderd"].eqNullSafe("true")
        return _named_struct(
            element=record["name"],
            id=record["id"],
            deleted=deleted,
            resume_token=_extract_skiptoken(item["next"]),
            source_updated=record["bijgewerkt"],
            api_updated=item["updated"],
            names=F.when(deleted, F.array()).otherwise(
                F.get("layouts", item["layout"])
            ),
            values=F.when(deleted, F.array()).otherwise(F.reverse(item["values"])),
        )

    layouts = F.transform(
        "document.layouts",
        lambda layout: F.transform(F.reverse(layout), build_field_name),
    )
    return (
        pages.select("*", evaluate_once(parse_atom_page("body")).alias("document"))
        .select("*", evaluate_once(layouts).alias("layouts"))
        .select(
            *pages.columns,
            _extract_skiptoken(F.col("document.next")).alias("next_token"),
            F.transform("document.entries", decode_entry).alias("entries"),
        )
    )


def _decode_snapshot(pages: DataFrame) -> DataFrame:
    null_token = F.lit(None).cast("bigint")

    def decode_entry(item: Column) -> Column:
        return _named_struct(
            element=F.col("entity"),
            id=item["Id"],
            deleted=item["Verwijderd"].eqNullSafe("true"),
            resume_token=null_token,
            source_updated=item["GewijzigdOp"],
            api_updated=item["ApiGewijzigdOp"],
            names=F.transform(F.reverse(F.map_keys(item)), field_key),
            values=F.reverse(F.map_values(item)),
        )

    # Spark ignores content after the first JSON value. Wrapping in an array makes it a parse error.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(",null]"))
    document = F.from_json(
        wrapped_body, f"array<{_SNAPSHOT_PAGE_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    items = F.expr("if(size(document) = 2, document[0].value, NULL)")
    return pages.select("*", evaluate_once(document).alias("document")).select(
        *pages.columns,
        null_token.alias("next_token"),
        F.transform(items, decode_entry).alias("entries"),
    )


def _extract_skiptoken(link: Column) -> Column:
    """Extract a link's `skiptoken`, the feed offset to resume after."""
    return F.regexp_extract(link, _SKIPTOKEN, 1).try_cast("bigint")


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
