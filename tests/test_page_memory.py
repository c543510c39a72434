"""Pages are sent to the Python worker in small batches, regardless of partition size."""

import pytest
from pyspark.sql import functions as F

from hemicycle.entities import VOTE
from hemicycle.ingest.validation import validate_pages
from hemicycle.sources.atom import parse_atom_page
from tests.builders import feed_entry, feed_page

PAGES_PER_TASK = 5000


@pytest.fixture
def long_tasks(spark):
    """Return synthetic 10 kB pages. Reading the last page of a partition raises an error."""
    page = feed_page(
        VOTE, [feed_entry("stemming", "v", 101, f"<soort>{'x' * 10_000}</soort>")]
    )
    num_tasks = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, num_tasks * PAGES_PER_TASK, numPartitions=num_tasks).toDF(
        "page_id"
    )
    is_last = (F.col("page_id") + 1) % PAGES_PER_TASK == 0
    body = F.when(is_last, F.raise_error("read too far ahead")).otherwise(page["body"])
    return ids_df.withColumns(
        {name: F.lit(value) for name, value in page.items()} | {"body": body}
    )


def test_parsing_does_not_buffer_entire_partition(long_tasks):
    entries_df = long_tasks.select(F.inline(parse_atom_page("body")["entries"]))
    assert entries_df.first().record.id == "v"


def test_validation_does_not_buffer_entire_partition(long_tasks):
    first_page = validate_pages(long_tasks).first()
    assert (first_page.reasons, [record.id for record in first_page.records]) == (
        [],
        ["v"],
    )
