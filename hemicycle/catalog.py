"""Registry of named queries. Each takes a SparkSession and extract folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hemicycle.analysis import queries as analysis
from hemicycle.history import queries as history
from hemicycle.ingest import queries as ingest
from hemicycle.jobs import queries as jobs
from hemicycle.plans import queries as plans
from hemicycle.quality import queries as quality
from hemicycle.report import queries as report
from hemicycle.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, history, plans, quality, report, analysis, jobs, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
