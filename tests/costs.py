"""Helpers for measuring Spark job counts and shuffle sizes."""

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def shuffled_bytes(df: DataFrame) -> float:
    """Collect `df` and return the total uncompressed shuffle size of its plan, in bytes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+).*\n.*- Exchange"
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    return sum(
        float(size) * units[unit] for size, unit in re.findall(pattern, plan.getvalue())
    )
