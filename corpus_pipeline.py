"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Intermediate results are materialized as Parquet,
so losing an executor only recomputes part of one stage. Empty input produces empty output, and
extra columns pass through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.boilerplate import remove_boilerplate
from hemicycle.llm.jaccard import drop_near_duplicates
from hemicycle.llm.queries import read_documents, build_sequence_layout
from hemicycle.llm.repetition import drop_repetitive
from hemicycle.sources.scratch import IterationMaterializer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`.

    Documents containing only boilerplate are dropped. Those that were already blank are kept.
    """
    # Pad the name to be longer than every existing column name to avoid a collision.
    dropped_count_col = "dropped".ljust(max(map(len, docs.columns)) + 1, "_")
    cleaned = remove_boilerplate(docs, count_column=dropped_count_col)
    filtered = cleaned.filter(
        (F.col(dropped_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(dropped_count_col)
    return filtered.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null text contributes only its end token."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result."""
    docs = read_documents(spark, sf_dir)
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
