"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.literals import literal_table

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row row_key page host hashes lines kept rank position content run words size node ids group "
    "length component first copy _key_hash _0 a.b"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï çödé İ \u212a ΟΔΟΣ e\u0301 日本語 no\xa0break 🙂🙂\x00 \x1c end"),
    (7, "It's  we'll\n\n'RE 12,5. <|endoftext|> a<|startoftext|>b, c.\u0301 \u2003"),
    (8, random_text(8, 60)),
    (8, random_text(8, 60)),
    (8, random_text(9, 60)),
    (None, random_text(10, 60)),
    (None, None),
    (-(2**63), random_text(11, 12)),
    (2**63 - 1, random_text(12, 40_000)),
    (13, "x" * 30_000),
]


def documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows. `extra` adds `CONFLICTING_COLUMNS`."""
    rows = [(*row, "site")[:3] for row in rows]
    docs = literal_table(
        spark, rows, "doc_id bigint, text string, source string"
    ).coalesce(2)
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if extra)
    )


def stored_rows(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as `sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
