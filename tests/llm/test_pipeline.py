import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from hemicycle.sources.scratch import materialize
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_df,
    random_text,
)
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    validated_sequence_sizes,
    reference_pieces,
)


def write_corpus(tmp_path, rows):
    column_types = dict(
        doc_id="int64", text="utf8", lang="utf8", source="utf8", n_chars="int64"
    )
    records = [
        dict(zip(column_types, (*row, "en", "site", len(row[1] or "")))) for row in rows
    ]
    table = pa.Table.from_pylist(records, pa.schema(column_types.items()))
    pq.write_table(table, tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = random_text(100, 40)
    clean_rows = [(n, random_text(n, 50)) for n in range(6)]
    rows = [
        *((n, f"{text}\n{footer}") for n, text in clean_rows),
        (10, "again and again " * 50),
        (11, None),
        (12, footer),
        (
            13,
            random_text(0, 50) + " more",
        ),  # Near-duplicate of doc 0 only after footer removal.
        (14, random_text(14, 3000)),
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).toArrow()
    assert sorted_tuples(result, *PIECE_COLUMNS) == reference_pieces(
        [*clean_rows, rows[-1]]
    )
    validated_sequence_sizes(result)


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark):
    docs = documents_df(spark, [(*row, None) for row in EDGE_CASE_ROWS], extra=True)
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "n_lines_dropped": F.lit("own"),
    }
    docs = materialize(docs.withColumns(extra_columns))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, (7, 15, 13), strict=True):
        filtered = stage(spark, docs, "")
        assert filtered.dtypes == docs.dtypes
        assert (
            sorted_tuples(filtered, *CONFLICTING_COLUMNS, "n_lines_dropped")
            == [(*CONFLICTING_COLUMNS, "own")] * expected_count
        )
    assert sorted_tuples(
        packing_stage(spark, docs, ""), *PIECE_COLUMNS
    ) == reference_pieces(EDGE_CASE_ROWS)


def test_empty_input(spark, tmp_path):
    assert sorted_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []
