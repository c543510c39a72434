import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from hemicycle.entities import DECISION, VOTE
from hemicycle.operators.schemas import SchemaMismatch
from hemicycle.sources.bucketed import BucketedTable
from hemicycle.sources.extract import Extract
from hemicycle.sources.jsonl import read_log_jsonl, write_log_jsonl
from hemicycle.sources.literals import literal_table
from hemicycle.sources.scratch import (
    IterationMaterializer,
    materialize,
    materialized,
    get_checkpoint_dir,
)
from hemicycle.sources.tables import Table, find_superseded_folders
from hemicycle.sources.warehouse import Warehouse
from tests.builders import log_df, utc, log_row, write_extract
from tests.compare import assert_same_rows, sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, SCHEMA).coalesce(1)


def test_table_supports_append_and_full_overwrite(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.append(rows())
    assert table.exists()
    assert table.append(rows(("a", 1))) > 0
    table.append(rows(("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.distinct())
    assert sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert sorted_tuples(snapshot_df) == [("a", 1), ("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id < 7, 0, raise_error('stop')) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, label="retried")
    with pytest.raises(SchemaMismatch):
        table.replace(spark.range(1))
    assert sorted_tuples(table.read()) == [("a", 1)]
    table.replace(rows(("c", 3)), label="retried")
    table.append(rows(("d", 4)))
    assert sorted_tuples(table.read()) == [("c", 3), ("d", 4)]
    superseded = [Path(path).name for path in table.writes.superseded()]
    assert superseded == ["000002-full-retried", "000001-more"]


def test_random_ids_compress_to_under_20_bytes_per_row(spark, tmp_path):
    ids_df = spark.range(50_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "1 AS value"
    )
    assert Table(spark, str(tmp_path), SCHEMA).append(ids_df) < 50_000 * 20


def test_labelled_write_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.append(rows(("a", 1)), "batch-1") == table.append(
        rows(("a", 1)), "batch-1"
    )
    assert sorted_tuples(table.read()) == [("a", 1)]


def test_bucketed_table_preserves_bucket_count_and_leaves_no_catalog_entry(
    spark, spark_conf, tmp_path, rows
):
    path = str(tmp_path / "it's here")
    BucketedTable(spark, path, SCHEMA, ["key"]).append(
        rows(("a", 1), ("b", 1), (None, 1))
    )
    spark_conf({"spark.sql.shuffle.partitions": "3"})
    table = BucketedTable(spark, path, SCHEMA, ["key"])
    with pytest.raises(Exception, match="stop"):
        table.append(
            spark.range(1).selectExpr("'a' AS key", "int(raise_error('stop')) AS value")
        )
    snapshot_df = table.read()
    table.append(rows(("a", 2)))
    assert sorted_tuples(table.read().groupBy("key").sum()) == [
        (None, 1),
        ("a", 3),
        ("b", 1),
    ]
    assert sorted_tuples(table.rows_of(rows(("a", 0), ("a", 0), ("c", 0)))) == [
        ("a", 1),
        ("a", 2),
    ]
    assert (table.buckets, snapshot_df.count()) == (8, 3)
    assert spark.sql("SHOW TABLES LIKE 'hemicycle_*'").isEmpty()


def test_superseded_folders_are_found_at_any_depth_and_in_any_format(
    spark, tmp_path, rows
):
    for _ in range(2):
        Table(spark, f"{tmp_path}/results/run", SCHEMA).replace(rows())
        write_log_jsonl(log_df(spark, VOTE, []), VOTE, f"{tmp_path}/export")
    superseded = [Path(path) for path in find_superseded_folders(spark, str(tmp_path))]
    assert (
        sorted(superseded) == sorted(tmp_path.rglob("000001-full"))
        and len(superseded) == 2
    )


def test_iteration_materializer_deletes_previous_iteration_files(spark):
    materializer = IterationMaterializer()
    first_df = materializer.store(spark.range(3))
    second_df = materializer.store(first_df.selectExpr("id + 1 AS id"))
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in first_df.inputFiles()
    )
    assert sorted_tuples(second_df) == [(1,), (2,), (3,)]


def test_warehouse_copy_can_be_reopened_and_leaves_extract_unchanged(spark, tmp_path):
    extract = Extract(
        spark, write_extract(tmp_path / "in", stemming_changes=[log_row("old")])
    )
    copy = Warehouse.copy_of(extract, str(tmp_path / "copy"), [VOTE])
    copy.log_table(VOTE).append(log_df(spark, VOTE, [log_row("new")]))
    reopened = Warehouse(spark, copy.root)
    assert sorted_tuples(reopened.log(VOTE), "id") == [("new",), ("old",)]
    reopened.log_table(VOTE).replace(reopened.log(VOTE))
    assert sorted_tuples(reopened.log(VOTE), "id") == [("new",), ("old",)]
    assert sorted_tuples(extract.log(VOTE), "id") == [("old",)]
    assert not reopened.has_log(DECISION)


def test_jsonl_export_is_sorted_and_round_trips_all_fields(spark, tmp_path):
    edge_case_rows = [
        log_row(
            "b", "2026-03-04T10:15:20.123456", 2**62 + 1, besluit_tekst=' "é"\\\r\n😀 '
        ),
        log_row("b", None, opmerking="", zaak_ids=["y", None, "x", "x"]),
        log_row("a", besluit_tekst="long " * 50_000),
    ]
    changes_df = log_df(spark, DECISION, edge_case_rows)
    write_log_jsonl(changes_df, DECISION, str(tmp_path))
    text = "".join(
        file.read_text("utf-8") for file in sorted(tmp_path.rglob("part-*.json"))
    )
    records = [json.loads(line) for line in text.splitlines()]
    assert [(record["id"], record["source_updated"]) for record in records] == [
        ("a", "2025-01-01 00:00:00.000000+00:00"),
        ("b", None),
        ("b", "2026-03-04 10:15:20.123456+00:00"),
    ]
    assert all(list(record) == list(DECISION.log_columns) for record in records)
    assert_same_rows(read_log_jsonl(spark, DECISION, str(tmp_path)), changes_df)

    write_log_jsonl(changes_df.filter("id = 'a'"), DECISION, str(tmp_path))
    assert sorted_tuples(read_log_jsonl(spark, DECISION, str(tmp_path)), "id") == [
        ("a",)
    ]


def test_plain_jsonl_read_fails_fast_on_missing_or_malformed_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log_jsonl(spark, VOTE, str(tmp_path))
    line = '{"id": "a", "source_updated": "2026-03-04 10:15:20+01:00"}'
    (tmp_path / "stemming_changes.jsonl").write_text(f"\n{line}\n  \n{line}\n")
    result_df = read_log_jsonl(spark, VOTE, str(tmp_path))
    assert (
        sorted_tuples(result_df, "source_updated")
        == [(utc("2026-03-04T09:15:20"),)] * 2
    )
    # Deliberately truncate the record to produce malformed JSON.
    (tmp_path / "besluit_changes.jsonl").write_text(line[:-9])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_log_jsonl(spark, DECISION, str(tmp_path)).collect()


def test_intermediate_tables_use_configured_checkpoint_dir(spark, spark_conf, tmp_path):
    spark_conf({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark_conf({"spark.checkpoint.dir": str(tmp_path)})
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        temp_files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert all(
            file.is_relative_to(tmp_path) and file.exists() for file in temp_files
        )
    assert not any(file.exists() for file in temp_files)
    assert retained_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
