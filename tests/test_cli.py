"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pytest

from hemicycle.cli import main
from hemicycle.entities import ENTITIES, VOTE
from hemicycle.jobs.daily import RUN_SUMMARY_SCHEMA
from hemicycle.report.document import read_report
from tests.builders import feed_entry, feed_page, snapshot_page, utc, write_extract
from tests.compare import sorted_tuples
from tests.house import house_logs

NOW_ARGS = ("--now", "2026-09-28T06:00")


@pytest.fixture
def extract(tmp_path):
    orphaned_vote = feed_entry(
        "stemming", "d1-C", 101, '<besluit ref="gone"/><soort>Voor</soort>'
    )
    pages = [feed_page(VOTE, [orphaned_vote]), snapshot_page(VOTE, [{"Id": "v"}])]
    common_fields = {"recorded_at": utc("2026-08-01")}
    checkpoint = {**common_fields, "kind": "checkpoint", "resume_token": 100}
    journal = [{**checkpoint, "entity": entity.name} for entity in ENTITIES]
    journal.append(
        {
            **common_fields,
            "kind": "ledger",
            "table_name": VOTE.table,
            "bytes_written": 10,
        }
    )
    pages = [{"page_id": page_id, **page} for page_id, page in enumerate(pages)]
    tables = {**house_logs(), "api_pages": pages, "load_journal": journal}
    return write_extract(tmp_path / "extract", **tables)


def test_daily_pipeline_can_be_rerun(spark, extract, warehouse, tmp_path, capsys):
    root = warehouse.root
    pages_path = f"{extract}/api_pages.parquet"

    def read_run_summary():
        summary_df = warehouse.table("results/run_summary", RUN_SUMMARY_SCHEMA).read()
        columns = ("mode", "refusal", "raw_rows", "renewed", "build_ok")
        return sorted_tuples(summary_df.filter("entity = 'Stemming'"), *columns)

    assert main(["adopt", root, extract]) == 0
    assert main(["freshness", root, *NOW_ARGS]) == 1
    assert main(["daily", root, pages_path, *NOW_ARGS]) == 0
    assert read_run_summary() == [("feed", None, 8, True, True)]
    assert main(["freshness", root, *NOW_ARGS]) == main(["budget", root]) == 0
    assert main(["daily", root, pages_path, "--storage-limit", "10", *NOW_ARGS]) == 1
    assert read_run_summary() == [("refused", "over_budget", 8, False, True)]
    assert main(["budget", root, "--storage-limit", "10"]) == 1
    assert sorted_tuples(
        read_report(spark, f"{root}/report").select("overview.party_votes")
    ) == [(5,)]

    assert main(["report", root, str(tmp_path / "site")]) == 0
    assert main(["failures", root, "party_active"]) == 0
    capsys.readouterr()
    assert main(["sql", root, "SELECT display_name FROM dim_member"]) == 0
    assert "Proef" in capsys.readouterr().out
    assert main(["superseded", root]) == 0
    assert (
        f"{root}/marts/mart_overview/000001-full"
        in capsys.readouterr().out.splitlines()
    )


def test_bootstrap_load_and_resync_single_entity(extract, warehouse, capsys):
    common_args = [
        warehouse.root,
        f"{extract}/api_pages.parquet",
        "--entity",
        "Stemming",
    ]
    assert main(["load", *common_args]) == 1
    assert "Stemming: not_bootstrapped" in capsys.readouterr().err
    assert [main(["bootstrap", *common_args]) for _ in range(2)] == [0, 1]
    assert main(["load", *common_args]) == 0
    assert sorted_tuples(warehouse.log(VOTE), "id") == [("d1-C",), ("v",)]
    assert main(["resync", *common_args]) == 0
    assert sorted_tuples(warehouse.log(VOTE), "id") == [("d1-C",), ("v",), ("v",)]
    assert main(["status", warehouse.root]) == main(["build", warehouse.root]) == 1


def test_exported_sample_loads_into_new_warehouse(spark, extract, warehouse, tmp_path):
    sample_path = str(tmp_path / "sample")
    sample_warehouse_root = str(tmp_path / "small")
    main(["adopt", warehouse.root, extract])
    assert main(["export-sample", warehouse.root, "2026-06-02", sample_path]) == 0
    assert [
        main(["load-sample", sample_warehouse_root, sample_path, *NOW_ARGS])
        for _ in range(2)
    ] == [0, 1]
    assert sorted_tuples(spark.table("dim_decision"), "decision_id") == [("d2",)]


def test_follow_streams_source_files_in_place(spark, extract, tmp_path):
    follow_args = ["follow", "stream_decision_tally", extract, str(tmp_path / "tally")]
    assert (
        main(follow_args)
        == main([*follow_args, "--output", str(tmp_path / "out")])
        == 0
    )
    tally_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted_tuples(tally_df, "decision_id", "votes") == [("d1", 3), ("d2", 4)]


def test_named_query_writes_all_rows(spark, extract, tmp_path):
    assert main(["query", "stg_votes", extract, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
