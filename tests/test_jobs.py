import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from hemicycle.jobs import queries
from hemicycle.jobs.build import build_warehouse
from hemicycle.operators.schemas import SchemaMismatch
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import MARTS
from hemicycle.plans.storage import mart_table, write_marts, read_marts
from hemicycle.quality.suite import summary_table
from hemicycle.report.document import build_report_document, write_report
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.extract import Extract
from hemicycle.sources.warehouse import Warehouse
from tests.builders import write_extract
from tests.compare import sorted_tuples
from tests.house import house_logs

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


def test_builds_warehouse_and_report_from_valid_data(spark, tmp_path):
    warehouse = Warehouse.copy_of(
        Extract(spark, write_extract(tmp_path, **house_logs()))
    )
    assert build_warehouse(warehouse, PINNED_SETTINGS).ok
    assert sorted_tuples(summary_table(warehouse).read(), "status") == [("pass",)] * 13
    assert sorted_tuples(warehouse.ledger(), "table_name") == sorted(zip(MARTS))
    assert sorted_tuples(spark.sql("SELECT seat_party_id FROM fct_member_vote")) == [
        ("A",)
    ]
    marts = read_marts(warehouse)
    assert sorted_tuples(marts["mart_party_agreement"]) == [
        (2025, MAY, "A", "B", 1, 1),
        (2025, MAY, "A", "C", 1, 0),
        (2025, MAY, "B", "C", 1, 0),
        (2025, JUNE, "A", "B", 1, 0),
    ]

    (report_file,) = Path(
        write_report(marts, str(tmp_path / "report"), min_shared=2)
    ).glob("part-*")
    report = json.loads(report_file.read_text())
    (term,) = report.pop("terms")
    assert (term["label"], term["parties"]) == ("2025 term", ["A", "B", "C"])
    assert term["cells"][:2] == [
        {"a": "A", "b": "B", "share": 0.5, "both": 2, "same": 1},
        {"a": "A", "b": "C", "share": None, "both": 1, "same": 0},
    ]
    assert list(term["participation"][2].values()) == ["C", 30, 2, 1, 0.5]
    assert term["motions_by_party"] == [{"party": "B", "accepted": 1, "rejected": 1}]
    assert [list(month.values()) for month in report.pop("months")] == [
        ["2026-05-01", 1, "May 2026", 1, 0],
        ["2026-06-01", 2, "Jun 2026", 0, 1],
    ]
    assert report == {
        "overview": {
            "decisions_voted": 2,
            "party_votes": 6,
            "roll_call_decisions": 1,
            "member_votes": 1,
            "first_vote_on": "2026-05-12",
            "last_vote_on": "2026-06-02",
            "latest_source_change_on": "2025-01-01",
        },
        "term_starts": [
            {"month_start": "2023-12-01", "label": "2023 term"},
            {"month_start": "2025-11-01", "label": "2025 term"},
        ],
        "min_shared": 2,
    }


def test_report_lists_latest_term_first(spark, tangled, tmp_path):
    models = Models.of_extract(spark, tangled, PINNED_SETTINGS).compute_once(*MARTS)
    (report_file,) = Path(write_report(models, str(tmp_path), 20)).glob("part-*")
    assert [
        term["term_id"] for term in json.loads(report_file.read_text())["terms"]
    ] == [2025, 2023, 2021]


def test_report_raises_when_max_parties_exceeded(spark, tmp_path):
    models = Models.of_extract(
        spark, write_extract(tmp_path, **house_logs()), PINNED_SETTINGS
    )
    models.compute_once(*MARTS)
    assert build_report_document(models, 2, max_parties=3).first().terms[0].parties == [
        "A",
        "B",
        "C",
    ]
    with pytest.raises(Py4JJavaError, match="over 2 parties"):
        build_report_document(models, 2, max_parties=2).first()


def test_schema_mismatch_prevents_all_mart_writes(spark, empty, warehouse):
    models = Models.of_extract(spark, empty, PINNED_SETTINGS)
    models.use({"mart_overview": models.mart_overview.drop("party_votes")})
    with pytest.raises(SchemaMismatch, match="party_votes: missing"):
        write_marts(warehouse, models)
    assert not any(mart_table(warehouse, name).exists() for name in MARTS)


def test_build_raises_when_change_log_is_missing(warehouse):
    with pytest.raises(FileNotFoundError, match="stemming_changes"):
        build_warehouse(warehouse, PINNED_SETTINGS)
