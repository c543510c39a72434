"""Test API page parsing, validation and casting. Invalid pages and personal data are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hemicycle.entities import DECISION, PERSON, SITTING, VOTE, Entity
from hemicycle.ingest import landing, queries, validation
from hemicycle.sources.atom import parse_atom_page
from hemicycle.sources.extract import Extract
from hemicycle.sources.pages import read_pages, write_response_files
from tests import by_hand
from tests.builders import feed_entry, feed_page, api_page, pages_df, snapshot_page, utc
from tests.compare import (
    assert_same_rows,
    run_on_extracts,
    select_columns,
    records,
    sorted_tuples,
)

ZONE = "Europe/Amsterdam"


def parse_to_log_rows(spark, entity, *pages):
    validated_df = validation.validate_pages(pages_df(spark, list(pages)), [entity])
    return landing.cast_entity_records(
        landing.explode_page_records(validated_df, ZONE), entity, ZONE
    )


def vote_page(fields_xml="", token=1, **entry_options):
    return feed_page(
        VOTE, [feed_entry("stemming", "v", token, fields_xml, **entry_options)]
    )


def test_validation_reports_expected_rejection_reasons(spark):
    duplicate_links = '<besluit ref="a"/><besluit ref="a"/>'
    invalid_integer = "<fractieGrootte>1.5</fractieGrootte>"
    cases = [
        (feed_page(VOTE, []), []),
        (snapshot_page(VOTE, []), []),
        (snapshot_page(VOTE, [{"Id": "v", "Other": {"deep": [1]}}]), []),
        (vote_page(duplicate_links + invalid_integer, deleted=True), []),
        (vote_page('<other ref="a"/><other ref="b"/><datum>never</datum>'), []),
        (vote_page(invalid_integer + "<fractieGrootte>2</fractieGrootte>"), []),
        (api_page("archive", "Stemming", '{"value": []}'), ["undeclared"]),
        (api_page("feed", "stemming", "<broken"), ["undeclared"]),
        (api_page("feed", "Stemming", ""), ["malformed"]),
        (api_page("feed", "Stemming", vote_page()["body"][:-3]), ["malformed"]),
        (api_page("feed", "Stemming", "<feed/>trailing"), ["malformed"]),
        (api_page("feed", "Stemming", "<html><body/></html>"), ["malformed"]),
        (feed_page(VOTE, ["<entry><content/></entry>"]), ["malformed"]),
        (
            feed_page(VOTE, ["<entry><content><verslag/></content></entry>"]),
            ["malformed"],
        ),
        (api_page("snapshot", "Stemming", ""), ["malformed"]),
        (
            api_page("snapshot", "Stemming", '{"value": [{"Id": "v"}], "next":'),
            ["malformed"],
        ),
        (api_page("snapshot", "Stemming", '{"value": []} trailing'), ["malformed"]),
        (api_page("snapshot", "Stemming", "{'value': []}"), ["malformed"]),
        (api_page("snapshot", "Stemming", '[{"value": []}]'), ["malformed"]),
        (api_page("snapshot", "Stemming", '{"value": {"Id": "v"}}'), ["malformed"]),
        (api_page("snapshot", "Stemming", '{"error": "busy"}'), ["malformed"]),
        (snapshot_page(VOTE, [{"Id": "v"}, 1]), ["malformed"]),
        (snapshot_page(VOTE, [{"Id": "v"}, [{"Id": "w"}], {"Id": "x"}]), ["malformed"]),
        (snapshot_page(VOTE, [{"Id": "v"}, None]), ["malformed"]),
        (snapshot_page(VOTE, [{"Soort": "Voor"}]), ["malformed"]),
        (vote_page(token=None), ["no_token"]),
        (vote_page(token="12a"), ["no_token"]),
        (feed_page(VOTE, [feed_entry("verslag", "v", 1)]), ["wrong_entity"]),
        (vote_page(duplicate_links), ["many_links"]),
        (vote_page(invalid_integer), ["bad_value"]),
        (vote_page(updated="yesterday", deleted=True), ["bad_value"]),
        (snapshot_page(VOTE, [{"Id": "v", "FractieGrootte": ""}]), ["bad_value"]),
        (snapshot_page(SITTING, [{"Id": "s", "Datum": "2026-02-30"}]), ["bad_value"]),
        (
            vote_page(duplicate_links + invalid_integer, token=None),
            ["no_token", "many_links", "bad_value"],
        ),
    ]
    validated_df = validation.validate_pages(
        pages_df(spark, [page for page, _ in cases])
    )
    assert sorted_tuples(validated_df, "page_id", "reasons") == [
        (n, reasons) for n, (_, reasons) in enumerate(cases)
    ]
    assert validated_df.filter("size(reasons) > 0 AND size(records) > 0").isEmpty()


def test_feed_field_parsing_edge_cases(spark):
    xml_fragments = [
        "<d:soort> Voor\n</d:soort><Actor-Naam>a &amp; <![CDATA[<b>]]></Actor-Naam>",
        '<soort>first</soort><SOORT>last</SOORT><actorNaam i:nil="true">x</actorNaam>',
        "<soort>first</soort><soort/><actorNaam> </actorNaam><vergissing>true</vergissing>",
        '<soort ref="x"/><besluit>text</besluit><vergissing>True</vergissing>',
        '<besluit ref="d"/><vergissing>1</vergissing>',
    ]
    entries = [
        feed_entry("Stemming", "v", 1, fields_xml, deleted="True")
        for fields_xml in xml_fragments
    ]
    entries.append(feed_entry("stemming", "v", 2, xml_fragments[0], deleted=True))
    df = parse_to_log_rows(spark, VOTE, feed_page(VOTE, entries))
    columns = ("entry_no", "deleted", "soort", "actor_naam", "vergissing", "besluit_id")
    assert sorted_tuples(df, *columns) == [
        (1, False, " Voor\n", "a & <b>", None, None),
        (2, False, "last", None, None, None),
        (3, False, None, " ", True, None),
        (4, False, None, None, False, None),
        (5, False, None, None, False, "d"),
        (6, True, None, None, None, None),
    ]


def test_parser_serializes_field_names_once_per_distinct_field_list(spark):
    templates = [
        '<fractieGrootte>{0}</fractieGrootte><besluit ref="d{0}"/>',
        '<besluit ref="d{0}"/>',
    ]
    entries = [
        feed_entry("stemming", "v", n, templates[n % 2].format(n)) for n in range(250)
    ]
    page = feed_page(VOTE, entries)
    (parsed_json,) = (
        pages_df(spark, [page]).select(F.to_json(parse_atom_page("body"))).first()
    )
    assert (parsed_json.count("fractieGrootte"), parsed_json.count("besluit")) == (1, 2)
    rows = sorted_tuples(
        parse_to_log_rows(spark, VOTE, page),
        "resume_token",
        "fractie_grootte",
        "besluit_id",
    )
    assert rows == [(n, None if n % 2 else n, f"d{n}") for n in range(250)]


def test_feed_and_snapshot_produce_same_row_for_same_version(spark):
    fields_xml = """<agendapunt ref="item"/><stemmingsSoort i:nil="true"/><status>Ontwerp</status>
        <agendapuntZaakBesluitVolgorde>3</agendapuntZaakBesluitVolgorde>
        <zaak ref="c2"/><zaak ref="c1"/><zaak ref="c2"/>"""
    item = {
        "Id": "d",
        "GewijzigdOp": "2025-07-01T10:00:00.25+02:00",
        "Agendapunt_Id": "item",
        "Status": "Ontwerp",
        "AgendapuntZaakBesluitVolgorde": 3,
        "Zaak": [{"Id": "c2"}, {"Id": "c2"}, {"Id": "c1"}],
    }
    entry = feed_entry("besluit", "d", 41, fields_xml, "2025-07-01T10:00:00.2500000")
    df = parse_to_log_rows(
        spark, DECISION, feed_page(DECISION, [entry]), snapshot_page(DECISION, [item])
    )
    first_row, second_row = select_columns(
        records(df), ["id", "deleted", "source_updated", *DECISION.columns]
    )
    assert first_row == second_row
    assert first_row["source_updated"] == utc("2025-07-01T08:00:00.25")
    assert first_row["zaak_ids"] == ["c1", "c2", "c2"]
    assert sorted_tuples(df, "origin", "resume_token") == [
        ("feed", 41),
        ("snapshot", None),
    ]


def test_snapshot_item_with_only_an_id_is_ingested(spark):
    df = parse_to_log_rows(
        spark,
        DECISION,
        snapshot_page(DECISION, [{"Id": "d"}, {"Id": "e", "Status": ""}]),
    )
    expected = [("d", False, None, []), ("e", False, "", [])]
    assert sorted_tuples(df, "id", "deleted", "status", "zaak_ids") == expected


def test_private_fields_are_never_persisted(spark, warehouse):
    fields_xml = "<achternaam>Proef</achternaam><woonplaats>Nergenshuizen</woonplaats>"
    pages = [
        feed_page(PERSON, [feed_entry("persoon", "p", 1, fields_xml)]),
        feed_page(PERSON, [feed_entry("persoon", "p", None, fields_xml)]),
        snapshot_page(PERSON, [{"Id": "p", "Woonplaats": "Nergenshuizen"}]),
        api_page(
            "snapshot",
            "PersoonReis",
            '{"value": [{"Id": "r", "Bestemming": "Nergenshuizen"}]}',
        ),
    ]
    validated_df = validation.validate_pages(pages_df(spark, pages))
    validation.quarantine(warehouse, validated_df)
    assert "Proef" in str(records(validated_df)) and "Nergenshuizen" not in str(
        records(validated_df)
    )
    assert sorted_tuples(warehouse.quarantine.read(), "page_id", "body") == [
        (1, None),
        (3, None),
    ]
    with pytest.raises(ValueError, match="geboorte_datum"):
        Entity(
            PERSON.name, PERSON.table, {**PERSON.columns, "geboorte_datum": "timestamp"}
        )


def test_rejected_page_is_quarantined_once_with_its_body(spark, warehouse):
    validated_df = validation.validate_pages(
        pages_df(spark, [api_page("feed", "Zaak", "<"), vote_page()])
    )
    validation.quarantine(warehouse, validated_df)
    validation.quarantine(warehouse, validated_df)
    assert sorted_tuples(warehouse.quarantine.read(), "body", "reasons") == [
        ("<", ["malformed"])
    ]
    assert len(list(warehouse.quarantine.writes.current())) == 1


def test_valid_pages_are_not_quarantined(spark, warehouse):
    validation.quarantine(
        warehouse, validation.validate_pages(pages_df(spark, [vote_page()]))
    )
    assert not warehouse.quarantine.exists()


def test_body_with_person_record_is_redacted_for_any_entity(spark):
    # The person record is synthetic.
    wrong_entity_page = feed_page(
        VOTE,
        [feed_entry("persoon", "p", 1, "<geboortedatum>1970-01-01</geboortedatum>")],
    )
    pages = [
        wrong_entity_page,
        {
            **wrong_entity_page,
            "body": wrong_entity_page["body"].partition("<geboortedatum")[0],
        },
        api_page(
            "snapshot", "Zaak", '{"value": [{"Id": "p", "Geboortedatum": "1970-01-01"'
        ),
        feed_page(VOTE, [feed_entry("stemming", "v", None, '<persoon ref="p"/>')]),
        feed_page(VOTE, [feed_entry("stemming", "v", None, '<persoon i:nil="true"/>')]),
        api_page("snapshot", "Stemming", '{"value": [{"Id": "v", "Persoon_Id": "p"'),
    ]
    bodies = [page["body"] for page in pages]
    raw_df = pages_df(spark, pages)
    redacted_rows = sorted_tuples(validation.validate_pages(raw_df), "page_id", "body")
    assert redacted_rows == list(enumerate([None] * 3 + bodies[3:]))
    unredacted_df = validation.validate_pages(raw_df, withhold_persons=False)
    assert sorted_tuples(unredacted_df, "page_id", "body") == list(enumerate(bodies))


def test_custom_entity_is_ingested(spark):
    report = Entity(
        "Verslag", "verslag_changes", {"zaak_id": "string", "aantal": "bigint"}
    )
    entry = feed_entry("verslag", "r", 1, '<zaak ref="c"/><aantal>7</aantal>')
    assert sorted_tuples(
        parse_to_log_rows(spark, report, feed_page(report, [entry])), *report.columns
    ) == [("c", 7)]


def test_each_response_file_is_read_as_one_page(spark, tmp_path):
    partition_dir = tmp_path / "api=feed" / "entity=Stemming"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page=7_5000000000.xml").write_text(
        vote_page("<soort>é\n</soort>")["body"], "utf-8"
    )
    write_response_files(
        pages_df(spark, [snapshot_page(VOTE, [{"Id": "w"}])]), str(tmp_path)
    )
    raw_df = read_pages(spark, str(tmp_path))
    assert sorted_tuples(raw_df, "page_id", "api", "entity", "after_token") == [
        (0, "snapshot", "Stemming", 100),
        (7, "feed", "Stemming", 5_000_000_000),
    ]
    df = landing.cast_entity_records(
        landing.explode_page_records(validation.validate_pages(raw_df), ZONE),
        VOTE,
        ZONE,
    )
    assert sorted_tuples(df, "id", "soort") == [("v", "é\n"), ("w", None)]

    (partition_dir / "notes.txt").write_text("not a page")
    with pytest.raises(Exception, match="not named like a page"):
        read_pages(spark, str(tmp_path)).collect()


def test_response_file_extract_matches_original_extract(spark, realistic, tmp_path):
    write_response_files(Extract(spark, realistic).pages(), str(tmp_path / "api_pages"))
    for query in (
        queries.page_validation,
        queries.feed_entries,
        queries.land_decisions,
    ):
        assert_same_rows(
            *run_on_extracts(spark, query, realistic, str(tmp_path)).values()
        )


def test_response_truncated_mid_character_is_malformed(spark, tmp_path):
    partition_dir = tmp_path / "api=feed" / "entity=Stemming"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page=1_0.xml").write_bytes("<feed><title>é".encode()[:-1])
    validated_df = validation.validate_pages(read_pages(spark, str(tmp_path)))
    assert sorted_tuples(validation.explode_rejection_reasons(validated_df)) == [
        (1, "malformed", "feed", "Stemming")
    ]


def test_page_validation_matches_reference(spark, extracts):
    for extract_dir, result in run_on_extracts(
        spark, queries.page_validation, *extracts
    ).items():
        pages = by_hand.all_pages(extract_dir)
        expected = [
            (p.page_id, reason, p.api, p.entity) for p in pages for reason in p.reasons
        ]
        assert sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize(
    "query, api, entity",
    [
        (queries.feed_entries, "feed", None),
        (queries.snapshot_items, "snapshot", None),
        (queries.land_feed_votes, "feed", VOTE),
        (queries.land_sittings, None, SITTING),
        (queries.land_decisions, None, DECISION),
        (queries.land_persons_allowlist, None, PERSON),
    ],
)
def test_landed_rows_match_reference(spark, extracts, query, api, entity):
    for extract_dir, result in run_on_extracts(spark, query, *extracts).items():
        expected = [
            {
                **row,
                "entity": page.entity,
                "sitting_on": by_hand.local_day(row.get("datum")),
            }
            for page in by_hand.valid_pages(extract_dir, api, entity)
            for row in page.rows
        ]
        assert_same_rows(result, select_columns(expected, result.column_names))


def test_field_audit_matches_reference(spark, extracts):
    for extract_dir, result in run_on_extracts(
        spark, queries.feed_field_audit, *extracts
    ).items():
        entry_counts, populated_counts = Counter(), Counter()
        for page in by_hand.valid_pages(extract_dir, "feed"):
            for fields in page.published:
                entry_counts.update((page.entity, name) for name in fields)
                populated_counts.update(
                    (page.entity, name) for name in fields if fields[name]
                )
        assert sorted_tuples(result) == sorted(
            (
                *field,
                entry_counts[field],
                populated_counts[field],
                by_hand.is_allowed(*field),
            )
            for field in entry_counts
        )
