import random
import re

import numpy as np
import pytest

from hemicycle.llm.license_texts import KEY_PHRASES, TEMPLATES, Template
from hemicycle.llm.licenses import CHUNK_WORDS, _find_best_alignments, scan_licenses
from hemicycle.llm.queries import license_scan
from tests.compare import records, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents_df,
    sort_rows,
    executed_plan,
    random_text,
    stored_rows,
)

MIT_LICENSE_TEXT = max(
    (template.text for template in TEMPLATES if template.label == "mit"), key=len
)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, templates=KEY_PHRASES):
    words = split_license_words(text)
    return sorted(
        (start, label)
        for label, phrase in (
            (label, split_license_words(phrase)) for label, phrase in templates
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def matches_by_id(spark, rows, **options):
    result = records(scan_licenses(documents_df(spark, rows), **options))
    return {row["doc_id"]: row["matches"] for row in result}


def test_key_phrase_scan_matches_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "cc by"),
        (8, "cc by"),
        (None, "ALL\nRIGHTS...reserved; cc-by CC_BY"),
        (20, "general public"),
        (21, "cc by écc by all rights reservedé acc by cc bye"),
        *(
            (30 + gap, "x " * (CHUNK_WORDS - gap) + "General Public License")
            for gap in range(4)
        ),
        (40, "cc by " * 1500),
    ]
    result = records(scan_licenses(documents_df(spark, rows, extra=True), KEY_PHRASES))
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            [(m["start"], m["label"]) for m in row["matches"]],
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (i, len(split_license_words(text)), reference_matches(text)) for i, text in rows
    )


def test_query_reports_key_phrases_and_template_labels(spark, realistic):
    rows_by_id = {row["doc_id"]: row for row in records(license_scan(spark, realistic))}
    for doc_id, text in stored_rows(realistic):
        row, phrase_matches = rows_by_id.pop(doc_id), reference_matches(text)
        starts = [start for start, _ in phrase_matches]
        labels = sorted({label for _, label in phrase_matches})
        assert list(row.values())[1:6] == [
            len(split_license_words(text)),
            len(phrase_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        ]
        assert row["labels"] == ",".join(
            sorted({label for _, label in reference_matches(text, TEMPLATES)})
        )
        assert row["score"] == bool(row["labels"])
    assert not rows_by_id


def test_verifies_edited_notices_across_adjacent_diagonals(spark):
    notice = split_license_words(MIT_LICENSE_TEXT)
    prefix = random_text(1, 30)
    edited = [
        *notice[:10],
        "two",
        "more",
        *notice[10:25],
        "changed",
        *notice[26:35],
        *notice[36:],
    ]
    scrambled = [*notice[30:], *notice[15:30], *notice[:15]]
    matches = matches_by_id(
        spark,
        [
            (1, f"{prefix} {' '.join(edited)} {random_text(2, 30)}"),
            (2, " ".join(scrambled)),
            (3, " ".join(notice[: len(notice) // 2])),
            (4, f"{MIT_LICENSE_TEXT} {MIT_LICENSE_TEXT}"),
        ],
    )
    spans = {
        i: [(m["start"], m["end"], m["label"]) for m in matches[i]] for i in matches
    }
    assert spans == {
        1: [(30, 30 + len(edited), "mit")],
        2: [],
        3: [],
        4: [(0, len(notice), "mit"), (len(notice), 2 * len(notice), "mit")],
    }
    assert matches[1][0]["similarity"] == pytest.approx(1 - 4 / len(notice))


def test_verifies_words_far_from_seed_hits(spark):
    # The corrupted notices are synthetic test data.
    notice = split_license_words(MIT_LICENSE_TEXT)
    short_template = Template("five", "a b c d e")
    edit_positions = [
        range(2, 15, 3),
        range(34, 47, 3),
        range(10, 37, 3),
        range(2, 30, 3),
    ]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(notice))
        for positions in edit_positions
    ]
    rows = enumerate([*texts, "a b x d e"])
    matches = matches_by_id(
        spark, rows, templates=[Template("mit", MIT_LICENSE_TEXT), short_template]
    )
    assert [
        [(m["start"], m["end"], m["similarity"]) for m in matches[i]] for i in range(5)
    ] == [
        *([(0, 49, 1 - n_edits / 49)] for n_edits in (5, 5, 9)),
        [],
        [(0, 5, 0.8)],
    ]


def test_scan_matches_full_text_alignment(spark):
    # The corrupted notices are synthetic test data.
    rng = random.Random(1)
    notice = split_license_words(MIT_LICENSE_TEXT)
    texts = [[] for _ in range(200)]
    for words in texts * 3:
        edited = list(notice)
        for _ in range(rng.randrange(16)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["x"] * rng.randrange(2)
        words += ["y"] * rng.choice([0, 3, 30, CHUNK_WORDS - 20]) + edited
    matches = matches_by_id(
        spark,
        enumerate(map(" ".join, texts)),
        templates=[Template("mit", MIT_LICENSE_TEXT)],
    )
    for i, words in enumerate(texts):
        alignments = _find_best_alignments(np.array(notice), np.array(words), 9)
        expected = sorted(
            (start, end, 1 - cost / 49) for start, end, cost in alignments
        )
        assert [(m["start"], m["end"], m["similarity"]) for m in matches[i]] == expected


def test_matches_overlapping_and_single_word_phrases(spark):
    templates = [Template("twice", "la la"), Template("once", "di")]
    matches = matches_by_id(spark, [(1, "la la la di")], templates=templates)
    assert [(m["start"], m["label"]) for m in matches[1]] == [
        (0, "twice"),
        (1, "twice"),
        (3, "once"),
    ]


def test_reports_each_occurrence_of_repeated_notice_once(spark):
    matches = matches_by_id(spark, [(1, "cc by " * 20_000)], templates=KEY_PHRASES)
    assert [match["start"] for match in matches[1]] == list(range(0, 40_000, 2))


def test_handles_empty_input_and_does_not_shuffle_text(spark, realistic):
    assert sorted_tuples(scan_licenses(documents_df(spark, []))) == []
    lines = executed_plan(license_scan(spark, realistic)).splitlines()
    assert not any(
        "Exchange" in line and "text#" in next_line
        for line, next_line in zip(lines, lines[1:])
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents_df(spark, []), [Template("none", "...")])
