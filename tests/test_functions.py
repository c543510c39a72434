from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from hemicycle.functions import labels
from hemicycle.functions.numbers import bytes_to_megabytes, safe_ratio
from hemicycle.functions.text import display_name, field_key, recode
from hemicycle.functions.times import (
    calendar_fields,
    date_spine,
    local_date,
    parse_timestamp,
)
from hemicycle.sources.literals import literal_table
from tests.builders import utc
from tests.compare import records, sorted_tuples

AMSTERDAM = "Europe/Amsterdam"


@pytest.fixture
def evaluate(spark):
    return lambda expression: sorted_tuples(spark.range(1).select(expression))[0][0]


@pytest.mark.parametrize(
    "text, instant",
    [
        ("2024-08-13T01:20:45", "2024-08-12T23:20:45"),
        ("2023-12-31T23:59:59", "2023-12-31T22:59:59"),
        ("2026-01-10", "2026-01-09T23:00:00"),
        ("2026-01-10T14:05", "2026-01-10T13:05:00"),
        ("2026-01-10 14:05Z", "2026-01-10T14:05:00"),
        ("20260110T140506,5-0130", "2026-01-10T15:35:06.5"),
        ("2022-05-03T04:10:08.25+05:45", "2022-05-02T22:25:08.25"),
        ("2025-02-28T23:59:59.9999999Z", "2025-02-28T23:59:59.999999"),
        ("2026-03-29T02:30:00", "2026-03-29T01:30:00"),
        ("2025-10-26T02:30:00", "2025-10-26T00:30:00"),
        ("2026-03-08T02:30:00", "2026-03-08T01:30:00"),
    ],
)
def test_parse_timestamp_converts_iso_8601_to_utc(evaluate, text, instant):
    assert evaluate(parse_timestamp(F.lit(text), AMSTERDAM)) == utc(instant)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "now",
        "2026",
        "14:00:00",
        "2026-02-30",
        "2026-01-10T25:00:00",
        "2026-01-10\n",
    ],
)
def test_parse_timestamp_returns_null_for_invalid_input(evaluate, text):
    assert evaluate(parse_timestamp(F.lit(text), AMSTERDAM)) is None


@pytest.mark.parametrize("zone", [AMSTERDAM, "UTC"])
def test_basic_and_extended_iso_formats_parse_identically(spark, zone):
    dates = [
        "0000-01-01",
        "1582-10-10",
        "2025-10-26",
        "2026-03-29",
        "2026-02-29",
        "2026-13-01",
    ]
    times = ["00:00:00", "02:30:00", "23:59:59", "23:59:60", "24:00:00"]
    suffixes = [
        "",
        "Z",
        ".",
        ".5",
        ".9999999",
        ".999999999Z",
        ".1234567891",
        "+01:00",
        "z",
        "\n",
    ]
    combinations = list(product(dates, times, suffixes))
    rows = [
        (f"{d}T{t}{s}", f"{d.replace('-', '')}T{t.replace(':', '')}{s}")
        for d, t, s in combinations
    ]
    input_df = literal_table(spark, rows, "full string, compact string")
    parsed_df = input_df.select(
        *(parse_timestamp(name, zone).alias(name) for name in input_df.columns)
    )
    assert parsed_df.filter("NOT full <=> compact").isEmpty()
    assert parsed_df.dropna().count() == 4 * 3 * 7


@pytest.mark.parametrize(
    "instant, day",
    [
        ("2026-06-01T21:59:59.999999", date(2026, 6, 1)),
        ("2026-06-01T22:00:00", date(2026, 6, 2)),
        ("2026-01-01T22:59:59", date(2026, 1, 1)),
        ("1965-01-01T22:59:59.5", date(1965, 1, 1)),
    ],
)
def test_local_date(evaluate, instant, day):
    assert evaluate(local_date(F.lit(utc(instant)), AMSTERDAM)) == day


def test_calendar_follows_iso_weeks(spark):
    dates_df = date_spine(spark, date(2020, 12, 25), date(2027, 1, 5))
    rows = records(dates_df.withColumns(calendar_fields("date_day")))
    assert len(rows) == 2203
    for row in rows:
        week_date = (row["iso_year"], row["iso_week"], row["iso_day_of_week"])
        assert week_date == tuple(row["date_day"].isocalendar())
    assert date_spine(spark, date(2026, 1, 2), date(2026, 1, 1)).isEmpty()


@pytest.mark.parametrize(
    "part, whole, least, expected",
    [
        (30, 40, 20, 0.75),
        (19, 19, 20, None),
        (1, 32, 1, 0.0313),
        (0, 0, 0, None),
        (10**18, 3 * 10**18, 1, 0.3333),
    ],
)
def test_safe_ratio(evaluate, part, whole, least, expected):
    assert evaluate(safe_ratio(F.lit(part), F.lit(whole), least)) == expected


@pytest.mark.parametrize(
    "size, expected", [(250_000, 0.3), (249_999, 0.2), (-1_150_000, -1.2)]
)
def test_bytes_to_megabytes(evaluate, size, expected):
    assert evaluate(bytes_to_megabytes(F.lit(size))) == expected


@pytest.mark.parametrize(
    "label, value, text",
    [
        (labels.percent_label, 0.625, "62%"),
        (labels.percent_label, 0.575, "58%"),
        (labels.percent_label, 1.0, "100%"),
        (labels.percent_label, None, "–"),
        (labels.count_label, 1234567, "1,234,567"),
        (labels.day_label, date(2026, 9, 4), "4 Sep 2026"),
        (labels.month_label, date(2026, 9, 1), "Sep 2026"),
        (labels.term_label, 2025, "2025 term"),
    ],
)
def test_labels(evaluate, label, value, text):
    assert evaluate(label(F.lit(value))) == text


def test_codes_match_exactly_or_by_prefix(evaluate):
    assert evaluate(recode(F.lit("Ja"), {"Ja": "yes"})) == "yes"
    assert evaluate(recode(F.lit("ja"), {"Ja": "yes"})) is None
    assert evaluate(recode(F.lit("Ja "), {"Ja": "yes"}, "other")) == "other"
    assert evaluate(recode(F.lit("Jawel"), {"Ja": "yes"}, by_prefix=True)) == "yes"
    assert evaluate(field_key(F.lit("Naam_N-L"))) == "naamnl"


@pytest.mark.parametrize(
    "parts, expected",
    [
        (("Ada", "A.", "van", "Proef", "x"), "Ada van Proef"),
        ((None, "A.", None, "Proef", "x"), "A. Proef"),
        (("", "A.", "", "Proef ", "x"), "Proef"),
        (("Ada", None, "", "Proef", "x"), "Ada  Proef"),
        ((None, None, None, " ", "Proef, A."), "Proef, A."),
        ((None, None, None, None, None), None),
    ],
)
def test_display_name(spark, parts, expected):
    # The names are fictional.
    person_df = literal_table(
        spark, [parts], "a string, b string, c string, d string, e string"
    )
    assert sorted_tuples(person_df.select(display_name(*"abcde"))) == [(expected,)]
