import random
from collections import Counter

from pyspark.sql import functions as F

from hemicycle.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from hemicycle.llm.queries import boilerplate_removal
from tests.compare import assert_same_rows, expected_by_sql, sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_df,
    sort_rows,
    executed_plan,
    split_words,
)


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    pages_per_host = Counter(host for *_, host in rows)
    pages_per_line = Counter(
        (host, line) for _, text, host in rows for line in set((text or "").split("\n"))
    )
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not split_words(line)
            or pages_per_line[host, line] < min_pages
            or pages_per_line[host, line] / pages_per_host[host] <= max_ratio
        ]
        yield doc_id, text and "\n".join(retained_lines), host, len(lines) - len(
            retained_lines
        )


def test_edge_cases_match_reference_and_preserve_columns(spark):
    rng = random.Random(1)
    lines = ["Home", "home", "Home\r", "", " ", "Contact", *map(str, range(12))]
    rows = [(doc_id, text, rng.choice(["a", None])) for doc_id, text in EDGE_CASE_ROWS]
    for _ in range(150):
        text = "\n".join(rng.choices(lines, [6] * 6 + [1] * 12, k=rng.randrange(6)))
        rows.append(
            (rng.choice([None, *range(40)]), text, rng.choice([*"aaab", "", None]))
        )
    rows += rows[-10:]
    docs = documents_df(spark, rows, extra=True).withColumn(
        "n_lines_dropped", F.lit("stale")
    )
    cleaned = remove_boilerplate(docs, max_ratio=0.15, min_pages=2).toArrow()
    assert cleaned.column_names == docs.columns
    assert set(sorted_tuples(cleaned, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }
    expected = sort_rows(reference_remove_boilerplate(rows, 0.15, 2))
    assert (
        sorted_tuples(cleaned, "doc_id", "text", "source", "n_lines_dropped")
        == expected
    )
    assert sum(row[-1] for row in expected) > 50


def test_max_ratio_is_per_host_and_must_be_exceeded(spark):
    small = [
        (n, f"menu\nsmall {n}", "http://small.example/" + str(n)) for n in range(3)
    ]
    large = [
        (n, "menu\nmenu" if n < 5 else f"own {n}", "http://large.example")
        for n in range(10)
    ]
    host = F.parse_url("source", F.lit("HOST"))
    result = find_boilerplate_lines(
        documents_df(spark, small + large), host, max_ratio=0.5, min_pages=2
    )
    assert sorted_tuples(result, "host", "pages", "host_pages") == [
        ("small.example", 3, 3)
    ]


def test_removes_shared_lines_and_keeps_unique_text_on_small_hosts(spark):
    tiny = [(n, f"own {n}", "tiny") for n in range(2)]
    small = [(n, f"own {n}", "small") for n in range(50)]
    large = [(n, f"own {n}", "large") for n in range(200)]
    single_text_rows = [
        (0, "own\nfooter", "single"),
        *((n, "own\nfooter", "copies") for n in range(4)),
    ]

    def add_two_footers(rows):
        return [(n, text + "\nfooter" * (n < 2), host) for n, text, host in rows]

    cleaned = remove_boilerplate(
        documents_df(spark, add_two_footers(tiny + small + large) + single_text_rows)
    )
    expected = sort_rows(tiny + small + add_two_footers(large) + single_text_rows)
    assert sorted_tuples(cleaned, "doc_id", "text", "source") == expected


def test_removes_100k_distinct_lines_from_one_page(spark):
    listing = "\n".join(f"entry {n}" for n in range(50_000))
    rows = [(n, f"{listing}\nown {n}\n\n{listing.upper()}\nend {n}") for n in range(2)]
    result = remove_boilerplate(documents_df(spark, rows), min_pages=2)
    expected = [(f"own {n}\n\nend {n}", 100_000) for n in range(2)]
    assert sorted_tuples(result, "text", "n_lines_dropped") == expected


def test_query_matches_reference_sql_without_python_udfs(spark, realistic):
    cleaned = boilerplate_removal(spark, realistic)
    assert_same_rows(cleaned, expected_by_sql(realistic, "boilerplate_removal"))
    assert not any(
        keyword in executed_plan(cleaned) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input(spark):
    assert sorted_tuples(remove_boilerplate(documents_df(spark, []))) == []
