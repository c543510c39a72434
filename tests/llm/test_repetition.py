import random
from collections import Counter

import pyarrow.parquet as pq

from hemicycle.llm.queries import repetition_quality
from hemicycle.llm.repetition import (
    MAX_DUPLICATE_NGRAM_RATIOS,
    drop_repetitive,
    compute_repetition_signals,
)
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents_df,
    sort_rows,
    random_text,
    stored_rows,
    split_words,
)


def reference_repetition_stats(doc_id, text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )

    def duplicate_ngram_positions(ngram_size, include_first):
        ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
        counts = Counter(ngrams)
        first_index = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or start > first_index[ngram])
            for offset in range(ngram_size)
        }

    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    ratios = {
        n: sum(len(words[i]) for i in duplicate_ngram_positions(n, False))
        / (word_chars or 1)
        for n in MAX_DUPLICATE_NGRAM_RATIOS
    }
    n_repeat_words = len(duplicate_ngram_positions(5, True))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    within_thresholds = dup_line_chars / (word_chars or 1) <= 0.2 and all(
        ratios[n] <= MAX_DUPLICATE_NGRAM_RATIOS[n] for n in ratios
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_thresholds and not base_failed,
        "dup_line_share": dup_line_chars / (word_chars or 1),
    } | {f"dup_{n}gram_share": ratio for n, ratio in ratios.items()}


def repetitive_rows():
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "é\n",
        "b#\n",
        " ",
        "<c> d e f g h i j k l m\n",
        random_text(1, 7) + " ",
    ]
    for doc_id in range(100, 400):
        sampled = rng.choices(fragments, k=rng.randrange(14))
        yield doc_id, "".join(sampled) + random_text(doc_id, rng.choice([0, 20, 150]))


def test_signals_match_reference_on_edge_case_and_repetitive_rows(spark):
    rows = [*EDGE_CASE_ROWS, *repetitive_rows(), (500, "again " * 20_000)]
    signals_df = compute_repetition_signals(documents_df(spark, rows, extra=True))
    assert_same_rows(signals_df, [reference_repetition_stats(*row) for row in rows])


def test_thresholds_are_inclusive_and_duplicate_ratios_reject_docs_passing_base_rules(
    spark,
):
    phrase, long_line = "a b c d e", "x" * 200 + "\n"
    rows = [
        (1, f"{phrase} {random_text(1, 40)} {phrase}"),
        (2, f"{phrase} {random_text(1, 39)} {phrase}"),
        (3, random_text(1, 10)),
        (4, random_text(1, 9)),
        (5, 2 * long_line + random_text(1, 40)),
    ]
    assert sorted_tuples(
        compute_repetition_signals(documents_df(spark, rows)),
        "doc_id",
        "base_failed",
        "kept",
    ) == [
        (1, False, True),
        (2, True, False),
        (3, False, True),
        (4, True, False),
        (5, False, False),
    ]


def test_repetition_quality_matches_reference_and_keeps_high_quality_documents(
    spark, realistic
):
    actual = repetition_quality(spark, realistic).toArrow()
    assert_same_rows(
        actual, [reference_repetition_stats(*row) for row in stored_rows(realistic)]
    )
    kept_by_doc_id = dict(sorted_tuples(actual, "doc_id", "kept"))
    labels = sorted_tuples(
        pq.read_table(f"{realistic}/labels.parquet"), "doc_id", "quality"
    )
    high_quality_kept = [
        kept_by_doc_id[doc_id] for doc_id, quality in labels if quality
    ]
    assert sum(high_quality_kept) >= 0.95 * len(high_quality_kept)


def test_drop_repetitive_preserves_all_columns(spark):
    docs_df = documents_df(spark, EDGE_CASE_ROWS, extra=True)
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        (*row, "site", *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if reference_repetition_stats(*row)["kept"]
    ]
    assert sorted_tuples(filtered_df) == sort_rows(expected)


def test_empty_input(spark):
    assert sorted_tuples(compute_repetition_signals(documents_df(spark, []))) == []


def test_column_resolution_is_case_insensitive_and_preserves_names(spark):
    docs_df = documents_df(spark, [(1, random_text(1, 30)), (2, "short")]).toDF(
        "Doc_Id", "TEXT", "Source"
    )
    assert sorted_tuples(drop_repetitive(docs_df), "Doc_Id", "TEXT") == [
        (1, random_text(1, 30))
    ]
