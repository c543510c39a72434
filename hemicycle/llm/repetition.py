"""Quality filters based on the fraction of a text made up of duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hemicycle.llm.tasks import map_slices, sizes_to_offsets
from hemicycle.llm.words import (
    Words,
    isin_bytes,
    ngram_hashes,
    mix64,
    extend_ngram_hashes,
    span_hashes,
)

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of characters in duplicate n-grams, by n-gram size (Rae et al. 2021, table A1).
MAX_DUPLICATE_NGRAM_RATIOS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A text exactly at a threshold passes.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    windows of `repeat_window` words that occur more than once. The coverage rules limit the fraction
    of word characters in n-grams of each size, and in lines, that duplicate an earlier one.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    gram_limits: Mapping[int, float] = field(
        default_factory=MAX_DUPLICATE_NGRAM_RATIOS.copy
    )
    line_limit: float = 0.20


def compute_repetition_signals(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return repetition metrics for each row, with the `base_failed` and `kept` filter flags.

    Words are split on ASCII whitespace and compared exactly; characters are code points. A null,
    empty or blank text scores 0 on every metric and fails the minimum word count. Rows are evaluated
    independently regardless of their ids, and other columns are ignored. No shuffle is needed.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    share_columns = (
        "dup_line_share",
        *map(_ngram_share_column_name, sorted(rules.gram_limits)),
    )
    column_types = dict.fromkeys(count_columns, "long") | dict.fromkeys(
        ("base_failed", "kept"), "boolean"
    )
    column_types |= dict.fromkeys(share_columns, "double")

    def compute_batch_signals(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *map(_compute_metrics(batch["text"], rules).get, column_types),
        ]

    schema = ", ".join(["doc_id long", *map(" ".join, column_types.items())])
    return map_slices(docs.select("doc_id", "text"), compute_batch_signals, schema)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `compute_repetition_signals` marks as `kept`, preserving all columns."""

    def filter_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return batch.filter(_compute_metrics(batch["text"], rules)["kept"]).columns

    # `mapInArrow` parses dots in column names as nested field paths, and Arrow is case-sensitive.
    input_names = (
        docs.columns if "text" in docs.columns else map(str.lower, docs.columns)
    )
    safe_names = [
        name if name == "text" else f"_{index}"
        for index, name in enumerate(input_names)
    ]
    renamed_docs = docs.toDF(*safe_names)
    return map_slices(renamed_docs, filter_batch, renamed_docs.schema).toDF(
        *docs.columns
    )


def _ngram_share_column_name(width: int) -> str:
    return f"dup_{width}gram_share"


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    words = Words(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    # Salt hashes per text so that identical content in different texts gets different keys.
    salts = np.repeat(mix64(np.arange(len(texts), dtype=np.uint64)), words.counts)
    char_offsets = sizes_to_offsets(_count_code_points(words))
    word_chars = np.diff(char_offsets[words.first])

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[word_indices], weights, len(texts)).astype(
            np.int64
        )

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = sum_per_text(starts, char_offsets[ends] - char_offsets[starts])
        return covered_chars / np.maximum(word_chars, 1)

    def get_disjoint_ends(starts: np.ndarray, width: int) -> np.ndarray:
        return np.minimum(starts + width, np.append(starts, len(text_indices))[1:])

    symbol_positions = np.flatnonzero(isin_bytes(words.data, SYMBOLS))
    line_starts, line_ends = _find_duplicate_lines(words, salts)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": sum_per_text(line_starts),
        "dup_line_share": compute_char_share(line_starts, line_ends),
    }
    coverage_passed = metrics["dup_line_share"] <= rules.line_limit
    widths = {rules.repeat_window, *rules.gram_limits}
    for width, starts, keys in _find_duplicate_ngrams(
        words, salts, min(widths), max(widths)
    ):
        if width == rules.repeat_window:
            metrics["n_repeat_words"] = sum_per_text(
                starts, get_disjoint_ends(starts, width) - starts
            )
        if width in rules.gram_limits:
            dup_starts = starts[_is_duplicate(keys)]
            metrics[_ngram_share_column_name(width)] = compute_char_share(
                dup_starts, get_disjoint_ends(dup_starts, width)
            )
            coverage_passed &= (
                metrics[_ngram_share_column_name(width)] <= rules.gram_limits[width]
            )
    base_failed = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * words.counts
    )
    base_failed |= words.counts < rules.min_words
    return metrics | {
        "base_failed": base_failed,
        "kept": coverage_passed & ~base_failed,
    }


def _count_code_points(words: Words) -> np.ndarray:
    continuation_positions = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_positions, "right")
    return (
        words.ends - words.starts - np.bincount(word_indices, minlength=len(words.ends))
    )


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that duplicate an earlier key."""
    duplicate_mask = np.ones(len(keys), bool)
    duplicate_mask[np.unique(keys, return_index=True)[1]] = False
    return duplicate_mask


def _find_duplicate_lines(
    words: Words, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each non-blank line that duplicates an earlier line in its text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    start_words = np.searchsorted(words.starts, starts)
    end_words = np.searchsorted(words.starts, ends)
    starts, ends, start_words, end_words = np.stack(
        [starts, ends, start_words, end_words]
    )[:, end_words > start_words]
    duplicate_mask = _is_duplicate(
        span_hashes(words.data, starts, ends) + salts[start_words]
    )
    return start_words[duplicate_mask], end_words[duplicate_mask]


def _find_duplicate_ngrams(
    words: Words, salts: np.ndarray, min_width: int, max_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and keys of all n-grams repeated within their text.

    An n-gram can only repeat if its prefix does, so only repeated ones are extended to the next width.
    """
    hashes = ngram_hashes(words.hashes, min_width)
    starts = np.arange(len(hashes))
    text_ends = np.repeat(words.first[1:], words.counts)
    for width in range(min_width, max_width + 1):
        in_bounds = starts + width <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        if width > min_width:
            hashes = extend_ngram_hashes(hashes, words.hashes[starts + width - 1])
        keys = hashes + salts[starts]
        order = np.argsort(keys)
        tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        is_repeated = np.zeros(len(keys), bool)
        is_repeated[order[tie_indices]] = is_repeated[order[tie_indices + 1]] = True
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield width, starts, keys[is_repeated]
