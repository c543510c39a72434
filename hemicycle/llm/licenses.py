"""License notice detection using diagonal voting.

Every n-gram of every text is joined to its positions in the templates. Each hit votes for its
diagonal: the text position minus the template position. An exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts them by one, so nearby diagonals are merged into
bands. Bands with enough votes are verified by aligning their words with the template.

Texts are never shuffled, only the hashes of words close enough to a hit to be part of a match.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.frames import ROW_KEY_TYPE, integers, row_key
from hemicycle.llm.license_texts import TEMPLATES, Template
from hemicycle.llm.tasks import (
    to_list_array,
    map_slices,
    sizes_to_offsets,
    concat_ranges,
)
from hemicycle.llm.words import Words, ngram_hashes
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.literals import literal_table

NGRAM_SIZE = 3
MAX_EDIT_PERCENT = 20
CHUNK_WORDS = 1024
MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_SCHEMA = (
    "struct<start: long, end: long, template: int, label: string, similarity: double>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram: int = NGRAM_SIZE,
    max_edit_percent: int = MAX_EDIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` for each row, with matches sorted by start position.

    Each match has zero-based `start` and `end` word offsets, the `template` index, its `label`, and
    a `similarity` of 1 minus the word edits per template word. Edits are capped at
    `max_edit_percent` of the template length, so short phrases must match exactly. Matches of the
    same template do not overlap, except for exact matches of such short phrases.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or
    empty text has no words and no matches. Rows with null or duplicate ids are scanned
    independently, and other columns are ignored.
    """
    patterns = _hash_template_words(templates)
    max_edits = [len(pattern) * max_edit_percent // 100 for pattern in patterns]
    # Wherever the edits fall, a match has an intact run of this many words, which guarantees a hit.
    ngram_sizes = [
        min(gram, max(len(p) // (edits + 1), 1))
        for p, edits in zip(patterns, max_edits)
    ]
    # Each edit breaks at most `size` n-grams, so all remaining n-grams must have voted.
    min_votes = [
        len(p) - size + 1 - size * edits
        for p, size, edits in zip(patterns, ngram_sizes, max_edits)
    ]
    max_lengths = [len(pattern) + edits for pattern, edits in zip(patterns, max_edits)]

    def find_matches(
        bands: list | None, positions: pa.ListScalar, words: pa.ListScalar
    ) -> list[tuple]:
        matches = []
        for index, span_start, span_end in _stretches(
            bands or [], max_edits, max_lengths
        ):
            low, high = np.searchsorted(
                positions.values.to_numpy(), [span_start, span_end]
            )
            pattern, span = patterns[index], words.values.to_numpy()[low:high]
            matches += [
                (
                    span_start + start,
                    span_start + end,
                    index,
                    templates[index].label,
                    1 - cost / len(pattern),
                )
                for start, end, cost in _find_best_alignments(
                    pattern, span, max_edits[index]
                )
            ]
        return sorted(matches)

    def verify_candidates(batch: pa.RecordBatch) -> tuple:
        matches = map(
            find_matches, batch["bands"].to_pylist(), batch["places"], batch["words"]
        )
        return batch["row_key"].field("doc_id"), batch["n_words"], list(matches)

    texts = docs.select(row_key(), "text")
    bands = _group_diagonal_bands(
        _find_ngram_hits(texts, patterns, ngram_sizes), max_edits, min_votes
    )
    candidates = lookup_join(
        _extract_candidate_passages(texts, patterns, ngram_sizes, max(max_lengths)),
        bands,
        "row_key",
        "left",
    )
    return map_slices(
        candidates,
        verify_candidates,
        f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>",
        "words",
    )


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, lower=True, separators=_SEPARATORS)


def _hash_template_words(templates: Sequence[Template]) -> list[np.ndarray]:
    words = _split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not (
        len(templates)
        and words.counts.all()
        and len(words.starts) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs words, and all may have {MAX_TEMPLATE_WORDS}"
        )
    return np.split(words.hashes.view(np.int64), words.first[1:-1])


def _chunk_word_hashes(gram: int, batch: pa.RecordBatch) -> tuple:
    """Split word hashes into bounded chunks. Each owns the n-grams starting at or before `last`."""
    words = _split_words(batch["text"])
    chunk_counts = -(-words.counts // CHUNK_WORDS)
    text_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    base = concat_ranges(0, chunk_counts) * CHUNK_WORDS
    last = np.minimum(base + CHUNK_WORDS, words.counts[text_indices]) - 1
    sizes = np.minimum(last + gram, words.counts[text_indices]) - base
    hashes = words.hashes.view(np.int64)[
        concat_ranges(words.first[text_indices] + base, sizes)
    ]
    return (
        batch["row_key"].take(text_indices),
        base,
        last - base,
        to_list_array(hashes, sizes_to_offsets(sizes)),
    )


def _hash_ngram(size: int) -> Column:
    return F.xxhash64(
        F.lit(size), *(F.get("words", F.col("at") + offset) for offset in range(size))
    )


def _find_ngram_hits(
    texts: DataFrame, patterns: list[np.ndarray], ngram_sizes: list[int]
) -> DataFrame:
    """Return one row for each pair of a text n-gram and a matching template position."""
    rows = zip(range(len(ngram_sizes)), ngram_sizes, map(np.ndarray.tolist, patterns))
    templates_df = literal_table(
        texts.sparkSession, rows, "template int, size int, words array<long>"
    )
    hash_exprs = (
        F.when(F.col("size") == size, _hash_ngram(size)) for size in set(ngram_sizes)
    )
    template_ngrams = templates_df.selectExpr(
        "*", "explode(sequence(0, size(words) - size)) AS at"
    ).select(
        F.coalesce(*hash_exprs).alias("gram"),
        "template",
        F.col("at").alias("template_at"),
    )

    schema = f"row_key {ROW_KEY_TYPE}, base long, last int, words array<long>"
    text_ngrams = (
        map_slices(texts, partial(_chunk_word_hashes, max(ngram_sizes)), schema)
        .withColumn("at", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("gram", F.explode(F.array(*map(_hash_ngram, set(ngram_sizes)))))
    )
    return text_ngrams.join(F.broadcast(template_ngrams), "gram").select(
        "row_key",
        "template",
        (F.col("base") + F.col("at") - F.col("template_at")).alias("diagonal"),
        "template_at",
    )


def _group_diagonal_bands(
    hits: DataFrame, max_edits: list[int], min_votes: list[int]
) -> DataFrame:
    """Group each text's diagonals into `bands`, splitting at gaps larger than the edit limit."""
    keys = ("row_key", "template")
    # Using a set bounds a diagonal's votes by the template length, even with duplicate rows.
    votes = F.size(F.collect_set("template_at")).alias("votes")
    diagonals = hits.groupBy(*keys, "diagonal").agg(votes)
    window = Window.partitionBy(*keys).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    total_votes = F.sum("votes").alias("votes")
    return (
        diagonals.withColumn("apart", gap > F.get(integers(max_edits), "template"))
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy(*keys, "band")
        .agg(
            F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), total_votes
        )
        .filter(F.col("votes") >= F.get(integers(min_votes), "template"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("template", "low", "high"))).alias(
                "bands"
            )
        )
    )


def _extract_candidate_passages(
    texts: DataFrame, patterns: list[np.ndarray], ngram_sizes: list[int], radius: int
) -> DataFrame:
    """Return each text's `n_words`, plus the `words` within `radius` of a hit and their positions."""
    ngrams = [
        (size, ngram_hashes(p.view(np.uint64), size))
        for p, size in zip(patterns, ngram_sizes)
    ]
    ngrams_by_size = {
        size: np.concatenate([hashes for n, hashes in ngrams if n == size])
        for size in set(ngram_sizes)
    }

    def extract_passages(batch: pa.RecordBatch) -> tuple:
        words = _split_words(batch["text"])
        hit_masks = (
            pc.is_in(ngram_hashes(words.hashes, size), pa.array(ngrams_by_size[size]))
            for size in ngrams_by_size
        )
        hits = np.unique(np.concatenate([np.flatnonzero(mask) for mask in hit_masks]))
        text_indices = np.searchsorted(words.first, hits, "right") - 1
        ends = np.minimum(hits + radius, words.first[text_indices + 1])
        starts = np.maximum(hits - radius, words.first[text_indices])
        starts[1:] = np.maximum(starts[1:], ends[:-1])  # Emit each position only once.
        word_indices = concat_ranges(starts, ends - starts)
        offsets = np.searchsorted(word_indices, words.first)
        positions = to_list_array(
            concat_ranges(starts - words.first[text_indices], ends - starts), offsets
        )
        hashes = to_list_array(words.hashes.view(np.int64)[word_indices], offsets)
        return batch["row_key"], words.counts, positions, hashes

    schema = (
        f"row_key {ROW_KEY_TYPE}, n_words long, places array<long>, words array<long>"
    )
    return map_slices(texts, extract_passages, schema)


def _stretches(
    bands: list[dict], max_edits: list[int], max_lengths: list[int]
) -> list[list[int]]:
    """Merge sorted bands into candidate word spans `[template, start, end]`, disjoint per template."""
    spans: list[list[int]] = []
    for band in bands:
        index = band["template"]
        start = max(band["low"] - max_edits[index], 0)
        end = band["high"] + max_lengths[index]
        if spans and spans[-1][0] == index and start <= spans[-1][2]:
            spans[-1][2] = end
        else:
            spans.append([index, start, end])
    return spans


def _find_best_alignments(
    pattern: np.ndarray, span: np.ndarray, max_edits: int
) -> Iterator[tuple[int, ...]]:
    """Yield the start, end and edit distance of the best disjoint matches of `pattern` in `span`."""
    # Each DP cell encodes cost * scale + start, so the minimum also tracks the alignment's start.
    scale = len(span) + 1
    dp_row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for word in pattern:
        best = dp_row + scale
        np.minimum(best[1:], dp_row[:-1] + (span != word) * scale, out=best[1:])
        dp_row = np.minimum.accumulate(best - insertion_costs) + insertion_costs
    costs, starts = np.divmod(dp_row, scale)
    is_matched = np.zeros(scale, bool)
    for end in sorted(
        np.flatnonzero(costs <= max_edits).tolist(), key=lambda end: (costs[end], -end)
    ):
        if not (max_edits and is_matched[starts[end] : end].any()):
            is_matched[starts[end] : end] = True
            yield int(starts[end]), end, int(costs[end])
