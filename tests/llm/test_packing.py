import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hemicycle.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from hemicycle.llm.queries import (
    BYTE_TOKENIZER,
    packed_sequences,
    build_sequence_layout,
)
from hemicycle.llm.tokenizing import tokenize, resolve_tokenizer_path
from hemicycle.sources.scratch import materialize
from tests.compare import sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents_df, sort_rows, stored_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return sort_rows(pieces)


def validated_sequence_sizes(layout, capacity=2048):
    sizes = Counter()
    for sequence_id, offset, length in sorted_tuples(
        layout, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert max(sizes.values()) <= capacity
    return sizes


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, gaps = random.Random(1), SumOfSquaresPacker(20), []

    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    for length in rng.choices(range(1, 21), k=400):
        candidate_gaps = [*gaps, 20]
        min_cost = min(
            sum_of_squares(
                [*candidate_gaps[:i], gap - length, *candidate_gaps[i + 1 :]]
            )
            for i, gap in enumerate(candidate_gaps)
            if gap >= length
        )
        sequence_id, offset = packer.place(length)
        assert offset == 20 - candidate_gaps[sequence_id]
        gaps = candidate_gaps if sequence_id == len(gaps) else gaps
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min_cost
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(21)


def test_packing_edge_cases_in_multiple_groups_preserves_tokens(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(20, "the same copy")] * 300
        + [(21, " a" * 63), (22, " a" * 64)]
    )
    tokens = tokenize(
        documents_df(spark, rows, extra=True),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
        4,
    )
    pieces = materialize(split_into_pieces(tokens, 64))
    layout = materialize(pack(pieces, 64, group_pieces=700))
    result = layout.toArrow()
    assert sorted_tuples(result, *PIECE_COLUMNS) == reference_pieces(rows, 64)
    assert sorted_tuples(
        pack(pieces.repartition(3), 64, group_pieces=700)
    ) == sorted_tuples(result)

    sequences = dict(
        sorted_tuples(assemble_sequences(layout, pieces), "sequence_id", "ids")
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validated_sequence_sizes(result, 64)
    for sequence_id, offset, length, checksum in sorted_tuples(
        result, "sequence_id", "offset", *PIECE_COLUMNS[-2:]
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_splits_multi_million_token_document_without_data_loss(spark):
    ids = np.arange(3000 * 2048 + 5, dtype="<u4")
    document = pa.table({"doc_id": [1], "n_tokens": [len(ids)], "ids": [ids.tobytes()]})
    result = split_into_pieces(materialize(spark.createDataFrame(document))).select(
        "piece", "ids_crc32"
    )
    assert sorted_tuples(result) == list(
        enumerate(map(zlib.crc32, [ids[:5], *ids[5:].reshape(-1, 2048)]))
    )


def test_query_packing_is_near_optimal(spark, realistic):
    result = packed_sequences(spark, realistic).toArrow()
    assert sorted_tuples(result, *PIECE_COLUMNS) == reference_pieces(
        stored_rows(realistic)
    )
    sizes = validated_sequence_sizes(result)
    assert len(sizes) <= 1.01 * sizes.total() / 2048 + 1


def test_empty_input(spark):
    assert sorted_tuples(build_sequence_layout(documents_df(spark, []))) == []
