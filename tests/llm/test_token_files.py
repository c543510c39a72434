import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hemicycle.llm.queries import WORD_TOKENIZER, token_file_round_trip
from hemicycle.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from hemicycle.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from hemicycle.llm.tokenizing import tokenize, resolve_tokenizer_path
from tests.compare import sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents_df, sort_rows, stored_rows


def skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


def build_coder(ids):
    return RansCodec(normalize_frequencies(np.bincount(ids)))


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 300_001])
def test_blocks_round_trip(count):
    ids = skewed_ids(count)
    codec = build_coder(ids)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_single_symbol_and_rare_symbol_round_trip():
    for ids in (np.full(5000, 9), np.append(np.zeros(2_000_000, int), 3)):
        codec = build_coder(ids)
        assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = skewed_ids(2_000_000) % 5000
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(build_coder(ids).encode(ids)) < 1.03 * entropy_bytes


def test_decodes_arbitrary_ranges_from_checkpoints():
    ids = skewed_ids(10_000)
    codec = build_coder(ids)
    block = codec.encode(ids, segment_steps=8)
    for start, stop in [(0, 1), (319, 321), (320, 640), (5000, 5000), (9999, 20_000)]:
        assert np.array_equal(codec.decode(block, start, stop), ids[start:stop])


def test_detects_corruption_and_frequency_table_mismatch():
    ids = skewed_ids(3000)
    codec = build_coder(ids)
    block = codec.encode(ids)
    # Simulate corruption with bit flips and truncation.
    for offset in range(0, len(block), 37):
        with pytest.raises(CorruptBlockError):
            codec.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            codec.decode(block[:offset])
    with pytest.raises(CorruptBlockError, match="frequency table"):
        build_coder(ids[:100]).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.array([0]))


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    spark, spark_conf, tmp_path
):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = documents_df(spark, EDGE_CASE_ROWS * 3, extra=True)
    path = str(tmp_path / "tokens")
    tokens_df = tokenize(docs_df, resolve_tokenizer_path(WORD_TOKENIZER), id_bytes=4)
    write_token_files(tokens_df, path, block_tokens=100)

    actual = read_token_files(spark, path).toArrow()
    assert sorted_tuples(actual, "doc_id", "n_tokens", "ids") == sorted_tuples(
        tokens_df
    )
    non_empty_rows = [
        row
        for row in sorted_tuples(actual, "start", "n_tokens", "doc_id", "ids")
        if row[1]
    ]
    starts, lengths, doc_ids, ids = zip(*non_empty_rows)
    assert list(starts) == [0, *accumulate(lengths)][:-1]
    assert list(zip(doc_ids)) == sort_rows(zip(doc_ids))

    files = sorted((tmp_path / "tokens" / "blocks").glob("part-*"))
    stored_doc_ids = [
        (i,)
        for file in files
        for i in sum(pq.read_table(file)["doc_ids"].to_pylist(), [])
    ]
    assert len(files) > 1 and stored_doc_ids == sort_rows(stored_doc_ids)

    token_stream = b"".join(ids)
    for start, stop in [(0, 10**9), (150, 3000), (7, 7)]:
        chunks = sorted_tuples(read_token_range(spark, path, start, stop))
        assert (
            b"".join(chunk for _, chunk in chunks) == token_stream[4 * start : 4 * stop]
        )
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, path)


def test_empty_input(spark, tmp_path):
    write_token_files(
        tokenize(documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)),
        str(tmp_path),
    )
    assert sorted_tuples(read_token_files(spark, str(tmp_path))) == []


def test_token_file_round_trip_matches_tokenizers_library(spark, realistic):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in sorted(stored_rows(realistic)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted_tuples(token_file_round_trip(spark, realistic)) == expected
