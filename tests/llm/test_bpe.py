import hashlib
import json
import random
from functools import cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemicycle.llm.bpe import (
    Decoder,
    Encoder,
    Transducer,
    decode_ids,
    encode_texts,
    compute_required_lookahead,
)
from hemicycle.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from hemicycle.llm.tokenizing import (
    library_memo,
    read_definition,
    tokenize,
    resolve_tokenizer_path,
)
from hemicycle.sources.literals import literal_table
from tests.compare import sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents_df, sort_rows, stored_rows

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000",
    *"'',.!~sS1\u0663e\u0301\u0323İΣ日🙂\u1100\u1161\u11a8",
    *[
        "re",
        "ll",
        "the",
        " ~",
        "a" * 12,
        "!" * 11 + "'",
        " " * 12,
        "<|endoftext|>",
        "<|end",
    ],
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def definition(name):
    return read_definition(resolve_tokenizer_path(name))


@cache
def encoder(name, block):
    return Encoder(definition(name), block)


def expected_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@both_tokenizers
@many_examples
@given(text=texts, block=st.sampled_from([1, 11]))
def test_encoding_matches_huggingface_across_block_sizes(name, text, block):
    assert list(encoder(name, block).encode(text)) == expected_ids(name, text)


@both_tokenizers
@many_examples
@given(batch=st.lists(texts | st.none(), min_size=1, max_size=4))
def test_word_cache_preserves_token_ids(name, batch):
    ids, offsets = library_memo(definition(name)).encode(pa.array(batch, pa.string()))
    result = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert result == [expected_ids(name, text) for text in batch]


@both_tokenizers
def test_encodes_words_much_longer_than_window(name):
    rng = random.Random(1)
    for alphabet in ("a", "ab", "etaoinshr", "-=*", "é日"):
        text = "".join(rng.choices(alphabet, k=5000))
        assert list(encoder(name, 11).encode(text)) == expected_ids(name, text)


def test_lookahead_accounts_for_chained_merges():
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_required_lookahead(merges) == 4
    assert compute_required_lookahead(merges[::-1]) == 1
    assert list(Transducer(merges).tokens([("abcd", True)])) == ["ab", "cd"]
    assert list(Transducer(merges).tokens([("abcde", True)])) == ["a", "bc", "de"]
    with pytest.raises(ValueError, match="later merge"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_transducer_matches_sequential_application_of_random_merges():
    for seed in range(300):
        rng = random.Random(seed)
        tokens = list("abc")
        merges = []
        while len(merges) < 8:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        word = "".join(rng.choices(tokens, k=120))
        delimited = "".join(f"[{symbol}]" for symbol in word)
        for left, right in merges:
            delimited = delimited.replace(f"[{left}][{right}]", f"[{left}{right}]")
        chunks = [*zip(word, repeat(False)), ("", True)]
        assert list(Transducer(merges).tokens(chunks)) == delimited[1:-1].split("][")


def test_streams_tokens_from_unbounded_word():
    tokens = Transducer([("a", "b"), ("ab", "ab")]).tokens(repeat(("ab", False)))
    assert set(islice(tokens, 10_000)) == {"abab"}


@both_tokenizers
def test_incremental_decoding_matches_huggingface_on_invalid_utf8(name):
    decoder = Decoder(definition(name))
    rng = random.Random(2)
    for _ in range(100):
        ids = expected_ids(name, "é🙂") + rng.choices(
            [*range(256), 49407, 60_000], k=12
        )
        blocks = (np.array([token_id]) for token_id in ids)
        assert "".join(decoder.decode(blocks)) == library(name).decode(ids, False)


@both_tokenizers
def test_encoding_and_decoding_match_huggingface_on_edge_cases(spark, name):
    path = resolve_tokenizer_path(name)
    docs = documents_df(spark, EDGE_CASE_ROWS, extra=True)
    expected = sort_rows(
        (doc_id, expected_ids(name, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    encoded = encode_texts(docs, path)
    assert sorted_tuples(encoded) == expected
    decoded = sort_rows(
        (doc_id, library(name).decode(ids, False)) for doc_id, ids in expected
    )
    assert sorted_tuples(decode_ids(encoded, path)) == decoded
    packed = [
        (i, len(ids) + 1, np.array([*ids, 7], "<u2").tobytes()) for i, ids in expected
    ]
    assert sorted_tuples(tokenize(docs, path, end_id=7)) == sort_rows(packed)


def test_handles_null_arrays_null_ids_and_empty_input(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    df = literal_table(
        spark, [(1, None), (2, [0, None, -5, 0])], "doc_id long, ids array<int>"
    )
    assert sorted_tuples(decode_ids(df, path)) == [(1, ""), (2, "!!")]
    assert sorted_tuples(encode_texts(documents_df(spark, []), path)) == []


def test_unsupported_pre_tokenizer_falls_back_to_full_text_or_raises(spark, tmp_path):
    config = json.loads(definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(config))
    docs = documents_df(spark, [(1, "one, two.\nthree")])
    text = "one, two.\nthree"
    ids = Tokenizer.from_file(str(path)).encode(text).ids
    assert sorted_tuples(tokenize(docs, str(path)), "ids") == [
        (np.array(ids, "<u2").tobytes(),)
    ]
    with pytest.raises(ValueError, match="known way of splitting"):
        encode_texts(docs, str(path))


def test_query_digests_match_huggingface(spark, realistic):
    def build_expected_row(doc_id, text):
        ids = expected_ids(WORD_TOKENIZER, text)
        outputs = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(ids, False)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in outputs),
        )

    expected = sorted(build_expected_row(*doc) for doc in stored_rows(realistic))
    assert sorted_tuples(bpe_round_trip(spark, realistic)) == expected
