"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Appending text can only change tokens within a bounded distance of the end, and that bound depends
only on the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder therefore merges within a fixed-size window and emits the tokens that can no longer change.
"""

import codecs
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hemicycle.llm.tasks import get_bytes_and_offsets, to_list_array, map_slices
from hemicycle.llm.tokenizing import (
    SLICE_BYTES,
    CachedWordEncoder,
    is_wordwise,
    read_definition,
    vocabulary,
)

BLOCK_SIZE = 4096
# Characters of lookahead the split patterns need to find a word boundary; "'re" is the longest case.
_SPLIT_LOOKAHEAD = 3
_NO_MERGE_RANK = 1 << 29
_EMPTY_MODEL_CONFIG = {
    "model": {"type": "BPE", "vocab": {}, "merges": []},
    "added_tokens": [],
}

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def encode_texts(docs: DataFrame, path: str, decode_too: bool = False) -> DataFrame:
    """Return `doc_id` and token `ids`, using the byte-level BPE in the `tokenizers` file at `path`.

    The ids match the library's output without added special tokens, truncation or padding; a
    special token that appears literally in a text gets its own id. `decode_too` also decodes the
    ids into a `decoded` column in the same pass. Null text is treated as empty. Rows are encoded
    independently, regardless of `doc_id`, and other columns are ignored. No shuffle is needed.
    """
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        _read_validated_definition(path)
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        flat_ids, offsets = _get_cached_encoder(broadcast_definition.value).encode(
            batch["text"]
        )
        ids = to_list_array(flat_ids.view(np.int32), offsets)
        decoded = (
            [_get_decoder(broadcast_definition.value).decode_lists(ids)]
            if decode_too
            else []
        )
        return [batch["doc_id"], ids, *decoded]

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode_too else "")
    return map_slices(
        docs.select("doc_id", "text"), encode_batch, schema, size=SLICE_BYTES
    )


def decode_ids(df: DataFrame, path: str) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`, including special tokens.

    As in the library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are
    also skipped, and a null list decodes to an empty string.
    """
    broadcast_definition = df.sparkSession.sparkContext.broadcast(
        _read_validated_definition(path)
    )

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], _get_decoder(broadcast_definition.value).decode_lists(
            batch["ids"]
        )

    return map_slices(
        df.select("doc_id", "ids"), decode_batch, "doc_id long, text string", "ids"
    )


def compute_required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of trailing symbols whose tokenization can change when text is appended.

    A change propagates left only when a rule merges an unchanged token with a changed one, and
    each step needs a later rule than the last. `max_distance` tracks the furthest propagation for
    each leftmost token. This requires that no rule uses a token produced by a later rule.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_distance: dict[str, int] = defaultdict(int)
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(f"merge {rank} uses a token that a later merge makes")
        max_distance[left] = max(max_distance[left], max_distance[right] + len(left))
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)


class Transducer:
    """Applies BPE merges to words streamed in chunks, buffering a bounded window of each word."""

    def __init__(
        self, merges: Sequence[Sequence[str]], end_of_word_suffix: str = ""
    ) -> None:
        self.lookahead = compute_required_lookahead(merges)
        max_token_length = max((len(left + right) for left, right in merges), default=1)
        self.window = 2 * self.lookahead + max_token_length
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._word_end = end_of_word_suffix

    def tokens(self, chunks: Iterable[tuple[str, bool]]) -> Iterator[str]:
        """Yield tokens from a stream of `(symbols, ends_word)` chunks."""
        pending = ""
        for symbols, ends_word in chunks:
            pending += symbols
            while len(pending) > self.window:
                consumed = 0
                for token in self._merge(list(pending[: self.window])):
                    if consumed + len(token) > self.window - self.lookahead:
                        break
                    consumed += len(token)
                    yield token
                pending = pending[consumed:]
            if ends_word and pending:
                yield from self._merge([*pending[:-1], pending[-1] + self._word_end])
                pending = ""

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = list(map(get_rank, pairwise(tokens), repeat(_NO_MERGE_RANK)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(min_rank)
            tokens[index] = merged = tokens[index] + tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE_RANK)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE_RANK)
        return tokens


class Encoder:
    """Feeds text to the transducer in blocks, normalized and pre-tokenized per the definition."""

    def __init__(self, definition: str, block: int = BLOCK_SIZE) -> None:
        config = json.loads(definition)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._transducer = Transducer(merges, model.get("end_of_word_suffix") or "")
        self._ids, self._block = vocabulary(config), block
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_str(json.dumps(config | _EMPTY_MODEL_CONFIG))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> Iterator[int]:
        """Yield each token id as soon as later input can no longer change it."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._plain(text, start, special_match.start())
            yield self._ids[special_match[0]]
            start = special_match.end()
        yield from self._plain(text, start, len(text))

    def _plain(self, text: str, start: int, end: int) -> Iterator[int]:
        tokens = self._transducer.tokens(self._stretches(text, start, end))
        return map(self._ids.__getitem__, tokens)

    def _stretches(self, text: str, start: int, end: int) -> Iterator[tuple[str, bool]]:
        buffer = ""
        while end - start > self._block:
            boundary = self._safe_cut(text, start + self._block, end)
            buffer = buffer + self._normalize(text[start:boundary])
            start = boundary
            stable_end = len(buffer) - _SPLIT_LOOKAHEAD
            consumed = len(buffer)
            for symbols, (word_start, word_end) in self._split(buffer):
                if word_end > stable_end:
                    # Emit the stable prefix of a long, incomplete word.
                    consumed = stable_end - _SPLIT_LOOKAHEAD
                    consumed = (
                        consumed
                        if consumed - word_start > _SPLIT_LOOKAHEAD
                        else word_start
                    )
                    yield symbols[: len(buffer[word_start:consumed].encode())], False
                    break
                yield symbols, True
            buffer = buffer[consumed:]
        for symbols, _ in self._split(buffer + self._normalize(text[start:end])):
            yield symbols, True

    def _safe_cut(self, text: str, start: int, end: int) -> int:
        """Return the first index from `start` where a split cannot break a Unicode composition."""
        for boundary in range(start, end):
            before = text[max(boundary - 2, 0) : boundary]
            after = text[boundary]
            normalized_parts = self._normalize(before) + self._normalize(after)
            if unicodedata.category(after)[
                0
            ] != "M" and normalized_parts == self._normalize(before + after):
                return boundary
        return end


class Decoder:
    """Decodes token ids to text. If no decoder is defined, raw tokens are joined with spaces."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._spaced = config["decoder"] is None
        vocab = vocabulary(config)
        token_bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                f" {token}".encode() if self._spaced else _token_to_bytes(token)
            )
        self._spelled = pa.array(token_bytes, pa.large_binary())

    def decode(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text for each block of ids, buffering incomplete UTF-8 sequences across blocks."""
        pending, skip_bytes = b"", int(self._spaced)
        for ids in blocks:
            clamped_ids = np.minimum(ids.astype(np.uint32), len(self._spelled) - 1)
            data = (
                pending
                + get_bytes_and_offsets(self._spelled.take(clamped_ids))[0].tobytes()
            )
            if data:
                data, skip_bytes = data[skip_bytes:], 0
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def decode_lists(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.values.fill_null(-1).to_numpy()
        return [
            "".join(
                self.decode(
                    ids[i : min(i + BLOCK_SIZE, end)]
                    for i in range(start, end, BLOCK_SIZE)
                )
            )
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]


def _token_to_bytes(token: str) -> bytes:
    try:
        return token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
    except UnicodeEncodeError:
        return token.encode()


def _read_validated_definition(path: str) -> str:
    definition = read_definition(path)
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    component_types = (model.get("type", "BPE"), decoder["type"])
    if (
        has_unsupported_options
        or component_types != ("BPE", "ByteLevel")
        or not is_wordwise(config)
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE with a known way of splitting words"
        )
    return definition


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> CachedWordEncoder:
    encode = Encoder(definition).encode
    return CachedWordEncoder(
        lambda words: [array("I", encode(word)).tobytes() for word in words], True
    )


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(definition)
