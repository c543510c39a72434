"""Tokenize texts with a `tokenizers` file, caching each distinct word's ids per worker."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hemicycle.llm.tasks import to_binary_array, get_bytes_and_offsets, map_slices
from hemicycle.llm.words import WHITE_SPACE, isin_bytes

SLICE_BYTES = 4 << 20
# A full cache uses about 170 MB per worker.
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_WORD_BYTES = 40

# Normalizer and pre-tokenizer steps for which splitting at `_mark_word_starts` changes no tokens.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_CANDIDATE_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# A single-token separator, and a pattern for words that neither contain it nor merge with it.
_SEPARATOR = " ~"
_JOINABLE_WORD_PATTERN = re.compile(r"[ \n]\w[^~]*")
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON. The driver broadcasts it, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def tokenize(
    docs_df: DataFrame,
    path: str,
    end_id: int | None = None,
    id_bytes: int | None = None,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, appending `end_id` if given.

    `ids` is binary: little-endian unsigned integers of `id_bytes` bytes each, by default 2 if the
    vocabulary fits and otherwise 4. The ids match `Tokenizer.encode` without added special tokens,
    truncation or padding. Null text is treated as empty, and other columns are ignored.
    """
    definition = read_definition(path)
    max_id = max(*vocabulary(json.loads(definition)).values(), end_id or 0)
    dtype = np.dtype(f"<u{id_bytes or (2 if max_id < 1 << 16 else 4)}")
    if max_id > np.iinfo(dtype).max:
        raise ValueError(f"id {max_id} does not fit into {id_bytes} bytes")
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)

    def encode(batch: pa.RecordBatch) -> tuple:
        ids, offsets = library_memo(broadcast_definition.value).encode(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return (
            batch["doc_id"],
            np.diff(offsets),
            to_binary_array(ids.astype(dtype), offsets),
        )

    schema = "doc_id long, n_tokens long, ids binary"
    return map_slices(
        docs_df.select("doc_id", "text"), encode, schema, size=SLICE_BYTES
    )


def vocabulary(config: dict) -> dict[str, int]:
    """Return the token-to-id mapping, including added tokens."""
    vocab = config["model"]["vocab"]
    ids = (
        vocab
        if isinstance(vocab, dict)
        else {entry[0]: i for i, entry in enumerate(vocab)}
    )
    return ids | {token["content"]: token["id"] for token in config["added_tokens"]}


def is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(steps_key, [config[stage]])
    is_known_pipeline = any(
        len(steps) == len(expected)
        and all(
            required.items() <= step.items() for required, step in zip(expected, steps)
        )
        for expected in _WORDWISE_STEPS
    )
    return is_known_pipeline and not any(
        any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        or set(token["content"].encode()) & set(WHITE_SPACE + b",.")
        for token in config["added_tokens"]
    )


class CachedWordEncoder:
    """Encodes batches of texts, calling `encode_words` only on cache misses.

    `encode_words` returns packed 32-bit ids per word. Unless `wordwise`, each text is one word.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], wordwise: bool
    ) -> None:
        self._encode_new = encode_words
        self._wordwise = wordwise
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _mark_word_starts(data) if self._wordwise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return ids.view(np.uint32), id_offsets[np.searchsorted(bounds, offsets)] // 4

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS // 2))
        encoded = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        texts = [words[i].decode(errors="replace") for i in miss_indices]
        for i, ids in zip(miss_indices, self._encode_new(texts), strict=True):
            encoded[i] = ids
            if len(words[i]) <= MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = ids
        return encoded


@lru_cache(maxsize=1)
def library_memo(definition: str) -> CachedWordEncoder:
    """Return this process's encoder for a tokenizer. Its word cache is reused across tasks."""
    # Spark already parallelizes the work, with one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> array:
        return array(
            "I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    if is_wordwise(json.loads(definition)) and len(encode(_SEPARATOR)) == 1:
        return CachedWordEncoder(partial(_encode_joined, encode), wordwise=True)
    return CachedWordEncoder(
        lambda texts: [encode(text).tobytes() for text in texts], wordwise=False
    )


def _encode_joined(encode: Callable[[str], array], words: list[str]) -> Iterator[bytes]:
    """Yield each word's ids, joining many words into one text to amortize per-call overhead."""
    (separator_id,) = encode(_SEPARATOR)
    for chunk_start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[chunk_start : chunk_start + _WORDS_PER_CALL]
        joinable = [
            word if _JOINABLE_WORD_PATTERN.fullmatch(word) else "" for word in chunk
        ]
        ids = encode(_SEPARATOR.join([*joinable, ""]))
        start = 0
        for word, is_joinable in zip(chunk, joinable):
            end = ids.index(separator_id, start)
            yield (ids[start:end] if is_joinable else encode(word)).tobytes()
            start = end + 1


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of each space or newline just before a word, and comma or period after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[:-2] = ((before == ord(" ")) | (before == ord("\n"))) & ~isin_bytes(
        after, _WHITESPACE_CANDIDATE_BYTES
    )
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_boundary[1:-1] |= is_punctuation & (before >= ord("a")) & (before <= ord("z"))
    return is_boundary
