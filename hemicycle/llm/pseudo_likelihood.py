"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context. A document's score is the
sum of those log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020). Training
uses iterative parameter mixing (McDonald et al. 2010): in each pass, every partition trains its own
copy of the network, and the copies are averaged.

The model is class-based (Brown et al. 1992): the network reads and predicts tokens, and a word's
probability is P(token | context) * P(word | token). The second factor comes from the full corpus
word counts, which stay in a Spark table regardless of size.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.tasks import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    map_slices,
    slice_batches,
    sum_partition_vectors,
)
from hemicycle.llm.window_network import WindowNetwork
from hemicycle.llm.words import Words, span_hashes
from hemicycle.sources.files import Location
from hemicycle.sources.scratch import materialize, materialized

SUFFIX_BYTES = 3
SCORING_BATCH_SIZE = 4096
_SLICE_BYTES = 4 << 20
# Log values are summed as fixed-point integers so that shuffle order cannot change a score.
_UNITS_PER_NAT = 1 << 26


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. An epoch masks every word once over `passes` passes, averaging after each."""

    epochs: int = 1
    passes: int = 3
    batch: int = 4096
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to tokens.

    The most frequent words each have their own token. Every other word, seen or unseen, maps to the
    token of its suffix bucket, with a probability within that token proportional to its count plus
    one (add-one smoothing). Unseen words are treated as one additional word of that token.
    """

    words: np.ndarray  # hashes of the frequent words
    tokens: np.ndarray  # token id of each frequent word, then of each suffix bucket
    counts: np.ndarray  # number of occurrences per token
    spellings: np.ndarray  # number of distinct words per token

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all texts and the offsets of each text."""
        words = Words(texts, lower=True)
        return self.look_up(words)[0], words.first

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and the indices of the rare words, which use suffix buckets."""
        vocab_indices = pc.index_in(
            words.hashes.view(np.int64), pa.array(self.words, pa.int64())
        )
        vocab_indices = vocab_indices.fill_null(-1).to_numpy().copy()
        rare_indices = np.flatnonzero(vocab_indices < 0)
        n_buckets = len(self.tokens) - len(self.words)
        vocab_indices[rare_indices] = (
            len(self.words) + _hash_suffixes(words, rare_indices) % n_buckets
        )
        return self.tokens.astype(np.uint16)[vocab_indices], rare_indices


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary and the corpus word counts from `count_words`."""

    network: WindowNetwork
    vocabulary: Vocabulary
    parameters: np.ndarray
    word_counts: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file, and its word counts as Parquet in `<path>.words`."""
        target = Location(spark, path)
        if target.exists():
            raise FileExistsError(target.absolute())
        self.word_counts.write.parquet(f"{path}.words")
        payload = {
            "network": asdict(self.network),
            "vocabulary": asdict(self.vocabulary),
            "parameters": self.parameters,
        }
        target.create_text(json.dumps(payload, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        payload = json.loads(Location(spark, path).read_text())
        vocab_arrays = {
            name: np.array(values, np.int64)
            for name, values in payload["vocabulary"].items()
        }
        parameters = np.array(payload["parameters"], np.float32)
        word_counts = spark.read.parquet(f"{path}.words")
        return cls(
            WindowNetwork(**payload["network"]),
            Vocabulary(**vocab_arrays),
            parameters,
            word_counts,
        )


def train_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Count words and train a model on all rows. If there are no words, the model stays uniform.

    Words are split on ASCII whitespace, with A-Z lowercased. Duplicate rows count once per
    occurrence. The same seed and partitioning produce the same model, up to rounding.
    """
    if not 2 <= network.side < 256:
        raise ValueError(
            "tokens are stored in 16 bits, so the grid's side must be from 2 to 255"
        )
    word_counts = materialize(count_words(docs))
    vocabulary = build_vocabulary(word_counts, network.tokens)
    parameters = network.initial(vocabulary.counts, training.seed)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [to_binary_array(*vocabulary.encode(batch["text"]))]

    with materialized(
        map_slices(docs.select("text"), encode_batch, "tokens binary")
    ) as encoded_docs:
        for pass_index in range(training.epochs * training.passes):
            train_fn = partial(
                _train_partition, network, training, pass_index, parameters
            )
            weighted_sums = sum_partition_vectors(
                encoded_docs, train_fn, np.float64, len(parameters) + 1
            )
            if weighted_sums[-1]:
                parameters = (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
    return MaskedModel(network, vocabulary, parameters, word_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `log_likelihood` in nats and per-token `perplexity`.

    A null, empty or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Rows are
    scored independently regardless of their ids, and other columns are ignored. Texts are never
    shuffled: the word counts are joined to the hashes of each row's distinct rare words.
    """
    network = model.network
    vocabulary = model.vocabulary
    parameters = model.parameters
    log_normalizers = np.log1p(vocabulary.counts + vocabulary.spellings)

    def score_as_unseen(batch: pa.RecordBatch) -> tuple:
        words = Words(batch["text"], lower=True)
        tokens, rare_indices = vocabulary.look_up(words)
        windows = _ContextWindows(network, tokens, words.first)
        log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), SCORING_BATCH_SIZE):
            batch_slice = slice(start, start + SCORING_BATCH_SIZE)
            log_probs[batch_slice] = network.log_probabilities(
                parameters, *windows.masking(batch_slice)
            )
        log_probs[rare_indices] -= log_normalizers[tokens[rare_indices]]
        log_likelihoods = np.bincount(windows.text_of, log_probs, len(batch))
        rare_counts = _count_words_per_text(
            words.hashes[rare_indices], windows.text_of[rare_indices], len(batch)
        )
        return batch["doc_id"], words.counts, log_likelihoods, rare_counts

    schema = "doc_id long, n_tokens long, unseen double, rare array<struct<word: long, times: int>>"
    base_scores = map_slices(docs.select("doc_id", "text"), score_as_unseen, schema)
    base_scores = materialize(
        base_scores.withColumn("row", F.monotonically_increasing_id())
    )
    # Add-one smoothing: a word seen n times is n + 1 times as likely as an unseen word of its token.
    weights = model.word_counts.select(
        "word", F.rint(F.log1p("n") * _UNITS_PER_NAT).cast("long").alias("weight")
    )
    adjustments = (
        base_scores.select("row", F.inline("rare"))
        .join(weights, "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("weight")).alias("gain"))
    )
    log_likelihood = F.col("unseen") + F.coalesce("gain", F.lit(0)) / _UNITS_PER_NAT
    scores = base_scores.join(adjustments, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    return scores.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct word's hash (`word`), suffix hash (`ending`) and exact count (`n`)."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        words = Words(batch["text"], lower=True)
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        representative_indices = np.empty(len(encoded.dictionary), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        return (
            encoded.dictionary,
            _hash_suffixes(words, representative_indices),
            np.bincount(codes),
        )

    partial_counts = map_slices(
        docs.select("text"),
        count_batch,
        "word long, ending int, n long",
        size=_SLICE_BYTES,
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def build_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary of `size` tokens from `count_words` output, with up to 75% whole words."""
    top_words = word_counts.orderBy(F.desc("n"), "word").limit(size * 3 // 4).collect()
    n_buckets = size - len(top_words)
    bucket_stats = (
        word_counts.groupBy(F.col("ending") % n_buckets)
        .agg(F.sum("n"), F.count("*"))
        .collect()
    )

    token_stats = np.zeros((size, 2), np.int64)
    for bucket, *totals in bucket_stats:
        token_stats[len(top_words) + bucket] = totals
    for index, row in enumerate(top_words):
        token_stats[index] = row.n, 1
        token_stats[len(top_words) + row.ending % n_buckets] -= token_stats[index]
    count_order = np.argsort(-token_stats[:, 0], kind="stable")
    hashes = np.array([row.word for row in top_words], np.int64)
    return Vocabulary(hashes, np.argsort(count_order), *token_stats[count_order].T)


class _ContextWindows:
    """Context windows around each token, padded so that they never cross text boundaries."""

    def __init__(
        self, network: WindowNetwork, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        radius = network.radius
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._places = np.arange(len(tokens)) + radius * (self.text_of + 1)
        self._padded = np.full(
            len(tokens) + radius * len(offsets), network.tokens, np.uint16
        )
        self._padded[self._places] = tokens
        self._around = np.array(
            [offset for offset in range(-radius, radius + 1) if offset]
        )

    def masking(self, positions: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts and target tokens at the given positions."""
        padded_positions = self._places[positions]
        return self._padded.take(
            padded_positions[:, None] + self._around
        ), self._padded.take(padded_positions)


def _hash_suffixes(words: Words, indices: np.ndarray) -> np.ndarray:
    ends = words.ends[indices]
    starts = np.maximum(words.starts[indices], ends - SUFFIX_BYTES)
    return (span_hashes(words.data, starts, ends) >> 40).astype(np.int32)


def _count_words_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct hashes (`word`) with their occurrence counts (`times`)."""
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    stride = max(len(encoded.dictionary), 1)
    pair_keys, counts = np.unique(
        text_indices * stride + encoded.indices.to_numpy(), return_counts=True
    )
    pair_text_indices, codes = np.divmod(pair_keys, stride)
    columns = encoded.dictionary.take(codes), pa.array(counts, pa.int32())
    word_counts = pa.StructArray.from_arrays(columns, ["word", "times"])
    return to_list_array(
        word_counts, np.searchsorted(pair_text_indices, np.arange(n_texts + 1))
    )


def _train_partition(
    network: WindowNetwork,
    training: TrainingConfig,
    turn: int,
    parameters: np.ndarray,
    rows: Batches,
) -> np.ndarray:
    """Train on one partition. Return the parameters weighted by masked token count, then the count."""
    rng = np.random.default_rng([training.seed, turn])

    def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_batches(rows, "tokens", _SLICE_BYTES):
            data, offsets = get_bytes_and_offsets(batch["tokens"])
            windows = _ContextWindows(network, data.view(np.uint16), offsets // 2)
            masked_positions = np.arange(
                turn % training.passes, len(data) // 2, training.passes
            )
            rng.shuffle(masked_positions)
            for start in range(0, len(masked_positions), training.batch):
                yield windows.masking(masked_positions[start : start + training.batch])

    learning_rate = training.rate * (1 - turn / (training.epochs * training.passes))
    trained_parameters, n_masked = network.train(
        parameters, iter_minibatches(), learning_rate
    )
    return np.append(trained_parameters.astype(np.float64), 1) * n_masked
