import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hemicycle.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_model,
)
from hemicycle.llm.queries import pseudo_likelihood_scores, read_documents
from hemicycle.llm.window_network import WindowNetwork
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_df,
    sort_rows,
    stored_rows,
    split_words,
)

SMALL_NETWORK = WindowNetwork(side=6)


def random_walk(seed, length=60):
    """Generate text from a random walk over a cycle of 20 words, in steps of 1 or 3.

    Given only its left or right context, each word has two possible values.
    """
    rng = random.Random(seed)
    steps = [rng.randrange(20), *rng.choices([1, 3], k=length - 1)]
    return " ".join(f"w{position % 20}" for position in np.cumsum(steps))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents_df(spark, ((n, random_walk(n)) for n in range(600)))
    return train_model(
        docs, SMALL_NETWORK, TrainingConfig(epochs=2, passes=2, batch=64)
    )


def random_problem(network):
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.3, len(network.initial(np.ones(network.tokens), 0)))
    contexts = rng.integers(0, network.tokens + 1, (30, 2 * network.radius))
    return parameters, contexts, rng.integers(0, network.tokens, 30)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(side=3, embedding=2, hidden=3)
    parameters, *batch = random_problem(network)

    def loss(delta):
        return -network.log_probabilities(parameters + delta, *batch).mean()

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *batch) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_probabilities_sum_to_one():
    parameters, contexts, _ = random_problem(SMALL_NETWORK)
    all_tokens = np.arange(SMALL_NETWORK.tokens)
    log_probs = SMALL_NETWORK.log_probabilities(
        parameters, contexts[[0] * SMALL_NETWORK.tokens], all_tokens
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_held_out_perplexity_beats_unidirectional_bound(spark, model):
    rows = [(n, random_walk(n)) for n in range(1000, 1050)]
    reversed_rows = [(-n, " ".join(reversed(text.split()))) for n, text in rows]
    scores = score_documents(documents_df(spark, rows + reversed_rows), model)
    result = sorted_tuples(scores, "doc_id", "perplexity")
    # The best achievable perplexity is 2 with unidirectional context and sqrt(2) with bidirectional.
    assert np.mean([perplexity for n, perplexity in result if n > 0]) < 1.7
    assert min(perplexity for n, perplexity in result if n < 0) > 3


def test_vocabulary_counts_match_corpus(model):
    counts = Counter(word for n in range(600) for word in random_walk(n).split())
    assert model.vocabulary.counts[:20].tolist() == sorted(
        counts.values(), reverse=True
    )
    assert model.vocabulary.counts.sum() == counts.total()


def test_score_sums_masked_token_log_probabilities_per_document(spark, model):
    rows = [(1, "w1 W2 unseen w4 w5 w8"), (2, "w3"), (3, random_walk(1, 5000))]
    scores = score_documents(documents_df(spark, rows).coalesce(1), model)
    for (_, text), (_, score) in zip(
        rows, sorted_tuples(scores, "doc_id", "log_likelihood")
    ):
        tokens = model.vocabulary.encode(pa.array([text]))[0]
        padded = (
            [SMALL_NETWORK.tokens] * 2 + tokens.tolist() + [SMALL_NETWORK.tokens] * 2
        )
        contexts = [
            padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(tokens))
        ]
        log_probs = SMALL_NETWORK.log_probabilities(
            model.parameters, np.array(contexts), tokens
        )
        assert score == pytest.approx(log_probs.sum(), rel=1e-4)


def test_rare_words_split_shared_token_probability_by_frequency(spark):
    frequent = {f"w{n}": 200 for n in range(SMALL_NETWORK.tokens * 3 // 4)}
    rare = {"walking": 124, "talking": 9, "baking": 1}
    corpus = documents_df(
        spark, enumerate(f"{word} " * n for word, n in (frequent | rare).items())
    )
    trained_model = train_model(corpus, SMALL_NETWORK, TrainingConfig(epochs=0))
    mixed = "walking w1 Talking WALKING looking"
    rows = [
        *enumerate([*rare, "looking", "w1"]),
        (7, mixed),
        (7, mixed),
        (7, ""),
        (None, mixed),
    ]
    result = sorted_tuples(
        score_documents(documents_df(spark, rows), trained_model),
        "doc_id",
        "log_likelihood",
    )

    def reference_log_prob(word):
        total = sum((frequent | rare).values()) + 0.1 * SMALL_NETWORK.tokens
        if word in frequent:
            return math.log((frequent[word] + 0.1) / total)
        conditional_prob = (rare.get(word, 0) + 1) / (
            sum(rare.values()) + len(rare) + 1
        )
        return math.log((sum(rare.values()) + 0.1) / total * conditional_prob)

    expected = sort_rows(
        (i, sum(map(reference_log_prob, text.lower().split()))) for i, text in rows
    )
    assert result == [(i, pytest.approx(score, rel=1e-5)) for i, score in expected]


def test_train_save_load_and_score_on_edge_cases(spark, tmp_path):
    docs = documents_df(spark, EDGE_CASE_ROWS, extra=True)
    path = str(tmp_path / "model.json")
    trained_model = train_model(docs, SMALL_NETWORK, TrainingConfig(passes=1))
    distinct_words = {
        word.encode().lower()
        for _, text in EDGE_CASE_ROWS
        for word in split_words(text)
    }
    assert trained_model.vocabulary.spellings.sum() == len(distinct_words)
    trained_model.save(spark, path)
    result = sorted_tuples(score_documents(docs, MaskedModel.load(spark, path)))
    assert result == sorted_tuples(score_documents(docs, trained_model))
    assert [row[:2] for row in result] == sort_rows(
        (i, len(split_words(t))) for i, t in EDGE_CASE_ROWS
    )
    for _, n_tokens, score, perplexity in result:
        assert -math.inf < score < 0 if n_tokens else (score, perplexity) == (0, None)


def test_empty_input_produces_uniform_model(spark):
    uniform_model = train_model(
        documents_df(spark, []), SMALL_NETWORK, TrainingConfig(passes=1)
    )
    assert sorted_tuples(score_documents(documents_df(spark, []), uniform_model)) == []
    result = sorted_tuples(
        score_documents(documents_df(spark, [(1, "a b")]), uniform_model), "perplexity"
    )
    assert result == [(pytest.approx(SMALL_NETWORK.tokens, rel=1e-4),)]


def test_held_out_high_quality_documents_have_lower_perplexity(spark, realistic):
    texts = dict(stored_rows(realistic))
    labels = sorted_tuples(
        pq.read_table(f"{realistic}/labels.parquet"), "doc_id", "quality"
    )
    high_quality, low_quality = (
        [(i, texts[i]) for i, quality in labels if quality == label] for label in (1, 0)
    )
    trained_model = train_model(documents_df(spark, high_quality[::2]))

    def median_perplexity(rows):
        return np.median(
            sorted_tuples(
                score_documents(documents_df(spark, rows), trained_model), "perplexity"
            )
        )

    assert 2 * median_perplexity(high_quality[1::2]) < median_perplexity(low_quality)


def test_query_scores_all_words_and_beats_unigram_baseline(spark, realistic):
    result = pseudo_likelihood_scores(spark, realistic).toArrow()
    expected = sorted(
        (doc_id, len(split_words(text))) for doc_id, text in stored_rows(realistic)
    )
    assert sorted_tuples(result, "doc_id", "n_tokens") == expected
    docs = read_documents(spark, realistic)
    baseline = score_documents(
        docs, train_model(docs, training=TrainingConfig(epochs=0))
    ).toArrow()
    gain = (
        result["log_likelihood"].to_numpy().sum()
        - baseline["log_likelihood"].to_numpy().sum()
    )
    assert gain > 0.3 * sum(n_tokens for _, n_tokens in expected)
