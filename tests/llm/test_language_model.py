import numpy as np
import pytest

from tests.llm.brute_force import split_lowercase_words
from tests.llm.documents import frame, make_documents, generate_text
from textkin.llm import jobs, language_model
from textkin.llm.log_bilinear import Network, SoftmaxScorer, ModelSettings, NceTrainer

SMALL_SETTINGS = ModelSettings(
    n_frequent=12, n_classes=1, dimensions=4, noise_samples=3, epochs=2
)


def test_outperforms_unigram_baseline_on_held_out_data(spark, typical_data):
    held_out = jobs.language_model_scores(spark, typical_data).filter("held_out")
    (gain,) = held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()
    assert 10**gain > 1.3


def test_learns_word_order(spark):
    sentences = [generate_text(n, 8) for n in range(6)]
    docs = make_documents(
        " ".join(sentences[(n + step * step) % 6] for step in range(40))
        for n in range(400)
    )
    model = language_model.train(frame(spark, docs))
    eval_docs = make_documents([docs[0][1], " ".join(docs[0][1].split()[::-1])])
    forward, backward = sorted(model.score(frame(spark, eval_docs)).collect())
    assert (
        forward.base_score == pytest.approx(backward.base_score)
        and forward.score > 0.6 * backward.score
    )


def test_first_word_probabilities_sum_to_one_for_any_block_size(spark, many_partitions):
    text = generate_text("words", 40) + " " + generate_text("words", 25)
    model = language_model.train(
        frame(spark, make_documents([text, None])), SMALL_SETTINGS
    )
    words = ["", "unheard-of", *set(split_lowercase_words(text))]
    units = [
        (
            model.units.frequent.index(word)
            if word in model.units.frequent
            else SMALL_SETTINGS.n_frequent
        )
        for word in words
    ]
    eos_probs = [1.0] + [
        np.exp(SoftmaxScorer(model.weights).log_probabilities(np.array([unit, 0]))[1])
        for unit in units[1:]
    ]
    for block_bytes in (20, 1000):
        scores = sorted(
            model.score(frame(spark, make_documents(words)), block_bytes).collect()
        )
        assert sum(
            10**row.score / eos_prob for row, eos_prob in zip(scores, eos_probs)
        ) == pytest.approx(1, abs=1e-5)


def test_scores_with_empty_training_set(spark):
    model = language_model.train(frame(spark, []), SMALL_SETTINGS)
    (row,) = model.score(frame(spark, make_documents(["two words"]))).collect()
    assert row[:4] == (0, 3, 0, 0.0) and row.score == pytest.approx(3 * np.log10(1 / 2))


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    unigram_probs = np.array([0.4, 0.3, 0.2, 0.1])
    weights = rng.normal(
        size=Network.untrained(unigram_probs, SMALL_SETTINGS).weights.shape
    )
    (targets, near_context, far_context), noise = rng.integers(
        4, size=(3, 2, 5)
    ), rng.integers(4, size=(2, SMALL_SETTINGS.noise_samples))

    def objective(params: np.ndarray) -> float:
        network = Network(params)
        logits = (
            network.predict(near_context, far_context) @ network.outputs.T
            + network.bias
            - np.log(SMALL_SETTINGS.noise_samples * unigram_probs)
        )
        target_logits, noise_logits = (
            np.take_along_axis(logits, units, -1)
            for units in (targets[..., None], noise[:, None])
        )
        return (
            -np.log1p(np.exp(-target_logits)).sum()
            - np.log1p(np.exp(noise_logits)).sum()
        )

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = NceTrainer(weights, unigram_probs, SMALL_SETTINGS, [0]).gradient(
        targets, near_context, far_context, noise
    )
    np.testing.assert_allclose(gradient.ravel(), numerical_gradient, atol=1e-4)
