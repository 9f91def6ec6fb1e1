"""Tests that the attention model is causal, normalized and trainable, and that the unigram baseline is exact."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from staylens.llm import attention, queries
from staylens.llm.arrays import Ragged, lengths_to_offsets
from staylens.llm.attention import (
    Architecture,
    AttentionModel,
    Windows,
    assign_slots,
    build_context_windows,
)
from staylens.llm.lm_scoring import score_documents
from staylens.llm.unigram import unigram_scores
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_dir, collect_tuples

TOKENS, CONTEXT = 40, 6


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    token_bytes = [rng.bytes(2) for _ in range(TOKENS)]
    counts = rng.integers(0, 50, TOKENS).astype(float)
    model = AttentionModel(token_bytes, counts, Architecture(8, CONTEXT, 4))
    model.parameters = rng.normal(0, 0.3, len(model.parameters)).astype(np.float32)
    return model


def build_windows(tokens: np.ndarray) -> Windows:
    return Windows(
        tokens[:, :-1],
        tokens[:, 1:],
        np.ones((len(tokens), CONTEXT), bool),
        np.arange(len(tokens)),
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_context_windows_score_each_token_once(overlap):
    lengths = np.array([0, 1, 5, 6, 7, 0, 23])
    sequences = Ragged(np.arange(lengths.sum()), lengths_to_offsets(lengths))
    windows = build_context_windows(sequences, 99, CONTEXT, overlap)
    for doc_index, tokens in enumerate(sequences.to_lists().to_pylist()):
        doc_windows = windows.take(windows.owners == doc_index)
        assert doc_windows.targets[doc_windows.scored].tolist() == [*tokens, 99]
        assert doc_windows.inputs[doc_windows.scored].tolist() == [99, *tokens]
        assert not doc_windows.scored[1:, :overlap].any()


def test_frequent_tokens_get_dedicated_slots_and_rare_tokens_share_by_byte_order():
    counts = {b"zb": 1, b"m": 90, b"aa": 1, b"za": 1, b"ab": 1, b"b": 50}
    assert assign_slots(
        list(counts), np.array(list(counts.values()), float), 4
    ).tolist() == [3, 2, 0, 3, 0, 1]


@pytest.mark.parametrize("slots", [1, 2, 17, TOKENS - 1, TOKENS])
@pytest.mark.parametrize("steepness", [0, 1, 8])
def test_every_slot_is_assigned(slots, steepness):
    rng = np.random.default_rng(slots)
    counts = 0.1 * rng.integers(1, 100, TOKENS) ** float(steepness)
    assert set(assign_slots([rng.bytes(1) for _ in counts], counts, slots)) == set(
        range(slots)
    )


def test_next_token_probabilities_sum_to_one(model):
    tokens = np.array([[3, 9, 27, 1, 1, 8, next_token] for next_token in range(TOKENS)])
    assert np.exp(
        model.log_probabilities(build_windows(tokens))[:, -1]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_attention_is_causal(model):
    original, perturbed = model.log_probabilities(
        build_windows(np.array([[3, 9, 27, 1, 1, 8, 2], [3, 9, 27, 30, 1, 8, 2]]))
    )
    assert original[:2] == pytest.approx(perturbed[:2], abs=1e-6)
    assert (np.abs(original - perturbed)[2:] > 1e-4).all()


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(
        attention, "_exp", lambda scores: np.exp(scores / attention._SCORE_UNIT)
    )
    rng = np.random.default_rng(1)
    initial_params = model.parameters.astype(np.float64)
    windows = build_context_windows(
        Ragged(rng.integers(0, TOKENS - 1, 40), np.array([0, 9, 40])),
        TOKENS - 1,
        CONTEXT,
        2,
    )

    def compute_loss(parameters: np.ndarray) -> float:
        model.parameters = parameters
        return -model.log_probabilities(windows).sum() / windows.scored.sum()

    numerical_gradient = [
        (compute_loss(initial_params + step) - compute_loss(initial_params - step))
        / 2e-6
        for step in 1e-6 * np.eye(len(initial_params))
    ]
    model.parameters = initial_params
    np.testing.assert_allclose(model.gradient(windows), numerical_gradient, atol=1e-7)
    output_gradient = model.gradient(windows, outputs_only=True)
    np.testing.assert_allclose(
        output_gradient, numerical_gradient[: len(output_gradient)], atol=1e-7
    )


def test_learns_word_order_without_training_on_held_out_docs(table, vocabulary):
    rng = random.Random(1)

    def generate_sentences() -> list[str]:
        grammar = [
            ["the", "a"],
            ["cat", "dog", "bird"],
            ["sees", "likes"],
            ["one", "my"],
            ["ball", "tree", "house"],
        ]
        return [rng.choice(choices) for _ in range(40) for choices in grammar]

    rows = [(id_, " ".join(generate_sentences())) for id_ in range(400)]
    rows += [
        (-1, " ".join(generate_sentences())),
        (-2, " ".join(rng.sample(generate_sentences(), 200))),
        (-3, " moon" * 5000),
    ]
    scores = score_documents(
        table(DOCS_SCHEMA, rows).repartition(3), vocabulary, held_out=col("doc_id") < 0
    )
    perplexity = dict(
        collect_tuples(scores.where("held_out").select("doc_id", "perplexity"))
    )
    assert perplexity[-1] < 3.5 and perplexity[-2] > 12 and perplexity[-3] > 1000


def test_edge_case_rows(table, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "A a\tb"),
        (3, "A a\tb"),
        (3, "c"),
        (4, "a new"),
        (5, generate_text(100_000, 1)),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, [*rows, (None, "x")]))
    scores = score_documents(
        docs, vocabulary, held_out=when(col("doc_id") > 3, True)
    ).toArrow()
    assert_rows_equal(
        scores.select(["doc_id", "n_tokens", "n_known", "train_tokens"]),
        [
            (*row, 12)
            for row in [
                (1, 1, 1),
                (2, 1, 1),
                (3, 4, 4),
                (3, 4, 4),
                (3, 2, 2),
                (4, 3, 2),
                (5, 100_001, 1),
            ]
        ],
    )
    assert (
        np.isfinite(scores["score"]).all()
        and len(set(np.round(scores["score"], 3))) == 5
    )


def test_unigram_scores_are_independent_of_frequency_threshold(table):
    docs = table(
        f"{DOCS_SCHEMA}, held_out boolean",
        [(id_ % 30, generate_text(200, id_ % 30), id_ == 29) for id_ in range(35)],
    )
    assert_rows_equal(
        unigram_scores(docs, frequent_share=0.003),
        collect_tuples(unigram_scores(docs, frequent_share=0)),
    )


def test_empty_input_and_empty_training_set(table, vocabulary):
    assert_rows_equal(score_documents(table(DOCS_SCHEMA, []), vocabulary), [])
    [row] = score_documents(
        table(DOCS_SCHEMA, [(1, "a b")]), vocabulary, held_out=lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert row.perplexity == pytest.approx(vocabulary.size, rel=0.15)


def test_sample_corpus_matches_sql_and_has_low_perplexity(spark, sample):
    scores = queries.language_model_scores(spark, sample)
    assert_matches_sql(scores, "unigram_scores", sample)
    assert scores.where("held_out").selectExpr("median(perplexity)").first()[0] < 100


def test_beats_unigram_baseline_on_held_out_docs_given_enough_data(spark):
    held_out = queries.language_model_scores(spark, get_sample_dir("sf0.1")).where(
        "held_out"
    )
    assert held_out.selectExpr("sum(score) > sum(base_score)").first()[0]
