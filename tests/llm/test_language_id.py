"""Tests for exact CRF inference and language identification on unseen and code-switched text."""

from itertools import pairwise, product

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.crf import forward_backward
from staylens.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    INTERNAL_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (generate_text(300, seed, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(LABELLED_SCHEMA, [*rows, (None, "xx"), ("12", "yy"), ("a", None)])
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = [0, 1, 7, 9, 16]
    emissions = rng.normal(0, 2, (16, 3))
    transitions = rng.normal(0, 1, (3, 3))
    expected_marginals = np.zeros((16, 3))
    expected_transitions = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=stop - start)))
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    posterior = forward_backward(
        emissions, transitions, np.isin(np.arange(16), offsets)
    )
    np.testing.assert_allclose(posterior.marginals, expected_marginals, atol=1e-5)
    np.testing.assert_allclose(posterior.transitions, expected_transitions, atol=1e-4)


def test_same_language_transitions_score_highest(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_code_switched_text(table, model):
    segments = [
        ("cc", generate_text(10, 90, "cc")),
        ("aa", generate_text(24, 91, "aa")),
        ("bb", generate_text(6, 92, "bb")),
    ]
    text = " – ".join(segment for _, segment in segments)
    [(_, language, score, spans)] = collect_tuples(
        identify_languages(table(DOCS_SCHEMA, [(1, text)]), model)
    )
    assert (language, score) == ("aa", pytest.approx(0.6, abs=0.01))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == segments


def test_edge_case_rows(table, model):
    long_text = f"{generate_text(100_000, 1, 'aa')} {generate_text(300_000, 2, 'bb')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² …"),
        (4, generate_text(9, 50, "cc").upper()),
        (4, generate_text(9, 50, "cc")),
        (5, long_text),
    ]
    result = identify_languages(
        with_conflicting_columns(table(DOCS_SCHEMA, [*rows, (None, "kaki")])), model
    ).drop("spans")
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "cc", 1.0),
        (4, "cc", 1.0),
        (5, "bb", 0.75),
    ]
    assert_rows_equal(result, expected, tolerance=0.01)


def test_filters_by_language_and_confidence(table, model):
    mixed_text = " ".join(generate_text(10, 60, language) for language in SYLLABLES)
    rows = [
        (1, generate_text(20, 61, "aa")),
        (2, generate_text(20, 62, "bb")),
        (3, mixed_text),
        (4, None),
    ]
    result = keep_languages(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)), model, wanted=["aa", "cc"]
    )
    assert_rows_equal(result, [(*rows[0], *INTERNAL_COLUMN_NAMES)])


def test_empty_input_and_empty_training_set(table, model):
    assert_rows_equal(identify_languages(table(DOCS_SCHEMA, []), model), [])
    untrained_model = fit_language_model(table(LABELLED_SCHEMA, []))
    assert_rows_equal(
        identify_languages(table(DOCS_SCHEMA, [(1, "words")]), untrained_model),
        [(1, "und", 0.0, [])],
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    predictions = queries.document_languages(spark, sample).join(
        queries.read_documents(spark, sample), "doc_id"
    )
    count, accuracy = (
        predictions.where("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 200 < count < 300 and accuracy > 0.95
