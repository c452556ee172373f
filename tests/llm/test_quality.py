"""Tests for the additive quality model: shape functions, feature interactions and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from silverscreen.llm import queries
from silverscreen.llm.additive import BoostingConfig, fit_additive_model
from silverscreen.llm.quality import (
    FEATURES,
    fit_quality_model,
    extract_text_features,
    with_quality_score,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    make_labelled_documents,
    read_input_as_dict,
)


def accuracy(label_fn, config: BoostingConfig) -> float:
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 2000, 5))
    model = fit_additive_model(
        x_train, label_fn(x_train).astype(float), np.ones(len(x_train)), config
    )
    return np.mean((model.probabilities(x_test) >= 0.5) == label_fn(x_test))


def test_main_effects_learn_an_interval():
    assert accuracy(lambda x: np.abs(x[:, 2]) < 0.4, BoostingConfig(pairs=0)) > 0.98


def test_learning_xor_requires_pairwise_interaction():
    def xor_labels(x):
        return (x[:, 1] > 0) != (x[:, 3] > 0)

    assert accuracy(xor_labels, BoostingConfig(pairs=0)) < 0.6
    assert accuracy(xor_labels, BoostingConfig(pairs=1)) > 0.9


def test_extracts_expected_features_from_short_text():
    actual = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["Buy now $5\nBuy now $5\nThanks."]))[0],
        )
    )
    expected = {
        "capitals": 3 / 29,
        "symbols": 2 / 29,
        "distinct_words": 4 / 7,
        "commonest_word": 2 / 7,
    }
    expected |= {
        "distinct_word_pairs": 4 / 6,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert np.array_equal(
        extract_text_features(pa.array(texts)),
        np.vstack([extract_text_features(pa.array([t])) for t in texts]),
    )


@pytest.mark.parametrize(
    "examples",
    [[], [("Fine.", 1)], [("Fine words.", 1), ("$$$ $$$", 0), (None, 0), ("", None)]],
)
def test_scores_edge_case_texts_with_degenerate_training_sets(spark, awkward, examples):
    scores = column_values(
        with_quality_score(
            awkward, fit_quality_model(*make_labelled_documents(spark, examples))
        ),
        "quality",
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = rows_by_id(queries.quality_scores(spark, data_dir))
    labels = read_input_as_dict(data_dir, "labels", value="quality")
    assert predictions.keys() == read_input_as_dict(data_dir, "documents").keys()
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["predicted"] == label
                for doc_id, label in labels.items()
                if predictions[doc_id]["held_out"]
            ]
        )
        > 0.97
    )
