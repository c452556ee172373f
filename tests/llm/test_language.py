"""Tests for language identification: held-out accuracy and rejection of low-confidence predictions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from silverscreen.llm import queries
from silverscreen.llm.language import (
    LanguageTrainingConfig,
    calibrate,
    fit_language_model,
    subword_buckets,
    train,
    with_language,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    documents,
    make_labelled_documents,
    random_words,
    read_input_as_dict,
)

# Two synthetic languages that share half of their letters.
ALPHABETS = {"aa": "abcdefgh", "zz": "efghwxyz"}


def passages(seed: int, num_passages: int, num_words: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (" ".join(random_words(rng, num_words, ALPHABETS[language])), language)
        for language in rng.choices(["aa", "zz"], k=num_passages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = [*passages(0, 400, 6), (None, "aa"), ("abc", None), ("123", "digits")]
    return fit_language_model(
        *make_labelled_documents(spark, examples, pa.string()),
        LanguageTrainingConfig(steps=300)
    )


def test_subwords_do_not_cross_word_boundaries():
    def get_sorted_buckets(text: str) -> list[int]:
        buckets, _ = subword_buckets([text])
        return sorted(buckets[buckets > 0])

    # Expected subwords: "a", "b", " a", "ab", "b ", " ab", "ab " and " ab ".
    assert len(set(get_sorted_buckets("ab"))) == 8
    assert get_sorted_buckets("ab, 12 cde") == sorted(
        get_sorted_buckets("ab") + get_sorted_buckets("cde")
    )


def test_calibrated_scores_match_accuracy_and_threshold_meets_target_precision():
    model = calibrate(
        train(passages(1, 2000, 1), LanguageTrainingConfig(steps=300)),
        passages(2, 3000, 1),
        0.995,
    )
    texts, labels = zip(*passages(3, 3000, 1))
    probabilities = model.probabilities(*model.logits(pa.array(texts)))
    scores = probabilities.max(axis=1)
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == labels
    assert abs(scores.mean() - is_correct.mean()) < 0.015
    assert is_correct.mean() < 0.99 < is_correct[scores > model.min_score].mean()
    assert np.mean(scores > model.min_score) > 0.9


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, model):
    texts = ["abcd " * 2000 + "wxyz " * 6000, "ABCD DCBA", "Привет, мир"]
    predictions_df = with_language(documents(spark, enumerate(texts)), model)
    assert column_values(predictions_df, "language")[:2] == ["zz", "aa"]
    assert column_values(predictions_df, "rejected") == [False, False, True]


def test_only_texts_without_letters_are_undetermined(awkward, model):
    predictions = rows_by_id(with_language(awkward, model))
    assert [
        doc_id
        for doc_id in range(len(EDGE_CASE_TEXTS))
        if predictions[doc_id]["language"] not in ALPHABETS
    ] == [0, 1, 2, 3]
    assert predictions[0][2:] == ("und", 0.0, True)
    assert all(0 <= row["language_score"] <= 1 for row in predictions.values())


def test_all_texts_are_undetermined_with_empty_training_set(spark, awkward):
    model = fit_language_model(*make_labelled_documents(spark, [], pa.string()))
    assert set(column_values(with_language(awkward, model), "language")) == {"und"}


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = rows_by_id(queries.language_predictions(spark, data_dir))
    labels = read_input_as_dict(data_dir, "documents", value="lang")
    assert predictions.keys() == labels.keys()
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[doc_id]
                for doc_id, row in predictions.items()
                if row["held_out"]
            ]
        )
        > 0.98
    )
