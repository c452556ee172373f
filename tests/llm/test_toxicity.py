"""Tests for string kernel correctness and detection of obfuscated insults. The insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from silverscreen.llm import queries
from silverscreen.llm.string_kernel import SubsequenceKernel, fit_word_classifier
from silverscreen.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    readings,
    with_toxicity,
)
from tests.comparing import sorted_tuples
from tests.llm.building import (
    rows_by_id,
    column_values,
    documents,
    make_labelled_documents,
    random_words,
    read_input_as_dict,
)

INSULTS = ["blockhead", "nitwit", "dunce"]
BENIGN_WORDS = [
    "you",
    "are",
    "a",
    "what",
    "nice",
    "dance",
    "block",
    "ahead",
    *random_words(random.Random(0), 200),
]


def random_sentence(rng: random.Random, *insults: str) -> str:
    words = [*rng.choices(BENIGN_WORDS, k=7), *insults]
    return " ".join(rng.sample(words, len(words))) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [(random_sentence(rng, insult), 1) for insult in INSULTS * 20] + [
        (random_sentence(rng), 0) for _ in range(300)
    ]
    return fit_toxicity_model(
        *make_labelled_documents(
            spark, [*examples, (None, 1), ("", 0), ("dunce", None)]
        )
    )


def test_kernel_matches_sum_over_shared_subsequences(monkeypatch):
    # The reference implementation does not hash subsequences, so use enough slots to avoid collisions.
    monkeypatch.setattr("silverscreen.llm.string_kernel.SLOT_BITS", 26)

    def get_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for subsequence in combinations(enumerate(f"^{word}$"), 3):
            positions, chars = zip(*subsequence)
            weights[chars] += 0.5 ** (positions[-1] - positions[0] - 2)
        return weights

    words = ["a", "cat", "cart", "banana", "ananas", "дурак"]
    gram = np.array(
        [
            [
                sum(
                    w * get_subsequence_weights(b)[key]
                    for key, w in get_subsequence_weights(a).items()
                )
                for b in words
            ]
            for a in words
        ]
    )
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert SubsequenceKernel(3, 0.5).similarities(words, words) == pytest.approx(
        expected, abs=1e-5
    )


def test_separable_words_have_minimum_margin_of_one():
    costs = {"dunce": 1e4, "nitwit": 1e4, "dance": -1e4, "knit": -1e4, "table": -1e4}
    classifier = fit_word_classifier(costs, list(costs)[:4], SubsequenceKernel())
    assert min(
        classifier.margins(list(costs)) * np.sign(list(costs.values()))
    ) == pytest.approx(1, abs=0.01)


def test_token_variants_cover_every_letter():
    assert readings("you,du-nce") == ["you", "du", "nce", "youdunce"]
    assert readings("x" * 995 + "dunce")[-1].endswith("dunce")
    assert readings("123") == []


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated_insults = [
        "DUNCE!",
        "d.u.n.c.e",
        "n i t w i t",
        "nit-wit",
        "niitwit",
        "blockxhead",
        "blockhed",
        "dun​ce",
    ]
    toxic_texts = [
        *(f"what {word} you are" for word in obfuscated_insults),
        "nice " * 50_000 + "nitwit",
    ]
    benign_texts = [
        "what a nice dance",
        "you are a block ahead",
        "an unheard of sentence",
    ]
    scores = column_values(
        with_toxicity(documents(spark, enumerate(toxic_texts + benign_texts)), model),
        "toxicity",
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)


def test_flags_insults_with_repeated_letters_or_leetspeak(spark, model):
    texts = [
        "you duuuuunnnnce",
        "you n17w17",
        "you bl0ckh34d",
        "a niiiiice d4nc3",
        "you are 17 and 3",
    ]
    scores = column_values(
        with_toxicity(documents(spark, enumerate(texts)), model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, False, False]


def test_unambiguous_insults_need_one_hit_and_ambiguous_words_need_two(spark):
    rng = random.Random(2)
    toxic_train = [
        random_sentence(rng, word, word)
        for word in [*INSULTS, "turkey", "turkeys"] * 20
    ]
    benign_train = [
        *(random_sentence(rng, "turkey") for _ in range(5)),
        *(random_sentence(rng) for _ in range(600)),
    ]
    model = fit_toxicity_model(
        *make_labelled_documents(
            spark,
            [
                *((text, 1) for text in toxic_train),
                *((text, 0) for text in benign_train),
            ],
        )
    )
    assert model.min_hits == 2

    toxic_texts = [
        "you nitwit",
        "a d.u.n.c.e",
        "you blockxhead",
        "nice " * 50_000 + "dunce",
        "turkey you turkey",
    ]
    benign_texts = ["a nice turkey", "nice turkeys", "what a nice dance"]
    scores = column_values(
        with_toxicity(documents(spark, enumerate(toxic_texts + benign_texts)), model),
        "toxicity",
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)


def test_edge_case_texts_are_not_toxic_and_duplicates_are_preserved(
    spark, awkward, model
):
    scores = column_values(with_toxicity(awkward, model), "toxicity")
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    docs_df = documents(spark, [(None, None), (1, "nice"), (1, "nice"), (1, "nitwit")])
    assert sorted_tuples(drop_toxic(docs_df, model)) == [
        (None, None),
        (1, "nice"),
        (1, "nice"),
    ]


@pytest.mark.parametrize("examples", [[], [("nice", 0)], [("dunce", 1)]])
def test_drops_no_rows_when_training_set_is_missing_a_class(spark, examples):
    assert (
        drop_toxic(
            documents(spark, [(1, "dunce")]),
            fit_toxicity_model(*make_labelled_documents(spark, examples)),
        ).count()
        == 1
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = rows_by_id(queries.toxicity_scores(spark, data_dir))
    labels = read_input_as_dict(data_dir, "labels", value="toxic")
    assert predictions.keys() == read_input_as_dict(data_dir, "documents").keys()
    confusion_matrix = Counter(
        (label, predictions[doc_id]["predicted"])
        for doc_id, label in labels.items()
        if predictions[doc_id]["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 40 * confusion_matrix[0, 1]
    )
