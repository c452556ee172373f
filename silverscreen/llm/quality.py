"""Text quality scoring with an additive model over character, word and line features.

The features are language-agnostic, and each lookup table in the model shows one feature's contribution to the score.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from silverscreen.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from silverscreen.llm.batches import (
    EncodedParts,
    to_code_points,
    map_characters,
    dictionary_encode_parts,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
    split_words,
)
from silverscreen.llm.examples import deterministic_uniform, sample_stratified

MAX_EXAMPLES = 20_000

# Unicode categories, or category prefixes, for each character class. "" is the catch-all.
CHARACTER_CLASSES = {
    "capitals": ("Lu", "Lt"),
    "letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spaces": ("Z", "Cc"),
    "unprintable": ("",),
}
FEATURES = (
    "log_characters",
    *CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "log_line_length",
    "finished_lines",
    "distinct_lines",
)
SHORT_WORD_CHARS = 3
# Terminal punctuation for lines that end a sentence or quotation.
LINE_ENDINGS = '.!?"”。！？'


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on up to `max_examples` documents with `label` 1 (good) or 0. Collects features to the driver, not text."""

    def extract_feature_lists(texts: pa.Array) -> list:
        return [extract_text_features(texts).tolist()]

    features_df = with_arrow_columns(
        sample_stratified(docs, labels, max_examples),
        sanitised_text(),
        extract_feature_lists,
        "x array<double>",
    )
    examples = (
        features_df.drop("text")
        .distinct()
        .orderBy(deterministic_uniform("doc_id"), "label", "x")
        .take(max_examples)
    )
    features, targets, weights = (
        np.array([row[name] for row in examples], float)
        for name in ("x", "label", "weight")
    )
    return fit_additive_model(features, targets, weights, config)


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `quality`, the predicted probability that the full text is high quality.

    Null text is treated as an empty string. Rows are scored independently, including duplicates. Other columns pass
    through, and an existing `quality` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(extract_text_features(texts))]

    return with_arrow_columns(docs, sanitised_text(), score_batch, "quality double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    features = (
        _character_features(texts) | _word_features(texts) | _line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        return next(
            i
            for i, prefixes in enumerate(CHARACTER_CLASSES.values())
            if category.startswith(prefixes)
        )

    lengths = pc.utf8_length(texts).to_numpy()
    n_classes = len(CHARACTER_CLASSES)
    classes = map_characters(
        to_code_points("".join(to_string_list(texts))), classify_character
    )
    flat_indices = np.repeat(np.arange(len(texts)) * n_classes, lengths) + classes
    ratios = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    ).T / np.maximum(lengths, 1)
    return {
        "log_characters": np.log1p(lengths),
        **dict(zip(CHARACTER_CLASSES, ratios, strict=True)),
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    lengths = pc.utf8_length(words.distinct)
    word_ids = words.part_no.astype(np.int64)
    is_same_text = words.text_no[1:] == words.text_no[:-1]
    encoded = pa.array(
        (word_ids[:-1] * len(words.distinct) + word_ids[1:])[is_same_text]
    ).dictionary_encode()
    bigrams = EncodedParts(
        encoded.dictionary, encoded.indices.to_numpy(), words.text_no[1:][is_same_text]
    )
    (distinct_word_ratio, top_word_ratio), (distinct_bigram_ratio, _) = (
        _diversity_ratios(words, n_texts),
        _diversity_ratios(bigrams, n_texts),
    )
    return {
        "word_length": _mean_per_text(words, lengths, n_texts),
        "short_words": _mean_per_text(
            words, pc.less_equal(lengths, SHORT_WORD_CHARS), n_texts
        ),
        "plain_words": _mean_per_text(words, pc.utf8_is_alpha(words.distinct), n_texts),
        "distinct_words": distinct_word_ratio,
        "commonest_word": top_word_ratio,
        "distinct_word_pairs": distinct_bigram_ratio,
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    last_characters = pc.utf8_slice_codeunits(
        pc.utf8_rtrim_whitespace(lines.distinct), -1
    )
    return {
        "log_line_length": np.log1p(
            _mean_per_text(lines, pc.utf8_length(lines.distinct), len(texts))
        ),
        "finished_lines": _mean_per_text(
            lines, pc.is_in(last_characters, pa.array(list(LINE_ENDINGS))), len(texts)
        ),
        "distinct_lines": _diversity_ratios(lines, len(texts))[0],
    }


def _mean_per_text(parts: EncodedParts, values: pa.Array, n_texts: int) -> np.ndarray:
    """Return the mean over each text's parts, given one value per distinct part."""
    totals = np.bincount(
        parts.text_no, values.to_numpy(zero_copy_only=False)[parts.part_no], n_texts
    )
    return totals / np.maximum(np.bincount(parts.text_no, minlength=n_texts), 1)


def _diversity_ratios(
    parts: EncodedParts, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct to total parts, and the relative frequency of its most common part."""
    packed_keys, counts = np.unique(
        parts.text_no << 32 | parts.part_no, return_counts=True
    )
    max_counts = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(max_counts, packed_keys >> 32, counts)
    totals = np.maximum(np.bincount(parts.text_no, minlength=n_texts), 1)
    return (
        np.bincount(packed_keys >> 32, minlength=n_texts) / totals,
        max_counts / totals,
    )
