"""Language identification using a linear softmax classifier over averaged, hashed subword embeddings.

Implements the model from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), trained with
stochastic gradient descent. Held-out passages are used to calibrate the probabilities and to choose the confidence
threshold below which a prediction is rejected.
"""

import unicodedata
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.llm.batches import (
    to_code_points,
    map_characters,
    lengths_to_offsets,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
    split_words,
)
from silverscreen.llm.examples import deterministic_uniform, sample_stratified

UNDETERMINED = "und"

BUCKET_BITS = 18
MAX_SUBWORD_CHARS = 4
MAX_PASSAGE_CHARS = 160
# Matches a sentence, or a chunk of a long sentence, starting at its first letter.
PASSAGE = rf"(?=\p{{L}})[^.!?\n]{{1,{MAX_PASSAGE_CHARS}}}"

BOUNDARY = ord(" ")
# An odd number near 2 ** 32 divided by the golden ratio, for multiplicative hashing.
HASH_FACTOR = 0x9E3779B1


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. At most `max_examples` documents are sampled and `max_passages` passages collected from them.

    `target_precision` is the minimum fraction of accepted calibration passages that must be classified correctly.
    """

    max_examples: int = 8_000
    max_passages: int = 24_000
    dimensions: int = 16
    batch_size: int = 32
    steps: int = 1_200
    learning_rate: float = 2.0
    calibration_share: float = 0.1
    target_precision: float = 0.995


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings and the output matrix that projects their mean to one logit per language.

    A mean over few subwords is less reliable, so logits are scaled by `sharpness * n_subwords ** growth`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and subword count. Each distinct word is embedded only once."""
        words = split_words(texts)
        buckets, offsets = subword_buckets(
            to_string_list(pc.utf8_lower(words.distinct))
        )
        word_sums = _segment_sums(
            sum(self.embeddings.take(row, axis=0) for row in buckets), offsets
        )
        word_counts = _segment_sums(np.count_nonzero(buckets, axis=0), offsets)
        text_offsets = lengths_to_offsets(
            np.bincount(words.text_no, minlength=len(texts))
        )
        counts = _segment_sums(word_counts[words.part_no], text_offsets)
        averages = (
            _segment_sums(word_sums.take(words.part_no, axis=0), text_offsets)
            / np.maximum(counts, 1)[:, None]
        )
        return averages @ self.output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return calibrated per-language probabilities. Subword counts are capped at the maximum for a passage."""
        clipped_counts = np.clip(counts, 1, MAX_PASSAGE_CHARS * MAX_SUBWORD_CHARS)
        return _softmax(
            logits * (self.sharpness * clipped_counts**self.growth)[:, None]
        )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Train and calibrate a model on `labels.label`. If no labelled text contains a letter, it only predicts `und`."""
    examples = sample_stratified(docs, labels, config.max_examples)
    split_docs = examples.select(
        "doc_id",
        "label",
        F.regexp_extract_all("text", F.lit(PASSAGE), 0).alias("passages"),
    )
    passages = split_docs.select(
        "doc_id", "label", F.size("passages").alias("n"), F.posexplode_outer("passages")
    )
    # Scale by the passage count so that short and long documents are equally represented in the sample.
    priority = deterministic_uniform("doc_id", "pos") * F.col("n")
    passages_per_doc = config.max_passages / max(examples.count(), 1)
    candidates = passages.filter((F.col("n") > 0) & (priority < passages_per_doc))
    sampled = candidates.orderBy(priority, "label", "col").limit(config.max_passages)
    is_calibration = (
        deterministic_uniform(F.lit("calibration"), "doc_id") < config.calibration_share
    )
    rows = sampled.select(
        "col", F.col("label").cast("string"), is_calibration
    ).collect()

    train_labels = {label for _, label, is_held_out in rows if not is_held_out}
    model = train(
        [row[:2] for row in rows if not (row[2] and row[1] in train_labels)], config
    )
    return calibrate(
        model,
        [row[:2] for row in rows if row[2] and row[1] in train_labels],
        config.target_precision,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted `language` of the full text, its `language_score`, and a low-confidence flag, `rejected`.

    Null texts and texts without letters get `und` with a score of 0 and are rejected. Ties are broken alphabetically.
    Rows are scored independently. Existing columns with these three names are overwritten; all others pass through.
    """

    def predict(texts: pa.Array) -> list[np.ndarray]:
        logits, counts = model.logits(texts)
        probabilities = model.probabilities(logits, counts)
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in to_string_list(texts)]
        )
        languages = np.where(
            has_letter,
            np.array(model.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(languages != UNDETERMINED, probabilities.max(axis=1), 0.0)
        return [languages.tolist(), scores, scores <= model.min_score]

    return with_arrow_columns(
        docs,
        sanitised_text(),
        predict,
        "language string, language_score double, rejected boolean",
    )


def subword_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets, indexed by subword length (rows) and end position (columns), and the text offsets.

    A subword lies within a run of letters and may include the boundary at either end. Bucket 0 means "no subword".
    """

    def encode_character(character: str) -> int:
        return (
            ord(character) if unicodedata.category(character)[0] in "LM" else BOUNDARY
        )

    padding = MAX_SUBWORD_CHARS - 1
    codes = map_characters(
        to_code_points(" " * padding + " ".join([*texts, ""])), encode_character
    )
    # Row k holds the character sequence lagged by k positions.
    lagged_codes = np.lib.stride_tricks.sliding_window_view(
        codes, len(codes) - padding
    )[::-1]
    is_letter = lagged_codes != BOUNDARY
    buckets = np.zeros(lagged_codes.shape, dtype=np.int32)
    hash_state = np.uint32(1)
    for lag, characters in enumerate(lagged_codes):
        hash_state = ((hash_state ^ (hash_state >> 15)) + characters) * HASH_FACTOR
        is_subword = is_letter[1:lag].all(axis=0) & is_letter[: lag + 1].any(axis=0)
        buckets[lag] = ((hash_state >> (32 - BUCKET_BITS)) + 1) * is_subword
    return buckets, lengths_to_offsets([len(text) + 1 for text in texts])


def train(
    examples: list[tuple[str, str]],
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Fit the model to (passage, language) pairs using mini-batch SGD with linear learning rate decay."""
    languages = tuple(sorted({language for _, language in examples})) or (UNDETERMINED,)
    rng = np.random.default_rng(0)
    # Initialise embeddings to zero so that subwords unseen in training don't favour any language.
    embeddings = np.zeros((2**BUCKET_BITS + 1, config.dimensions), dtype=np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)

    targets = np.searchsorted(languages, [language for _, language in examples])
    buckets, offsets = subword_buckets(
        to_string_list(
            pc.utf8_lower(pa.array([text for text, _ in examples], pa.string()))
        )
    )
    passages = np.split(buckets, offsets[1:-1], axis=1)
    for step in range(config.steps if examples else 0):
        batch = rng.integers(len(examples), size=config.batch_size)
        active_buckets, frequencies = _bucket_frequencies([passages[i] for i in batch])
        averages = frequencies @ embeddings[active_buckets]
        errors = _softmax(averages @ output)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        errors *= config.learning_rate * (1 - step / config.steps)
        embeddings[active_buckets] -= frequencies.T @ (errors @ output.T)
        output -= averages.T @ errors / len(batch)

    # With fewer languages than dimensions, QR decomposition shrinks the embeddings without changing the logits.
    projection, output = np.linalg.qr(output)
    return LanguageModel(languages, embeddings @ projection, output)


def calibrate(
    model: LanguageModel, examples: list[tuple[str, str]], target_precision: float
) -> LanguageModel:
    """Tune the logit scale to minimise held-out log loss, then pick the lowest threshold meeting `target_precision`."""
    if not examples:
        return model
    logits, counts = model.logits(pa.array([text for text, _ in examples]))
    # Apply label smoothing so that a small set of easy passages doesn't push the scale to its limit.
    smoothing = 1 / (len(examples) + 2)
    is_target = np.array([language for _, language in examples])[:, None] == np.array(
        model.languages
    )
    targets = is_target * (1 - smoothing) + smoothing / len(model.languages)

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    param_grid = product(np.geomspace(0.01, 10, 31), np.linspace(0, 1, 6))
    best_model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=loss,
    )
    probabilities = best_model.probabilities(logits, counts)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = is_target[
        confidence_order, probabilities[confidence_order].argmax(axis=1)
    ]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= target_precision * np.arange(1, len(examples) + 1)
    )
    rejected = probabilities[confidence_order[valid_cutoffs.max(initial=-1) + 1 :]]
    return replace(best_model, min_score=float(rejected.max(initial=model.min_score)))


def _bucket_frequencies(passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets in the passages and their relative frequencies within each passage."""
    subwords = [buckets[buckets > 0] for buckets in passages]
    counts = np.array([len(buckets) for buckets in subwords])
    active_buckets, columns = np.unique(np.concatenate(subwords), return_inverse=True)
    flat_indices = (
        np.repeat(np.arange(len(passages)) * len(active_buckets), counts) + columns
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(passages) * len(active_buckets)
    ).reshape(len(passages), len(active_buckets))
    return active_buckets, np.divide(
        bucket_counts, np.maximum(counts, 1)[:, None], dtype=np.float32
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between each pair of consecutive offsets."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
