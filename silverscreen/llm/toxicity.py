"""Text toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence or text is scored by its most toxic words, so that a long text doesn't dilute an insult. In training,
every word of a clean sentence is a negative instance, and the most indicative word of a toxic sentence, its cue,
is a positive one (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
Labels may also be document-level: all sentences of a clean document are clean, and the toxic sentences of a toxic
document are those that contain its most indicative words.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverscreen.llm.additive import sigmoid
from silverscreen.llm.batches import (
    WordCache,
    lengths_to_offsets,
    to_string_list,
    sanitised_text,
    with_arrow_columns,
    split_words,
)
from silverscreen.llm.examples import sample_stratified
from silverscreen.llm.rows import unique_column_name
from silverscreen.llm.string_kernel import (
    SubsequenceKernel,
    WordClassifier,
    constant_classifier,
    fit_word_classifier,
)
from silverscreen.operators.joins import join_lookup
from silverscreen.staging import scratch_tables

MIN_TOXIC_SCORE = 0.5
# The log-odds of a text whose most toxic word lies exactly on the toxic margin.
LOGIT_PER_MARGIN = 4.0
# The upper bound for `min_hits`, and the drop in error rate required to justify each additional hit.
MAX_HITS = 3
MIN_GAIN_PER_HIT = 0.002

SENTENCE_END = r"(?<=[^\s.!?]{2}[.!?])\s|\n"
LETTERS = re.compile(r"[^\W\d_]+")
# The space between two single letters, as in "s p e l l e d".
SPACED_LETTER_GAP = re.compile(r" (?=\w\b)(?<=\b\w )")
# A letter that occurs three or more times in a row, as in "sooo".
REPEATED_LETTER = re.compile(r"([^\W\d_])\1{2,}")
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
# Punctuation trimmed from both ends of a token.
PUNCTUATION = ".,;:!?\"'()"
# Longer runs of letters are split into overlapping windows of this length.
MAX_WORD_LETTERS = 20

# Prefix lengths used as stems, so that words with a common prefix, such as inflected forms, pool their evidence.
STEM_LETTERS = range(4, 9)
# The probability that a text containing an insult is mislabelled as clean.
LABEL_NOISE = 0.02
# Above these log-odds a word is a cue even if its text contains a more indicative one.
HIGH_CONFIDENCE_LOG_ODDS = 3.0
# How many cues are augmented with obfuscated variants, and the total cost of a cue's variants relative to its own.
MAX_OBFUSCATED_CUES = 256
OBFUSCATION_COST = 0.5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Training reads at most `max_examples` labelled texts.

    The `max_cues` most frequent cues are the positive examples. Each of the `passes` over all clean words adds the
    `words_per_pass` highest-scoring ones as hard negatives. Cues and the hardest negatives share the `landmarks`.
    """

    max_examples: int = 6_000
    max_cues: int = 2_000
    passes: int = 3
    words_per_pass: int = 600
    landmarks: int = 512
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A `classifier` for toxic words, and a second one, `plain`, for unambiguous insults that have no harmless uses.

    One unambiguous insult makes a text toxic. Otherwise it takes `min_hits` toxic words.
    """

    classifier: WordClassifier
    plain: WordClassifier
    min_hits: int


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on sentences or longer texts whose `label` is 1 (toxic) or 0. Without both classes, nothing is flagged."""
    spark = docs.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    with scratch_tables(spark) as stage:
        sample = sample_stratified(docs, labels, config.max_examples).distinct()
        examples = stage(
            sample.withColumn("is_toxic", F.col("label").cast("boolean")).repartition(
                num_partitions
            )
        )
        sentences = stage(_split_sentences(examples))
        vocabulary = stage(_build_vocabulary(sentences).repartition(num_partitions))
        cue_weights = (
            _select_toxic_sentences(sentences, vocabulary)
            .groupBy("cue")
            .agg(F.sum("weight").alias("weight"))
        )
        cues = {
            cue: float(weight)
            for cue, weight in cue_weights.orderBy(F.desc("weight"), "cue").take(
                config.max_cues
            )
        }
        clean_words = vocabulary.filter(F.col("clean") > 0).select("word", "clean")
        classifier = _train_with_hard_negatives(cues, clean_words, config)
        unambiguous_cues = _find_unambiguous_cues(cues, clean_words)
        insult_classifier = (
            classifier
            if unambiguous_cues == cues
            else _train_with_hard_negatives(unambiguous_cues, clean_words, config)
        )
        return ToxicityModel(
            classifier,
            insult_classifier,
            _tune_min_hits(examples, classifier, insult_classifier),
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the toxicity score of the whole text, between 0 and 1, as `output_col`.

    A text that is null or has no letters scores 0. Each row is scored independently, including duplicates. Other
    columns are preserved, and an existing `output_col` is replaced.
    """
    score_margins = _make_margin_scorer(model.classifier, model.plain)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(LOGIT_PER_MARGIN * score_margins(texts)[:, model.min_hits - 1])]

    return with_arrow_columns(
        docs, sanitised_text(), score_batch, f"`{output_col}` double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_TOXIC_SCORE
) -> DataFrame:
    """Return the rows whose toxicity is below `min_score`, preserving all columns and duplicates."""
    score_col = unique_column_name()
    return (
        with_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < min_score)
        .drop(score_col)
    )


def readings(token: str) -> list[str]:
    """Return the candidate words for a possibly obfuscated token.

    These are each run of letters, the runs concatenated, and the token with leetspeak and repeated letters normalised.
    """
    if (
        token.isalpha()
        and len(token) <= MAX_WORD_LETTERS
        and not REPEATED_LETTER.search(token)
    ):
        return [token]
    runs = LETTERS.findall(token)
    stride = MAX_WORD_LETTERS // 2
    words = [*runs, "".join(runs)] if len(runs) > 1 else runs
    normalised = REPEATED_LETTER.sub(r"\1", token.translate(LEETSPEAK_MAP))
    if runs and normalised.isalpha():
        words.append(normalised)
    window_starts = (
        (word, start)
        for word in words
        for start in range(0, max(len(word) - stride, 1), stride)
    )
    return list(
        dict.fromkeys(
            word[start : start + MAX_WORD_LETTERS] for word, start in window_starts
        )
    )


def _tokenize(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return lower-case tokens (spaced letters joined), each occurrence's token index, and each text's token count."""
    tokenized = split_words(
        pa.array(
            [SPACED_LETTER_GAP.sub("", text) for text in to_string_list(texts)],
            texts.type,
        )
    )
    tokens = to_string_list(
        pc.utf8_trim(pc.utf8_lower(tokenized.distinct), PUNCTUATION)
    )
    return (
        tokens,
        tokenized.part_no,
        np.bincount(tokenized.text_no, minlength=len(texts)),
    )


def _make_margin_scorer(
    classifier: WordClassifier, insult_classifier: WordClassifier
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that returns the top `MAX_HITS` token margins of each text, padded with negative infinity.

    An unambiguous insult counts as `MAX_HITS` tokens, so that it is enough on its own.
    """

    def score_tokens(tokens: list[str]) -> list[tuple[float, float]]:
        candidates_by_token = [readings(token) for token in tokens]
        words = [word for candidates in candidates_by_token for word in candidates]
        token_indices = np.repeat(
            np.arange(len(tokens)),
            [len(candidates) for candidates in candidates_by_token],
        )
        word_margins = classifier.margins(words)
        hit_indices = np.flatnonzero(word_margins >= 0)
        insult_indices = hit_indices[
            insult_classifier.margins([words[i] for i in hit_indices]) >= 0
        ]
        margins, insult_margins = np.full((2, len(tokens)), -np.inf)
        np.maximum.at(margins, token_indices, word_margins)
        np.maximum.at(
            insult_margins, token_indices[insult_indices], word_margins[insult_indices]
        )
        return list(zip(margins.tolist(), insult_margins.tolist(), strict=True))

    margin_cache = WordCache(score_tokens)
    padding = np.full(MAX_HITS, -np.inf)

    def score_margins(texts: pa.Array) -> np.ndarray:
        tokens, token_indices, counts = _tokenize(texts)
        margins, insult_margins = np.fromiter(
            margin_cache(tokens), (float, 2), len(tokens)
        ).T
        margins_by_text = np.split(
            margins[token_indices], lengths_to_offsets(counts)[1:-1]
        )
        top_margins = np.array(
            [
                np.sort(np.append(text_margins, padding))[::-1][:MAX_HITS]
                for text_margins in margins_by_text
            ]
        )
        max_insult_margins = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_insult_margins,
            np.repeat(np.arange(len(texts)), counts),
            insult_margins[token_indices],
        )
        return np.maximum(top_margins, max_insult_margins[:, None])

    return score_margins


def _find_unambiguous_cues(
    cues: dict[str, float], clean_words: DataFrame
) -> dict[str, float]:
    """Return the cues that neither occur in a clean text nor share a stem with a cue that does."""
    stem = slice(min(STEM_LETTERS))
    ambiguous_stems = {
        row["word"][stem]
        for row in clean_words.filter(F.col("word").isin(list(cues))).collect()
    }
    return {
        cue: weight for cue, weight in cues.items() if cue[stem] not in ambiguous_stems
    }


def _tune_min_hits(
    examples: DataFrame, classifier: WordClassifier, insult_classifier: WordClassifier
) -> int:
    """Choose `min_hits`: 1, unless a higher value lowers the error enough, as when toxic words have harmless uses."""
    score_margins = _make_margin_scorer(classifier, insult_classifier)
    hit_counts = with_arrow_columns(
        examples,
        F.col("text"),
        lambda texts: [(score_margins(texts) >= 0).sum(1)],
        "hits long",
    )
    candidates = range(1, MAX_HITS + 1)
    error_flags = (
        ((F.col("hits") >= hits) != F.col("is_toxic")).cast("int")
        for hits in candidates
    )
    error_rates = hit_counts.agg(
        *(
            F.sum(F.col("weight") * is_error) / F.sum("weight")
            for is_error in error_flags
        )
    ).first()
    return min(
        candidates,
        key=lambda hits: (error_rates[hits - 1] or 0) + MIN_GAIN_PER_HIT * hits,
    )


def _split_sentences(examples: DataFrame) -> DataFrame:
    """Return one row per sentence with its `words` and the `doc_id` and `is_toxic` label of its text."""

    def extract_words(texts: pa.Array) -> list[pa.Array]:
        tokens, token_indices, counts = _tokenize(texts)
        candidates = pa.array(
            [readings(token) for token in tokens], pa.list_(pa.string())
        ).take(token_indices)
        return [
            pa.ListArray.from_arrays(
                candidates.offsets.take(lengths_to_offsets(counts)), candidates.values
            )
        ]

    sentences = examples.select(
        "doc_id",
        "is_toxic",
        F.posexplode(F.split("text", SENTENCE_END)).alias("no", "text"),
    )
    return with_arrow_columns(
        sentences, F.col("text"), extract_words, "words array<string>"
    ).drop("text")


def _build_vocabulary(sentences: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency in `toxic` texts and its occurrence count in `clean` ones.

    `is_varied` marks words whose contexts in toxic texts are mostly distinct, unlike those of a heavily duplicated text.
    """
    words, position = F.col("words"), F.col("at")
    context_hash = F.xxhash64(F.get(words, position - 1), F.get(words, position + 1))
    occurrences = sentences.select("*", F.posexplode(words).alias("at", "word")).select(
        "word",
        F.when(F.col("is_toxic"), F.col("doc_id")).alias("text"),
        F.when(F.col("is_toxic"), context_hash).alias("neighbours"),
    )
    toxic_doc_id = F.col("text")
    count = F.col("count")
    return (
        occurrences.groupBy(occurrences.columns)
        .count()
        .groupBy("word")
        .agg(
            F.count_distinct(toxic_doc_id).alias("toxic"),
            F.sum(F.when(toxic_doc_id.isNull(), count).otherwise(0)).alias("clean"),
            (2 * F.count_distinct("neighbours") > F.count(toxic_doc_id)).alias(
                "is_varied"
            ),
        )
    )


def _compute_word_log_odds(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute a word's toxicity log-odds from its `own` counts, and the maximum over it and its stems (`evidence`)."""
    num_toxic, num_sentences = sentences.agg(
        F.count_if("is_toxic"), F.count("*")
    ).first()
    log_likelihood_ratio = F.col("toxic") * math.log(
        (num_sentences + 2) / (num_toxic + 1)
    ) + F.col("clean") * math.log(LABEL_NOISE)
    # Correct for multiple comparisons: in a large vocabulary, some words occur in toxic texts only by chance.
    log_odds = log_likelihood_ratio - math.log1p(vocabulary.count())

    stems = F.array_distinct(
        F.array(*(F.left("word", F.lit(length)) for length in STEM_LETTERS))
    )
    word_stems = vocabulary.withColumn("stem", F.explode(stems))
    stem_counts = word_stems.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = word_stems.filter(log_likelihood_ratio > 0).select(
        "word", "is_varied", "stem", log_odds.alias("own")
    )
    joined = join_lookup(
        candidates,
        stem_counts.filter(log_likelihood_ratio > 0).select(
            "stem", log_odds.alias("shared")
        ),
        ["stem"],
    )
    return joined.groupBy("word", "is_varied", "own").agg(
        F.greatest(F.max("shared"), "own").alias("evidence")
    )


def _select_toxic_sentences(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the `cue` and `weight` of each sentence with its toxic text's top-scoring word or a high-confidence one."""
    occurrences = sentences.filter("is_toxic").select(
        "doc_id", "no", F.explode("words").alias("word")
    )
    doc_window = Window.partitionBy("doc_id")
    evidence = F.col("evidence")
    is_cue = (evidence == F.max(evidence).over(doc_window)) | (
        F.col("is_varied") & (F.col("own") > HIGH_CONFIDENCE_LOG_ODDS)
    )
    cues = (
        occurrences.join(_compute_word_log_odds(sentences, vocabulary), "word")
        .withColumn("is_cue", is_cue)
        .filter("is_cue")
    )
    sentence_cues = cues.groupBy("doc_id", "no").agg(
        F.max(F.struct(evidence, "own", "word")).alias("best")
    )
    weight = 1 / (1 + F.exp(-F.col("best.evidence"))) / F.count("*").over(doc_window)
    # Cast to decimal so that sums are deterministic regardless of row order.
    return sentence_cues.select(
        F.col("best.word").alias("cue"), weight.cast("decimal(18, 12)").alias("weight")
    )


def _train_with_hard_negatives(
    cues: dict[str, float], clean_words: DataFrame, config: ToxicityTrainingConfig
) -> WordClassifier:
    """Train with hard negative mining: start from the most frequent clean words, then add the highest-scoring ones."""
    model, negatives = constant_classifier(config.kernel, -1.0), {}
    ranked = clean_words.orderBy(F.desc("clean"), "word")
    for _ in range(config.passes + 1):
        negatives |= {
            row["word"]: row["clean"]
            for row in ranked.take(config.words_per_pass)
            if row["word"] not in cues
        }
        if not (cues and negatives):
            break
        hard_negatives = [
            word
            for _, word in sorted(
                zip(-model.margins(list(negatives)), negatives, strict=True)
            )
        ]
        landmarks = [*list(cues)[: config.landmarks // 2], *hard_negatives][
            : config.landmarks
        ]
        costs = _toxic_costs(cues) | {
            word: -math.log1p(count) for word, count in negatives.items()
        }
        model = fit_word_classifier(
            {word: config.cost * cost for word, cost in costs.items()},
            landmarks,
            config.kernel,
        )
        ranked = _rank_by_toxicity(clean_words, model)
    return model


def _toxic_costs(cues: dict[str, float]) -> dict[str, float]:
    """Return cue costs, adding low-cost variants of the top cues with a character inserted to resist obfuscation."""
    obfuscated_costs = {
        f"{cue[:position]}*{cue[position:]}": OBFUSCATION_COST
        * math.log1p(weight)
        / len(cue)
        for cue, weight in list(cues.items())[:MAX_OBFUSCATED_CUES]
        for position in range(1, len(cue))
    }
    return obfuscated_costs | {cue: math.log1p(weight) for cue, weight in cues.items()}


def _rank_by_toxicity(words: DataFrame, model: WordClassifier) -> DataFrame:
    scored = with_arrow_columns(
        words,
        F.col("word"),
        lambda batch: [model.margins(to_string_list(batch))],
        "margin double",
    )
    return scored.orderBy(F.desc("margin"), "word")
