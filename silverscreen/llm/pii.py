"""PII detection using only native Spark expressions, with no shuffle.

A regex finds candidate spans, a validator filters them, and nearby context words adjust their scores. The patterns
use possessive quantifiers and match only from the start of a run, so very long runs of letters or digits are scanned
in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.functions.arrays import extract_spans, prefix_scan
from silverscreen.functions.sharing import evaluate_once
from silverscreen.llm.batches import sanitised_text

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

# Context window size in characters on each side of a span, and the score adjustment for a context word match.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
MIN_SCORE = 0.5


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn (mod 10) checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map letters to 10-35, and check that mod 97 is 1."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable[[Column], Column] | None = None
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(min_digits, max_digits),
            checksum(digits) if checksum else True,
        ).otherwise(False)

    return lambda match: evaluate_once(F.regexp_replace(match, "[^0-9]", ""), is_valid)


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of PII.

    `hint` is a cheap prefilter regex: texts that don't match it are not searched for `pattern`. Matches that pass
    `is_valid` get `score` as their base score. If `needs_support` is set, they must also reach the minimum score.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    needs_support: bool = False


CARD_NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
CARD_WORDS = ("amex", "card", "credit", "cvv", "debit", "mastercard", "visa")
PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# PII kinds that can be identified by format alone, without supporting context.
BASE_DETECTORS = (
    Detector(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda match: F.lit(True),
        score=0.8,
        context_words=("contact", "e-mail", "email", "mail", "write"),
    ),
    Detector(
        kind="ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_has_valid_octets,
        score=0.6,
        context_words=("address", "client", "host", "ip", "login", "server"),
    ),
    Detector(
        kind="card",
        hint="[0-9]",
        pattern=CARD_NUMBER,
        is_valid=_make_digit_validator(16, 19, passes_luhn),
        score=0.7,
        context_words=CARD_WORDS,
    ),
    Detector(
        kind="phone",
        hint=r"\+",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=_make_digit_validator(8, 15),
        score=0.6,
        context_words=PHONE_WORDS,
    ),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        kind="iban",
        hint="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        is_valid=passes_mod_97,
        score=0.85,
        context_words=("account", "bank", "iban", "transfer"),
        needs_support=True,
    ),
    Detector(
        kind="short_card",
        hint="[0-9]",
        pattern=CARD_NUMBER,
        is_valid=_make_digit_validator(13, 15, passes_luhn),
        score=0.4,
        context_words=CARD_WORDS,
        needs_support=True,
    ),
    Detector(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        is_valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.4,
        context_words=("social security", "ssn", "taxpayer"),
        needs_support=True,
    ),
    Detector(
        kind="local_phone",
        hint="[.-][0-9]",
        pattern=r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        is_valid=lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.4,
        context_words=PHONE_WORDS,
        needs_support=True,
    ),
    Detector(
        kind="secret",
        hint="[0-9]",
        pattern=r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,}+",
        is_valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        context_words=("apikey", "bearer", "key", "password", "secret", "token"),
        needs_support=True,
    ),
)


def with_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, exclusive `end` (in code points) and `score` of each PII match in the full text.

    Spans are ordered by detector, then by start offset. Each detector finds leftmost non-overlapping matches, and a
    match that fails validation is not retried as a shorter one. Spans of different kinds may overlap. Null and empty
    texts have no spans. Rows are processed independently, other columns pass through, and `spans` is overwritten.
    """

    def find_spans(text: Column) -> Column:
        hints = list(dict.fromkeys(detector.hint for detector in detectors))

        def run_detectors(has_hint: Column) -> Column:
            return F.concat(
                *(
                    _spans_or_empty(
                        has_hint[hints.index(d.hint)], _detect_spans(text, d, min_score)
                    )
                    for d in detectors
                )
            )

        return evaluate_once(F.array(*map(text.rlike, hints)), run_detectors)

    return docs.withColumn("spans", evaluate_once(sanitised_text(), find_spans))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `[KIND]` placeholder. Overlapping spans are merged into one."""

    def build_redacted_text(sorted_spans: Column, max_ends: Column) -> Column:
        def gap_span(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(sorted_spans, i)["start"], F.length(text))
            return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

        def append_label(gap_text: Column, i: Column) -> Column:
            span = F.get(sorted_spans, i)
            return F.concat_ws(
                "", gap_text, F.when(span["start"] >= max_ends[i], span["label"])
            )

        return F.array_join(
            F.transform(
                extract_spans(text, F.transform(max_ends, gap_span)), append_label
            ),
            "",
        )

    def redact(sorted_spans: Column) -> Column:
        ends = prefix_scan(sorted_spans["end"], lambda acc, x: F.greatest(acc, x))
        return evaluate_once(
            ends, lambda max_ends: build_redacted_text(sorted_spans, max_ends)
        )

    def label_span(span: Column) -> Column:
        label = F.format_string("[%S]", span["kind"])
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), label.alias("label")
        )

    return F.when(
        F.size(spans) > 0,
        evaluate_once(F.sort_array(F.transform(spans, label_span)), redact),
    ).otherwise(text)


def _detect_spans(text: Column, detector: Detector, min_score: float) -> Column:
    """Find one detector's spans. Spark doesn't return match offsets, so sum the preceding match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(match: Column, i: Column, end: Column) -> Column:
            score = _score_with_context(gaps[i], gaps[i + 1], detector)
            return F.when(
                detector.is_valid(match),
                F.struct(F.lit(detector.kind), end - F.length(match), end, score),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return evaluate_once(
            prefix_scan(lengths),
            lambda ends: F.transform(matches, lambda m, i: to_span(m, i, ends[i + 1])),
        )

    def to_valid_spans(matches: Column) -> Column:
        candidates = evaluate_once(
            F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        ).cast(SPANS_TYPE)
        threshold = min_score if detector.needs_support else 0.0
        return _spans_or_empty(
            F.size(matches) > 0,
            F.filter(candidates, lambda span: span["score"] >= threshold),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), to_valid_spans
    )


def _score_with_context(before: Column, after: Column, detector: Detector) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = CONTEXT_WEIGHT * (
        contains_any(detector.context_words) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), detector.score + adjustment)), 2
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(SPANS_TYPE))
