"""Detect benchmark items in documents, even with changed numbers, names and units, using only native Spark expressions.

Texts are normalised to templates: lowercase words, with a typed placeholder (slot) for each number, name and unit.
Sliding windows (n-grams) of the templates are joined on their hash. Windows that match an item at the same offset in a
document form an alignment. An alignment with substituted values counts only if the substitutions are consistent: every
"Tom" in the item must map to the same name in the document, and no other name may map to it.

A template made up mostly of placeholders matches any list of numbers or names, so windows of the literal words are
joined as well. These detect verbatim copies of an item regardless of its length or token types.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverscreen.functions.arrays import index_range
from silverscreen.functions.sharing import evaluate_once
from silverscreen.llm.batches import sanitised_text
from silverscreen.llm.rows import filter_by_keys, row_key, join_results
from silverscreen.operators.joins import broadcast_if_small, apply_bloom_filter
from silverscreen.staging import scratch_tables, written

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

DIGITS = r"[0-9]++(?:[.,/:][0-9]++)*+"
# A number, or a currency, per cent or degree sign.
NUMERIC_TOKEN = DIGITS + r"|[\p{Sc}%°]"
# Up to three capitalised words, any other word, or a numeric token.
TOKEN = (
    r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?: \p{Lu}\p{Ll}[\p{L}\p{M}]*+){0,2}+"
    r"|[\p{L}\p{M}]++|" + NUMERIC_TOKEN
)
# Thai, Lao, Burmese, Khmer, Chinese and Japanese, which do not separate words with spaces.
UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3000}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
SPACED_WORD = r"[\p{L}\p{M}&&[^" + UNSPACED_SCRIPTS + "]]++"
# One word, one letter of an unspaced script, or a numeric token. Unlike TOKEN, this never merges adjacent words.
LITERAL = SPACED_WORD + r"|[\p{L}\p{M}]|" + NUMERIC_TOKEN
# Like LITERAL, but keeps adjacent letters and digits together so a short item can't match inside an alphanumeric code.
WHOLE_LITERAL = f"(?:{SPACED_WORD}|{DIGITS})++|{LITERAL}"
# Six or more consecutive capitalised words are treated as a heading or title-case passage rather than as names.
HEADING = r"\p{Lu}[\p{L}\p{M}]{0,40}+(?:\P{L}{1,16}+\p{Lu}[\p{L}\p{M}]{0,40}+){5,}+"
# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, weight, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros % percent ° degree degrees
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item in a document. All lengths are in tokens.

    Each window has `window` tokens. A window with at least `min_words` non-placeholder tokens is distinctive and
    matches with any slot values. Other windows match verbatim, or with any values when aligned with distinctive ones.
    An item shorter than a window only matches verbatim, and an item with no tokens never matches.
    An alignment must cover `min_alignment` tokens, or all tokens covered by the item's windows. A document is
    contaminated if its alignments with one item cover `min_tokens` of the item's tokens, or the fraction `min_share`.
    """

    window: int = 5
    min_words: int = 2
    min_alignment: int = 8
    min_tokens: int = 12
    min_share: float = 0.6


def mark_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add `contaminated`, the matched item count `n_items`, and the `item_id` and `coverage` of the best match.

    Ties are broken by smallest item id; clean documents get a null item and a coverage of 0. Null and empty texts are
    clean, as are all documents if the benchmark is empty. Each row is evaluated on its own text, even if its id is null
    or duplicated. Other columns pass through, and existing columns with these four names are replaced.
    """
    best_item_id = F.min(F.struct((-F.col("coverage")).alias("shortfall"), "item_id"))[
        "item_id"
    ]
    aggs = (
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "n_items": F.coalesce(match["n_items"], F.lit(0)),
            "item_id": match["item_id"],
            "coverage": F.coalesce(match["coverage"], F.lit(0.0)),
        }

    return join_results(
        docs_df,
        row_key(),
        _matches(docs_df, benchmark_df, rules).groupBy("key").agg(*aggs),
        build_columns,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag, preserving all columns and duplicate clean rows."""
    return filter_by_keys(
        docs_df, row_key(), _matches(docs_df, benchmark_df, rules), "anti"
    )


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching `doc_id` and `item_id`, with its `coverage` and `reparameterised` flag."""
    return _matches(docs_df, benchmark_df, rules).select(
        "key.doc_id", "item_id", "coverage", "reparameterised"
    )


def tokenize(text: Column) -> Column:
    """Split text into words, names, numbers and unit symbols, dropping punctuation and whitespace."""

    def lowercase_headings(headings: Column) -> Column:
        parts = F.zip_with(
            F.split(text, HEADING),
            headings,
            lambda body, heading: F.concat_ws("", body, F.lower(heading)),
        )
        return F.when(F.size(headings) > 0, F.array_join(parts, "")).otherwise(text)

    normalised_text = evaluate_once(
        F.regexp_extract_all(text, F.lit(HEADING), 0), lowercase_headings
    )
    return F.regexp_extract_all(normalised_text, F.lit(TOKEN), 0)


def to_template(tokens: Column) -> Column:
    """Replace numbers, units and names with placeholders, and lowercase all other tokens.

    Capitalised tokens count as names even at the start of a sentence, so a passage has the same template
    wherever it appears.
    """

    def normalise_token(token: Column, lower: Column) -> Column:
        return (
            F.when(token.between("0", "9\U0010ffff") | lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .when((token != lower) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(lower)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalise_token
    )


def _matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return a materialised table with one row per document `key` and matched item."""
    keyed_df = docs_df.select(row_key().alias("key"), sanitised_text().alias("text"))
    with scratch_tables(docs_df.sparkSession) as stage:
        variants_df = stage(_build_item_variants(benchmark_df, rules))
        alignments_df = stage(_find_template_alignments(keyed_df, variants_df, rules))
        passages_df = _with_passages(keyed_df, alignments_df, rules).join(
            variants_df.withColumnRenamed("starts", "telling"), "form"
        )
        coverage_df = (
            passages_df.withColumn("slots", to_template(F.col("passage")))
            .withColumn("starts", F.explode(_extend_alignment(rules)))
            .select(
                "key",
                "form",
                "item_id",
                "min_alignment",
                "n_tokens",
                *_coverage_columns(rules),
            )
            .unionByName(
                _compute_literal_coverage(
                    keyed_df, stage(_extract_item_literals(variants_df, rules)), rules
                )
            )
        )

        covered_position = F.explode(
            F.when(F.size("covered") >= F.col("min_alignment"), F.col("covered"))
        )
        variant_matches_df = (
            coverage_df.withColumn("place", covered_position)
            .groupBy("key", "item_id", "form", "n_tokens")
            .agg(
                F.size(F.collect_set("place")).alias("n_covered"),
                F.bool_or("is_changed").alias("is_changed"),
            )
            .withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))
            .filter(
                (F.col("n_covered") >= rules.min_tokens)
                | (F.col("coverage") >= rules.min_share)
            )
        )
        aggs = F.max("coverage").alias("coverage"), F.bool_or("is_changed").alias(
            "reparameterised"
        )
        return written(variant_matches_df.groupBy("key", "item_id").agg(*aggs))


def _build_item_variants(benchmark_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the original and lowercase variants of each item, with the starts of their distinctive windows.

    Lowercase variants are needed because names can't be detected in an all-lowercase or all-uppercase copy.
    """
    case_variants = F.array(
        sanitised_text(), F.lower(sanitised_text()), F.lower(F.upper(sanitised_text()))
    )
    texts_df = benchmark_df.select(
        "item_id", F.explode(case_variants).alias("text")
    ).distinct()
    variant_id = F.xxhash64("item_id", "text").alias("form")
    variants_df = texts_df.select(
        variant_id, "item_id", "text", tokenize(F.col("text")).alias("tokens")
    )
    template = F.col("template")

    def is_distinctive(start: Column) -> Column:
        return (
            sum(
                (~_is_placeholder(template[start + i])).cast("int")
                for i in range(rules.window)
            )
            >= rules.min_words
        )

    starts = F.filter(index_range(F.size(template) - rules.window + 1), is_distinctive)
    return variants_df.withColumn("template", to_template(F.col("tokens"))).withColumn(
        "starts", starts
    )


def _find_template_alignments(
    keyed_df: DataFrame, variants_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Find the `starts` of item windows that match a document at token offset `shift` and cover enough tokens."""
    min_alignment = F.least(
        F.size(_covered_positions(F.col("starts"), rules)), F.lit(rules.min_alignment)
    )
    window_hash = F.xxhash64("window").alias("hash")
    distinctive_windows = evaluate_once(
        _template_windows(rules),
        lambda windows: F.transform("starts", lambda i: F.struct(i, windows[i])),
    )
    item_windows_df = (
        variants_df.withColumns(
            {"min_alignment": min_alignment, "n_tokens": F.size("tokens")}
        )
        .select(
            "form",
            "min_alignment",
            "n_tokens",
            F.inline(distinctive_windows).alias("start", "window"),
        )
        .select("form", "min_alignment", "n_tokens", "start", window_hash)
    )
    doc_windows_df = (
        keyed_df.select("key", tokenize(F.col("text")).alias("tokens"))
        .select("key", to_template(F.col("tokens")).alias("template"))
        .select("key", F.posexplode(_template_windows(rules)).alias("at", "window"))
        .select("key", "at", window_hash)
    )
    return _align_windows(doc_windows_df, item_windows_df, rules)


def _extract_item_literals(variants_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Extract the `literals` of each non-empty variant, with each literal's source token index in `owners`.

    Variants shorter than one window (`is_short`) use `WHOLE_LITERAL` instead and must match in full.
    """
    parts = F.col("parts")
    is_short = F.size(F.flatten(parts)) < rules.window
    parts_df = variants_df.withColumn(
        "parts", F.transform("tokens", lambda token: _extract_literals(token, LITERAL))
    )
    return parts_df.filter(F.size("tokens") > 0).select(
        "form",
        "item_id",
        F.least(F.size("tokens"), F.lit(rules.min_alignment)).alias("min_alignment"),
        F.size("tokens").alias("n_tokens"),
        is_short.alias("is_short"),
        F.when(is_short, _extract_literals(F.col("text"), WHOLE_LITERAL))
        .otherwise(F.flatten(parts))
        .alias("literals"),
        F.flatten(
            F.transform(parts, lambda literals, i: F.array_repeat(i, F.size(literals)))
        ).alias("owners"),
    )


def _compute_literal_coverage(
    keyed_df: DataFrame, items_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per literal alignment, with `covered` listing the item tokens whose literals all matched."""
    n_literals = F.size("literals")
    window = F.col("window")
    token_indices = F.col("owners")

    def explode_windows(n_windows: Column) -> Column:
        # Windows are null-padded past the end. The hash skips nulls, so it equals the hash of a narrower window.
        return F.posexplode(
            F.arrays_zip(
                *(F.slice("literals", i + 1, n_windows) for i in range(rules.window))
            )
        )

    def hash_doc_windows(pattern: str, widths: list[int]) -> DataFrame:
        hashes = F.array(
            *(F.xxhash64(*(window[str(i)] for i in range(width))) for width in widths)
        )
        return (
            keyed_df.select(
                "key", _extract_literals(F.col("text"), pattern).alias("literals")
            )
            .select(
                "key",
                explode_windows(
                    F.greatest(n_literals - min(widths) + 1, F.lit(0))
                ).alias("at", "window"),
            )
            .select("key", "at", F.explode(hashes).alias("hash"))
        )

    item_windows = explode_windows(
        F.greatest(n_literals - rules.window + 1, F.lit(1))
    ).alias("start", "window")
    item_windows_df = items_df.select(
        "form", "min_alignment", "n_tokens", item_windows
    ).withColumn("hash", F.xxhash64(window))
    doc_windows_df = hash_doc_windows(LITERAL, [rules.window])
    if short_widths := [
        row[0]
        for row in items_df.filter("is_short").select(n_literals).distinct().collect()
    ]:
        doc_windows_df = doc_windows_df.union(
            hash_doc_windows(WHOLE_LITERAL, short_widths)
        )

    unmatched = F.array_except(
        index_range(F.size(token_indices)), _covered_positions(F.col("starts"), rules)
    )
    covered = F.array_except(
        token_indices, F.transform(unmatched, lambda i: token_indices[i])
    ).alias("covered")
    return (
        _align_windows(doc_windows_df, item_windows_df.drop("window"), rules)
        .join(items_df.select("form", "item_id", "owners"), "form")
        .select(
            "key",
            "form",
            "item_id",
            "min_alignment",
            "n_tokens",
            covered,
            F.lit(False).alias("is_changed"),
        )
    )


def _align_windows(
    doc_windows_df: DataFrame, item_windows_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join windows on `hash` and group the matches into alignments, dropping alignments that are too short."""
    # The Bloom filter drops nearly all non-matching windows map-side, so few are shuffled even for a huge benchmark.
    candidates_df = apply_bloom_filter(doc_windows_df, item_windows_df.select("hash"))

    matches_df = candidates_df.join(broadcast_if_small(item_windows_df), "hash")
    grouped = matches_df.groupBy(
        "key",
        "form",
        "min_alignment",
        "n_tokens",
        (F.col("at") - F.col("start")).alias("shift"),
    )
    alignments_df = grouped.agg(F.collect_set("start").alias("starts"))
    return alignments_df.filter(
        F.size(_covered_positions(F.col("starts"), rules)) >= F.col("min_alignment")
    )


def _with_passages(
    keyed_df: DataFrame, alignments_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Add `passage` to each alignment: the document tokens aligned with the item's tokens."""
    grouped_df = alignments_df.groupBy("key").agg(
        F.collect_list(F.struct(*alignments_df.drop("key").columns)).alias("found")
    )
    candidates_df = filter_by_keys(keyed_df, F.col("key"), alignments_df).join(
        grouped_df.hint("merge"), "key"
    )

    def with_passage(alignment: Column, tokens: Column) -> Column:
        positions = index_range(alignment["n_tokens"])
        return alignment.withField(
            "passage",
            F.transform(positions, lambda i: F.get(tokens, i + alignment["shift"])),
        )

    passages = evaluate_once(
        tokenize(F.col("text")),
        lambda t: F.transform("found", lambda a: with_passage(a, t)),
    )
    return candidates_df.select("key", F.inline(passages))


def _extend_alignment(rules: MatchRules) -> Column:
    """Return an alignment's `starts`, both as is and extended with non-distinctive windows that match the passage.

    Both are evaluated so that inconsistent values in the added windows can't reduce the original coverage.
    """

    def matches_passage(start: Column) -> Column:
        return F.slice("template", start + 1, rules.window) == F.slice(
            "slots", start + 1, rules.window
        )

    other_starts = F.array_except(
        index_range(F.col("n_tokens") - rules.window + 1), "telling"
    )
    return F.array_distinct(
        F.array("starts", F.concat("starts", F.filter(other_starts, matches_passage)))
    )


def _coverage_columns(rules: MatchRules) -> list[Column]:
    """Build an alignment's `covered` and `is_changed` columns. With inconsistent slots, only verbatim windows count.

    Names can't be detected in a lowercase item, so any name within the aligned span makes its alignment inconsistent.
    """

    def get_substitution(i: Column) -> Column:
        old, new = (F.lower(F.col(col_name)[i]) for col_name in ("tokens", "passage"))
        return F.struct(
            F.col("slots")[i].alias("slot"), old.alias("old"), new.alias("new")
        )

    def get_substitutions(first_start: Column, last_start: Column) -> Column:
        positions = F.sequence(first_start, last_start + rules.window - 1)
        return F.array_distinct(
            F.transform(
                F.filter(positions, lambda i: _is_placeholder(F.col("slots")[i])),
                get_substitution,
            )
        )

    def is_verbatim(pairs: Column) -> Column:
        return F.forall(pairs, lambda pair: pair["old"] == pair["new"])

    def is_consistent(pairs: Column) -> Column:
        new_names = F.filter(pairs, lambda pair: pair["slot"] == NAME)["new"]
        is_one_to_one = (F.array_distinct(pairs["old"]) == pairs["old"]) & (
            F.array_distinct(new_names) == new_names
        )
        return is_one_to_one & (
            F.array_contains("template", NAME) | (F.size(new_names) == 0)
        )

    substitutions = get_substitutions(F.array_min("starts"), F.array_max("starts"))
    consistent = evaluate_once(substitutions, is_consistent)
    verbatim_starts = F.filter(
        "starts", lambda start: is_verbatim(get_substitutions(start, start))
    )
    covered = _covered_positions(
        F.when(consistent, F.col("starts")).otherwise(verbatim_starts), rules
    )
    return [
        covered.alias("covered"),
        (consistent & ~is_verbatim(substitutions)).alias("is_changed"),
    ]


def _template_windows(rules: MatchRules) -> Column:
    """Return each sliding window of `template` as a struct. Hashing them after exploding lets Spark use codegen."""
    n_windows = F.greatest(F.size("template") - rules.window + 1, F.lit(0))
    return F.arrays_zip(
        *(F.slice("template", i + 1, n_windows) for i in range(rules.window))
    )


def _extract_literals(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def _covered_positions(starts: Column, rules: MatchRules) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + rules.window - 1)
            )
        )
    )


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)
