"""Test detection of verbatim and reparameterised benchmark items. All questions here are synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.llm import queries
from silverscreen.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    mark_contaminated,
    to_template,
    tokenize,
)
from silverscreen.operators import joins
from tests.comparing import sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    documents,
    read_input_as_dict,
    table,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and {1} walks {3} {4} to the mill, so how much further does {5} walk than {1}?"
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ada", 12, 5, "miles", "Tom")
SHORT_QUESTION = "What is the capital of Ruritania?"
MEDIAN_QUESTION = "Find the median of 12, 15, 7, 22, 31, 9, 18, 4, 27, 40, 3, 16."


def benchmark(spark, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_template_has_typed_placeholders(spark):
    text_expr = F.lit("Then, Mary Ann PAID $1,200.50 for three kg; I didn't.")
    expected = "<name> <name> paid <unit> <number> for <number> <unit> i didn t"
    assert (
        spark.range(1).select(to_template(tokenize(text_expr))).first()[0]
        == expected.split()
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_matches_only_verbatim_copies_and_consistent_variants(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    verbatim_texts = [
        f"some words before {QUESTION} and after",
        QUESTION.upper(),
        QUESTION.lower().replace(" ", " |\n"),
        QUESTION.replace("to the mill", "all the way to the mill"),
        QUESTION[:70],
        "filler " * 50_000 + f"{QUESTION} " * 300,
    ]
    reparameterised_texts = [
        QUESTION_TEMPLATE.format("Li Na", "Omar", "7.5", "three", "km", "Li Na"),
        QUESTION_TEMPLATE.format("Ada", "Tom", 1, 1, "miles", "Ada"),
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format("Eve", "Omar", 7, 3, "km", "Joe"),
        QUESTION_TEMPLATE.format("Eve", "Eve", 7, 3, "km", "Eve"),
        "she went to the mill, so how much did it cost?",
        "1 2 3 4 5 6 7 8 9 10 11 12 13",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *verbatim_texts,
                *reparameterised_texts,
                f"so: {SHORT_QUESTION}",
                *clean_texts,
            ]
        ),
    )
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, "9 8 7 6 5 4 3 2 1 0 1 2 3"),
        (5, "x"),
    ]
    matches = sorted_tuples(
        find_benchmark_matches(docs_df, benchmark(spark, items)),
        "doc_id",
        "item_id",
        "reparameterised",
    )
    single_char_match = (9 + clean_texts.index("x"), 5, False)
    assert matches == [
        *((doc_id, 1, False) for doc_id in range(6)),
        (6, 1, True),
        (7, 1, True),
        (8, 2, False),
        single_char_match,
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_matches_copies_of_short_and_placeholder_heavy_items(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [
        MEDIAN_QUESTION,
        "What is 127 + 358 * 74 - 419 + 23?",
        "Convert 45 km, 300 m and 12 miles.",
        "小明有五个苹果，他吃了两个，还剩几个苹果？",
        "Who founded New Ruritania",
        "Define entropy.",
        "17 * 19",
    ]
    contexts = [
        "{}",
        "some words {} and more",
        "Weekly Quiz {} Good Luck",
        "请回答{}谢谢",
    ]
    case_fns = [str, str.lower, str.upper, str.title]
    contaminated_rows = {
        (i, context.format(case_fn(item)))
        for i, item in enumerate(items)
        for context in contexts
        for case_fn in case_fns
    }
    clean_texts = [
        "Tom is 1, 2, 3, 4, 5",
        "Walk 4 km, 3 m and 2 miles",
        "他吃了两个，还剩几个梨？",
        "define it",
        "19 * 17",
    ]
    docs_df = documents(
        spark, [*contaminated_rows, *((-1, text) for text in clean_texts)]
    )
    benchmark_df = benchmark(spark, [*enumerate(items), (98, ""), (99, "?")])
    matches_df = find_benchmark_matches(docs_df, benchmark_df)
    assert sorted_tuples(matches_df, "doc_id", "item_id", "coverage") == sorted(
        (i, i, 1.0) for i, _ in contaminated_rows
    )
    assert sorted(
        row["text"] for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == sorted(clean_texts)


def test_placeholder_heavy_ngrams_count_towards_coverage(spark):
    numbers = ", ".join(map(str, range(50, 62)))
    texts = [
        f"Find the median of {numbers}.",
        MEDIAN_QUESTION.removeprefix("Find the median of"),
        f"See pages {numbers}.",
    ]
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, MEDIAN_QUESTION)])
    )
    assert sorted_tuples(matches_df) == [(0, 1, 1.0, True), (1, 1, 0.75, False)]


def test_title_case_words_are_not_treated_as_names(spark):
    heading = "Which River Flows Through The Oldest Town In The North?"
    texts = [
        f"see: {QUESTION.title()} now",
        f"quiz\n{heading}\nanswer",
        heading.lower(),
        "One Fine Day " * 40_000,
    ]
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(1, QUESTION), (2, heading)]),
    )
    assert sorted_tuples(matches_df, "doc_id", "item_id", "coverage") == [
        (0, 1, 1.0),
        (1, 2, 1.0),
        (2, 2, 1.0),
    ]


def test_handles_null_ids_duplicate_rows_and_tied_items(spark):
    docs_df = documents(
        spark,
        [(None, QUESTION), (1, QUESTION), (1, QUESTION), (1, "fine"), (1, "fine")],
    )
    benchmark_df = benchmark(spark, [(9, QUESTION), (4, QUESTION)])
    assert sorted_tuples(mark_contaminated(docs_df, benchmark_df).drop("text")) == [
        (None, True, 2, 4, 1.0),
        *[(1, False, 0, None, 0.0)] * 2,
        *[(1, True, 2, 4, 1.0)] * 2,
    ]
    assert sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == [(1, "fine")] * 2


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_long_ngram_overlaps_but_not_short_ones(spark, data_dir):
    def get_ngrams(text: str, n: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                get_ngrams(text, n)
                for text in read_input_as_dict(
                    data_dir, "benchmark", "item_id"
                ).values()
            )
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if benchmark_ngrams & get_ngrams(text, n)
        }

    texts = read_input_as_dict(data_dir, "documents")
    results = rows_by_id(queries.benchmark_contamination(spark, data_dir))
    assert results.keys() == texts.keys()
    assert (
        set()
        < find_overlapping_ids(13)
        <= {doc_id for doc_id, row in results.items() if row["contaminated"]}
        <= find_overlapping_ids(8)
    )
