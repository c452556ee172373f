"""Test behaviour common to all document operators: empty input, pass-through columns and query plans."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import silverscreen
from silverscreen.llm import queries
from silverscreen.llm.additive import AdditiveModel
from silverscreen.llm.bpe import encode_and_decode
from silverscreen.llm.corpus import tokenizer_path
from silverscreen.llm.decontamination import drop_contaminated, mark_contaminated
from silverscreen.llm.exact_dedup import drop_copies, mark_copies
from silverscreen.llm.jaccard import drop_near_copies
from silverscreen.llm.language import train, with_language
from silverscreen.llm.pii import with_personal_data
from silverscreen.llm.quality import with_quality_score
from silverscreen.llm.string_kernel import SubsequenceKernel, constant_classifier
from silverscreen.llm.token_counts import with_token_counts
from silverscreen.llm.toxicity import ToxicityModel, drop_toxic, with_toxicity
from tests.comparing import sorted_tuples
from tests.llm.building import documents

NEGATIVE_CLASSIFIER = constant_classifier(SubsequenceKernel(), -1.0)
NEVER_TOXIC_MODEL = ToxicityModel(
    NEGATIVE_CLASSIFIER, plain=NEGATIVE_CLASSIFIER, min_hits=1
)
BENCHMARK_ITEM = "a made-up question with just enough words in it"


def items(docs_df):
    return documents(docs_df.sparkSession, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )


ROW_WISE_OPERATORS = {
    "quality": lambda df: with_quality_score(df, AdditiveModel(0.0, ())),
    "toxicity": lambda df: with_toxicity(df, NEVER_TOXIC_MODEL),
    "drop_toxic": lambda df: drop_toxic(df, NEVER_TOXIC_MODEL),
    "language": lambda df: with_language(df, train([])),
    "token_counts": lambda df: with_token_counts(
        df, tokenizer_path(queries.COUNTING_MODEL)
    ),
    "bpe": lambda df: encode_and_decode(
        df, tokenizer_path(queries.ENCODING_VOCABULARY)
    ),
    "personal_data": with_personal_data,
}
OPERATORS = ROW_WISE_OPERATORS | {
    "mark_copies": mark_copies,
    "drop_copies": drop_copies,
    "drop_near_copies": drop_near_copies,
    "mark_contaminated": lambda df: mark_contaminated(df, items(df)),
    "drop_contaminated": lambda df: drop_contaminated(df, items(df)),
}
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    quality toxicity language rejected n_tokens token_ids decoded spans keep_id kept group_size contaminated item_id
    key rows size leader salt offset chunk shingles tokens hash count
""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_replaced_or_passed_through_without_affecting_results(
    spark, name
):
    docs_df = documents(
        spark,
        [
            (1, "same text"),
            (2, "same  text"),
            (3, BENCHMARK_ITEM),
            (4, None),
            (4, None),
        ],
    )
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "odd name.1"], F.create_map(F.lit("mine"), F.lit(1))
    )
    baseline_df = OPERATORS[name](docs_df)
    with_extras_df = OPERATORS[name](docs_df.withColumns(extra_columns))
    assert sorted(with_extras_df.columns) == sorted(
        {*baseline_df.columns, *extra_columns}
    )
    assert sorted_tuples(with_extras_df, *baseline_df.columns) == sorted_tuples(
        baseline_df
    )
    assert all(
        value == {"mine": 1}
        for row in with_extras_df.drop(*baseline_df.columns).collect()
        for value in row
    )


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_avoid_shuffles_and_use_at_most_one_python_udf(
    spark, data_dir, name
):
    result_df = ROW_WISE_OPERATORS[name](
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert (
        plan.count("EvalPython") == plan.count("computed(") == (name != "personal_data")
    )


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(silverscreen.__file__).parents[1])!r})
from silverscreen import build_session
from silverscreen.llm.language import train, with_language
docs = build_session("local[1]").sql("SELECT 'abc' AS text")
assert with_language(docs, train([])).first()["rejected"]
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
