"""Scalability tests that inspect Spark's physical plans and shuffle metrics."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverscreen.layout import MOVIE_BRONZE, TRACKER_SILVER
from silverscreen.operators import joins
from silverscreen.operators.documents import get_current_documents
from silverscreen.operators.joins import join_lookup, semi_join_null_safe
from silverscreen.operators.lineage import NEW, filter_by_status
from silverscreen.operators.readings import parse_timestamped_readings
from silverscreen.plans.genres.bridge import load_genres
from silverscreen.plans.genres.names import build_dimension
from silverscreen.plans.movies.budget import load_budgets
from silverscreen.plans.movies.catalogue import upsert_movies, seed_catalogue
from silverscreen.plans.movies.ingest import ingest_lines, scratch_with_bronze
from silverscreen.plans.movies.language import load_languages
from silverscreen.plans.movies.refresh import load_new_rows
from silverscreen.plans.movies.silver import write_back_status
from silverscreen.plans.tracker.silver import append_clean
from silverscreen.registry import all_queries
from silverscreen.session import using_settings
from silverscreen.sources import tables
from silverscreen.sources.folders import rebalance_for_write
from silverscreen.sources.inputs import read_input, read_movie_bronze
from tests.building import at, feed_line, make_input_df, movie, movie_bronze, movie_row
from tests.measuring import count_shuffled_rows

COLUMN_PRUNED_REPORTS = [
    "approx_movie_quantiles",
    "approx_resent_movies",
    "genre_name_repair",
    "genre_pair_counts",
    "movie_rule_scorecard",
]


def explain_plan(df: DataFrame) -> str:
    untruncated_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with using_settings(df.sparkSession, untruncated_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def columns_read(plan: str) -> str:
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas
    return " ".join(schemas)


@pytest.fixture
def writes(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrame of each snapshot written during the test, including any shuffle the write adds."""
    captured_dfs = []
    original_write_folder = tables.write_folder

    def capture_write(rows, path, partition_by, **options):
        captured_dfs.append(
            rebalance_for_write(rows, partition_by) if options["regroup"] else rows
        )
        original_write_folder(rows, path, partition_by, **options)

    monkeypatch.setattr(tables, "write_folder", capture_write)
    return captured_dfs


@pytest.mark.parametrize("name", COLUMN_PRUNED_REPORTS)
def test_report_prunes_unused_overview_column(spark, data_dir, name):
    assert "overview" not in columns_read(
        explain_plan(all_queries()[name](spark, data_dir))
    )


def test_narrow_table_loads_read_key_instead_of_full_document(spark, data_dir, writes):
    lake = scratch_with_bronze(spark, data_dir)
    writes.clear()
    for load in (load_budgets, load_languages, load_genres, build_dimension):
        load(lake, lake[MOVIE_BRONZE].read_files())
    assert len(writes) == 5
    assert not any("overview" in columns_read(explain_plan(df)) for df in writes)


def test_write_back_status_does_not_shuffle_documents(spark, data_dir, writes):
    write_back_status(scratch_with_bronze(spark, data_dir))
    assert len(writes) == 2
    assert not re.search(r"\bExchange", explain_plan(writes[-1]))


@pytest.mark.parametrize("how, kept", [("semi", 100), ("anti", 49_900)])
def test_semi_join_above_broadcast_limit_shuffles_few_rows(
    spark, monkeypatch, how, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = semi_join_null_safe(
            spark.range(50_000), spark.range(0, 50_000, 500), how
        )
        assert result_df.count() == kept
        assert count_shuffled_rows(spark, result_df.count) < 500


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_saturated_bloom_filter_does_not_change_join_result(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 1)
    df = spark.range(600).select(F.nullif(F.col("id") % 300, F.lit(0)).alias("id"))
    keys_df = spark.range(0, 300, 3).select(
        F.nullif("id", F.lit(0)).cast(key_type).alias("id")
    )
    for how in ("semi", "anti"):
        expected = [
            key or None for key in range(300) if (key % 3 == 0) == (how == "semi")
        ] * 2
        assert Counter(
            row["id"] for row in semi_join_null_safe(df, keys_df, how).collect()
        ) == Counter(expected)


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_small_incremental_load_does_not_shuffle_history(
    spark, lake, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    history = [
        movie_row(movie(movie_id, RunTime=movie_id % 7 - 1), day=movie_id % 5)
        for movie_id in range(20_000)
    ]
    lake[MOVIE_BRONZE].overwrite(movie_bronze(spark, history))
    load_new_rows(lake, 1)
    seed_catalogue(lake, lake[MOVIE_BRONZE].read_files())
    lines_df = make_input_df(
        spark,
        "movie_lines",
        [(n, at(9), feed_line(movie(n, RunTime=-1))) for n in (0, 1, 30_000)],
    )
    ingest_lines(lake, lines_df)

    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < count_shuffled_rows(spark, lambda: load_new_rows(lake, 2)) < 500
        assert (
            0 < count_shuffled_rows(spark, lambda: upsert_movies(lake, lines_df)) < 500
        )


def test_status_filter_is_pushed_down_and_json_is_parsed_once(spark, data_dir):
    plan = explain_plan(
        filter_by_status(
            parse_timestamped_readings(read_input(spark, data_dir, "tracker_bronze")),
            NEW,
        )
    )
    assert "EqualTo(status,new)" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data_dir):
    _, before_shuffle = explain_plan(
        get_current_documents(read_movie_bronze(spark, data_dir))
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_top_ten_uses_partial_window_group_limit(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        explain_plan(all_queries()["genre_top_revenue"](spark, data_dir)),
    )


def test_date_filter_prunes_silver_partitions(spark, lake, data_dir):
    append_clean(lake, read_input(spark, data_dir, "tracker_bronze"))
    plan = explain_plan(
        lake[TRACKER_SILVER].read().filter("p_eventdate = DATE'2024-02-20'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-02-20", plan)


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with using_settings(spark, skew_join_conf):
        joined_df = join_lookup(
            df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
        ).filter("id <= first")
        assert joined_df.toArrow().num_rows == 60_001
        assert "skew=true" in explain_plan(joined_df)
