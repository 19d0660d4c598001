"""Scalability tests for jobs running on very large or heavily skewed tables."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, rand, spark_partition_id, when

from shelfspark.catalog import COMMANDS, get_reference_sql
from shelfspark.jobs.updates import merge_reviews
from shelfspark.operators.ordering import with_row_number, with_running_total
from shelfspark.operators.skew import HotKeys, join_dimension
from shelfspark.sources.json_lines import in_arrival_order, read_lines
from shelfspark.sources.stored_tables import REVIEWS
from shelfspark.sources.table_set import open_job_tables
from tests.odd_tables import DATES
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    session_with,
    write_files,
)

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.shelfspark.hot_key_rows": "500",
}


@pytest.fixture(scope="module")
def wide_spark(spark):
    return session_with(spark, MANY_PARTITIONS_SETTINGS)


@pytest.fixture(scope="module")
def facts(wide_spark):
    """Return a skewed fact table where a third of the rows share one hot key and a few have a null key."""
    key = when(col("id") % 3 == 0, 6).when(col("id") % 100 != 1, col("id") % 5000)
    return wide_spark.range(60_000, numPartitions=40).select(key.alias("key"))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_operator_columns(operator, field, plan):
    return " ".join(
        re.findall(rf"^\(\d+\) {operator}.*\n(?:.+\n)*?{field}(.*)", plan, re.MULTILINE)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_skew_join_distributes_hot_key_and_matches_plain_join(
    wide_spark, facts, how, first_key
):
    dim_df = (
        wide_spark.range(first_key, 5000, 2)
        .groupBy(col("id").alias("key"))
        .agg(F.max(-col("id")))
    )
    joined = (
        join_dimension(facts, dim_df, "key", how)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(joined.drop_columns("task"), facts.join(dim_df, "key", how))
    assert max(Counter(joined["task"].to_pylist()).values()) < 60_000 / 10


def test_hot_key_is_salted_when_dimension_size_is_underestimated(spark):
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    }
    session = session_with(spark, {**MANY_PARTITIONS_SETTINGS, **thresholds})
    fact_df = (
        session.range(0, 60_000, 1, 40)
        .selectExpr("if(id % 3 = 0, 6, id % 5000) AS key", "hash(id)")
        .distinct()
    )
    dim_df = session.range(5000).select((col("id") % 4000).alias("key")).distinct()
    partition_ids_df = join_dimension(fact_df, dim_df, "key", "left_semi").select(
        spark_partition_id()
    )
    assert max(Counter(to_sorted_rows(partition_ids_df)).values()) < 60_000 / 10


def test_hot_keys_are_detected_per_column(facts):
    hot_keys = HotKeys(
        facts.withColumns({"name": concat("key", lit("!")), "even": rand(1)}),
        "key",
        "name",
        "even",
    )
    assert [
        row[0] for key in ("key", "name") for row in hot_keys.of(key).collect()
    ] == [6, "6!"]
    assert not hot_keys.exist("even")


def test_lookup_prunes_partitions_to_months_in_incoming_batch(spark, odd_dir, tmp_path):
    merge_reviews(spark, odd_dir, str(tmp_path))
    store = open_job_tables(spark, str(tmp_path), "merge_reviews")
    batch_df = spark.createDataFrame(
        store.read(REVIEWS).filter(col("date_added") == DATES[0]).toArrow()
    )
    matched_df = store.lookup(REVIEWS, batch_df, "review_key")
    assert get_operator_columns(
        "Scan parquet", "PartitionFilters", get_query_plan(matched_df)
    ).count("= 2014-03") == len(store.runs(REVIEWS))
    assert to_sorted_rows(matched_df) == to_sorted_rows(batch_df) != []


def test_line_numbering_does_not_shuffle_or_cache_text(spark, tmp_path):
    lines_df = read_lines(
        spark,
        write_files(tmp_path, {"lines/a.json": "1\n2\n", "lines/b.json": "3"}),
        "lines",
    )
    with in_arrival_order(lines_df) as ordered_df:
        assert not re.search(
            r"\) (Exchange|Sort|InMemory|Scan ExistingRDD)", get_query_plan(ordered_df)
        )
        assert to_sorted_rows(ordered_df.select("line_id", "line")) == [
            (1, "1"),
            (2, "2"),
            (3, "3"),
        ]


def test_row_numbers_and_running_totals_continue_across_partitions(wide_spark):
    df = wide_spark.range(5000).repartition(7)
    assert_same_rows(
        with_row_number(df, [desc("id")], "place", start=10),
        [(i, 5009 - i) for i in range(5000)],
    )
    assert_same_rows(
        with_running_total(df, ["id"], "id", "total"),
        [(i, i * (i + 1) // 2) for i in range(5000)],
    )
    assert to_sorted_rows(with_row_number(df.filter("id < 0"), ["id"], "place")) == []


@pytest.mark.parametrize(
    "name",
    [
        "top_reviewed_books",
        "review_length_summary",
        "most_active_users",
        "author_review_stats",
        "clean_audit",
    ],
)
def test_aggregations_do_not_shuffle_review_text_or_read_descriptions(
    spread_spark, sample_dir, name
):
    plan = get_query_plan(COMMANDS[name](spread_spark, sample_dir))
    assert "_id#" in get_operator_columns("Exchange", "Input", plan)
    assert "review_text#" not in get_operator_columns("Exchange", "Input", plan)
    assert "description" not in get_operator_columns("Scan parquet", "ReadSchema", plan)


@pytest.mark.parametrize("hot_key_rows", ["200", "50000"])
@pytest.mark.parametrize("name", ["joined_reviews", "review_lengths"])
def test_review_text_is_shuffled_once_for_deduplication_and_join(
    spark, sample_dir, name, hot_key_rows
):
    session = session_with(
        spark,
        {**MANY_PARTITIONS_SETTINGS, "spark.shelfspark.hot_key_rows": hot_key_rows},
    )
    result_df = COMMANDS[name](session, sample_dir)
    assert (
        get_operator_columns("Exchange", "Input", get_query_plan(result_df)).count(
            "review_text#"
        )
        == 1
    )
    assert_same_rows(result_df, run_sql(sample_dir, get_reference_sql(name)))


def test_ratings_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_query_plan(COMMANDS["split_ratings"](spark, sample_dir))
    assert "ReadSchema: struct<user_id:string,book_id:string,rating:string>" in plan
    assert "IsNotNull(user_id)" in get_operator_columns(
        "Scan parquet", "PushedFilters", plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["top_books_per_genre", "resolve_profiles"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert "Partial" in get_operator_columns(
        "WindowGroupLimit",
        "Arguments",
        get_query_plan(COMMANDS[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "joined_reviews",
        "rateability_scores",
        "score_ratings",
        "similar_books",
        "recommend_for_selected_users",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spread_spark, odd_dir, name
):
    plan = get_query_plan(COMMANDS[name](spread_spark, odd_dir)).partition(
        "===== Subqueries ====="
    )[0]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
