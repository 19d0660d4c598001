"""Tests for sampling, splitting and training, using holdout accuracy and metrics recomputed from saved output."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from shelfspark.jobs.end_to_end import end_to_end_job
from shelfspark.plans.ratings import (
    als_holdout_predictions,
    sample_ratings,
    split_ratings,
)
from shelfspark.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    load_valid_ratings,
    to_sorted_rows,
    write_inputs,
)


def rmse(pairs):
    return math.sqrt(
        np.mean([(rating - prediction) ** 2 for rating, prediction in pairs])
    )


def training_rmse(ratings, user_factors, book_factors):
    return rmse(
        (rating, user_factors[user] @ book_factors[book])
        for user, book, rating in ratings
    )


def is_within_sampling_tolerance(sample_size, population_size, fraction, spread=3):
    return abs(sample_size - fraction * population_size) <= spread * math.sqrt(
        population_size
    )


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    return als_holdout_predictions(spark, sample_dir).collect()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_sample_contains_ten_percent_of_each_rating_value(request, spark, folder):
    folder = request.getfixturevalue(folder)
    ratings = load_valid_ratings(folder)
    sample = to_sorted_rows(sample_ratings(spark, folder))
    assert not Counter(sample) - Counter(ratings)
    assert is_within_sampling_tolerance(len(sample), len(ratings), 0.1, spread=2)
    sample_counts = Counter(rating for *_, rating in sample)
    assert all(
        is_within_sampling_tolerance(sample_counts[value], count, 0.1, 2)
        for value, count in Counter(r for *_, r in ratings).items()
    )


def test_each_user_book_pair_is_assigned_to_one_split(spark, sample_dir):
    rows = to_sorted_rows(split_ratings(spark, sample_dir))
    assert_same_rows([row[:3] for row in rows], load_valid_ratings(sample_dir))
    assignments = {(user, book, split) for user, book, _, split in rows}
    assert len(assignments) == len({row[:2] for row in rows})
    for key_fn in (lambda row: None, lambda row: row[0], lambda row: row[1]):
        holdout_counts = Counter(key_fn(row) for row in assignments if row[2] == "test")
        assert all(
            is_within_sampling_tolerance(holdout_counts[key], count, 0.2)
            for key, count in Counter(map(key_fn, assignments)).items()
        )


@pytest.mark.parametrize("draw", [sample_ratings, split_ratings])
def test_sample_and_split_depend_on_seed_but_not_file_layout(
    spark, odd_dir, tmp_path, draw
):
    reviews = make_edge_case_tables()["raw_reviews"][::-1]
    for chunk in range(17):
        write_inputs(tmp_path, raw_reviews=reviews[chunk::17])
    baseline_rows = to_sorted_rows(draw(spark, odd_dir))
    assert to_sorted_rows(draw(spark, str(tmp_path))) == baseline_rows
    assert to_sorted_rows(draw(spark, odd_dir, seed=7)) != baseline_rows


def test_predicts_exactly_the_holdout_rows_with_ids_seen_in_training(
    held_out, sample_dir
):
    assert_same_rows([row[:3] for row in held_out], load_valid_ratings(sample_dir))
    train_rows = [row for row in held_out if row.split == "train"]
    assert is_within_sampling_tolerance(len(train_rows), len(held_out), 0.8)
    train_users = {row.user_id for row in train_rows}
    train_books = {row.book_id for row in train_rows}
    for row in held_out:
        assert (row.prediction is not None) == (
            row.split == "test"
            and row.user_id in train_users
            and row.book_id in train_books
        )


def test_holdout_rmse_is_no_worse_than_mllib(spark, held_out):
    index_by_id = {
        raw_id: index
        for index, raw_id in enumerate(
            sorted({raw_id for row in held_out for raw_id in row[:2]})
        )
    }
    rows = [
        (index_by_id[row.user_id], index_by_id[row.book_id], row.rating, row.split)
        for row in held_out
    ]
    ratings_df = spark.createDataFrame(
        rows, "user int, item int, rating double, split string"
    )
    als = ALS(
        rank=20,
        nonnegative=True,
        coldStartStrategy="drop",
        numUserBlocks=2,
        numItemBlocks=2,
        seed=42,
    )
    mllib_predictions = (
        als.fit(ratings_df.filter("split = 'train'"))
        .transform(ratings_df.filter("split = 'test'"))
        .collect()
    )
    predictions = [row for row in held_out if row.prediction is not None]
    rmse_values = [
        rmse((row.rating, row.prediction) for row in rows)
        for rows in (predictions, mllib_predictions)
    ]
    assert (
        len(predictions) == len(mllib_predictions)
        and rmse_values[0] < 1.02 * rmse_values[1]
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (als_holdout_predictions, []),
        (end_to_end_job, []),
    ],
)
def test_training_without_ratings(spark, empty_dir, job, expected):
    assert_same_rows(job(spark, empty_dir), expected)
