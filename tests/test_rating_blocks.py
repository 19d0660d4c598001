"""Tests for ALS training on rating blocks: what is shuffled and persisted, and that blocking preserves results."""

import numpy as np
import pytest

from shelfspark.jobs.upkeep import als_warm_start
from tests.support import (
    assert_same_rows,
    make_review,
    to_sorted_rows,
    load_saved_vectors,
    write_inputs,
)


def test_warm_start_checkpoints_only_book_factors_and_recomputes_user_factors(
    spark, odd_dir, tmp_path
):
    history = to_sorted_rows(
        als_warm_start(spark, odd_dir, str(tmp_path), iterations=1)
    )
    expected_factors = load_saved_vectors(spark, tmp_path / "model")
    als_warm_start(spark, odd_dir, str(tmp_path), iterations=2)
    assert sorted(path.stem for path in tmp_path.glob("iterations/*/*s-*")) == [
        "books-1",
        "books-2",
    ]

    assert_same_rows(
        als_warm_start(spark, odd_dir, str(tmp_path), iterations=1), history
    )
    for actual, expected in zip(
        load_saved_vectors(spark, tmp_path / "model"), expected_factors
    ):
        assert actual.keys() == expected.keys() and all(
            np.allclose(actual[key], expected[key]) for key in expected
        )


def test_warm_start_uses_both_vectors_of_duplicate_book_id(spark, tmp_path):
    books = [
        {"book_index": index, "book_id": "b", "features": [1.0 + index]}
        for index in range(2)
    ]
    input_dir = write_inputs(
        tmp_path / "in", raw_reviews=[make_review("u", "b", "4")], served_books=books
    )
    assert (
        als_warm_start(spark, input_dir, str(tmp_path), iterations=1)
        .first()
        .rating_count
        == 1
    )
    assert load_saved_vectors(spark, tmp_path / "model")[0]["u"] == pytest.approx(
        [4 * (1 + 2) / (1 + 4 + 0.2)]
    )
