"""Test user fold-in and ALS warm start against a slow reference solver that uses a different algorithm."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import settings

from shelfspark.jobs.upkeep import als_warm_start, fold_in_users
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    load_valid_ratings,
    to_sorted_rows,
    load_saved_vectors,
    session_with,
)

# Force hot keys to be aggregated by multiple tasks and other keys to span multiple Arrow batches.
SMALL_ARROW_BATCH_CONF = {
    **FORCE_SHUFFLE_SETTINGS,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def solve_nnls_by_coordinate_descent(ratings, fixed_factors):
    """Return each ID's optimal non-negative factors, given (ID, other ID, rating) rows and the other IDs' factors."""
    gram_matrices = defaultdict(int)
    rhs_vectors = defaultdict(int)
    for entity_id, other_id, rating in ratings:
        gram_matrices[entity_id] += np.outer(
            fixed_factors[other_id], fixed_factors[other_id]
        ) + 0.1 * np.eye(20)
        rhs_vectors[entity_id] += rating * fixed_factors[other_id]
    a = np.array(list(gram_matrices.values()))
    b = np.array(list(rhs_vectors.values()))
    x = np.zeros_like(b)
    for _ in range(1500):
        for i in range(20):
            x[:, i] = np.maximum(
                0, x[:, i] + (b[:, i] - (a[:, i] * x).sum(axis=1)) / a[:, i, i]
            )
    return dict(zip(rhs_vectors, x))


def compute_expected_history(spark, input_dir, iterations):
    _, book_factors = load_saved_vectors(spark, input_dir)
    ratings = [row for row in load_valid_ratings(input_dir) if row[1] in book_factors]
    history = []
    for iteration in range(1, iterations + 1):
        user_factors = solve_nnls_by_coordinate_descent(ratings, book_factors)
        book_factors = solve_nnls_by_coordinate_descent(
            [(book, user, rating) for user, book, rating in ratings], user_factors
        )
        squared_error = sum(
            (rating - user_factors[user] @ book_factors[book]) ** 2
            for user, book, rating in ratings
        )
        l2_penalty = sum(
            user_factors[user] @ user_factors[user]
            + book_factors[book] @ book_factors[book]
            for user, book, _ in ratings
        )
        history.append(
            (
                iteration,
                len(ratings),
                squared_error + 0.1 * l2_penalty,
                np.sqrt(squared_error / len(ratings)),
            )
        )
    return history, user_factors


@pytest.mark.parametrize(
    ("folder", "limits"), [("sample_dir", {}), ("odd_dir", SMALL_ARROW_BATCH_CONF)]
)
def test_fold_in_minimises_loss_for_new_users(request, spark, folder, limits):
    folder = request.getfixturevalue(folder)
    user_factors, book_factors = load_saved_vectors(spark, folder)
    new_user_ratings = [
        row
        for row in load_valid_ratings(folder)
        if row[0] not in user_factors and row[1] in book_factors
    ]
    expected = solve_nnls_by_coordinate_descent(new_user_ratings, book_factors)
    losses_by_user = defaultdict(list)
    for user, book, rating in new_user_ratings:
        losses_by_user[user].append(
            (rating - expected[user] @ book_factors[book]) ** 2
            + 0.1 * expected[user] @ expected[user]
        )

    result_df = fold_in_users(session_with(spark, limits), folder)

    assert_same_rows(
        result_df,
        [
            (u, len(losses), sum(losses), list(expected[u]))
            for u, losses in losses_by_user.items()
        ],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("limits", [{}, SMALL_ARROW_BATCH_CONF])
def test_each_warm_start_iteration_minimises_loss(spark, odd_dir, tmp_path, limits):
    history_df = als_warm_start(
        session_with(spark, limits), odd_dir, str(tmp_path), iterations=3
    )

    expected_history, expected_user_factors = compute_expected_history(
        spark, odd_dir, 3
    )
    assert_same_rows(history_df, expected_history, tolerance=1e-7)
    saved_user_factors, saved_book_factors = load_saved_vectors(
        spark, tmp_path / "model"
    )
    assert saved_book_factors.keys() == load_saved_vectors(spark, odd_dir)[1].keys()
    assert all(
        np.allclose(saved_user_factors[user], vector, atol=1e-5)
        for user, vector in expected_user_factors.items()
    )


def test_fold_in_and_warm_start_return_no_rows_without_ratings(spark, empty_dir):
    assert to_sorted_rows(fold_in_users(spark, empty_dir)) == []
    assert to_sorted_rows(als_warm_start(spark, empty_dir, iterations=1)) == []
