"""Tests for content-based and hybrid recommendations, using a synthetic themed catalog and brute-force baselines."""

import random

import numpy as np
import pytest
from shelfspark.operators.profiles import get_accepted_picks
from shelfspark.plans.new_readers import content_based_recommendations
from shelfspark.plans.serving import hybrid_recommendations
from shelfspark.sources.model_store import load_model
from shelfspark.sources.tables import read_table
from tests.support import (
    run_spec_query,
    assert_same_rows,
    make_review,
    to_sorted_rows,
    write_inputs,
)

THEMES = ("dragon", "vampire", "pirate", "robot")


def get_theme(name):
    return name.split()[0]


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write twenty books per theme. Theme-specific words appear only after a long prefix of common words."""
    rng = random.Random(0)

    def make_themed_book(theme, index):
        words = [f"common{rng.randrange(30)}" for _ in range(600)]
        words += [f"{theme}{rng.randrange(12)}!" for _ in range(25)]
        title = f"{theme} {index}"
        return {
            "book_id": title,
            "title": title,
            "description": " ".join(words),
            "average_rating": "4",
        }

    return write_inputs(
        tmp_path_factory.mktemp("themed"),
        raw_books=[make_themed_book(theme, i) for theme in THEMES for i in range(20)],
        raw_reviews=[
            make_review(f"{theme} fan", f"{theme} {i}", "5")
            for theme in THEMES
            for i in range(3)
        ],
        reader_profiles=[
            {
                "profile_id": profile_id,
                "pick_no": pick_no,
                "title": f"{theme} {pick_no}",
                "rating": 5.0,
            }
            for profile_id, theme in enumerate(THEMES)
            for pick_no in range(3)
        ],
        served_books=[{"book_index": 0, "book_id": "robot 7"}],
        served_users=[
            {"user_index": 0, "user_id": "robot fan", "features": [0.5] * 20}
        ],
    )


def assert_top_k_lists(rows, scores, k=10):
    """Assert that (user, rank, item, score) ``rows`` are the top k of ``scores[user]``, which scores all candidates."""
    expected = {
        user: sorted(item_scores.values(), reverse=True)[:k]
        for user, item_scores in scores.items()
    }
    assert (
        len({row[::2] for row in rows})
        == len(rows)
        == sum(map(len, expected.values()))
        > 0
    )
    for user, rank, item, score in rows:
        assert (score, score) == pytest.approx(
            (scores[user][item], expected[user][rank - 1]), abs=1e-6
        )


def test_new_readers_get_unpicked_books_matching_their_theme(spark, themed_dir):
    rows = content_based_recommendations(spark, themed_dir).collect()
    assert len(rows) == 40
    assert all(
        get_theme(row.title) == THEMES[row.profile_id]
        and int(row.title.split()[1]) >= 3
        for row in rows
    )


def book(book_id, title=None, author=None, genre=None, ratings=0):
    authors = author and [{"author_id": author}]
    genres = genre and [genre]
    return dict(
        book_id=book_id,
        title=title or book_id,
        authors=authors,
        genres=genres,
        ratings_count=str(ratings),
    )


def get_recommended_ids(spark, data_dir, books, *picks, **options):
    """Create one profile per (title, rating) pick and return the recommended book ids for each."""
    profiles = [
        dict(profile_id=n, pick_no=1, title=title, rating=rating)
        for n, (title, rating) in enumerate(picks)
    ]
    input_dir = write_inputs(data_dir, raw_books=books, reader_profiles=profiles)
    rows = sorted(content_based_recommendations(spark, input_dir, **options).collect())
    return [
        [row.book_id for row in rows if row.profile_id == profile_id]
        for profile_id in range(len(picks))
    ]


def test_genre_features_do_not_collide_and_low_rating_penalizes_genre(spark, tmp_path):
    books = [
        book(f"{genre} {i}", genre=f"genre {genre}")
        for genre in range(40)
        for i in range(4)
    ]
    *high_rating_recs, low_rating_recs = get_recommended_ids(
        spark,
        tmp_path,
        books,
        *((f"{n} 0", 5.0) for n in range(40)),
        ("0 0", 1.0),
        count=3,
    )
    assert high_rating_recs == [
        [f"{genre} {i}" for i in (1, 2, 3)] for genre in range(40)
    ]
    assert low_rating_recs == ["1 0", "1 1", "1 2"]


def test_edition_matching_requires_same_title_and_author(spark, tmp_path):
    books = [
        book("famous", "Dawn", "a", ratings=900),
        book("reprint", "Dawn", "a", ratings=800),
    ]
    books += [
        book("unrated", "Dawn", "b"),
        book("picked", "Dusk", "b"),
        book("namesake", "Dusk"),
        book("other"),
    ]
    books[3]["ratings_count"] = "5"
    assert get_recommended_ids(spark, tmp_path, books, ("Dusk", 5.0)) == [
        ["unrated", "famous", "other", "reprint"]
    ]


def test_content_scores_match_for_broadcast_and_shuffle_plans(
    spark, spread_spark, odd_dir
):
    broadcast_df, shuffled_df = (
        content_based_recommendations(session, odd_dir)
        for session in (spark, spread_spark)
    )
    assert_same_rows(
        shuffled_df.select("profile_id", "rank", "score"),
        broadcast_df.select("profile_id", "rank", "score"),
    )


def test_hybrid_handles_edge_cases_and_excludes_reviewed_books(spread_spark, odd_dir):
    rows = hybrid_recommendations(spread_spark, odd_dir).collect()
    reviewed_pairs = set(
        run_spec_query(odd_dir, "SELECT user_id, book_id FROM raw_reviews")
    )
    assert rows and all(
        np.isfinite(row.score) and (row.user_id, row.book_id) not in reviewed_pairs
        for row in rows
    )


@pytest.mark.parametrize(
    "query", [content_based_recommendations, hybrid_recommendations]
)
def test_empty_catalog_returns_no_recommendations(spark, empty_dir, query):
    assert to_sorted_rows(query(spark, empty_dir)) == []
