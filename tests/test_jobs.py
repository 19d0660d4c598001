"""What the batch jobs store, and what they do when they are run again."""

import gzip

import pytest

from shelfspark.catalog import get_reference_sql
from shelfspark.errors import InputError
from shelfspark.jobs import updates
from shelfspark.jobs.dashboard import analytics_job
from shelfspark.jobs.recommendations import new_user_recommendations, recommend_job
from shelfspark.jobs.review_tables import review_tables_job
from shelfspark.jobs.stages import Stage, run_stages
from shelfspark.operators import analytics
from shelfspark.plans.serving import stored_recommendations
from shelfspark.sources.stored_tables import QUARANTINE
from shelfspark.sources.table_set import open_job_tables
from shelfspark.sources.tables import read_table, write_table
from tests.support import (
    run_spec_query,
    assert_same_rows,
    to_json_lines,
    make_review,
    to_sorted_rows,
    run_sql,
    write_files,
    write_inputs,
)

ANALYTICS_TABLES = (
    "top_reviewed_books",
    "review_length_summary",
    "review_length_categories",
    "review_count_vs_rating",
    "most_active_users",
    "publication_year_trends",
    "top_rateable_books",
)


def power_cut(*arguments, **options):
    raise OSError("power cut")


def test_a_stage_runs_again_when_its_input_its_settings_or_an_earlier_stage_change(
    spark, tmp_path
):
    def run(setting, only=None):
        stages = [
            Stage("first", list, inputs=[str(tmp_path / "in")]),
            Stage("second", list, needs=("first",), settings=setting),
            Stage("third", list, needs=("first",)),
        ]
        return run_stages(spark, stages, str(tmp_path / "out"), only)

    with pytest.raises(InputError, match="second needs the stage first"):
        run(1, only="second")
    assert run(1) == ["first", "second", "third"]
    assert run(1) == []
    assert run(2) == ["second"]
    assert run(2, only="first") == ["first"]
    assert run(2) == ["second", "third"]
    write_files(tmp_path, {"in/new.json": "{}"})
    assert run(2) == ["first", "second", "third"]


def test_a_restart_reuses_finished_tables_and_replaces_a_half_written_one(
    spark, odd_dir, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(analytics, "joined_reviews", power_cut)
        review_tables_job(spark, odd_dir, str(tmp_path))
    write_table(spark.range(3), str(tmp_path), "joined_reviews")

    report = review_tables_job(spark, odd_dir, str(tmp_path)).collect()

    assert {row.table_name for row in report if row.reused} == {
        "books_clean",
        "reviews_clean",
    }
    for name in ("joined_reviews", "review_count_vs_rating"):
        assert_same_rows(
            read_table(spark, str(tmp_path), name),
            run_sql(odd_dir, get_reference_sql(name)),
        )


def test_the_stored_analytics_equal_the_queries_of_their_names(
    spark, odd_dir, tmp_path
):
    def stored(name):
        return read_table(spark, str(tmp_path), name)

    write_table(spark.range(3), str(tmp_path), "top_reviewed_books")
    analytics_job(spark, odd_dir, str(tmp_path))

    charts = {
        "chart_review_lengths": "review_length_histogram",
        "chart_count_vs_rating": "popularity_scatter_series",
    }
    for name in (*ANALYTICS_TABLES, *charts):
        assert_same_rows(
            stored(name), run_sql(odd_dir, get_reference_sql(charts.get(name, name)))
        )
    for name in ("chart_top_reviewed", "chart_top_rateable"):
        assert min("".join(row.book_title for row in stored(name).collect())) >= " "
    terms = {
        "books": "books",
        "reviews": "reviews",
        "joined_reviews": "measured_reviews",
    }
    counts = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {term}" for name, term in terms.items()
    )
    assert_same_rows(stored("clean_counts"), run_spec_query(odd_dir, counts))


def test_mean_ratings_that_differ_minutely_still_correlate(spark):
    rows = [(count, count * (4 + count * 1e-8)) for count in range(1, 6)]
    reviewed = spark.createDataFrame(rows, "review_count long, rating_sum double")
    assert_same_rows(analytics.popularity_rating_correlation(reviewed), [(5, 1.0, 1.0)])


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_recommendations_are_stored_in_order_and_can_be_looked_up(
    request, odd_dir, tmp_path, session
):
    spark = request.getfixturevalue(session)
    stored = recommend_job(spark, odd_dir, str(tmp_path))
    rows = [
        row
        for file in sorted(stored.inputFiles())
        for row in spark.read.parquet(file).collect()
    ]
    assert rows == sorted(rows, key=lambda row: (row.user_index, row.rank))
    own = stored_recommendations(
        spark, str(tmp_path), user_index=rows[-1].user_index
    ).collect()
    assert own == [row for row in rows if row.user_index == rows[-1].user_index]


def test_every_profile_without_a_list_is_reported_with_the_reason(spark, tmp_path):
    picks = [
        (1, "A", 9.0),
        (2, "Unknown", 4.0),
        (3, "C", 4.0),
        (4, "A", 4.0),
        (4, "B", 4.0),
        (5, "A", 4.0),
    ]
    features = {"A": [1.0], "B": [2.0], "C": None}
    source = write_inputs(
        tmp_path,
        raw_books=[{"book_id": name, "title": name} for name in features],
        served_books=[
            {"book_index": ord(name), "book_id": name, "features": features[name]}
            for name in features
        ],
        reader_profiles=[
            {"profile_id": profile, "pick_no": number, "title": title, "rating": rating}
            for number, (profile, title, rating) in enumerate(picks)
        ],
    )
    assert to_sorted_rows(
        new_user_recommendations(spark, source, source).select("profile_id", "book_id")
    ) == [(5, "B")]
    reasons = ["no_valid_pick", "no_known_title", "no_trained_book", "no_other_book"]
    assert to_sorted_rows(read_table(spark, source, "unserved_profiles")) == list(
        enumerate(reasons, 1)
    )


@pytest.mark.parametrize(
    "job",
    [
        updates.upsert_books,
        updates.merge_reviews,
        updates.upsert_latest_ratings,
        updates.incremental_refresh_job,
    ],
)
def test_applying_a_delivery_twice_changes_nothing(spark, odd_dir, tmp_path, job):
    def apply():
        result = job(spark, odd_dir, str(tmp_path)).drop("action")
        return to_sorted_rows(result), to_sorted_rows(
            open_job_tables(spark, str(tmp_path), job.__name__).read(QUARANTINE)
        )

    assert apply() == apply()


@pytest.mark.parametrize("most_files", [1, 100])
def test_a_refresh_reads_only_new_files_and_the_earliest_line_wins(
    spark, tmp_path, most_files
):
    def deliver(**files):
        write_files(
            source,
            {
                f"review_lines/{name}.json": to_json_lines(*lines)
                for name, lines in files.items()
            },
        )
        return to_sorted_rows(
            updates.incremental_refresh_job(
                spark, source, f"{tmp_path}/out", files_per_batch=most_files
            )
        )

    books = [{"book_id": "1", "title": "T"}]
    stored = [make_review("a", "1", "5")]
    source = write_inputs(tmp_path / "in", raw_books=books, raw_reviews=stored)
    monday = [
        make_review("a", "1", "1"),
        make_review("b", "1", "4"),
        make_review("b", "1", "2"),
    ]
    assert deliver(day1=monday, day2=[make_review("b", "1", "1")]) == [("1", 2, 4.5, 1)]
    assert deliver(
        day1=[make_review("too late", "1", "1")],
        day3=[*monday, make_review("c", "1", "3")],
    ) == [("1", 3, 4.0, 2)]


def test_a_refresh_does_not_open_files_that_are_done(spark, tmp_path):
    source = write_inputs(
        tmp_path / "in", raw_books=[{"book_id": "1", "title": "T"}], raw_reviews=[]
    )
    file = tmp_path / "in/review_lines/day [1] 100%.json.gz"
    file.parent.mkdir()
    for content in (
        gzip.compress(to_json_lines(make_review("a", "1", "4")).encode()),
        b"no longer readable",
    ):
        file.write_bytes(content)
        assert to_sorted_rows(
            updates.incremental_refresh_job(spark, source, str(tmp_path / "out"))
        ) == [("1", 1, 4.0, 1)]
