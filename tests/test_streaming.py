"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shelfspark.catalog import COMMANDS, get_reference_sql
from shelfspark.errors import InputError
from shelfspark.sources.stored_tables import (
    DAILY_COUNTS,
    DISPUTED_RATINGS,
    QUARANTINE,
    UNDATED_REVIEWS,
)
from shelfspark.sources.table_set import open_job_tables
from shelfspark.storage import AtomicMarker
from shelfspark.streaming.deliveries import stream_ingest_reviews, stream_upsert_books
from shelfspark.streaming.figures import stream_book_stats, stream_daily_activity
from shelfspark.streaming.runner import TriggerConfig
from shelfspark.streaming.serving import stream_new_user_recommendations
from tests.odd_tables import DATES, make_edge_case_tables
from tests.support import (
    run_spec_query,
    assert_same_rows,
    to_json_lines,
    make_review,
    to_sorted_rows,
    run_sql,
    session_with,
    write_files,
    write_inputs,
)

ONE_FILE_PER_BATCH = TriggerConfig(bytes_per_batch=1)
SOURCE_TABLE_BY_STREAM = {
    "stream_upsert_books": "book_lines",
    "stream_book_stats": "raw_reviews",
    "stream_daily_activity": "raw_reviews",
    "stream_model_error": "raw_reviews",
    "stream_answer_requests": "user_requests",
    "stream_new_user_recommendations": "reader_profiles",
}


@pytest.fixture
def spark(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


def run_with_crashes(spark, stream_job, table_name, base_dir):
    """Stream an edge-case table in four random chunks, crashing just before one commit and just after another."""
    tables = make_edge_case_tables()
    input_dir = str(base_dir / "in")
    output_dir = str(base_dir / "out")
    rows = tables.pop(table_name)
    random.Random(0).shuffle(rows)
    write_inputs(input_dir, **tables)
    original_write = AtomicMarker.write

    def crash_before_commit(marker, value):
        raise OSError("power cut")

    def crash_after_commit(marker, value):
        original_write(marker, value)
        raise OSError("power cut")

    write_inputs(input_dir, **{table_name: rows[0::4]})
    stream_job(spark, input_dir, output_dir)
    for chunk, failing_write in enumerate((crash_before_commit, crash_after_commit), 1):
        write_inputs(input_dir, **{table_name: rows[chunk::4]})
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(AtomicMarker, "write", failing_write)
            stream_job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    write_inputs(input_dir, **{table_name: rows[3::4]})
    return stream_job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_matches_reference_sql_across_batches_and_crashes(
    spark, odd_dir, tmp_path, name
):
    result_df = run_with_crashes(
        spark, COMMANDS[name], SOURCE_TABLE_BY_STREAM[name], tmp_path
    )
    assert_same_rows(result_df, run_sql(odd_dir, get_reference_sql(name)))


def test_reviews_are_ingested_exactly_once_and_invalid_lines_are_quarantined(
    spark, odd_dir, tmp_path
):
    ingested_rows = to_sorted_rows(
        run_with_crashes(spark, stream_ingest_reviews, "review_lines", tmp_path)
    )

    ratings_by_key = defaultdict(set)
    for row in run_spec_query(
        odd_dir,
        "SELECT user_id, book_id, review_text, date_added, rating FROM delivered_ratings",
    ):
        ratings_by_key[row[:4]].add(row[4])
    assert_same_rows([row[:4] for row in ingested_rows], list(ratings_by_key))
    assert all(row[4] in ratings_by_key[row[:4]] for row in ingested_rows)
    invalid_lines_sql = "SELECT line_id FROM delivered ANTI JOIN delivered_ratings USING (line_id) WHERE dataset = 'reviews'"
    quarantine_df = open_job_tables(
        spark, f"{tmp_path}/out", "stream_ingest_reviews"
    ).read(QUARANTINE)
    assert_same_rows(
        quarantine_df.select("line_id"), run_spec_query(odd_dir, invalid_lines_sql)
    )


def test_rating_can_be_lowered_repeatedly(spark, tmp_path):
    books = [{"book_id": "1", "title": "T"}]
    input_dir = write_inputs(
        tmp_path / "in", raw_books=books, raw_reviews=[make_review("b", "1", "5")]
    )
    for ratings, expected_mean in [
        ("44", 4.5),
        ("4", 4.5),
        ("53", 4.0),
        ("5", 4.0),
        ("1", 3.0),
    ]:
        write_inputs(
            input_dir, raw_reviews=[make_review("a", "1", rating) for rating in ratings]
        )
        assert to_sorted_rows(
            stream_book_stats(spark, input_dir, f"{tmp_path}/out")
        ) == [("1", 2, expected_mean)]
    assert (
        open_job_tables(spark, f"{tmp_path}/out", "stream_book_stats")
        .read(DISPUTED_RATINGS)
        .count()
        == 1
    )


def test_undated_reviews_are_stored_separately_without_duplicates(
    spark, odd_dir, tmp_path
):
    stream_daily_activity(spark, odd_dir, str(tmp_path))
    undated_df = (
        open_job_tables(spark, str(tmp_path), "stream_daily_activity")
        .read(UNDATED_REVIEWS)
        .drop("rating", "batch")
    )
    undated_sql = "SELECT user_id, book_id, review_text, date_added FROM reviews WHERE added_at IS NULL"
    assert_same_rows(undated_df, run_spec_query(odd_dir, undated_sql))


def test_book_upserts_follow_arrival_order_regardless_of_filename_and_mtime(
    spark, tmp_path
):
    def ingest_file(filename, *titles, days_old=0):
        lines = to_json_lines(*({"book_id": 1, "title": title} for title in titles))
        input_dir = write_files(tmp_path, {f"book_lines/{filename}": lines})
        mtime = time.time() - days_old * 86_400
        os.utime(tmp_path / "book_lines" / filename, (mtime, mtime))
        return to_sorted_rows(
            stream_upsert_books(spark, input_dir, f"{tmp_path}/out").select(
                "book_id", "title"
            )
        )

    assert ingest_file("z.json", "first", "second", " ") == [("1", "second")]
    assert ingest_file("a.json", "third", days_old=400) == [("1", "third")]


def test_recommendations_are_retracted_when_earlier_picks_displace_only_known_title(
    spark, tmp_path
):
    def make_pick(pick_no, title):
        return {"profile_id": 1, "pick_no": pick_no, "title": title, "rating": 4.0}

    input_dir = write_inputs(
        tmp_path / "in",
        raw_books=[{"book_id": "a", "title": "Known"}],
        served_books=[
            {"book_index": index, "book_id": book_id, "features": [2.0]}
            for index, book_id in enumerate("ab")
        ],
        reader_profiles=[make_pick(6, "Known")],
    )
    assert to_sorted_rows(
        stream_new_user_recommendations(spark, input_dir, f"{tmp_path}/out")
    ) == [(1, 1, "b", 4.0)]
    write_inputs(
        input_dir,
        reader_profiles=[
            make_pick(pick_no, f"Unknown {pick_no}") for pick_no in range(1, 6)
        ],
    )
    assert (
        to_sorted_rows(
            stream_new_user_recommendations(spark, input_dir, f"{tmp_path}/out")
        )
        == []
    )


def test_stream_with_processing_time_trigger_keeps_running(spark, tmp_path):
    store = open_job_tables(spark, str(tmp_path), "stream_daily_activity")
    with ThreadPoolExecutor(1) as pool:
        input_dir = write_inputs(
            tmp_path / "in", raw_reviews=[make_review("a", "1", "4", None, DATES[0])]
        )
        future = pool.submit(
            stream_daily_activity,
            spark,
            input_dir,
            str(tmp_path),
            pace=TriggerConfig(every="1 second"),
        )

        def wait_for_batches(num_batches):
            deadline = time.monotonic() + 60
            while (
                store.next_batch() < num_batches
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)

        try:
            wait_for_batches(1)
            write_inputs(
                input_dir, raw_reviews=[make_review("b", "1", "4", None, DATES[1])]
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [row.review_count for row in store.read(DAILY_COUNTS).collect()] == [2]


def test_stream_rejects_tables_it_did_not_write(spark, odd_dir, tmp_path):
    open_job_tables(spark, str(tmp_path), "stream_daily_activity", DAILY_COUNTS).commit(
        {}
    )
    with pytest.raises(InputError, match="were not written by this stream"):
        stream_daily_activity(spark, odd_dir, str(tmp_path))
