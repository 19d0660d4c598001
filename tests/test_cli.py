"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import shelfspark
from shelfspark import cli
from shelfspark.catalog import COMMANDS
from shelfspark.sources.tables import read_table
from tests.support import to_json_lines, make_review, load_saved_vectors, write_files

PROJECT_ROOT = Path(shelfspark.__file__).parents[1]


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "input" in capsys.readouterr().out
    assert f"`{name}`" in (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")


def test_query_accepts_options_and_prints_and_writes_results(
    spark, odd_dir, tmp_path, capsys
):
    assert (
        cli.main(
            ["top_reviewed_books", odd_dir, str(tmp_path), "--count", "3", "--csv"]
        )
        == 0
    )
    assert "review_count" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), "top_reviewed_books").count() == 3
    assert (
        next((tmp_path / "top_reviewed_books_csv").glob("*.csv"))
        .read_text()
        .startswith("rank,book_id,book_title")
    )


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["new_user_recommendations", str(tmp_path)]) == 1
    assert "There is no saved model" in capsys.readouterr().err


@pytest.mark.parametrize("option", ["--stage", "--readers"])
def test_invalid_option_value_is_reported_without_traceback(
    spark, odd_dir, option, capsys
):
    assert cli.main(["end_to_end_job", odd_dir, option, "nonsense"]) == 1
    assert "nonsense" in capsys.readouterr().err


def test_end_to_end_job_runs_with_only_json_input(spark, tmp_path):
    files = {
        "book_lines/books.json": to_json_lines(
            *({"book_id": book_id, "title": f"Book {book_id}"} for book_id in (1, 2))
        ),
        "review_lines/reviews.json": to_json_lines(
            *(make_review(user, book, 4) for user in "abcdef" for book in (1, 2))
        ),
    }
    assert (
        cli.main(
            [
                "end_to_end_job",
                write_files(tmp_path, files),
                f"{tmp_path}/out",
                "--readers",
                "all",
            ]
        )
        == 0
    )
    users, books = load_saved_vectors(spark, tmp_path / "out/model")
    assert (
        read_table(spark, f"{tmp_path}/out", "final_recommendations").count()
        == len(users) * len(books)
        > 0
    )


def test_executors_do_not_require_installed_package(odd_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(PROJECT_ROOT)!r})
from shelfspark import cli
cli.build_session(settings={{"spark.sql.shuffle.partitions": "2", "spark.shelfspark.broadcast_vector_bytes": "0"}})
for name in ("fold_in_users", "content_based_recommendations"):
    cli.main([name, {odd_dir!r}])
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "shares_author" in result.stdout
