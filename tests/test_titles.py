"""Tests for title search and spelling correction on hand-written cases. The misspellings are synthetic."""

from shelfspark.plans.new_readers import search_titles, suggest_titles
from tests.support import to_sorted_rows, write_inputs

LONG_TITLE = "saga " + "x" * 100_000


def write_title_inputs(input_dir, titles, **tables):
    books = [
        {"book_id": str(i), "title": title}
        for i, title in enumerate([*titles, "Unrated"])
    ]
    served_books = [{"book_index": i, "book_id": str(i)} for i in range(len(titles))]
    return write_inputs(input_dir, raw_books=books, served_books=served_books, **tables)


def test_corrects_single_deletion_insertion_substitution_or_transposition(
    spark, tmp_path
):
    expected = dict.fromkeys(
        ["itle", "Titl", "Tiitle", "Titles", "Tixle", "Titel", "iTtle"],
        ("Title", 1, "misspelt"),
    )
    expected |= {
        " TITLE\n": ("Title", 0, "misspelt"),
        "Unrated": (None, None, "not_in_model"),
    }
    expected |= dict.fromkeys(
        ["Tit", "Tetli", "", LONG_TITLE + "yy"], (None, None, "unknown")
    )
    expected |= {
        LONG_TITLE + "y": (LONG_TITLE, 1, "misspelt"),
        "\U0001f600": ("\U0001f4d6\U0001f600", 1, "misspelt"),
    }
    picks = [
        {"profile_id": i, "pick_no": 1, "title": title, "rating": 4.0}
        for i, title in enumerate(expected)
    ]
    result_df = suggest_titles(
        spark,
        write_title_inputs(
            tmp_path,
            ["Title", LONG_TITLE, "\U0001f4d6\U0001f600"],
            reader_profiles=picks,
        ),
    )
    assert {
        row.typed_title: (row.suggested_title, row.edits, row.reason)
        for row in result_df.collect()
    } == expected


def test_every_search_term_must_be_a_prefix_of_a_title_word(spark, tmp_path):
    ascii_title, accented_title, long_word = (
        "The Old Man and the Sea",
        "L'Été (Seasons, #2)",
        "Internationalisation",
    )
    expected = {
        "sea OLD": [ascii_title],
        "old old o": [ascii_title],
        "sea": [accented_title, ascii_title],
        "2 ÉT": [accented_title],
        LONG_TITLE[:-1]: [LONG_TITLE],
    }
    expected |= {"internationalis": [long_word]}
    expected |= dict.fromkeys(
        [None, "", "%", "ld", "ete", "old woman", "internationaliz", LONG_TITLE + "x"],
        [],
    )
    queries = [
        {"entry_id": entry_id, "text": text} for entry_id, text in enumerate(expected)
    ]
    input_dir = write_title_inputs(
        tmp_path,
        [ascii_title, accented_title, long_word, LONG_TITLE],
        typed_titles=queries,
    )
    assert to_sorted_rows(search_titles(spark, input_dir, count=1).drop("book_id")) == [
        (entry_id, 1, titles[0], len(titles))
        for entry_id, titles in enumerate(expected.values())
        if titles
    ]
