"""Fuzz tests comparing JSON and CSV handling with plain Python. Inputs are synthetic and often corrupted on purpose."""

import json
import random
from collections import Counter

import pytest

from shelfspark.jobs.exchange import export_reviews_csv, import_review_csv
from shelfspark.jobs.ingest import ingest_review_lines
from shelfspark.plans.quality import json_field_profile
from tests.support import assert_same_rows, make_review, write_files, write_inputs

PIECES = [
    *"\"\\,\n\r\t #:{}[]'ab\x00\x1a\x7f\x85é\u2028\ufeff\uffff\U0001f600",
    '\\"',
    "\r\n",
    '": 1.50,',
    "null",
]
JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
HEADER = "user_id,book_id,rating,review_text,date_added\n"


def random_text(rng):
    return "".join(rng.choices(PIECES, k=rng.randrange(6)))


def as_object(line):
    """Parse the line into a dict, or return None if it is not a single strict JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def damaged_lines():
    rng = random.Random(0)

    def make_fuzzed_line():
        extra = rng.choice(
            [1.5, -20, True, None, [1, {"a": random_text(rng)}], {"b": []}]
        )
        text = json.dumps(
            {"review_text": random_text(rng), "extra": extra},
            ensure_ascii=rng.random() < 0.5,
        )
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(["", *PIECES])
            + text[offset + rng.choice([0, 0, 1, 5, 99]) :]
        )

    return [
        text
        for text in (make_fuzzed_line() for _ in range(6000))
        if text.strip(" \t\n\r")
    ]


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory, damaged_lines):
    rows = [
        {"line_id": line_id, "file_name": "a", "line": line}
        for line_id, line in enumerate(damaged_lines)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("damaged"), review_lines=rows, book_lines=[]
    )


def test_fuzzed_json_parsing_matches_python(spark, damaged_dir, damaged_lines):
    parsed_df = ingest_review_lines(spark, damaged_dir).selectExpr(
        "line_id", "status = 'malformed'", "review_text"
    )
    expected = []
    for line_id, record in enumerate(map(as_object, damaged_lines)):
        text = (record or {}).get("review_text")
        # UTF-8 cannot encode an unpaired surrogate, so it is replaced with a question mark.
        expected.append(
            (line_id, record is None, text and text.encode(errors="replace").decode())
        )
    assert_same_rows(parsed_df, expected)


def test_fuzzed_json_field_profile_matches_python(spark, damaged_dir, damaged_lines):
    records = filter(None, map(as_object, damaged_lines))
    expected = Counter(
        (field, JSON_TYPES[type(value)])
        for record in records
        for field, value in record.items()
    )
    profile_df = json_field_profile(spark, damaged_dir).filter("json_type != 'missing'")
    assert {
        (row.field, row.json_type): row.line_count for row in profile_df.collect()
    } == expected


def test_csv_export_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    text_rows = [[random_text(rng) for _ in range(4)] for _ in range(5000)]
    reviews = [
        make_review(user, book, "4", text, date) for user, book, text, date in text_rows
    ]
    exported_df = export_reviews_csv(spark, write_inputs(tmp_path, raw_reviews=reviews))
    assert_same_rows(
        exported_df.drop("rating"),
        [[text or None for text in row] for row in text_rows],
    )


@pytest.mark.parametrize("archived", [True, False])
def test_csv_import_preserves_arbitrary_text(spark, tmp_path, archived):
    def escape_field(text):
        return (
            '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
            if set(text) & set(',"\\\n')
            else text
        )

    rng = random.Random(2)
    rows = [
        [random_text(rng) + "u", "1", "4", random_text(rng), random_text(rng)]
        for _ in range(5000)
    ]
    files = {
        f"{n}.csv": HEADER
        + "".join(",".join(map(escape_field, row)) + "\n" for row in rows[n::20])
        for n in range(20)
    }
    if archived:
        write_inputs(
            tmp_path,
            review_csv_files=[
                {"file_name": name, "content": text} for name, text in files.items()
            ],
        )
    else:
        write_files(tmp_path / "review_csv_files", files)
    imported_df = import_review_csv(spark, str(tmp_path)).select(
        "user_id", "review_text", "date_added"
    )
    assert_same_rows(
        imported_df,
        [(user, text or None, date or None) for user, _, _, text, date in rows],
    )
