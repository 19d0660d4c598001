"""Tests for JSON Lines ingestion, CSV import/export and model import. Reviews and corrupted lines are synthetic."""

import base64
import gzip
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS

from shelfspark.catalog import get_reference_sql
from shelfspark.errors import InputError
from shelfspark.jobs import exchange, ingest
from shelfspark.plans.quality import (
    clean_books,
    clean_reviews,
    control_char_audit,
    json_field_profile,
)
from shelfspark.plans.ratings import score_ratings
from shelfspark.sources.inputs import read_ratings, read_reviewed_pairs, read_reviews
from shelfspark.sources.tables import read_table, write_table
from tests.odd_tables import make_edge_case_tables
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

MALFORMED_LINES = [
    '{"user_id": "u"} trailing',
    '{"user_id": "u"},',
    '{"user_id": "u"}, {"user_id": "v"}',
    '{"user_id": "u"}]',
    '{"user_id": "u"}], "closed": true}',
    '{"user_id": "u"}], "more": [1',
    '{"user_id": "u",}',
    '{"rating": NaN}',
    '{"rating": 04}',
    '{"rating": 4.}',
    '{user_id: "u"}',
    '{"review_text": "raw\ttab"}',
    '{"review_text": "bad \\x escape"}',
    '"text"',
    '""',
    "true",
    "null",
    "[{}]",
    '{"user_id": "u"},{"<end of the delivered line>":""}',
    '{"user_id": "u", 1.5: 2}',
    '{"rating": 04.5}',
]


def run_ingest_job(spark, data_dir, job, dataset, lines, *columns):
    input_dir = write_files(data_dir, {f"{dataset}/lines.json": to_json_lines(*lines)})
    return [
        tuple(row)
        for row in job(spark, input_dir).orderBy("line_id").select(*columns).collect()
    ]


def test_line_is_malformed_unless_single_strict_json_object(spark, tmp_path):
    rows = run_ingest_job(
        spark,
        tmp_path,
        ingest.ingest_review_lines,
        "review_lines",
        MALFORMED_LINES,
        "status",
        "user_id",
    )
    assert dict(zip(MALFORMED_LINES, rows)) == dict.fromkeys(
        MALFORMED_LINES, ("malformed", None)
    )


def test_non_string_json_values_are_read_as_raw_text(spark, tmp_path):
    verbatim_values = [
        "412",
        "4.50",
        "1e3",
        "-7",
        "123456789012345678901234567890",
        "true",
        "[1,2]",
        "-0",
    ]
    verbatim_values += ['{"v":1.5}', '[1e3,"2.5:",":x",{"":""}]']
    values_to_decode = ['"\\u00e9\\ud83d\\ude00"', "null", '"a", "book_id": "b"']
    lines = [
        f'{{"book_id" : {value} }}' for value in verbatim_values + values_to_decode
    ]
    rows = run_ingest_job(
        spark, tmp_path, ingest.ingest_review_lines, "review_lines", lines, "book_id"
    )
    assert [row[0] for row in rows] == [*verbatim_values, "é\U0001f600", None, "b"]


def test_author_ids_require_array_of_objects_and_do_not_affect_other_fields(
    spark, tmp_path
):
    cases = [
        (
            [{"author_id": 7}, {"role": "Editor"}, {"author_id": "8", "role": 1}],
            ["7", None, "8"],
        ),
        ([], []),
        ({"author_id": "7"}, None),
        ("Ann Author", None),
        ('[{"author_id": "7"}]', None),
        (["7"], None),
        ([{"author_id": "7"}, 8], None),
        ([[{"author_id": "7"}]], None),
    ]
    lines = [{"book_id": 1, "authors": authors, "title": "T"} for authors, _ in cases]
    rows = run_ingest_job(
        spark,
        tmp_path,
        ingest.ingest_book_lines,
        "book_lines",
        lines,
        "status",
        "title",
        "author_ids",
    )
    assert rows == [("kept", "T", ids) for _, ids in cases]


def test_authors_array_check_uses_only_top_level_value(spark, tmp_path):
    lines = [
        '{"book_id":"2","title":"T","authors":[{"author_id":"7","role":""}],"series":{"authors":"various"}}',
        r'{"book_id":"3","title":"T","\u0061uthors":"[{\"author_id\":\"7\"}]"}',
        r'{"book_id":"4","title":"T","\u0061uthors":[{"author_id":"8"}]}',
    ]
    rows = run_ingest_job(
        spark, tmp_path, ingest.ingest_book_lines, "book_lines", lines, "author_ids"
    )
    assert rows == [(["7"],), (None,), (["8"],)]


def test_loads_all_files_except_hidden_and_temporary(spark, tmp_path):
    file_names = [
        "a.json",
        "b.ndjson",
        "c.JSON",
        "part-00000",
        "_SUCCESS",
        ".a.json.crc",
        "d.json.tmp",
    ]
    files = {
        f"review_lines/{name}": to_json_lines(make_review("u", "1", 4))
        for name in file_names
    }
    input_dir = write_files(tmp_path, {**files, "book_lines/notes.txt": "no delivery"})
    assert to_sorted_rows(ingest.load_clean_job(spark, input_dir)) == [
        ("books", 1, 1, 0, 0),
        ("reviews", 4, 0, 0, 4),
    ]


def test_load_does_not_shadow_raw_tables_and_keeps_unrated_reviews(spark, tmp_path):
    def collect_clean_tables():
        return [
            to_sorted_rows(query(spark, input_dir))
            for query in (clean_books, clean_reviews)
        ]

    input_dir = write_inputs(tmp_path / "in", **make_edge_case_tables())
    before = collect_clean_tables()
    for output_dir in (input_dir, f"{tmp_path}/out"):
        ingest.load_clean_job(spark, input_dir, output_dir)
    assert collect_clean_tables() == before
    ingested_pairs_sql = (
        "SELECT user_id, book_id FROM typed_reviews WHERE source = 'delivery'"
    )
    assert_same_rows(
        read_reviewed_pairs(spark, f"{tmp_path}/out"),
        run_spec_query(input_dir, ingested_pairs_sql),
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark, tmp_path):
    line = '{"rating": "4", "rating": 4, "shelf": {"a": 1, "a": 2}, "votes": 1e999, "note": "[1]"}'
    input_dir = write_files(
        tmp_path,
        {
            "review_lines/a.json": to_json_lines(line, *MALFORMED_LINES),
            "book_lines/a.json": "",
        },
    )
    profile_df = json_field_profile(spark, input_dir).filter("json_type != 'missing'")
    expected = [
        ("rating", "number", 1),
        ("shelf", "object", 1),
        ("votes", "number", 1),
        ("note", "string", 1),
    ]
    assert_same_rows(profile_df.select("field", "json_type", "line_count"), expected)


def test_file_load_matches_archive_and_rerun_overwrites_output(
    spark, odd_dir, tmp_path
):
    files = defaultdict(str)
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for dataset in ("book_lines", "review_lines"):
        for row in make_edge_case_tables()[dataset]:
            files[f"{dataset}/2024/{row['file_name']}"] += row["line"] + "\r\n"
    compressed = gzip.compress(files.pop("review_lines/2024/1.json").encode())
    write_files(input_dir, {**files, "review_lines/next.json.tmp": "no delivery"})
    (input_dir / "review_lines/2024/1.json.gz").write_bytes(compressed)

    for _ in range(2):
        report_df = ingest.load_clean_job(spark, str(input_dir), output_dir)

    assert_same_rows(report_df, run_sql(odd_dir, get_reference_sql("load_clean_job")))
    columns = "user_id, book_id, rating, review_text, date_added, date_updated"
    valid_filter = "source = 'delivery' AND user_id NOTNULL AND book_id NOTNULL AND rating BETWEEN 1 AND 5"
    expected = run_spec_query(
        odd_dir, f"SELECT {columns} FROM typed_reviews WHERE {valid_filter}"
    )
    assert_same_rows(read_reviews(spark, output_dir), expected)
    for row in report_df.collect():
        assert (
            read_table(spark, output_dir, f"{row.dataset}_quarantine").count()
            == row.raw_count - row.clean_count
        )


def test_line_ids_are_sequential_across_file_splits(spark, tmp_path):
    lines = [{"user_id": i} for i in range(1, 901)]
    files = {
        f"review_lines/{part}.json": to_json_lines(*lines[part * 400 :][:400])
        for part in range(3)
    }
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    numbered_df = ingest.ingest_review_lines(
        session, write_files(tmp_path, files)
    ).select("line_id", "user_id")
    assert_same_rows(numbered_df, [(i, str(i)) for i in range(1, 901)])


def test_renamed_field_fails_job_before_writing(spark, tmp_path):
    files = {
        "book_lines/a.json": to_json_lines({"book_id": 1}, {"title": None}),
        "review_lines/a.json": to_json_lines(
            {"user_id": "u", "book_id": 1, "stars": 4}
        ),
    }
    with pytest.raises(
        InputError, match="No line of review_lines has the field rating"
    ):
        ingest.load_clean_job(
            spark, write_files(tmp_path, files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_errors_identify_missing_inputs_and_columns(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="delivery book_lines is missing"):
        ingest.load_clean_job(spark, str(tmp_path))
    write_table(
        read_table(spark, odd_dir, "raw_books").drop("publication_year", "genres"),
        str(tmp_path),
        "raw_books",
    )
    with pytest.raises(InputError, match=r"lacks the column publication_year\.$"):
        control_char_audit(spark, str(tmp_path))


def test_csv_file_import_matches_archive(spark, odd_dir, tmp_path):
    files = {
        f"review_csv_files/{row['file_name']}": row["content"]
        for row in make_edge_case_tables()["review_csv_files"]
    }
    files["review_csv_files/unclosed.csv"] = (
        'user_id,book_id,rating,review_text,date_added\nu,1,4,"oops\nv,2,5,a,b\n'
    )
    imported_rows = to_sorted_rows(
        exchange.import_review_csv(spark, write_files(tmp_path, files))
    )
    relative_path_rows = [
        (path.partition("review_csv_files/")[2], *record)
        for path, *record in imported_rows
    ]
    assert_same_rows(
        relative_path_rows, run_sql(odd_dir, get_reference_sql("import_review_csv"))
    )


@pytest.mark.parametrize(
    ("job", "folder", "start"),
    [
        (
            exchange.export_reviews_csv,
            "reviews_csv",
            "user_id,book_id,rating,review_text,date_added\n",
        ),
        (exchange.export_book_factors, "book_factors_csv", "book_index,features\n"),
        (
            exchange.export_served_index_map,
            "book_index_map_csv",
            "book_id,book_index,title,average_rating,",
        ),
        (
            exchange.export_books_csv,
            "books_csv",
            "book_id,title,authors,average_rating,ratings_count,",
        ),
    ],
)
def test_csv_export_is_idempotent_and_writes_headers(
    spark, odd_dir, tmp_path, job, folder, start
):
    for _ in range(2):
        exported_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(exported_df, run_sql(odd_dir, get_reference_sql(job.__name__)))
    assert {
        file.read_text()[: len(start)] for file in (tmp_path / folder).glob("*.csv")
    } == {start}


def test_imported_model_matches_mllib_predictions(spark, odd_dir, tmp_path):
    ratings_df = read_ratings(spark, odd_dir)
    for kind in ("user", "book"):
        indexer = StringIndexer(inputCol=f"{kind}_id", outputCol=kind).fit(ratings_df)
        indexer.save(f"{tmp_path}/saved/007/{kind}_indexer_model")
        ratings_df = indexer.transform(ratings_df)
    als_model = ALS(itemCol="book", rank=3, maxIter=1, coldStartStrategy="drop").fit(
        ratings_df.filter("book != 5")
    )
    with pytest.raises(
        InputError, match="007 lacks als_model/userFactors and als_model/itemFactors"
    ):
        exchange.import_mllib_model(spark, f"{tmp_path}/saved")
    als_model.save(f"{tmp_path}/saved/007/als_model")

    imported_df = exchange.import_mllib_model(spark, f"{tmp_path}/saved", str(tmp_path))

    assert to_sorted_rows(
        imported_df.filter("features IS NULL").select("model", "kind", "id_index")
    ) == [("007", "book", 5)]
    scored_df = score_ratings(
        spark, odd_dir, model_dir=f"{tmp_path}/imported_models/007"
    )
    assert_same_rows(
        scored_df, als_model.transform(ratings_df).drop("user", "book"), tolerance=1e-5
    )


def test_archived_model_import_is_lossless_and_idempotent(
    spark, sample_dir, empty_dir, tmp_path
):
    for file in pq.read_table(f"{sample_dir}/saved_model_files.parquet").to_pylist():
        path = tmp_path / "unpacked" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(base64.b64decode(file["content_base64"]))
    expected = []
    for model_dir in (tmp_path / "unpacked").iterdir():
        for kind, factors_dir in (("user", "userFactors"), ("book", "itemFactors")):
            vectors = dict(
                to_sorted_rows(pq.read_table(model_dir / "als_model" / factors_dir))
            )
            (labels,) = pq.read_table(model_dir / f"{kind}_indexer_model/data")[
                "labelsArray"
            ][0].as_py()
            expected += [
                (model_dir.name, kind, index, label, vectors.get(index))
                for index, label in enumerate(labels)
            ]

    for _ in range(2):
        imported_df = exchange.import_mllib_model(spark, sample_dir, str(tmp_path))

    assert_same_rows(imported_df, expected, tolerance=0)
    assert to_sorted_rows(exchange.import_mllib_model(spark, empty_dir)) == []
