"""Tests for the pipeline on a corpus with known bad rows for each stage, and for every query on empty tables."""

import subprocess
import sys
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfspark.catalog import discover_commands
from shelfspark.frames import scratch_table
from shelfspark.llm import queries
from tests.llm.support import (
    SCHEMAS,
    replace_random_words,
    make_dataframe,
    generate_text,
    write_corpus,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 200), "en", "web", 0) for doc_id in range(80)
]
# The email address is synthetic.
PII_DOCUMENT = (80, f"{generate_text(80, 200)} ann@example.org", "en", None, None)
BAD_DOCUMENTS_BY_STAGE = {
    "quality": [(100, "BUY!! NOW!! " * 80, "en"), (101, None, "en"), (102, " ", None)],
    "near_duplicates": [
        (103, CLEAN_DOCUMENTS[1][1], "en"),
        (104, replace_random_words(CLEAN_DOCUMENTS[2][1], 0, 2), "en"),
        CLEAN_DOCUMENTS[3],
    ],
    "decontamination": [(105, f"{generate_text(105, 200)} {BENCHMARK_ITEM}", "en")],
    "personal_data": [],
}
QUERIES = discover_commands(queries)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rows = [
        *CLEAN_DOCUMENTS,
        PII_DOCUMENT,
        *(row for bad_rows in BAD_DOCUMENTS_BY_STAGE.values() for row in bad_rows),
    ]
    folder = write_corpus(
        tmp_path,
        labels=[(doc_id, 1, 0) for doc_id in range(30)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    df = documents = make_dataframe(spark, "documents", rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = scratch_table(stage(spark, df, folder))
        for row in BAD_DOCUMENTS_BY_STAGE[name]:
            rows.remove(row)
        assert df.dtypes == documents.dtypes
        assert sorted(row.doc_id for row in df.collect()) == sorted(
            row[0] for row in rows
        )
    assert all(row.n_chars == len(row.text) for row in df.collect())

    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, df, folder).collect()
    expected = {row[0]: row[1].replace("ann@example.org", "[EMAIL]") for row in rows}
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in encoded} == expected


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert (
        query(spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, []))).collect()
        == []
    )


def test_queries_run_without_package_installed_on_executors(tmp_path):
    folder = write_corpus(
        tmp_path,
        documents=[*CLEAN_DOCUMENTS, *BAD_DOCUMENTS_BY_STAGE["near_duplicates"]],
        labels=[(doc_id, 1, doc_id % 2) for doc_id in range(30)],
        benchmark=[(1, BENCHMARK_ITEM)],
        embeddings=[(vec_id, [vec_id, 1]) for vec_id in range(9)],
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from shelfspark.llm import queries
from shelfspark.session import build_session, run_together
spark = build_session(settings={{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "{folder}/shared"}})
names = {list(QUERIES)}
runs = [lambda name=name: getattr(queries, name)(spark, {folder!r}).collect() for name in names]
assert all(run_together(spark, runs))
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
