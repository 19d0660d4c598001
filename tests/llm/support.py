"""Helpers for building small test corpora. All text is synthetic, including any PII and low-quality content."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import FORCE_SHUFFLE_SETTINGS, session_with

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Output and intermediate column names. Operators must handle input that already has columns with these names.
CONFLICTING_COLUMNS = "_work _score shard slot row place score spans kept token_ids n_words digest part vector features".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "two words",
    "  padded,\n\ntwice  ",
    "no break here\u0085",
    "Été à İstanbul ΟΔΟΣ é ́x",
    "日本語のテキスト \U0001f600\U0001d518",
    "\x00\x01 \x01 nul \x7f�￿",
    "<s> <|endoftext|>x ▁a▁▁b it's ## ##a",
    "a" + " " * 700 + "b",
    "ab" * 20_000,
]
_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()
_FUNCTION_WORDS = "the the the of of and to in a is".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words, about a third of which are common function words."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.33 else word
        for word in rare_words
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(name, rows):
    """Build an Arrow table with schema ``SCHEMAS[name]`` from tuples, padding missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows],
        pa.schema(SCHEMAS[name].items()),
    )


def make_dataframe(spark, name, rows):
    """Build a DataFrame from ``table(name, rows)`` with the ``CONFLICTING_COLUMNS`` appended."""
    arrow_table = table(name, rows)
    for column in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            column, pa.array(["mine"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_corpus(folder, **tables):
    """Write each table as three Parquet files and return the folder path."""
    for name, rows in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                table(name, list(rows)[part::3]), path / f"part-{part}.parquet"
            )
    return str(folder)


def read_rows(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query against the corpus tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def without_broadcasts(spark):
    """Return a session with broadcasts disabled, so small tables use the same joins as very large ones."""
    return session_with(
        spark, {**FORCE_SHUFFLE_SETTINGS, "spark.shelfspark.broadcast_ids": "-1"}
    )
