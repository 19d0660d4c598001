"""Test helpers for writing small input tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark import schemas
from shelfspark.catalog import with_shared_ctes
from shelfspark.sources.model_store import load_model

# Disable broadcast joins, treat every frequent key as a hot key, and split vectors into many shards.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.shelfspark.hot_key_rows": "5",
    "spark.shelfspark.broadcast_vector_bytes": "0",
    "spark.shelfspark.shard_items": "7",
    "spark.shelfspark.slice_queries": "10",
    # Results must also be independent of the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def session_with(spark, settings):
    """Create an isolated Spark session with the given settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def write_inputs(data_dir, **tables):
    """Append one Parquet file to each named input table in ``data_dir``. Rows are dicts; missing fields are null."""
    for name, rows in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))
        pq.write_table(table, path / f"part-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def write_files(base_dir, files):
    """Write text files under ``base_dir`` from a mapping of relative path to content."""
    for relative_path, content in files.items():
        path = Path(base_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(base_dir)


def to_json_lines(*records):
    """Serialize records as JSON Lines. Strings are treated as already serialized."""
    return "".join(
        f"{record if isinstance(record, str) else json.dumps(record)}\n"
        for record in records
    )


def make_review(
    user_id, book_id, rating, review_text=None, date_added=None, date_updated=None
):
    """Build a ``raw_reviews`` row."""
    return dict(
        zip(
            schemas.RAW_REVIEWS.names,
            (user_id, book_id, rating, review_text, date_added, date_updated),
        )
    )


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir``. Missing tables are treated as empty."""
    with duckdb.connect() as conn:
        for name, schema in schemas.TABLES.items():
            path = Path(data_dir) / f"{name}.parquet"
            conn.register(
                name,
                (
                    pq.read_table(path)
                    if path.exists()
                    else to_arrow_schema(schema).empty_table()
                ),
            )
        return conn.sql(sql).to_arrow_table()


def run_spec_query(data_dir, query):
    """Run a DuckDB query with the specifications' shared CTEs in scope and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, with_shared_ctes(query)))


def load_valid_ratings(data_dir):
    """Return (user_id, book_id, rating) for each valid review in ``data_dir``."""
    return run_spec_query(data_dir, "SELECT user_id, book_id, rating FROM ratings")


def load_saved_vectors(spark, model_dir):
    """Load a saved model's trained user and book vectors as two dicts keyed by id."""
    model = load_model(spark, str(model_dir))
    factor_dfs = model.users.select("user_id", "features"), model.books.select(
        "book_id", "features"
    )
    return [
        {entity_id: np.array(features) for entity_id, features in df.dropna().collect()}
        for df in factor_dfs
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list of rows to plain tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    if not _is_close(tuple(actual), tuple(expected), tolerance):
        extra = list(Counter(actual) - Counter(expected))
        missing = list(Counter(expected) - Counter(actual))
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:4]}\n{len(missing)} missing rows: {missing[:4]}"
        )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
