"""Test that training jobs avoid unnecessary shuffles and storage outside the model fit itself."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from shelfspark.jobs.ingest import clean_dumps
from shelfspark.operators.factors import FactorModel, predict_with_models
from shelfspark.sources.tables import read_table
from tests.support import assert_same_rows, session_with

NUMERIC_COLUMNS = {"user_index", "book_index", "rating"}


class FitIntercepted(Exception):
    """Raised to abort a job at its first model fit and capture the ratings matrix."""


@pytest.mark.parametrize("copies", [1, 50])
def test_second_model_does_not_reshuffle_ratings(spread_spark, capsys, copies):
    def make_factors_df(entity, **vectors):
        return spread_spark.createDataFrame(
            list(vectors.items()), f"{entity}_id string, features array<float>"
        )

    models = {
        "old": FactorModel(
            make_factors_df("user", u=[1.0]), make_factors_df("book", b=[2.0]), 1
        ),
        "new": FactorModel(
            make_factors_df("user", u=[3.0, 1.0], v=[4.0, 0.0]),
            make_factors_df("book", b=[5.0, 1.0]),
            2,
        ),
    }
    pairs_df = spread_spark.createDataFrame(
        [("u", "b")] * copies + [("v", "b")], "user_id string, book_id string"
    )
    predictions_df = predict_with_models(pairs_df, models)
    predictions_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2 + 2 * len(
        models
    )
    assert_same_rows(
        predictions_df, [("u", "b", 2.0, 16.0)] * copies + [("v", "b", None, 20.0)]
    )


def get_compression_codecs(df):
    footers = [pq.read_metadata(Path(urlparse(uri).path)) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_clean_tables_use_zstd_unless_session_overrides_codec(
    spark, odd_dir, tmp_path, chosen, codec
):
    clean_dumps(session_with(spark, chosen), odd_dir, str(tmp_path))
    for table_name in ("books_clean", "reviews_clean"):
        assert get_compression_codecs(read_table(spark, str(tmp_path), table_name)) == {
            codec
        }
