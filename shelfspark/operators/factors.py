"""Matrix factorization model that predicts ratings as the dot product of user and book factor vectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfspark.functions.vectors import dot
from shelfspark.operators.sieve import bloom_prefilter
from shelfspark.operators.skew import HotKeys, join_dimension, join_dimensions


@dataclass(frozen=True)
class FactorModel:
    """User and book factor tables, as (index, id, features). Indexed but untrained IDs have null features."""

    users: DataFrame
    books: DataFrame
    rank: int


def filter_trained(factors: DataFrame) -> DataFrame:
    """Return the rows of a factor table that have non-null features."""
    return factors.filter(col("features").isNotNull())


def get_rank(factors: DataFrame) -> int:
    """Return the length of the factor vectors, or 1 if there are none."""
    row = filter_trained(factors).select(size("features")).first()
    return row[0] if row else 1


def prune_model(model: FactorModel, df: DataFrame) -> FactorModel:
    """Prune factors with a Bloom filter to reduce shuffle size. Predictions for the materialized ``df`` are unchanged."""
    return FactorModel(
        bloom_prefilter(model.users, df, "user_id"),
        bloom_prefilter(model.books, df, "book_id"),
        model.rank,
    )


def predict(
    df: DataFrame,
    model: FactorModel,
    keep_unknown: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the unclipped ``prediction`` for each user-book pair.

    Cold-start rows are dropped, or get a null prediction if ``keep_unknown`` is set.
    """
    joined = df
    hot_keys = hot_keys or HotKeys(df, "user_id", "book_id")
    for kind, factors in (("user", model.users), ("book", model.books)):
        vectors = filter_trained(factors).select(
            f"{kind}_id", col("features").alias(f"_{kind}")
        )
        joined = join_dimension(
            joined, vectors, f"{kind}_id", "left" if keep_unknown else "inner", hot_keys
        )
    return joined.select(
        *df.columns, dot("_user", "_book", model.rank).alias("prediction")
    )


def predict_with_models(
    df: DataFrame, models: Mapping[str, FactorModel], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add a prediction column named after each model, with null for rows that the model can't score.

    All user factors are joined first, then all book factors, so extra models don't add shuffles of ``df``.
    """
    joined = df
    hot_keys = hot_keys or HotKeys(df, "user_id", "book_id")
    for kind, factor_tables in zip(
        ("user", "book"),
        zip(*((model.users, model.books) for model in models.values())),
    ):
        feature_columns = (
            col("features").alias(f"_{kind}{i}") for i in range(len(factor_tables))
        )
        vectors = [
            filter_trained(factors).select(f"{kind}_id", column)
            for factors, column in zip(factor_tables, feature_columns)
        ]
        joined = join_dimensions(joined, vectors, f"{kind}_id", "left", hot_keys)
    predictions = (
        dot(f"_user{i}", f"_book{i}", model.rank)
        for i, model in enumerate(models.values())
    )
    return joined.select(
        *df.columns,
        *(prediction.alias(name) for name, prediction in zip(models, predictions)),
    )


def compute_rmse(prediction: Column) -> Column:
    """Return an RMSE aggregate over rows with a non-null ``prediction``. The result is null if there are none."""
    return sqrt(avg((col("rating") - prediction) ** 2))


def predict_held_out(split_ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Add a ``prediction`` to the test rows that the model can score, and null to all other rows."""
    is_test = col("split") == "test"
    test_predictions = predict(split_ratings.filter(is_test), model, keep_unknown=True)
    return test_predictions.unionByName(
        split_ratings.filter(~is_test), allowMissingColumns=True
    )


def error_aggregates() -> list[Column]:
    """Return prediction error aggregates that are additive across groups and batches."""
    return [
        count("*").alias("rating_count"),
        count("prediction").alias("scored_count"),
        F.sum((col("rating") - col("prediction")) ** 2).alias("squared_error"),
    ]


def rmse(
    squared_error_column: str = "squared_error", count_column: str = "scored_count"
) -> Column:
    """Compute RMSE from the sum of squared errors. The result is null if no rows were scored."""
    return sqrt(try_divide(squared_error_column, count_column)).alias("rmse")


def compute_error_by_rating(predictions: DataFrame) -> DataFrame:
    """Compute coverage, RMSE and mean prediction per rating, plus a grand total row with a null rating."""
    per_rating = predictions.groupBy("rating").agg(
        *error_aggregates(), F.sum("prediction").alias("prediction_sum")
    )
    overall = per_rating.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in per_rating.columns[1:])
    )
    return per_rating.unionByName(overall, allowMissingColumns=True).select(
        "rating",
        "rating_count",
        "scored_count",
        rmse(),
        try_divide("prediction_sum", "scored_count").alias("mean_prediction"),
    )


def compute_holdout_metrics(split_ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the train and test counts and the test RMSE of the model and a training-mean baseline."""
    rating = col("rating")
    is_train = col("split") == "train"
    scored_rating = when(col("prediction").isNotNull(), rating)
    baseline_bias = avg(scored_rating) - avg(when(is_train, rating))
    metrics = predict_held_out(
        split_ratings.select("user_id", "book_id", "rating", "split"), model
    ).agg(
        *error_aggregates(),
        count_if(is_train).alias("train_count"),
        count_if(~is_train).alias("test_count"),
        sqrt(var_pop(scored_rating) + baseline_bias**2).alias("baseline_rmse"),
    )
    return metrics.select(
        "train_count", "test_count", "scored_count", rmse(), "baseline_rmse"
    )
