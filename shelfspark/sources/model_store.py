"""Model persistence in the ``served_users`` and ``served_books`` tables, each an ID mapping with factor vectors.

Saving alternates between two subdirectories and then atomically updates a marker, so a job loads both tables from
the same training run even while the model is being replaced. A directory may also contain the two tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import InputError
from shelfspark.operators.factors import FactorModel, get_rank
from shelfspark.sources.tables import has_table, read_table, table_path, write_tables
from shelfspark.storage import AtomicMarker

_USERS, _BOOKS = "served_users", "served_books"


def _active_slot_marker(spark: SparkSession, model_dir: str) -> AtomicMarker:
    return AtomicMarker(spark, f"{model_dir}/_live")


def save_model(model: FactorModel, model_dir: str) -> FactorModel:
    """Save ``model`` as the active model in ``model_dir``, replacing any previous one, and return it reloaded."""
    marker = _active_slot_marker(model.users.sparkSession, model_dir)
    slot = "b" if marker.read() == "a" else "a"
    factor_tables = {_USERS: model.users, _BOOKS: model.books}
    saved_tables = write_tables(factor_tables, f"{model_dir}/{slot}")
    marker.write(slot)
    return FactorModel(saved_tables[_USERS], saved_tables[_BOOKS], model.rank)


def _resolve_model_path(spark: SparkSession, model_dir: str) -> str:
    slot = _active_slot_marker(spark, model_dir).read()
    return f"{model_dir}/{slot}" if slot else model_dir


def model_paths(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the paths of the active model's tables."""
    return [
        table_path(_resolve_model_path(spark, model_dir), name)
        for name in (_USERS, _BOOKS)
    ]


def _require_model_path(spark: SparkSession, model_dir: str) -> str:
    model_path = _resolve_model_path(spark, model_dir)
    if not has_table(spark, model_path, _BOOKS):
        raise InputError(
            f"There is no saved model in {model_dir}. Run train_job first, or name its model folder."
        )
    return model_path


def load_model(spark: SparkSession, model_dir: str) -> FactorModel:
    """Load the active model, including its user and book ID mappings."""
    model_path = _require_model_path(spark, model_dir)
    users = read_table(spark, model_path, _USERS)
    books = read_table(spark, model_path, _BOOKS)
    return FactorModel(
        users, books, get_rank(books.select("features").union(users.select("features")))
    )


def load_book_factors(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the active model's book factors."""
    return read_table(spark, _require_model_path(spark, model_dir), _BOOKS)
