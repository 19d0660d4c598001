"""Helpers for filtering documents and adding columns, without shuffling the text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from shelfspark.frames import scratch_table
from shelfspark.operators.skew import join_dimension

# Config key for the maximum number of ids to broadcast. At the default limit, the hash table takes about 70 MB.
BROADCAST_ID_LIMIT_KEY = "spark.shelfspark.broadcast_ids"
_DEFAULT_BROADCAST_ID_LIMIT = "1000000"


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_name = unique_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def filter_by_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``. Null ids never match."""
    return _join_on_doc_id(documents, ids_df, "left_semi")


def exclude_by_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids_df``."""
    return _join_on_doc_id(documents, ids_df, "left_anti")


def _join_on_doc_id(documents: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids_df = scratch_table(ids_df.select("doc_id").dropna().distinct())
    return documents.join(
        broadcast(ids_df) if _should_broadcast(ids_df) else ids_df,
        documents["doc_id"] == ids_df["doc_id"],
        how,
    )


def add_membership_flag(
    documents: DataFrame, keys_df: DataFrame, flag_name: str
) -> DataFrame:
    """Flag rows whose join key is in ``keys_df``, which must be materialized and distinct. Handles skewed keys."""
    (join_key,), flags_df = keys_df.columns, keys_df.withColumn(flag_name, lit(True))
    if _should_broadcast(keys_df):
        return documents.join(broadcast(flags_df), join_key, "left").fillna(
            False, flag_name
        )
    return join_dimension(documents, flags_df, join_key, "left").fillna(
        False, flag_name
    )


def _should_broadcast(ids_df: DataFrame) -> bool:
    """Return whether ``ids_df`` is small enough for a broadcast join, which avoids shuffling the document text."""
    return ids_df.count() <= int(
        ids_df.sparkSession.conf.get(
            BROADCAST_ID_LIMIT_KEY, _DEFAULT_BROADCAST_ID_LIMIT
        )
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per ``join_key``, salting skewed keys.

    The aggregate is materialized first, so its actual size decides between a broadcast and a salted shuffle join.
    """
    return join_dimension(df, scratch_table(aggregate_df), join_key, how)
