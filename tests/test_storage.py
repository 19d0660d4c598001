"""Tests for commit markers, mutable tables, model persistence and the shared checkpoint directory."""

import math
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, rand

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.frames import scratch_table, create_literal_df
from shelfspark.operators.factors import FactorModel
from shelfspark.session import default_settings
from shelfspark.sources.model_store import load_model, save_model
from shelfspark.sources.stored_tables import sum_by
from shelfspark.sources.table_set import Table, TableSet, count_runs_to_keep
from shelfspark.storage import AtomicMarker
from tests.support import assert_same_rows, to_sorted_rows

COUNTS = Table("counts", "name string, count bigint", sum_by("name"))
LOG = Table("log", "name string, count bigint")


def inject_failure(df):
    return df.filter(assert_true(rand() < 0, "disk full").isNull())


def test_marker_returns_last_written_value(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_MARKS_PER_PAGE", 4)
    marker = AtomicMarker(spark, f"{tmp_path}/with space/_marker")
    assert marker.read() is None
    for value in range(12, 0, -1):
        marker.write(f"step-{value}")
        assert marker.read() == f"step-{value}"
    (tmp_path / "with space/_marker/0000003").mkdir()
    assert marker.read() == "step-1"


def test_compaction_preserves_upserts_and_appends(spark, tmp_path):
    store, expected_counts, expected_log = (
        TableSet(spark, str(tmp_path), COUNTS, LOG),
        {},
        [],
    )
    for batch_id in range(8):
        new_rows = [("always", 1), (f"name {batch_id % 5}", batch_id)]
        increments_df = create_literal_df(spark, new_rows, COUNTS.columns)
        store.commit({COUNTS: increments_df, LOG: increments_df})
        expected_counts |= {
            name: expected_counts.get(name, 0) + count for name, count in new_rows
        }
        expected_log += [(*row, batch_id) for row in new_rows]
        assert dict(to_sorted_rows(store.read(COUNTS).drop("batch"))) == expected_counts
    assert_same_rows(store.read(LOG), expected_log)
    assert all(len(store.runs(table)) <= 4 for table in (COUNTS, LOG))


@pytest.mark.parametrize("batches", [100, 10_000])
def test_compaction_bounds_run_count_and_write_amplification(batches):
    run_sizes, total_written, max_runs = [10**9], 0, 0
    for _ in range(batches):
        num_retained = count_runs_to_keep(run_sizes)
        run_sizes[num_retained:] = [sum(run_sizes[num_retained:]) + 1]
        total_written = total_written + run_sizes[-1]
        max_runs = max(max_runs, len(run_sizes))
    assert max_runs <= math.log2(batches) + 3 and total_written <= batches * math.log2(
        batches
    )


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = TableSet(spark, str(tmp_path), COUNTS, LOG)
    initial_df, failed_df, retry_df = (
        create_literal_df(spark, [("a", count)], COUNTS.columns) for count in (1, 2, 3)
    )
    store.commit({COUNTS: initial_df, LOG: initial_df})
    with pytest.raises(Exception, match="disk full"):
        store.commit({COUNTS: failed_df, LOG: inject_failure(failed_df)})
    assert (
        to_sorted_rows(store.read(COUNTS))
        == to_sorted_rows(store.read(LOG))
        == [("a", 1, 0)]
    )
    store.commit({LOG: retry_df})
    assert to_sorted_rows(store.read(COUNTS)) == [("a", 1, 0)]
    assert to_sorted_rows(store.read(LOG)) == [("a", 1, 0), ("a", 3, 1)]


def test_saved_model_is_replaced_atomically(spark, odd_dir, sample_dir, tmp_path):
    def assert_saved(model):
        saved = load_model(spark, str(tmp_path))
        assert (to_sorted_rows(saved.users), to_sorted_rows(saved.books)) == (
            to_sorted_rows(model.users),
            to_sorted_rows(model.books),
        )

    with pytest.raises(InputError, match="no saved model"):
        load_model(spark, str(tmp_path))
    old_model = load_model(spark, odd_dir)
    new_model = load_model(spark, sample_dir)
    save_model(old_model, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        save_model(
            FactorModel(
                new_model.users, inject_failure(new_model.books), new_model.rank
            ),
            str(tmp_path),
        )
    assert_saved(old_model)
    save_model(new_model, str(tmp_path))
    assert_saved(new_model)


def test_default_setting_persists_until_last_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"spark.shelfspark.trial": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("spark.shelfspark.trial") == "on"
    assert spark.conf.get("spark.shelfspark.trial", None) is None


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        uri.startswith(Path(checkpoint_dir).as_uri())
        for uri in scratch_table(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
