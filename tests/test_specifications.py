"""Test that every command with a reference SQL query returns the same columns and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.catalog import COMMANDS, get_reference_sql
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    run_sql,
    session_with,
)

CASES = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "odd_spread_out": ("odd_dir", FORCE_SHUFFLE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests. Each small job leaves most cores idle, so they run concurrently."""

    def run_command(name, input_dir, settings):
        return COMMANDS[name](session_with(spark, settings), input_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for params in selected_params:
            fixture_name, settings = CASES[params["case"]]
            future = pool.submit(
                run_command,
                params["name"],
                request.getfixturevalue(fixture_name),
                settings,
            )
            futures[params["name"], params["case"]] = future
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", [name for name in COMMANDS if get_reference_sql(name)])
def test_command_matches_reference_sql(request, results, name, case):
    expected = run_sql(request.getfixturevalue(CASES[case][0]), get_reference_sql(name))
    actual = results[name, case].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
