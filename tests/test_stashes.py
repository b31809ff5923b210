"""Tests that intermediate checkpoints (stashes) are deleted once no result depends on them."""

from pathlib import Path

import pytest

from demandkit.execution import run_concurrently, get_checkpoint_dir, stash, tidies_up
from demandkit.queries.catalogue import all_queries


@pytest.fixture
def new_stashes(spark):
    """Return a function that lists the checkpoint directories created during the test that still exist."""

    def list_checkpoints():
        return {path.name for path in Path(get_checkpoint_dir(spark)).glob("stash-*")}

    initial_checkpoints = list_checkpoints()
    return lambda: list_checkpoints() - initial_checkpoints


def get_input_stash_folders(df):
    return {
        folder
        for file in df.inputFiles()
        for folder in file.split("/")
        if folder.startswith("stash-")
    }


def test_operator_retains_only_input_and_result_checkpoints(spark, new_stashes):
    @tidies_up
    def double_ids(df):
        return stash(stash(df).selectExpr("2 * id AS id"))

    @tidies_up
    def quadruple_ids(df):
        doubled_df, _ = run_concurrently(spark, double_ids, [df, df])
        return double_ids(doubled_df)

    input_df = stash(spark.range(3))
    result_df = quadruple_ids(input_df)
    assert (
        sorted(row.id for row in result_df.collect()) == [0, 4, 8]
        and input_df.count() == 3
    )
    assert (
        new_stashes()
        == get_input_stash_folders(result_df) | get_input_stash_folders(input_df)
        and len(new_stashes()) == 2
    )


def test_failed_operator_retains_only_input_checkpoints(spark, new_stashes):
    @tidies_up
    def checkpoint_and_raise(df):
        raise ValueError(stash(df).count())

    input_df = stash(spark.range(3))
    with pytest.raises(ValueError, match="3"):
        checkpoint_and_raise(input_df)
    assert new_stashes() == get_input_stash_folders(input_df)


@pytest.mark.parametrize(
    "name",
    [
        "life_cycle_stages",
        "life_cycle_audit",
        "successor_demand_transfer",
        "blocked_product_sales",
    ],
)
def test_query_retains_only_result_checkpoints(spark, sample_dir, new_stashes, name):
    result_df = all_queries()[name](spark, sample_dir)
    assert new_stashes() == get_input_stash_folders(result_df) and result_df.collect()
