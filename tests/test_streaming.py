"""Tests that streaming matches batch results regardless of micro-batch boundaries, restarts and replays."""

import datetime as dt
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demandkit.queries.catalogue import all_queries, equivalent_sql
from demandkit.sources import schemas
from demandkit.sources.warehouse import Warehouse
from demandkit.streaming.monitors import monitor_sparse_keys
from demandkit.streaming.sinks import Destination
from demandkit.streaming.stock_levels import maintain_stock_levels
from tests.comparison import assert_matches_sql, row_multiset

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


def write_input_half(messy_dir: str, input_dir: Path, half_index: int) -> None:
    for name in ("sell_out", "stock", "forecast"):
        source_table = pq.read_table(f"{messy_dir}/{name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            source_table.take(shuffled_indices[half_index::2]),
            input_dir / f"{name}.parquet/{half_index}.parquet",
        )


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written to the sink but before Spark commits it to the checkpoint."""
    for commit_file in output_dir.glob("checkpoints/*/commits/*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_replays_uncommitted_batch_then_processes_new_files(
    spark, messy_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    shutil.copytree(
        messy_dir,
        input_dir,
        ignore=shutil.ignore_patterns("sell_out*", "stock*", "forecast*"),
    )
    write_input_half(messy_dir, input_dir, 0)
    STREAMS[name](spark, str(input_dir), str(output_dir))
    delete_last_checkpoint_commit(output_dir)
    write_input_half(messy_dir, input_dir, 1)
    assert_matches_sql(
        STREAMS[name](spark, str(input_dir), str(output_dir)),
        equivalent_sql(name),
        messy_dir,
    )


def test_deleting_latest_stock_record_restores_previous_day(spark, table, tmp_path):
    (tmp_path / "stock.parquet").mkdir()
    stream = Warehouse(spark, tmp_path).stream("stock", schemas.STOCK)
    stock_levels = maintain_stock_levels(
        stream, Destination(f"{tmp_path}/output", every="100 milliseconds")
    )

    def process_batch(*records):
        rows = [
            (
                product_id,
                1,
                dt.date(2024, 1, day),
                quantity,
                dt.datetime(2024, 2, load_day),
                delete_flag,
            )
            for product_id, day, quantity, load_day, delete_flag in records
        ]
        table(schemas.STOCK, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/stock.parquet"
        )
        # Wait twice: the first call may return after a trigger that listed the directory before the file existed.
        for query in 2 * list(stock_levels.queries):
            query.processAllAvailable()
        return dict(stock_levels.read().select("product_id", "stock_qty").collect())

    try:
        assert process_batch(
            (1, 1, 10.0, 1, 0),
            (1, 2, 20.0, 2, 0),
            (2, 1, 5.0, 1, 0),
            (None, 1, 7.0, 1, 0),
        ) == {1: 20, 2: 5}
        assert process_batch((1, 2, 20.0, 9, 1), (2, 1, 5.0, 1, 1)) == {1: 10}
        assert process_batch((1, 2, 25.0, 3, 0), (2, 1, 6.0, 2, None)) == {1: 10, 2: 6}
    finally:
        stock_levels.stop()
    assert row_multiset(
        Warehouse(spark, tmp_path / "output")["stock_rejects"], "stock_qty"
    ) == {(7.0,): 1}


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "sell_out.parquet").mkdir()
    stream = Warehouse(spark, tmp_path).stream("sell_out", schemas.SELL_OUT)
    sparse_df = monitor_sparse_keys(stream, Destination(f"{tmp_path}/output")).wait()
    assert (
        sparse_df.columns
        == ["product_id", "location_id", "period_count", "first_dt", "last_dt"]
        and sparse_df.isEmpty()
    )
