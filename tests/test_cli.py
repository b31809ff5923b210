"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from demandkit import cli
from demandkit.queries.catalogue import all_queries
from demandkit.sources.warehouse import Warehouse
from tests.comparison import row_multiset


def test_list_prints_query_names_and_descriptions(capsys):
    cli.main(["list"])
    assert (
        "disaccumulate_daily            Publish the forecast day by day"
        in capsys.readouterr().out
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"`{name}`" not in documentation] == []


def test_run_accepts_parameters_and_config_and_writes_result(
    spark, monkeypatch, messy_dir, tmp_path
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    config_path = tmp_path / "run.json"
    columns = [["stock", "stock_qty"], ["prices", "price"]]
    config_path.write_text(
        json.dumps({"range_columns": columns, "range_threshold": 1e9})
    )
    cli.main(
        [
            "run",
            "top_tables",
            messy_dir,
            "--set",
            "count=1",
            "--config",
            str(config_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert row_multiset(
        Warehouse(spark, tmp_path)["top_tables_result"], "place", "input_table"
    ) == {(1, "stock"): 1}


def test_unknown_parameter_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "order_forecast", "anywhere", "--set", "grain=M"])
    assert "no parameter grain; it has: level" in capsys.readouterr().err


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "run_checks", "anywhere"])
    assert "needs --output" in capsys.readouterr().err


def test_load_ensure_and_resume_end_to_end(spark, monkeypatch, tmp_path, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "prices.csv").write_text("product_id,price\n1,-1\n2,-2\n")
    (tmp_path / "run.json").write_text(
        json.dumps({"range_columns": [["prices", "price"]], "range_threshold": 0})
    )
    warehouse_dir = str(tmp_path / "store")
    cli.main(["load", str(tmp_path), "--output", warehouse_dir])
    cli.main(["ensure", warehouse_dir])
    cli.main(
        [
            "resume",
            warehouse_dir,
            "--output",
            str(tmp_path / "run"),
            "--config",
            str(tmp_path / "run.json"),
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|prices|price|number|2|" in stdout and "|in_sales|true|0|4|" in stdout
    assert "|val_range|prices|NULL|1|2|" in stdout
