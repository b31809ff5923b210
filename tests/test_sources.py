"""Tests for table reading, schema inference and storage."""

import csv
import datetime as dt
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.execution import delete_checkpoints, get_checkpoint_dir, stash
from demandkit.functions.columns import MissingColumnsError
from demandkit.model import CUSTOMER
from demandkit.operators.checks import CheckError
from demandkit.plans.csv_load import describe_columns, load_csv_folder
from demandkit.plans.loading import describe_tables, ensure_tables, load_typed_table
from demandkit.plans.quality_run import QualityConfig
from demandkit.queries.quality.runs import union_findings
from demandkit.sources import csv_files
from demandkit.sources.csv_files import MalformedCsvError
from demandkit.sources.schemas import REQUIRED_TABLES
from demandkit.sources.typed import apply_schema, parse_hierarchy
from demandkit.sources.versions import (
    KeyedTable,
    MissingTableError,
    PartitionedTable,
    VersionedTable,
    VersionLog,
)
from demandkit.sources.warehouse import Warehouse
from tests.comparison import row_multiset
from tests.messy_warehouse import EDGE_CASE_TEXTS


def test_csv_schema_inference_handles_mixed_line_endings_and_header_case(
    spark, tmp_path
):
    header = "Product_ID,period_dt,loaded_dt,sales_qty,promo_flg,rate,note"
    (tmp_path / "sales.csv").mkdir()
    line = "9007199254740993,7-Mar-24,2024-03-08,3,1,1,7"
    (tmp_path / "sales.csv/a.csv").write_bytes(
        f"{header.upper()}\r\n{line}\r\n".encode()
    )
    (tmp_path / "sales.csv/b.csv").write_bytes(
        f'{header.lower()}\n,,,4,,1e-3,"a, ""b"""\n'.encode()
    )
    (tmp_path / "sales.csv/c.csv").write_bytes(f"{header}\n".encode())
    sales_df = Warehouse(spark, tmp_path).as_stored("sales")
    assert sales_df.dtypes == list(
        zip(
            header.lower().split(","),
            "bigint string date double int double string".split(),
        )
    )
    assert set(row_multiset(sales_df)) == {
        (9007199254740993, "7-Mar-24", dt.date(2024, 3, 8), 3.0, 1, 1.0, "7"),
        (None, None, None, 4.0, None, 0.001, 'a, "b"'),
    }


@pytest.mark.parametrize(
    ("last_line", "types"),
    [
        ("1,2,", "int int string"),
        ("1.5,12345678901,3", "double bigint int"),
        ("n/a,99999999999999999999,", "int decimal(38,0) string"),
        ("many,NA,NULL", "string int double"),
    ],
)
def test_schema_inference_is_independent_of_row_order(
    spark, tmp_path, last_line, types
):
    (tmp_path / "last.csv").write_text("a,b,c\n" + "1,2,\n" * 5000 + last_line)
    (tmp_path / "first.csv").write_text(f"a,b,c\n{last_line}\n" + "1,2,\n" * 5000)
    for name in ("first", "last"):
        assert [
            dtype for _, dtype in Warehouse(spark, tmp_path)[name].dtypes
        ] == types.split()


def test_schema_inference_skips_per_field_scan_for_uniform_csv(
    spark, tmp_path, monkeypatch
):
    original_content_of = csv_files._content_of
    full_scan_guard = F.when(
        F.count("*") >= 5000, F.raise_error("every field was looked at")
    )
    monkeypatch.setattr(
        csv_files,
        "_content_of",
        lambda name: full_scan_guard.otherwise(original_content_of(name)),
    )
    rows = "".join(
        f'{n},{n % 10 - 2.5 if n % 10 else "NA"},"a, b"\r\n' for n in range(5000)
    )
    (tmp_path / "parts.csv").write_text(f"ID,Rate,note\r\n{rows}", newline="")
    assert set(
        row_multiset(
            load_csv_folder(
                Warehouse(spark, tmp_path), Warehouse(spark, tmp_path / "_store")
            )
        )
    ) == {
        ("parts", "id", "number", 5000, 0, 5000, 0, None),
        ("parts", "rate", "number", 5000, 500, 9, 1000, None),
        ("parts", "note", "text", 5000, 0, 1, None, 20000),
    }


@pytest.mark.parametrize(
    ("day", "kind", "passes"), [("7-Mar-24", "string", 1), ("2024-03-07", "date", 2)]
)
def test_single_scan_validates_quoting_and_all_types_except_dates(
    spark, tmp_path, day, kind, passes
):
    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    file_size = (tmp_path / "sales.csv").write_text(
        "id,note,period_dt\n" + f'1,"a, b",{day}\n' * 100_000
    )
    warehouse = Warehouse(spark, tmp_path)
    bytes_before = get_bytes_read()
    assert warehouse.as_stored("sales").dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("period_dt", kind),
    ]
    assert round((get_bytes_read() - bytes_before) / file_size) == passes


@pytest.mark.parametrize("last_line", ["", "\n"])
def test_csv_read_keeps_null_and_duplicate_rows_and_skips_blank_lines(
    spark, tmp_path, last_line
):
    (tmp_path / "sales.csv").write_text(
        f"id,note,period_dt\n1,a,\n1,a,\n,,\n{last_line}"
    )
    sales_df = Warehouse(spark, tmp_path).as_stored("sales")
    assert sales_df.schema == StructType.fromDDL(
        "id bigint, note string, period_dt string"
    )
    assert row_multiset(sales_df) == {(1, "a", None): 2, (None, None, None): 1}


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("broken", "complaint"),
    [("1,2\na,b\n", "header"), ('"a,b\n1,2\n', "parts.csv has a quote")],
)
def test_malformed_header_raises_when_table_is_opened(
    spark, tmp_path, broken, complaint
):
    (tmp_path / "parts.csv").mkdir()
    (tmp_path / "parts.csv/a.csv").write_text("a,b\n" + "1,2\n" * 2000)
    (tmp_path / "parts.csv/b.csv").write_text(broken)
    with pytest.raises(
        (MalformedCsvError, PySparkException, Py4JJavaError), match=complaint
    ):
        Warehouse(spark, tmp_path).as_stored("parts")


@pytest.mark.parametrize(
    ("usual", "last", "kind"),
    [
        ("NA", "1", "int"),
        ("", "NA", "double"),
        ("1", "2147483648", "bigint"),
        ("2147483648", "9223372036854775808", "decimal(38,0)"),
        ("1", '"1.5"', "double"),
        ("1.5", "1d", "string"),
        ("1", "b", "string"),
        ("2024-02-29", "2023-02-29", "string"),
    ],
)
def test_last_row_overrides_type_inferred_from_leading_rows(
    spark, tmp_path, usual, last, kind
):
    # The type mismatches are synthetic test data.
    (tmp_path / "parts.csv").write_text("a,b\n" + f"a,{usual}\n" * 2000 + f"a,{last}\n")
    assert Warehouse(spark, tmp_path)["parts"].dtypes == [("a", "string"), ("b", kind)]


def test_null_markers_do_not_mask_findings_and_are_preserved_in_string_columns(
    spark, tmp_path
):
    (tmp_path / "prices.csv").write_text("price,country\n-5.0,NA\nNA,DE\n-1,FR\n")
    config = QualityConfig(range_columns=[("prices", "price")], range_threshold=0)
    assert row_multiset(
        union_findings(spark, str(tmp_path), config), "price", "country"
    ) == {(-5, "NA"): 1, (-1, "FR"): 1}
    with pytest.raises(CheckError, match="country"):
        union_findings(
            spark, str(tmp_path), replace(config, range_columns=[("prices", "country")])
        )


@pytest.mark.parametrize("field", ['pipe 12"', '"pipe 12"""', '"pipe 12\\""'])
def test_trailing_quote_in_field_does_not_drop_rows(spark, tmp_path, field):
    (tmp_path / "parts.csv").write_text(
        f"id,name,size\n1,{field},5\n2,nut,6\n3,{field},7\n4,bolt,8\n"
    )
    assert row_multiset(Warehouse(spark, tmp_path)["parts"], "name") == {
        ('pipe 12"',): 2,
        ("nut",): 1,
        ("bolt",): 1,
    }


# The malformed rows are synthetic test data.
@pytest.mark.parametrize(
    "rows", ['-1,"open\n-2,b\n-3,c\n', '-1,"open\n-2,b\n-3,"again\n-4,d\n', '-1,"a"b\n']
)
def test_unclosed_or_misplaced_quote_raises_with_table_name(spark, tmp_path, rows):
    (tmp_path / "prices.csv").write_text(f"price,note\n{rows}")
    with pytest.raises(MalformedCsvError, match="prices"):
        Warehouse(spark, tmp_path).tables("prices")


def test_unparseable_date_in_fact_table_raises(spark, tmp_path):
    # The invalid date is synthetic test data.
    (tmp_path / "stock.csv").write_text(
        "product_id,period_dt\n1,7-Mar-24\n2,31-Feb-24\n"
    )
    with pytest.raises(PySparkException, match="period_dt: 31-Feb-24"):
        Warehouse(spark, tmp_path)["stock"].collect()


def test_load_csv_folder_casts_types_and_runs_quality_checks(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        'PRODUCT_ID,PERIOD_DT,SALES_QTY,MODIFIED_DTTM,NOTE\n9007199254740993,7-Mar-24,-2,07MAR2024:02:15:09,"a\r\nb"\n'
        'NA,5999-01-01,nan,tbd,NA\n9007199254740992,2024-03-07,-0.0,,""\n',
        newline="",
    )
    (tmp_path / "stock.csv").write_text("stock_qty\n")
    target = Warehouse(spark, tmp_path / "_store")
    assert set(row_multiset(load_csv_folder(Warehouse(spark, tmp_path), target))) == {
        ("sales", "product_id", "number", 3, 1, 2, 0, None),
        ("sales", "period_dt", "date", 3, 0, 2, None, None),
        ("sales", "sales_qty", "number", 3, 1, 2, 1, None),
        ("sales", "modified_dttm", "timestamp", 3, 2, 1, None, None),
        ("sales", "note", "text", 3, 1, 2, None, 6),
        ("stock", "stock_qty", "number", 0, 0, 0, 0, None),
    }
    assert len(target) == 17 and row_multiset(
        target["data_quality_output"], "input_table", "sales_qty"
    ) == {("sales", -2): 1}


def test_describe_columns_distinguishes_nulls_duplicates_and_near_equal_values(
    spark, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    # The session time zone has a DST gap from 02:00 to 03:00 on 2024-03-31.
    sales_df = spark.sql("""VALUES
        (9007199254740993, -1, DATE '1969-12-31', TIMESTAMP_NTZ '2024-03-31 02:30:00'),
        (9007199254740992, -1, DATE '1969-12-31', TIMESTAMP_NTZ '2024-03-31 03:30:00'),
        (9007199254740992, 0, DATE '9999-12-31', TIMESTAMP_NTZ '2024-03-31 03:30:00.000001'),
        (-1, NULL, NULL, TIMESTAMP_NTZ '0001-01-01 00:00:00'),
        (NULL, NULL, NULL, NULL)""").toDF(
        "product.id", "promo_flg", "period_dt", "modified_dttm"
    )
    assert set(
        row_multiset(describe_columns(Warehouse(spark, tmp_path), {"sales": sales_df}))
    ) == {
        ("sales", "product.id", "number", 5, 1, 3, 1, None),
        ("sales", "promo_flg", "number", 5, 2, 2, 2, None),
        ("sales", "period_dt", "date", 5, 2, 2, None, None),
        ("sales", "modified_dttm", "timestamp", 5, 1, 4, None, None),
    }


def test_header_only_csv_loads_as_empty_typed_table(spark, tmp_path):
    (tmp_path / "stock.csv").write_bytes(
        b"PRODUCT_ID,PERIOD_DT,STOCK_QTY,DELETE_FLG\r\n"
    )
    stock_df = Warehouse(spark, tmp_path)["stock"]
    assert [dtype for _, dtype in stock_df.dtypes] == [
        "bigint",
        "date",
        "double",
        "int",
    ] and stock_df.isEmpty()


def test_multiline_fields_are_preserved_and_other_files_remain_splittable(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv/with breaks.csv").write_bytes(
        b'id,note\r\n1,"two\nlines"\r\n2,one\r\n'
    )
    (tmp_path / "notes.csv/plain.csv").write_text("id,note\n" + '3,"a, b"\n' * 1000)
    notes_df = Warehouse(spark, tmp_path)["notes"]
    assert row_multiset(notes_df) == {
        (1, "two\nlines"): 1,
        (2, "one"): 1,
        (3, "a, b"): 1000,
    }
    assert (
        len(row_multiset(notes_df.filter("id = 3").select(F.spark_partition_id()))) > 3
    )


def test_warehouse_discovers_tables_written_directly_by_spark(spark, table, tmp_path):
    row = 1, 'a "quoted", two-line\nnote \\ end', 2
    input_df = table("product_id bigint, note string, part int", row)
    input_df.write.csv(f"{tmp_path}/as_csv", header=True)
    input_df.write.partitionBy("part").parquet(f"{tmp_path}/in_sales")
    (tmp_path / "notes").mkdir()
    warehouse = Warehouse(spark, tmp_path)
    assert {name: row_multiset(df) for name, df in warehouse.items()} == dict.fromkeys(
        ["as_csv", "in_sales"], {row: 1}
    )
    assert ensure_tables(warehouse, {"in_sales": REQUIRED_TABLES["in_sales"]}) == {
        "in_sales": True
    }


def test_row_with_extra_fields_fails_load(spark, tmp_path):
    # The malformed row is synthetic test data.
    (tmp_path / "sales.csv").write_text("product_id,sales_qty\n1,2\n2,3,5\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        Warehouse(spark, tmp_path).tables("sales")


def test_input_table_cannot_be_overwritten(spark, sample_dir):
    with pytest.raises(FileExistsError, match="promos"):
        Warehouse(spark, sample_dir).target("promos")


def test_missing_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="Table sell_in not found"):
        Warehouse(spark, tmp_path).tables("sell_in")


def test_csv_export_round_trips(spark, table, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if text] + [
        '"',
        "\r",
        "\n",
        " ",
        "\\",
        '\\"',
        "null",
        "end\r",
        None,
    ]
    texts += [
        '""',
        '"quoted"',
        "\t",
        "\r\n",
        "\n\r",
        "\ufeffmark",
        "a\u2028b\x85c",
        "nul\x00byte",
        "long " * 20_000,
    ]
    edge_case_values = (
        2**63 - 1,
        0.1 + 0.2,
        dt.date(5999, 1, 1),
        dt.datetime(1960, 1, 1, 0, 0, 1, 5),
    )
    rows = [(text, *edge_case_values, text) for text in texts]
    df = table(
        "first string, id bigint, value double, day date, moment timestamp_ntz, last string",
        *rows,
    )
    assert row_multiset(
        VersionedTable(spark, tmp_path).publish(df.coalesce(1), "csv")
    ) == row_multiset(df)
    with next(tmp_path.rglob("*.csv")).open(newline="", encoding="utf-8") as csv_file:
        assert [record["first"] or None for record in csv.DictReader(csv_file)] == texts


def test_typed_load_matches_columns_by_name_and_quarantines_raw_invalid_rows(
    spark, table, tmp_path
):
    # The invalid values are synthetic test data.
    rows = [("7-Mar-24", "1.5", 1.0), (" ", None, 2.0), ("tbd", "many", 3.5)]
    raw_df = table("END_DT string, Qty string, id double", *rows)
    schema = "id bigint, qty double, end_dt date"
    result = load_typed_table(raw_df, schema, Warehouse(spark, tmp_path), "plans")
    assert set(row_multiset(result.table)) == {
        (1, 1.5, dt.date(2024, 3, 7)),
        (2, None, None),
    }
    assert set(row_multiset(result.quarantine)) == {
        ("tbd", "many", 3.5, "id,qty,end_dt")
    }
    with pytest.raises(MissingColumnsError, match="qty"):
        apply_schema(raw_df.drop("qty"), schema)


def test_parse_hierarchy_corrects_dimension_prefix_of_level_columns(spark, sample_dir):
    hierarchy_df = parse_hierarchy(
        Warehouse(spark, sample_dir)["customer_dim"], CUSTOMER
    )
    level_columns = {
        f"customer_lvl_{attribute}{level}"
        for attribute in ("id", "nm", "desc")
        for level in range(1, 6)
    }
    assert level_columns < set(hierarchy_df.columns)
    assert not [name for name in hierarchy_df.columns if name.startswith("location")]


def test_ensure_tables_creates_only_missing_tables(spark, table, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish({"in_stock": table("own_column int", (1,))})
    warehouse.target("in_sales").stage(table("never_committed int", (1,)))

    existed = ensure_tables(warehouse)
    assert len(existed) == 16 and [name for name in existed if existed[name]] == [
        "in_stock"
    ]
    summary_df = describe_tables(
        warehouse,
        {name: existed[name] for name in ("in_stock", "in_sales", "in_sell_in")},
    )
    assert set(row_multiset(summary_df)) == {
        ("in_stock", True, 1, 1),
        ("in_sales", False, 0, 4),
        ("in_sell_in", False, 0, 14),
    }
    life_columns = pq.read_table(
        warehouse.target("in_location_life").location()
    ).column_names
    assert (
        life_columns[:2] == ["location_id", "product_lvl_id"]
        and "location_successor_id" in life_columns
    )

    files = sorted(tmp_path.rglob("*"))
    assert (
        ensure_tables(warehouse) == dict.fromkeys(REQUIRED_TABLES, True)
        and sorted(tmp_path.rglob("*")) == files
    )


def test_publish_overwrites_on_rerun_and_keeps_previous_version_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    target = VersionedTable(spark, path)
    target.publish(spark.range(3))
    with pytest.raises(PySparkException):
        target.publish(
            spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull())
        )
    assert (
        target.read().count() == pq.read_table(path).num_rows == 3
        and target.superseded() == []
    )
    assert (
        target.publish(spark.range(5)).count() == 5
        and Path(target.superseded()[0]).name == "v000001"
    )
    assert spark.read.parquet(path).count() == pq.read_table(path).num_rows == 5


def test_crash_between_commit_renames_causes_no_data_loss(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish({"numbers": spark.range(3)})
    (tmp_path / "numbers").rename(tmp_path / "_versions/numbers/v000001")
    assert warehouse["numbers"].count() == 3
    warehouse.publish({"numbers": spark.range(4)})
    assert pq.read_table(tmp_path / "numbers").num_rows == 4


def test_upserts_clean_up_old_versions_but_retain_those_from_other_runs(
    spark, table, tmp_path, monkeypatch
):
    target = KeyedTable(spark, tmp_path, max_layers=3)
    for step in range(20):
        target.upsert(table("key int, step int", (step % 2, step)), ["key"])
        if step == 0:
            monkeypatch.setattr("demandkit.sources.versions._own_commits", {})
    assert dict(target.read().collect()) == {0: 18, 1: 19}
    assert len(list(tmp_path.iterdir())) <= 7 and (tmp_path / "v000001").exists()


def test_delete_checkpoints_ignores_non_checkpoint_data(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "own"))
    parquet_df = spark.read.parquet(str(tmp_path / "own"))
    checkpoint_df = stash(spark.range(2))
    checkpoint_dir = Path(urlparse(checkpoint_df.inputFiles()[0]).path).parent
    delete_checkpoints(parquet_df, checkpoint_df)
    assert parquet_df.count() == 2 and not checkpoint_dir.exists()


def test_partitions_are_overwritten_independently(spark, table, tmp_path):
    target = PartitionedTable(spark, tmp_path)
    schema = "value int, part string"
    target.replace(table(schema, (1, "a"), (2, "b"), (3, "c")), "part")
    target.replace(table(schema, (4, "b")), "part")
    target.replace(table(schema, (5, "b")), "part", also_clear=["c"])
    assert set(row_multiset(target.read())) == {(1,), (5,)} and set(
        row_multiset(target.read(["a", "c"]))
    ) == {(1,)}
    assert [
        Path(folder).name for folder in VersionLog(spark, tmp_path).superseded()
    ] == ["v000002"]


@pytest.mark.parametrize("bulk", [2, 50_000])
def test_compaction_preserves_upserts_and_deletes_without_rewriting_large_base(
    spark, table, tmp_path, bulk
):
    target, expected = KeyedTable(spark, tmp_path, max_layers=3), {0: -1, 1: -1}
    target.upsert(spark.range(bulk).selectExpr("int(id) AS key", "-1 AS step"), ["key"])
    for step, (key, is_live) in enumerate(
        [(0, False), (None, True), (1, False), (None, True), (1, True)]
    ):
        target.upsert(
            table(
                f"key int, step int, {KeyedTable.LIVE} boolean", (key, step, is_live)
            ),
            ["key"],
        )
        expected = {k: v for k, v in expected.items() if k != key} | (
            {key: step} if is_live else {}
        )
        assert (
            dict(target.read().filter("key IS NULL OR key < 2").collect()) == expected
        )
    assert ("v000001" in VersionLog(spark, tmp_path).current().notes["layers"]) == (
        bulk > 2
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session({}))
