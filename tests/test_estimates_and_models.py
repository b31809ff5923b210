"""Tests that compare estimates with exact results and evaluate models on held-out data."""

import datetime as dt
import math
import random

import pytest

from demandkit.model import LEAF_IDS, SALES_MEASURES
from demandkit.operators.anomalies import rank_anomalies, score_sales
from demandkit.operators.limits import fit_upper_limits, with_upper_limit
from demandkit.operators.profiles import (
    approximate_missing_shares,
    approximate_orphan_keys,
)
from demandkit.queries.catalogue import equivalent_sql, expand_sql
from demandkit.queries.profiling import estimates, models
from demandkit.sources import schemas
from demandkit.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, row_multiset, open_duckdb


@pytest.fixture(params=["messy_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_key_counts_are_within_two_percent(spark, data_dir):
    connection = open_duckdb(data_dir)
    rows = estimates.approx_key_counts(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        keys = ", ".join(
            "period_dt" if part == "date" else f"{part}_id"
            for part in row.grain.split("_")
        )
        exact_sql = (
            f"SELECT count(*), count(DISTINCT row({keys})) FROM {row.input_table}"
        )
        [(row_count, distinct_count)] = connection.sql(exact_sql).fetchall()
        assert (row.row_count, row.approx_keys) == (
            row_count,
            pytest.approx(distinct_count, rel=0.02),
        )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    connection = open_duckdb(data_dir)
    rows = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 25
    for table, column, percentile, count, estimate in rows:
        values = connection.sql(
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        ).fetchnumpy()[column]
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_missing_percentages_are_exact_for_small_tables(spark, data_dir):
    exact_sql = expand_sql(
        """SELECT input_table, avg(missing::INT) * 100 AS approx_missing_pct, approx_missing_pct > 2 AS over_threshold
        FROM ${compared_days} GROUP BY 1"""
    )
    assert_matches_sql(
        estimates.approx_missing_share(spark, data_dir), exact_sql, data_dir
    )


def test_missing_percentages_for_large_imbalanced_and_empty_tables(spark):
    id_ranges = {
        "large": (0, 400_000),
        "shifted": (40_000, 440_000),
        "tiny": (-3, 7),
        "empty": (0, 0),
    }
    id_ranges |= {"hundredth": (-400, 3600)}
    columns = "id", "DATE '2024-01-01' AS period_dt"
    tables = {
        name: spark.range(*id_range).selectExpr(*columns)
        for name, id_range in id_ranges.items()
    }
    missing_pct = dict(
        approximate_missing_shares(tables, ["id"], 2).drop("over_threshold").collect()
    )
    assert missing_pct["large && shifted"] == pytest.approx(10, abs=0.5)
    assert (
        missing_pct["hundredth && large"],
        missing_pct["large && hundredth"],
    ) == pytest.approx((10, 99.1), abs=0.5)
    assert (
        missing_pct["tiny && large"],
        missing_pct["empty && large"],
        missing_pct["tiny && empty"],
    ) == (30, 0, 100)


def test_approximate_orphan_keys_match_exact_result(spark, data_dir):
    assert_matches_sql(
        estimates.approx_orphan_screen(spark, data_dir),
        equivalent_sql("orphan_keys"),
        data_dir,
    )


def test_mismatched_key_types_produce_no_false_orphans(table):
    assert row_multiset(
        approximate_orphan_keys(
            table("id int", (1,), (2,)), table("id bigint", (1,)), ["id"]
        )
    ) == {(2,): 1}


def test_learned_limits_outperform_global_limit_on_held_out_rows(
    spark, larger_sample_dir, tmp_path
):
    connection = open_duckdb(larger_sample_dir)
    connection.register(
        "limits",
        models.learned_range_limits(spark, larger_sample_dir, str(tmp_path)).toArrow(),
    )
    connection.sql(
        """CREATE VIEW judged AS SELECT *, period_dt >= DATE '2024-04-01' AS later
        FROM sell_out LEFT JOIN limits USING (product_id)
        WHERE order_qty > 0 AND product_id IS NOT NULL AND period_dt IS NOT NULL"""
    )
    mismatches_sql = """SELECT product_id FROM judged GROUP BY product_id, train_rows, later_rows, flagged_rows
        HAVING (count_if(NOT later), count_if(later), count_if(later AND order_qty > upper_limit))
            IS DISTINCT FROM (train_rows, later_rows, flagged_rows) OR (min(upper_limit) > 0) IS NOT TRUE"""
    assert connection.sql(mismatches_sql).fetchall() == []

    connection.sql(
        "CREATE MACRO loss(excess) AS greatest(0.99 * excess, -0.01 * excess)"
    )
    [(flagged_rate, model_loss, baseline_loss)] = connection.sql(
        """SELECT avg((order_qty > upper_limit)::INT), avg(loss(order_qty - upper_limit)), avg(loss(order_qty - common))
        FROM judged, (SELECT quantile_cont(order_qty, 0.99) AS common FROM judged WHERE NOT later) WHERE later"""
    ).fetchall()
    assert 0.003 < flagged_rate < 0.03 and model_loss < 0.8 * baseline_loss
    assert "order_qty_limits" in Warehouse(spark, tmp_path)


@pytest.mark.parametrize(
    ("history", "expected"), [([], None), ([(1, 4.0, 1)], pytest.approx(4, rel=0.02))]
)
def test_limits_with_empty_or_single_row_history(table, history, expected):
    limits = fit_upper_limits(
        table("id bigint, value double, rows bigint", *history), "id"
    )
    assert dict(
        with_upper_limit(table("id bigint", (1,), (2,)), limits, "id").collect()
    ) == {1: expected, 2: expected}


def test_detects_injected_anomalies_and_ignores_explained_or_corrected_spikes(table):
    rng = random.Random(5)
    start_date = dt.date(2024, 1, 1)
    # Synthetic data-entry errors: quantity multipliers keyed by (product, day offset).
    injected_errors = {(0, 5): 100, (7, 40): 10, (19, 55): 0.02, (12, 22): 0.1}
    sales, stock = [], []
    for product in range(20):
        for offset in range(60):
            day = start_date + dt.timedelta(offset)
            is_stockout = offset == 30 + product
            factor = (
                (5 if 20 <= offset < 25 else 1)
                * (2 if day.weekday() == 5 else 1)
                * (0.2 if is_stockout else 1)
            )
            noise = math.exp(rng.gauss(0, 0.1))
            quantity = (
                100
                * (product + 1)
                * factor
                * noise
                * injected_errors.get((product, offset), 1)
            )
            sales.append(
                (product, 1, 1, 1, day, None, 0, *[quantity] * len(SALES_MEASURES))
            )
            stock.append((product, 1, day, 0.0 if is_stockout else 9.0, None, 0))
            if (product, offset) == (3, 10):
                # Another synthetic data-entry error, corrected by a later version of the row.
                sales[-1] = (*sales[-1][:5], dt.datetime(2024, 6, 1), *sales[-1][6:])
                sales.append(
                    (
                        product,
                        1,
                        1,
                        1,
                        day,
                        None,
                        0,
                        *[100 * quantity] * len(SALES_MEASURES),
                    )
                )
    promos = [
        (
            1,
            product,
            1,
            1,
            1,
            start_date + dt.timedelta(20),
            start_date + dt.timedelta(24),
        )
        for product in range(20)
    ]

    schema = [f"{name} bigint" for name in LEAF_IDS] + [
        "period_dt date",
        "modified_dttm timestamp",
        "delete_flg int",
    ]
    schema += [f"{name} double" for name in SALES_MEASURES]
    scored_df = score_sales(
        table(", ".join(schema), *sales),
        table(schemas.STOCK, *stock),
        table(schemas.PROMOS, *promos),
    )
    ranked = sorted(rank_anomalies(scored_df).collect())
    detected = {
        (row.product_id, (row.period_dt - start_date).days): row.direction
        for row in ranked
    }
    assert detected == {
        key: "spike" if factor > 1 else "drop"
        for key, factor in injected_errors.items()
    }
    assert (ranked[0].place, ranked[0].product_id, ranked[0].expected_qty) == (
        1,
        0,
        pytest.approx(200, rel=0.15),
    )


def test_anomaly_scoring_handles_messy_tables(spark, messy_dir):
    ranked = sorted(
        models.sell_out_anomaly_scores(spark, messy_dir, min_score=0).collect()
    )
    latest_records_sql = f"""FROM sell_out QUALIFY 1 = row_number() OVER (
        PARTITION BY {", ".join(LEAF_IDS)}, period_dt
        ORDER BY modified_dttm DESC, delete_flg IS DISTINCT FROM 1, shipments_qty DESC, shipments_amount DESC,
            least({", ".join(SALES_MEASURES)}) DESC)"""
    valid_count_sql = f"""SELECT count(*) FROM ({latest_records_sql})
        WHERE least({", ".join(SALES_MEASURES)}) >= 0 AND delete_flg IS DISTINCT FROM 1
        AND list_count([{", ".join(LEAF_IDS)}]) = 4 AND period_dt IS NOT NULL AND shipments_qty IS NOT NULL"""
    [(expected_count,)] = open_duckdb(messy_dir).sql(valid_count_sql).fetchall()
    assert [row.place for row in ranked] == list(range(1, expected_count + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(math.isfinite(row.score) and row.expected_qty >= 0 for row in ranked)
