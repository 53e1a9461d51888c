"""Stock of busy items may outgrow the int that it is declared as."""

import datetime as dt

import pytest

from millrace import jobs
from millrace.operators.sql import reference_sql
from millrace.schema import ALL_SCHEMAS
from tests.edge_tables import edge_tables
from tests.rows import assert_same_rows, duckdb_over, spark_rows

HUGE = 2_000_000_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables in which two orders complete for more desks than an int holds."""
    root = str(tmp_path_factory.mktemp("large"))
    at = [dt.datetime(2026, month, 5) for month in (3, 4, 5)]
    t = edge_tables(spark)
    orders = [(n, 1, 1, HUGE, dt.date(2026, 3, 2), "Pending") for n in (1, 2)]
    feeds = {
        "production_orders": orders,
        "status_events": [(1, at[0], 1, "Completed"), (2, at[1], 2, "Completed")],
        "purchase_requests": [(1, at[2], "1", "1", "5", "60.00")],
        "stock_adjustments": [],
        "stock_readings": [(1, at[2], 7), (2, at[2], 2), (3, at[0] - dt.timedelta(1), 10)],
        "id_requests": [(1, at[0], "complete_order", "1"), (2, at[1], "complete_order", "2")],
    }
    frames = dict(t.items()) | {n: spark.createDataFrame(rows, ALL_SCHEMAS[n]) for n, rows in feeds.items()}
    for name, df in frames.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_ledger(spark, folder):
    ledger = {(r.source, r.source_seq, r.item_type, r.item_id): r.balance_after for r in jobs.stock_movement_ledger(spark, folder).collect()}
    assert ledger["completion", 2, "product", 1] == 10 + 2 * HUGE
    assert ledger["purchase", 1, "material", 1] == 105 - 4 * HUGE


def test_streamed_stock(spark, folder, tmp_path):
    found = {(r.item_type, r.item_id): r.stock_quantity for r in jobs.stream_stock_levels(spark, folder, str(tmp_path / "levels")).collect()}
    assert found["material", 1] == 105 - 4 * HUGE and found["product", 1] == 10 + 2 * HUGE
    jobs.stream_completion_requests(spark, folder, str(tmp_path / "requests"))
    materials = spark.read.parquet(str(tmp_path / "requests/tables/*/materials.parquet"))
    assert {r.material_id: r.stock_quantity for r in materials.collect()}[1] == 100 - 4 * HUGE


def test_stock_stays_an_int_where_it_fits(spark, sf0001):
    for job, column in (
        (jobs.post_status_events, "stock_quantity"),
        (jobs.stock_movement_ledger, "balance_after"),
        (jobs.month_end_stock, "stock_quantity"),
        (jobs.stock_reconciliation, "expected_stock"),
    ):
        assert dict(job(spark, sf0001).dtypes)[column] == "int"


def test_posted_stock(spark, folder, tmp_path):
    found = {(r.item_type, r.item_id): r.stock_quantity for r in jobs.post_status_events(spark, folder).collect()}
    assert found["product", 1] == 10 + 2 * HUGE
    assert found["material", 1] == 100 - 4 * HUGE
    assert found["material", 2] == 2
    jobs.complete_orders_from_requests(spark, folder, str(tmp_path / "done"))
    materials = spark.read.parquet(str(tmp_path / "done/materials.parquet"))
    assert {r.material_id: r.stock_quantity for r in materials.collect()}[1] == 100 - 4 * HUGE


def test_posted_stock_matches_reference_sql(spark, folder):
    expected = duckdb_over(folder).execute(reference_sql("post_status_events")).fetchall()
    assert_same_rows(spark_rows(jobs.post_status_events(spark, folder)), expected, context="post_status_events")


def test_month_ends(spark, folder):
    months = {(r.month.month, r.item_type, r.item_id): r.stock_quantity for r in jobs.month_end_stock(spark, folder).collect()}
    assert [months[m, "material", 1] for m in (3, 4, 5)] == [100 - 2 * HUGE, 100 - 4 * HUGE, 105 - 4 * HUGE]


def test_reconciliation(spark, folder):
    compared = {r.material_id: r for r in jobs.stock_reconciliation(spark, folder).collect()}
    assert compared[1].expected_stock == 105 - 4 * HUGE and compared[1].difference == 7 - compared[1].expected_stock


def test_traced_lots(spark, folder):
    traced = jobs.trace_material_lots(spark, folder).filter("material_id = 1")
    assert sum(r.quantity for r in traced.collect()) == 4 * HUGE
