"""Every report equals its reference SQL, run on DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from millrace import jobs
from millrace.operators import reports
from millrace.operators.production_report import daily_production_history, production_report
from millrace.operators.sql import reference_sql
from tests.edge_tables import edge_tables
from tests.rows import assert_same_rows, duckdb_over, spark_rows

PLAIN_REPORTS = [
    "material_inventory",
    "explode_bom",
    "product_material_cost",
    "product_margin",
    "inventory_valuation",
    "material_shortfall",
    "purchase_vs_consumption",
    "purchase_price_variance",
    "material_where_used",
    "purchase_spend_by_supplier_month",
    "plant_monthly_output",
    "order_cycle_times",
    "bom_cost_breakdown",
    "purchase_unit_price_by_month",
    "order_readiness",
    "supplier_lead_times",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), request.param)
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_report_matches_reference_sql(spark, data, name):
    root, con = data
    actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = con.execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected, context=name)


def test_reports_of_the_edge_tables(spark):
    """Rows worked out by hand."""
    t = edge_tables(spark)

    def rows(df, *cols):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    # Active: order 1 (10 desks), 2 (3 lamps), 4 (2 desks without bom lines) and 5 (4 desks).
    # Glue has no supplier and is left out.
    assert rows(reports.material_usage(t), "material_id", "total_consumed", "total_material_cost") == [
        (1, D("31.00"), D("372.00")),
        (2, D("1.50"), D("3.375")),
    ]
    assert rows(reports.supplier_deliveries(t), "supplier_id", "materials_supplied", "total_units_delivered") == [
        (1, 1, D("31.00")),
        (2, 1, D("1.50")),
    ]
    # Orders 5 and 7 name no plant or no product.
    assert rows(reports.production_status(t), "order_id", "product_name", "plant_name")[:3] == [
        (1, "Desk", "North"),
        (2, "Lamp", "North"),
        (3, "Lamp", "South"),
    ]
    assert rows(reports.purchase_history(t), "purchase_id", "supplier_name", "material_name") == [(1, "Cedar", "Board")]
    # Both products called Desk form one group; 10 * 100 + 2 * 120 = 1240.
    report = production_report(t, dt.date(2026, 3, 1), dt.date(2026, 3, 4))
    assert [tuple(r) for r in report.collect()] == [
        ("Desk", "North", "Completed", 2, 12, D("1240.00")),
        ("Lamp", "North", "In Progress", 1, 3, D("120.00")),
        ("Lamp", "South", "Pending", 1, 5, D("200.00")),
    ]
    # Every day that has orders, by its own.
    history = sorted(tuple(r) for r in daily_production_history(t).collect())
    assert history == [
        (dt.date(2026, 3, 1), "Desk", "North", "Completed", 1, 2, D("240.00")),
        (dt.date(2026, 3, 2), "Desk", "North", "Completed", 1, 10, D("1000.00")),
        (dt.date(2026, 3, 4), "Lamp", "North", "In Progress", 1, 3, D("120.00")),
        (dt.date(2026, 3, 4), "Lamp", "South", "Pending", 1, 5, D("200.00")),
        (dt.date(2026, 3, 5), "Desk", "South", None, 1, 1, D("100.00")),
    ]


@pytest.mark.parametrize("name", ["report_daily", "report_weekly", "report_monthly", "report_custom"])
def test_period_reports_end_with_the_stock_summary(spark, sf0001, scratch, name):
    df = getattr(jobs, name)(spark, sf0001, destination=f"{scratch}/{name}")
    keys = [(r[0], r[1], r[2] is None, r[2] or "") for r in df.collect()]
    assert keys == sorted(keys)
    stock = spark.read.parquet(f"{scratch}/{name}/stock_summary")
    assert stock.count() == spark.read.parquet(f"{sf0001}/products.parquet").count()


def test_reversed_custom_range_is_empty(spark, sf0001):
    assert jobs.report_custom(spark, sf0001, "2025-03-31", "2025-01-01").count() == 0


@pytest.mark.parametrize("bad", ["2025-02-30", "2025/01/01", "25-1-1", "", "2025-01-001"])
def test_custom_report_refuses_bad_dates(spark, sf0001, bad):
    with pytest.raises(ValueError):
        jobs.report_custom(spark, sf0001, bad, "2025-03-31")
