"""Physical plans: no cartesian products or Python in report plans, filters
and column pruning reach the Parquet scan."""

import pytest

from millrace import jobs
from millrace.operators import maintenance, production_report, quality
from millrace.tables import read_tables

REPORTS = [
    "material_usage",
    "supplier_deliveries",
    "production_status",
    "material_inventory",
    "purchase_history",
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
    "production_report_ci",
    "daily_production_history",
    "check_columns",
    "check_primary_keys",
    "check_foreign_keys",
    "cost_lookup_from_requests",
    "bom_cost_breakdown",
    "purchase_unit_price_by_month",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plan has {bad}"


@pytest.mark.parametrize("name", ["report_daily", "report_weekly", "report_monthly"])
def test_period_reports_stay_in_the_jvm(spark, sf0001, name):
    """Jobs return these reports read back, so the plan is that of the operator."""
    plan = plan_text(getattr(production_report, name)(read_tables(spark, sf0001), jobs.DEFAULT_AS_OF).production)
    assert "HashAggregate" in plan and "production_orders.parquet" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert bad not in plan


def scans(df, table) -> int:
    """How often a plan reads a table."""
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan_text(df).splitlines())


def test_foreign_keys_are_checked_in_one_scan_a_table(spark, sf0001):
    found = quality.check_foreign_keys(read_tables(spark, sf0001))
    assert [scans(found, name) for name in ("purchases", "production_orders", "bom", "materials")] == [1, 1, 1, 1]


def test_deletes_read_the_refusing_table_once(spark, sf0001):
    t = read_tables(spark, sf0001)
    new, outcomes = maintenance.delete_suppliers(t, t.suppliers.select("supplier_id"))
    assert not any(scans(df, "purchases") for df in (outcomes, new.suppliers, new.materials))
    new, outcomes = maintenance.delete_products(t, t.products.select("product_id"))
    assert not any(scans(df, "production_orders") for df in (outcomes, new.products, new.bom))


def test_date_range_reaches_the_scan(spark, sf0001):
    plan = plan_text(production_report.report_monthly(read_tables(spark, sf0001), jobs.DEFAULT_AS_OF).production)
    assert "GreaterThanOrEqual(start_date" in plan and "LessThanOrEqual(start_date" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.material_usage(spark, sf0001))
    orders_scan = [line for line in plan.splitlines() if "production_orders" in line and "ReadSchema" in line]
    assert orders_scan
    assert all("start_date" not in line and "plant_id" not in line for line in orders_scan)
    products_plan = plan_text(production_report.report_daily(read_tables(spark, sf0001), jobs.DEFAULT_AS_OF).production)
    assert "description" not in products_plan
