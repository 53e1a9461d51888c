"""Make the tables, views and routines usable from ``spark.sql``.

Registers the seven tables and five views as temporary views, the unit
material cost as a SQL scalar function and the date-range production report
as a SQL table function.  The views are the DataFrames of the Python
reports, so SQL and DataFrame users get the same rows from the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import reports
from millrace.operators.production_report import daily_production_history
from millrace.tables import Tables

VIEWS = {
    "production_status": reports.production_status,
    "material_usage": reports.material_usage,
    "supplier_deliveries": reports.supplier_deliveries,
    "material_inventory": reports.material_inventory,
    "purchase_history": reports.purchase_history,
}

# The functions look their answers up in these views.
LOOKUPS = {
    "unit_material_cost": reports.product_material_cost,
    "daily_production": daily_production_history,
}

# 0.00 for a product without bom lines or an unknown id.
COST_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_material_cost(id BIGINT) RETURNS DECIMAL(10,2)
RETURN CAST(coalesce((SELECT max(material_cost) FROM unit_material_cost WHERE product_id = id), 0) AS DECIMAL(10,2))
"""

# The daily reports of a range of start dates, both ends included, summed up.
REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION production_report(first_day DATE, last_day DATE)
RETURNS TABLE (
    product_name STRING, plant_name STRING, status STRING, total_orders BIGINT,
    total_units_produced BIGINT, total_production_value DECIMAL(38,2))
RETURN FROM daily_production
|> WHERE report_date >= first_day AND report_date <= last_day
|> AGGREGATE sum(total_orders) AS orders, sum(total_units_produced) AS units,
             CAST(sum(total_production_value) AS DECIMAL(38,2)) AS value
   GROUP BY product_name, plant_name, status
"""


def register_sql(spark: SparkSession, t: Tables) -> DataFrame:
    """Register every object and list them as ``(object_name, kind)``."""
    registered = []
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        registered.append((name, "table"))
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
        registered.append((name, "view"))
    for name, build in LOOKUPS.items():
        build(t).createOrReplaceTempView(name)
    spark.sql(COST_FUNCTION)
    registered.append(("calculate_material_cost", "function"))
    spark.sql(REPORT_FUNCTION)
    registered.append(("production_report", "table_function"))
    return spark.createDataFrame(registered, "object_name string, kind string")
