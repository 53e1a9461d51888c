"""Costing analyses: what drives a product's material cost, and how the
prices paid for materials compare with their standard unit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.tables import Tables


def bom_cost_breakdown(t: Tables) -> DataFrame:
    """One row per bom line whose product and material exist: the line's
    cost per unit of product (quantity_required x unit_cost), its share of
    the product's unrounded unit material cost (NULL when that is 0), and
    its rank among the product's lines by cost, highest first.

    The product totals and the ranks both come from windows over one
    product's lines, which a bill of materials keeps short.
    """
    lines = (
        t.bom.join(t.products.select("product_id", "product_name"), "product_id")
        .join(t.materials.select("material_id", "material_name", "unit_cost"), "material_id")
        .withColumn("line_cost", (F.col("quantity_required") * F.col("unit_cost")).cast("decimal(21,4)"))
    )
    of_product = Window.partitionBy("product_id")
    by_cost = of_product.orderBy(F.desc("line_cost"))
    return (
        lines.withColumn("_total", F.sum("line_cost").over(of_product))
        .select(
            "product_id",
            "product_name",
            "material_id",
            "material_name",
            "quantity_required",
            "unit_cost",
            "line_cost",
            F.when(F.col("_total") != 0, (F.col("line_cost") / F.col("_total")).cast("double")).alias("cost_share"),
            F.rank().over(by_cost).cast("int").alias("cost_rank"),
        )
    )


def purchase_unit_price_by_month(t: Tables) -> DataFrame:
    """Per material and month of purchase date: purchase rows, units, spend,
    the average price paid per unit (spend / units as a double, NULL when
    units are 0) and its gap to the material's current unit cost.  Purchases of unknown
    materials drop out; corrected re-sends count as rows."""
    monthly = (
        t.purchases.withColumn("month", F.trunc("purchase_date", "month"))
        .groupBy("material_id", "month")
        .agg(
            F.count(F.lit(1)).alias("purchase_rows"),
            F.sum("quantity").alias("units"),
            F.sum("total_cost").cast("decimal(38,2)").alias("spend"),
        )
    )
    paid = F.when(F.col("units") != 0, F.col("spend").cast("double") / F.col("units").cast("double"))
    return monthly.join(t.materials.select("material_id", "material_name", "unit_cost"), "material_id").select(
        "material_id",
        "material_name",
        "month",
        "purchase_rows",
        "units",
        "spend",
        paid.alias("avg_unit_price"),
        "unit_cost",
        (paid - F.col("unit_cost").cast("double")).alias("price_gap"),
    )
