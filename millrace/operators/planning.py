"""What stock and suppliers allow: which open orders can start, and how often
materials are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import is_open_status
from millrace.operators.orders import orders_where
from millrace.tables import Tables


def order_readiness(t: Tables) -> DataFrame:
    """Whether current stock can supply each open order when orders take their
    materials by start date, then id, and in full even if stock falls short.

    A line of an order is short when it needs something and all needs up to it
    exceed the stock.  Orders without lines are neither ready nor not.

    Most products may need the same material.  So needs are summed per material
    and day first, and the running sum within a day starts from the days before:
    a task handles one day of a material at a time.
    """
    orders = orders_where(t.production_orders, is_open_status("status"), "product_id", "quantity", "start_date")
    need = F.col("quantity_required") * F.col("quantity")
    # Orders of a product that start on the same day need the same materials.
    units = orders.groupBy("product_id", "start_date").agg(F.sum("quantity").alias("quantity"))
    days = units.join(t.bom, "product_id").groupBy("material_id", "start_date").agg(F.sum(need).alias("_day"))
    earlier = Window.partitionBy("material_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("material_id", "start_date", F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_before"))
    lines = (
        orders.join(t.bom, "product_id")
        .join(t.materials.select("material_id", "stock_quantity"), "material_id")
        .select("order_id", "material_id", "start_date", "stock_quantity", need.alias("need"))
    )
    same_day = Window.partitionBy("material_id", "start_date").orderBy("order_id")
    taken = F.col("_before") + F.sum("need").over(same_day)
    short = (F.col("need") > 0) & (taken > F.col("stock_quantity"))
    per_order = (
        lines.join(before, ["material_id", "start_date"])
        .select("order_id", short.alias("short"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("material_lines"), F.count_if("short").alias("short_lines"))
    )
    none = F.lit(0).cast("bigint")
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        "product_id",
        "start_date",
        F.coalesce("material_lines", none).alias("material_lines"),
        F.coalesce("short_lines", none).alias("short_lines"),
        (F.col("short_lines") == 0).alias("ready"),
    )


def supplier_lead_times(t: Tables) -> DataFrame:
    """Per supplier and material bought on two days or more: the days between
    one purchase day and the next.

    Several purchases on a day count as one.  A group has a row per day at most,
    so its exact median is found in one task."""
    days = t.purchases.select("supplier_id", "material_id", "purchase_date").distinct()
    previous = F.lag("purchase_date").over(Window.partitionBy("supplier_id", "material_id").orderBy("purchase_date"))
    gap = F.col("gap_days")
    rhythm = (
        days.withColumn("gap_days", F.datediff("purchase_date", previous))
        .groupBy("supplier_id", "material_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
            F.min(gap).alias("min_gap_days"),
            F.avg(gap).alias("avg_gap_days"),
            F.median(gap).alias("median_gap_days"),
            F.max(gap).alias("max_gap_days"),
        )
        .filter(F.col("purchase_days") > 1)
    )
    return (
        rhythm.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .join(t.materials.select("material_id", "material_name"), "material_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "material_id",
            "material_name",
            "purchase_days",
            "first_purchase_date",
            "last_purchase_date",
            "min_gap_days",
            "avg_gap_days",
            "median_gap_days",
            "max_gap_days",
        )
    )
