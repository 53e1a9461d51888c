"""Shared views of the order and bill-of-materials tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import is_active_status


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Production orders with exact re-sent copies counted once.

    Rows that share an order_id are copies of one another, so the distinct
    rows are the distinct values of ``order_id`` together with the columns
    the caller needs; keeping only those columns keeps the shuffle narrow.
    """
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return orders.select(*cols).distinct()


def orders_where(orders: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """Distinct orders matching ``condition``; the filter runs before the
    de-duplication and reaches the Parquet scan."""
    return distinct_orders(orders.filter(condition), *columns)


def units_by_product(orders: DataFrame) -> DataFrame:
    """Sum order quantities per product before fanning out over the bill of
    materials: exact, because every later product is decimal arithmetic, and
    it turns millions of orders into one row per product before the join."""
    return (
        orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def material_requirement(orders: DataFrame, bom: DataFrame) -> DataFrame:
    """Per material, the sum over the given orders and the bom lines of their
    products of quantity_required x order quantity, as ``requirement``."""
    lines = units_by_product(orders).join(bom, "product_id")
    return lines.groupBy("material_id").agg(
        F.sum(F.col("quantity_required") * F.col("units")).cast("decimal(38,2)").alias("requirement")
    )


def active_orders(orders: DataFrame) -> DataFrame:
    """Distinct In Progress and Completed orders: those that use material."""
    return orders.filter(is_active_status("status")).distinct()


def orders_in_range(orders: DataFrame, start, end) -> DataFrame:
    """Distinct orders starting from ``start`` to ``end``, both included; a
    reversed range is empty.  The bare-column range reaches the Parquet scan."""
    return orders.filter(F.col("start_date").between(F.lit(start), F.lit(end))).distinct()
