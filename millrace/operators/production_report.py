"""Production reports by product, plant and status for a range of start dates.

The report counts orders, units and value (units x today's unit price) per
product name, plant name and status.  Orders are first summed per product
id, plant id and status, so the joins to products and plants see one row per
combination instead of one per order; the grouping by names happens last.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import normalize_status
from millrace.operators.orders import distinct_orders
from millrace.tables import Tables

REPORT_COLUMNS = (
    "product_name",
    "plant_name",
    "status",
    "total_orders",
    "total_units_produced",
    "total_production_value",
)


class Report(NamedTuple):
    """A period report and the current stock summary that follows it."""

    production: DataFrame
    stock: DataFrame


def stock_summary(t: Tables) -> DataFrame:
    """Every product's id, name, price and current stock, by product id."""
    return t.products.select("product_id", "product_name", "unit_price", "stock_quantity").orderBy("product_id")


def _report_groups(t: Tables, orders: DataFrame, extra: tuple[str, ...], collation: str | None) -> DataFrame:
    by_ids = (
        orders.withColumn("status", normalize_status("status"))
        .groupBy(*extra, "product_id", "plant_id", "status")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    )
    named = by_ids.join(t.products.select("product_id", "product_name", "unit_price"), "product_id").join(
        F.broadcast(t.plants.select("plant_id", "plant_name")), "plant_id"
    )
    product_name: Column = F.col("product_name")
    plant_name: Column = F.col("plant_name")
    if collation:
        product_name = F.collate(product_name, collation)
        plant_name = F.collate(plant_name, collation)
    grouped = (
        named.withColumn("value", F.col("units") * F.col("unit_price"))
        .groupBy(*extra, product_name.alias("product_name"), plant_name.alias("plant_name"), "status")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("units").cast("bigint").alias("total_units_produced"),
            F.sum("value").cast("decimal(38,2)").alias("total_production_value"),
        )
    )
    if collation:
        grouped = grouped.withColumn("product_name", F.col("product_name").cast("string collate UTF8_BINARY"))
        grouped = grouped.withColumn("plant_name", F.col("plant_name").cast("string collate UTF8_BINARY"))
    return grouped.select(*extra, *REPORT_COLUMNS)


def _in_range(start: Column, end: Column) -> Column:
    return F.col("start_date").between(start, end)


def production_report(t: Tables, start: dt.date, end: dt.date, collation: str | None = None) -> DataFrame:
    """Report for orders starting from ``start`` to ``end``, both included.

    A reversed range gives no rows.  Names compare as stored unless a
    collation such as ``UNICODE_CI_AI`` is given, in which case names equal
    under it form one group.
    """
    cols = ("product_id", "plant_id", "quantity", "start_date", "status")
    orders = distinct_orders(
        t.production_orders.filter(_in_range(F.lit(start), F.lit(end))),
        *cols,
    )
    return _report_groups(t, orders, (), collation).orderBy(
        F.asc("product_name"), F.asc("plant_name"), F.asc_nulls_last("status")
    )


def report_for(t: Tables, start: dt.date, end: dt.date) -> Report:
    return Report(production_report(t, start, end), stock_summary(t))


def report_daily(t: Tables, as_of: dt.date) -> Report:
    """The report for the single day ``as_of``."""
    return report_for(t, as_of, as_of)


def report_weekly(t: Tables, as_of: dt.date) -> Report:
    """Week to date: from the Monday of the week holding ``as_of``."""
    return report_for(t, as_of - dt.timedelta(days=as_of.weekday()), as_of)


def report_monthly(t: Tables, as_of: dt.date) -> Report:
    """Month to date: from the first of the month of ``as_of``."""
    return report_for(t, as_of.replace(day=1), as_of)


def parse_report_date(text: str) -> dt.date:
    """A typed-in report bound: trimmed, year-month-day with four year digits
    and one or two month and day digits, and a real calendar date."""
    cleaned = text.strip()
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", cleaned)
    if not match:
        raise ValueError(f"not a year-month-day date: {text!r}")
    year, month, day = (int(part) for part in match.groups())
    return dt.date(year, month, day)


def report_custom(t: Tables, start: str, end: str) -> Report:
    """The report for a typed-in range; a malformed or impossible date raises
    ``ValueError`` before any Spark work starts.  Their order is not checked."""
    return report_for(t, parse_report_date(start), parse_report_date(end))


def daily_production_history(t: Tables) -> DataFrame:
    """The daily report of every start date, in one table."""
    cols = ("product_id", "plant_id", "quantity", "start_date", "status")
    orders = distinct_orders(t.production_orders, *cols).withColumn("report_date", F.col("start_date"))
    return _report_groups(t, orders, ("report_date",), None)


def production_report_ci(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """The report with product and plant names grouped ignoring case and
    accents (``UNICODE_CI_AI``), as the operational database compared them."""
    return production_report(t, start, end, collation="UNICODE_CI_AI")
