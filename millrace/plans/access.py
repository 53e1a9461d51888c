"""What each role may read and change, as data.

Spark has no GRANT, so the grants shape data instead: ``role_datasets``
builds, per role, only the tables, columns and reports it may read, and
``screen_changes`` splits a feed of requested actions into allowed and denied
ones.  The grants are a short declared list, so joining against them is a
broadcast of a table of known, fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import production_report as pr
from millrace.operators import reports
from millrace.schema import TABLE_NAMES, TABLE_SPECS
from millrace.tables import Tables

ROLES = ("prod_manager", "warehouse_staff", "finance_user")
ACTIONS = ("select", "insert", "update", "delete")

# Readable datasets per role; None means every column.
READ_GRANTS: dict[str, dict[str, tuple[str, ...] | None]] = {
    "prod_manager": {
        "products": None,
        "materials": None,
        "suppliers": None,
        "plants": None,
        "bom": None,
        "production_orders": None,
        "production_status": None,
        "material_usage": None,
        "supplier_deliveries": None,
        "report_custom": None,
    },
    "warehouse_staff": {
        "products": None,
        "materials": None,
        "bom": None,
        "production_orders": None,
        "production_status": None,
        "material_inventory": None,
        "material_usage": None,
    },
    "finance_user": {
        "products": ("product_id", "product_name", "unit_price"),
        "materials": ("material_id", "material_name", "unit_cost"),
        "purchase_history": None,
        "material_usage": None,
        "supplier_deliveries": None,
        "product_material_cost": None,
        "report_custom": None,
    },
}

# Table-level grants for changes: (role, action, table) -> columns or None for all.
WRITE_GRANTS: dict[tuple[str, str, str], tuple[str, ...] | None] = {
    ("prod_manager", "insert", "production_orders"): None,
    ("prod_manager", "update", "production_orders"): None,
    ("warehouse_staff", "update", "products"): ("stock_quantity",),
    ("warehouse_staff", "update", "materials"): ("stock_quantity",),
}

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "production_status": reports.production_status,
    "material_usage": reports.material_usage,
    "supplier_deliveries": reports.supplier_deliveries,
    "material_inventory": reports.material_inventory,
    "purchase_history": reports.purchase_history,
    "product_material_cost": reports.product_material_cost,
}


def dataset(t: Tables, name: str, report_range=None) -> DataFrame:
    """A readable dataset with all its columns: a table or a report."""
    if name in TABLE_NAMES:
        return t[name]
    if name == "report_custom":
        start, end = report_range
        return pr.production_report(t, start, end)
    return REPORTS[name](t)


def role_datasets(
    t: Tables, role: str, report_range=None, sources: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Every dataset ``role`` may read, restricted to its granted columns.

    ``sources`` may hold datasets already computed (for example written
    once and shared by all roles); the rest are built from ``t``."""
    out = {}
    for name, columns in READ_GRANTS[role].items():
        if name == "report_custom" and report_range is None:
            continue
        df = sources[name] if sources and name in sources else dataset(t, name, report_range)
        out[name] = df.select(*columns) if columns else df
    return out


def grant_rows() -> list[tuple[str, str, str, str]]:
    """Every allowed ``(role, action, object_name, column_name)``, spelled out
    per column."""
    rows = []
    for role, datasets in READ_GRANTS.items():
        for name, columns in datasets.items():
            if name in TABLE_SPECS:
                for column in columns or TABLE_SPECS[name].schema.names:
                    rows.append((role, "select", name, column))
    for (role, action, name), columns in WRITE_GRANTS.items():
        for column in columns or TABLE_SPECS[name].schema.names:
            rows.append((role, action, name, column))
    return rows


def screen_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(role, action, object_name, column_name)`` requests into those
    the grants allow and those they deny."""
    spark = changes.sparkSession
    grants = spark.createDataFrame(grant_rows(), "role string, action string, object_name string, column_name string")
    keys = ["role", "action", "object_name", "column_name"]
    allowed = changes.join(F.broadcast(grants), keys, "left_semi")
    denied = changes.join(F.broadcast(grants), keys, "left_anti")
    return allowed, denied

