"""Declared schemas, keys, limits and references of the manufacturing tables.

Everything the operators need to know about the shape of the data is declared
here once, as data: the Spark schema of each table, its primary key, which
columns are required, how long each string may be, and which foreign keys
exist.  Operators read these declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
QTY = T.IntegerType()
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLANTS = _struct(("plant_id", ID), ("plant_name", T.StringType()), ("address", T.StringType()))

SUPPLIERS = _struct(
    ("supplier_id", ID),
    ("supplier_name", T.StringType()),
    ("address", T.StringType()),
    ("phone_number", T.StringType()),
    ("encrypted_phone", T.BinaryType()),
)

PRODUCTS = _struct(
    ("product_id", ID),
    ("product_name", T.StringType()),
    ("description", T.StringType()),
    ("unit_price", PRICE),
    ("stock_quantity", QTY),
)

MATERIALS = _struct(
    ("material_id", ID),
    ("material_name", T.StringType()),
    ("unit", T.StringType()),
    ("unit_cost", PRICE),
    ("stock_quantity", QTY),
    ("supplier_id", ID),
)

BOM = _struct(("product_id", ID), ("material_id", ID), ("quantity_required", PRICE))

PURCHASES = _struct(
    ("purchase_id", ID),
    ("supplier_id", ID),
    ("material_id", ID),
    ("quantity", QTY),
    ("purchase_date", T.DateType()),
    ("total_cost", TOTAL),
)

PRODUCTION_ORDERS = _struct(
    ("order_id", ID),
    ("product_id", ID),
    ("plant_id", ID),
    ("quantity", QTY),
    ("start_date", T.DateType()),
    ("status", T.StringType()),
)

# Feeds: a status-change feed and four feeds of typed-in requests whose
# fields arrive as raw text.
STATUS_EVENTS = _struct(
    ("seq", ID), ("event_ts", T.TimestampType()), ("order_id", ID), ("new_status", T.StringType())
)
ORDER_REQUESTS = _struct(
    ("seq", ID),
    ("event_ts", T.TimestampType()),
    ("product_id", T.StringType()),
    ("plant_id", T.StringType()),
    ("quantity", T.StringType()),
    ("start_date", T.StringType()),
)
PURCHASE_REQUESTS = _struct(
    ("seq", ID),
    ("event_ts", T.TimestampType()),
    ("supplier_id", T.StringType()),
    ("material_id", T.StringType()),
    ("quantity", T.StringType()),
    ("total_cost", T.StringType()),
)
STOCK_ADJUSTMENTS = _struct(
    ("seq", ID), ("event_ts", T.TimestampType()), ("material_id", T.StringType()), ("quantity", T.StringType())
)
ID_REQUESTS = _struct(
    ("seq", ID), ("event_ts", T.TimestampType()), ("request_type", T.StringType()), ("raw_id", T.StringType())
)

# Material stock as it was read off at a later moment.
STOCK_READINGS = _struct(("material_id", ID), ("read_at", T.TimestampType()), ("stock_quantity", QTY))


@dataclass(frozen=True)
class TableSpec:
    """Declared facts about one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    max_length: dict[str, int]
    # Values given to a column that an insert omits (an explicit NULL stays NULL).
    defaults: dict[str, object] = field(default_factory=dict)


# The seven operational tables, in the order they are loaded and exported.
TABLE_SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("plants", PLANTS, ("plant_id",), ("plant_id", "plant_name"), {"plant_name": 100, "address": 255}),
        TableSpec(
            "suppliers",
            SUPPLIERS,
            ("supplier_id",),
            ("supplier_id", "supplier_name"),
            {"supplier_name": 100, "address": 255, "phone_number": 20},
        ),
        TableSpec(
            "products",
            PRODUCTS,
            ("product_id",),
            ("product_id", "product_name", "unit_price", "stock_quantity"),
            {"product_name": 100},
            {"stock_quantity": 0},
        ),
        TableSpec(
            "materials",
            MATERIALS,
            ("material_id",),
            ("material_id", "material_name", "unit", "unit_cost", "stock_quantity"),
            {"material_name": 100, "unit": 20},
            {"stock_quantity": 0},
        ),
        TableSpec(
            "bom",
            BOM,
            ("product_id", "material_id"),
            ("product_id", "material_id", "quantity_required"),
            {},
        ),
        TableSpec(
            "purchases",
            PURCHASES,
            ("purchase_id",),
            ("purchase_id", "supplier_id", "material_id", "quantity", "purchase_date", "total_cost"),
            {},
        ),
        TableSpec(
            "production_orders",
            PRODUCTION_ORDERS,
            ("order_id",),
            ("order_id", "quantity", "start_date"),
            {"status": 50},
            {"status": "Pending"},
        ),
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SPECS)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "status_events": STATUS_EVENTS,
    "order_requests": ORDER_REQUESTS,
    "purchase_requests": PURCHASE_REQUESTS,
    "stock_adjustments": STOCK_ADJUSTMENTS,
    "id_requests": ID_REQUESTS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {
    **{n: s.schema for n, s in TABLE_SPECS.items()},
    **FEED_SCHEMAS,
    "stock_readings": STOCK_READINGS,
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


# The seven declared references between the operational tables.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("materials", "supplier_id", "suppliers", "supplier_id"),
    ForeignKey("bom", "product_id", "products", "product_id"),
    ForeignKey("bom", "material_id", "materials", "material_id"),
    ForeignKey("purchases", "supplier_id", "suppliers", "supplier_id"),
    ForeignKey("purchases", "material_id", "materials", "material_id"),
    ForeignKey("production_orders", "product_id", "products", "product_id"),
    ForeignKey("production_orders", "plant_id", "plants", "plant_id"),
)

# Order statuses in their standard spelling.
PENDING = "Pending"
IN_PROGRESS = "In Progress"
COMPLETED = "Completed"
STATUSES = (PENDING, IN_PROGRESS, COMPLETED)
