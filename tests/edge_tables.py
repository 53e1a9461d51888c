"""A small hand-made set of tables covering NULLs, namesakes, rounding and
delete cases.  All names and numbers are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from millrace.schema import ALL_SCHEMAS
from millrace.tables import Tables

d = dt.date


def edge_tables(spark) -> Tables:
    def frame(name, rows):
        return spark.createDataFrame(rows, ALL_SCHEMAS[name])

    return Tables(
        suppliers=frame(
            "suppliers", [(1, "Alder", None, "555-0101", None), (2, "Birch", None, None, None), (3, "Cedar", None, "555-0103", None)]
        ),
        plants=frame("plants", [(1, "North", None), (2, "South", None), (3, "Idle", None)]),
        products=frame(
            "products",
            [(1, "Desk", None, D("100.00"), 10), (2, "Lamp", None, D("40.00"), 5), (3, "Desk", None, D("120.00"), 0), (4, "Stool", None, D("25.00"), 0)],
        ),
        materials=frame(
            "materials",
            [
                (1, "Board", "piece", D("12.00"), 100, 1),
                (2, "Wire", "kg", D("2.25"), 2, 2),
                (3, "Glue", "kg", D("4.00"), 10, None),
                (4, "Felt", "piece", D("1.00"), 7, 1),
            ],
        ),
        bom=frame(
            "bom",
            [(1, 1, D("2.00")), (1, 3, D("0.20")), (2, 1, D("1.00")), (2, 2, D("0.50")), (4, 1, D("1.50"))],
        ),
        purchases=frame("purchases", [(1, 3, 1, 20, d(2026, 2, 10), D("230.00"))]),
        production_orders=frame(
            "production_orders",
            [
                (1, 1, 1, 10, d(2026, 3, 2), "Completed"),
                (2, 2, 1, 3, d(2026, 3, 4), "In Progress"),
                (3, 2, 2, 5, d(2026, 3, 4), "Pending"),
                (4, 3, 1, 2, d(2026, 3, 1), "Completed"),
                (5, 1, None, 4, d(2026, 2, 28), "In Progress"),
                (6, 1, 2, 1, d(2026, 3, 5), None),
                (7, None, 1, 9, d(2026, 3, 3), "Pending"),
            ],
        ),
    )


def id_requests(spark, rows):
    """``(seq, request_type, raw_id)`` rows as an id_requests feed."""
    ts = dt.datetime(2026, 3, 4, 9, 0)
    return spark.createDataFrame(
        [(seq, ts + dt.timedelta(minutes=seq), kind, raw) for seq, kind, raw in rows], ALL_SCHEMAS["id_requests"]
    )
