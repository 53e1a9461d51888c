"""Golden results on the small edge-case tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from millrace.operators import maintenance, posting, production_report, reports, requests
from millrace.schema import ALL_SCHEMAS
from tests.edge_tables import edge_tables, id_requests

AS_OF = dt.date(2026, 3, 4)  # a Wednesday


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_production_status_drops_orders_without_product_or_plant(t):
    assert sorted(r.order_id for r in reports.production_status(t).collect()) == [1, 2, 3, 4, 6]


def test_material_inventory_keeps_materials_without_supplier(t):
    got = {r.material_name: r.supplier_name for r in reports.material_inventory(t).collect()}
    assert got == {"Board": "Alder", "Wire": "Birch", "Glue": None, "Felt": "Alder"}


def test_purchase_history_names_the_purchase_supplier(t):
    assert rows(reports.purchase_history(t), "supplier_name", "material_name") == [("Cedar", "Board")]


def test_material_usage(t):
    got = rows(reports.material_usage(t), "material_name", "total_consumed", "total_material_cost")
    assert got == [("Board", D("31.00"), D("372.0000")), ("Wire", D("1.50"), D("3.3750"))]


def test_supplier_deliveries(t):
    got = rows(
        reports.supplier_deliveries(t), "supplier_name", "materials_supplied", "total_units_delivered", "total_delivery_value"
    )
    assert got == [("Alder", 1, D("31.00"), D("372.0000")), ("Birch", 1, D("1.50"), D("3.3750"))]


def test_unit_material_cost(t):
    got = rows(reports.product_material_cost(t), "product_id", "material_cost")
    assert got == [(1, D("24.80")), (2, D("13.13")), (3, D("0.00")), (4, D("18.00"))]


def test_daily_weekly_monthly_reports(t):
    cols = ("product_name", "plant_name", "status", "total_orders", "total_units_produced", "total_production_value")
    daily = [("Lamp", "North", "In Progress", 1, 3, D("120.00")), ("Lamp", "South", "Pending", 1, 5, D("200.00"))]
    assert rows(production_report.report_daily(t, AS_OF).production, *cols) == daily
    weekly = rows(production_report.report_weekly(t, AS_OF).production, *cols)
    assert weekly == sorted(daily + [("Desk", "North", "Completed", 1, 10, D("1000.00"))])
    monthly = rows(production_report.report_monthly(t, AS_OF).production, *cols)
    assert monthly == sorted(daily + [("Desk", "North", "Completed", 2, 12, D("1240.00"))])
    stock = production_report.report_daily(t, AS_OF).stock
    assert [r.product_id for r in stock.collect()] == [1, 2, 3, 4]


def _complete(spark, t, order_ids):
    raw = id_requests(spark, [(i + 1, "complete_order", str(o)) for i, o in enumerate(order_ids)])
    return posting.complete_orders(t, raw, chunk_rows=2)


def test_completing_orders_rounds_the_balance_after_each_order(spark, t):
    new, _ = _complete(spark, t, [2, 3])
    stock = {r.material_name: r.stock_quantity for r in new.materials.collect()}
    assert stock["Board"] == 92 and stock["Wire"] == -2
    assert {r.product_name: r.stock_quantity for r in new.products.collect()}["Lamp"] == 13
    new, _ = _complete(spark, t, [3, 2])
    stock = {r.material_name: r.stock_quantity for r in new.materials.collect()}
    assert stock["Board"] == 92 and stock["Wire"] == -3


def test_completion_outcomes_and_null_status(spark, t):
    new, outcomes = _complete(spark, t, [1, 6, 99])
    assert rows(outcomes, "seq", "order_id", "outcome") == [(1, 1, "unchanged"), (2, 6, "applied"), (3, 99, "not_found")]
    # Order 6 had a NULL status: it becomes Completed but posts no stock.
    assert {r.material_id: r.stock_quantity for r in new.materials.collect()} == {1: 100, 2: 2, 3: 10, 4: 7}
    assert {r.order_id: r.status for r in new.production_orders.collect()}[6] == "Completed"


def test_complete_reopen_complete_posts_twice(spark, t):
    ts = dt.datetime(2026, 3, 4, 10, 0)
    events = spark.createDataFrame(
        [
            (1, ts, 2, "Completed"),
            (2, ts, 2, "In Progress"),
            (3, ts, 2, " completed "),
            (3, ts, 2, " completed "),  # replayed copy of seq 3
            (4, ts, 6, "Completed"),  # NULL stored status: no posting
            (5, ts, 99, "Completed"),  # unknown order
        ],
        ALL_SCHEMAS["status_events"],
    )
    completions = posting.completion_transitions(t, events)
    assert rows(completions, "seq", "order_id") == [(1, 2), (3, 2)]
    new, _ = posting.post_status_events(t, events, chunk_rows=3)
    assert {r.product_id: r.stock_quantity for r in new.products.collect()}[2] == 11


def test_adjustments(spark, t):
    raw = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 4), "4", "-10"), (2, dt.datetime(2026, 3, 4), "99", "1"), (3, dt.datetime(2026, 3, 4), "1", "--5")],
        ALL_SCHEMAS["stock_adjustments"],
    )
    new, outcomes = requests.adjust_stock(t, raw)
    assert rows(outcomes, "seq", "outcome") == [(1, "applied"), (2, "not_found"), (3, "rejected")]
    assert {r.material_name: r.stock_quantity for r in new.materials.collect()}["Felt"] == -3


def test_purchases_are_both_or_neither(spark, t):
    raw = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 4), "1", "2", "5", "11.25"), (2, dt.datetime(2026, 3, 4), "99", "2", "5", "11.25")],
        ALL_SCHEMAS["purchase_requests"],
    )
    new, outcomes = requests.record_purchases(t, raw, AS_OF)
    assert rows(outcomes, "seq", "purchase_id", "outcome") == [(1, 2, "applied"), (2, None, "rejected")]
    assert {r.material_name: r.stock_quantity for r in new.materials.collect()}["Wire"] == 7
    assert new.purchases.count() == 2


@pytest.mark.parametrize(
    "op,ids,expected,table,kept",
    [
        (maintenance.delete_suppliers, [2, 3], {2: "deleted", 3: "rejected"}, "suppliers", {1, 3}),
        (maintenance.delete_products, [4, 1], {4: "deleted", 1: "rejected"}, "products", {1, 2, 3}),
        (maintenance.delete_materials, [2, 1], {2: "deleted", 1: "rejected"}, "materials", {1, 3, 4}),
        (maintenance.delete_plants, [3, 1], {3: "deleted", 1: "rejected"}, "plants", {1, 2}),
    ],
)
def test_deletes(spark, t, op, ids, expected, table, kept):
    key = t[table].columns[0]
    new, outcomes = op(t, spark.createDataFrame([(i,) for i in ids], f"{key} bigint"))
    assert {r[0]: r[1] for r in outcomes.collect()} == expected
    assert {r[0] for r in new[table].collect()} == kept


def test_deleted_supplier_unlinks_its_materials(spark, t):
    new, _ = maintenance.delete_suppliers(t, spark.createDataFrame([(2,)], "supplier_id bigint"))
    assert {r.material_name: r.supplier_id for r in new.materials.collect()}["Wire"] is None


def test_deleted_product_and_material_take_their_bom_lines(spark, t):
    new, _ = maintenance.delete_products(t, spark.createDataFrame([(4,)], "product_id bigint"))
    assert (4, 1) not in {(r.product_id, r.material_id) for r in new.bom.collect()}
    new, _ = maintenance.delete_materials(t, spark.createDataFrame([(2,)], "material_id bigint"))
    assert (2, 2) not in {(r.product_id, r.material_id) for r in new.bom.collect()}


def test_cost_lookup_tells_unknown_from_free(spark, t):
    raw = id_requests(spark, [(1, "cost_lookup", "3"), (2, "cost_lookup", "42"), (3, "cost_lookup", "x1"), (4, "complete_order", "3")])
    got = rows(requests.cost_lookup(t, raw), "seq", "product_id", "material_cost", "outcome")
    assert got == [(1, 3, D("0.00"), "found"), (2, 42, None, "not_found"), (3, None, None, "rejected")]


def test_defaults_fill_omitted_columns_only(spark):
    from millrace.operators.quality import apply_defaults

    rows = spark.createDataFrame([(9, "Vise", D("30.00"))], "product_id bigint, product_name string, unit_price decimal(10,2)")
    got = apply_defaults(rows, "products").first()
    assert got.stock_quantity == 0 and got.description is None
    explicit = spark.createDataFrame([(9, 1, 1, 5, AS_OF, None)], ALL_SCHEMAS["production_orders"])
    assert apply_defaults(explicit, "production_orders").first().status is None
    omitted = explicit.drop("status")
    assert apply_defaults(omitted, "production_orders").first().status == "Pending"


def test_bulk_append_assigns_keys_and_checks_rules(spark, t):
    from millrace.operators.quality import bulk_append

    rows = spark.createDataFrame(
        [
            (1, "Clamp", "piece", D("3.00"), 1),
            (2, "Rivet", "piece", D("0.10"), 99),  # unknown supplier
            (3, None, "kg", D("1.00"), None),  # missing name
            (4, "Tape", "x" * 21, D("1.00"), 2),  # unit too long
        ],
        "seq bigint, material_name string, unit string, unit_cost decimal(10,2), supplier_id bigint",
    )
    new, outcomes = bulk_append(t, "materials", rows)
    got = {r.material_id: (r.outcome, list(r.reasons)) for r in outcomes.collect()}
    assert got == {
        5: ("appended", []),
        6: ("rejected", ["unknown_supplier"]),
        7: ("rejected", ["not_null"]),
        8: ("rejected", ["too_long"]),
    }
    added = {r.material_id: r.stock_quantity for r in new.materials.collect()}
    assert added[5] == 0 and 6 not in added and len(added) == 5


def test_bulk_append_refuses_stored_and_repeated_keys(spark, t):
    from millrace.operators.quality import bulk_append

    rows = spark.createDataFrame(
        [(1, 2, D("1.00")), (3, 4, D("2.00")), (3, 4, D("3.00")), (4, 2, D("1.00")), (9, 1, D("1.00"))],
        ALL_SCHEMAS["bom"],
    )
    _, outcomes = bulk_append(t, "bom", rows)
    got = sorted((r.product_id, r.material_id, r.outcome, tuple(r.reasons)) for r in outcomes.collect())
    assert got == [
        (1, 2, "appended", ()),
        (3, 4, "rejected", ("repeated_key",)),
        (3, 4, "rejected", ("repeated_key",)),
        (4, 2, "appended", ()),
        (9, 1, "rejected", ("unknown_product",)),
    ]
    _, outcomes = bulk_append(t, "bom", spark.createDataFrame([(1, 1, D("5.00"))], ALL_SCHEMAS["bom"]))
    assert [tuple(r.reasons) for r in outcomes.collect()] == [("repeated_key",)]


def test_active_orders_and_date_ranges(t):
    from millrace.operators.orders import active_orders, orders_in_range

    assert sorted(r.order_id for r in active_orders(t.production_orders).collect()) == [1, 2, 4, 5]
    picked = orders_in_range(t.production_orders, dt.date(2026, 3, 1), dt.date(2026, 3, 3))
    assert sorted(r.order_id for r in picked.collect()) == [1, 4, 7]
    assert orders_in_range(t.production_orders, dt.date(2026, 3, 3), dt.date(2026, 3, 1)).count() == 0
