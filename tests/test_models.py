"""Spark jobs equal plain Python models over the stored dirty feeds."""

import os
from collections import defaultdict

import pytest

from millrace.operators import posting, requests
from millrace.tables import read_table, read_tables
from tests import models
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def collect(df):
    return [r.asDict() for r in df.collect()]


def test_order_requests_match_model(spark, root):
    t = read_tables(spark, root)
    raw = collect(read_table(spark, root, "order_requests"))
    products = {r.product_id for r in t.products.collect()}
    plants = {r.plant_id for r in t.plants.collect()}
    last = max(r.order_id for r in t.production_orders.collect())
    expected = {}
    for r in sorted(raw, key=lambda r: r["seq"]):
        p, pl, q, d = models.unsigned(r["product_id"]), models.unsigned(r["plant_id"]), models.unsigned(r["quantity"], models.INT_MAX), models.ymd(r["start_date"])
        reasons = [c for bad, c in [(p is None, "bad_product_id"), (pl is None, "bad_plant_id"), (q is None, "bad_quantity"), (d is None, "bad_start_date")] if bad]
        if not reasons:
            reasons = [c for bad, c in [(p not in products, "unknown_product"), (pl not in plants, "unknown_plant")] if bad]
        if reasons:
            expected[r["seq"]] = (None, "rejected", None, tuple(reasons))
        else:
            last += 1
            expected[r["seq"]] = (last, "applied", f"Successfully created order for Product ID: {p}", ())
    _, outcomes = requests.create_orders(t, read_table(spark, root, "order_requests"))
    got = {r.seq: (r.order_id, r.outcome, r.message, tuple(r.reasons)) for r in outcomes.collect()}
    assert got == expected


def test_purchase_requests_match_model(spark, root):
    t = read_tables(spark, root)
    raw = collect(read_table(spark, root, "purchase_requests"))
    suppliers = {r.supplier_id for r in t.suppliers.collect()}
    materials = {r.material_id for r in t.materials.collect()}
    last = max(r.purchase_id for r in t.purchases.collect())
    expected = {}
    for r in sorted(raw, key=lambda r: r["seq"]):
        s, m, q, c = models.unsigned(r["supplier_id"]), models.unsigned(r["material_id"]), models.unsigned(r["quantity"], models.INT_MAX), models.amount(r["total_cost"])
        reasons = [x for bad, x in [(s is None, "bad_supplier_id"), (m is None, "bad_material_id"), (q is None, "bad_quantity"), (c is None, "bad_total_cost")] if bad]
        if not reasons:
            reasons = [x for bad, x in [(s not in suppliers, "unknown_supplier"), (m not in materials, "unknown_material")] if bad]
        if reasons:
            expected[r["seq"]] = (None, "rejected", tuple(reasons))
        else:
            last += 1
            expected[r["seq"]] = (last, "applied", ())
    _, outcomes = requests.record_purchases(t, read_table(spark, root, "purchase_requests"), models.dt.date(2026, 7, 1))
    got = {r.seq: (r.purchase_id, r.outcome, tuple(r.reasons)) for r in outcomes.collect()}
    assert got == expected


def test_adjustments_match_model(spark, root):
    t = read_tables(spark, root)
    stock = {r.material_id: r.stock_quantity for r in t.materials.collect()}
    expected = {}
    new_stock = dict(stock)
    for r in collect(read_table(spark, root, "stock_adjustments")):
        m, q = models.unsigned(r["material_id"]), models.signed(r["quantity"])
        reasons = tuple(x for bad, x in [(m is None, "bad_material_id"), (q is None, "bad_quantity")] if bad)
        if reasons:
            expected[r["seq"]] = (m, "rejected", reasons)
        elif m not in stock:
            expected[r["seq"]] = (m, "not_found", ())
        else:
            expected[r["seq"]] = (m, "applied", ())
            new_stock[m] += q
    new, outcomes = requests.adjust_stock(t, read_table(spark, root, "stock_adjustments"))
    assert {r.seq: (r.material_id, r.outcome, tuple(r.reasons)) for r in outcomes.collect()} == expected
    assert {r.material_id: r.stock_quantity for r in new.materials.collect()} == new_stock


def _post_model(t, completions, stock_p, stock_m):
    bom = defaultdict(list)
    for r in t.bom.collect():
        bom[r.product_id].append((r.material_id, r.quantity_required))
    for seq, product, qty in sorted(completions):
        if product in stock_p:
            stock_p[product] += qty
        for material, need in bom.get(product, []):
            if material in stock_m:
                stock_m[material] = models.round_half_away(stock_m[material] - need * qty)
    return stock_p, stock_m


def test_status_feed_posting_matches_model(spark, root):
    t = read_tables(spark, root)
    orders = {}
    for r in t.production_orders.collect():
        orders[r.order_id] = (r.product_id, r.quantity, models.normalize(r.status))
    events = {}
    for r in collect(read_table(spark, root, "status_events")):
        if r["order_id"] in orders:
            events[r["seq"]] = r
    status = {o: v[2] for o, v in orders.items()}
    completions = []
    for seq in sorted(events):
        e = events[seq]
        new = models.normalize(e["new_status"])
        old = status[e["order_id"]]
        if new == "Completed" and old is not None and old != "Completed":
            product, qty, _ = orders[e["order_id"]]
            completions.append((seq, product, qty))
        status[e["order_id"]] = new
    stock_p = {r.product_id: r.stock_quantity for r in t.products.collect()}
    stock_m = {r.material_id: r.stock_quantity for r in t.materials.collect()}
    stock_p, stock_m = _post_model(t, completions, stock_p, stock_m)
    new, _ = posting.post_status_events(t, read_table(spark, root, "status_events"), chunk_rows=500)
    assert {r.product_id: r.stock_quantity for r in new.products.collect()} == stock_p
    assert {r.material_id: r.stock_quantity for r in new.materials.collect()} == stock_m
    assert {r.order_id: r.status for r in new.production_orders.collect()} == status


def test_completion_requests_match_model(spark, root):
    t = read_tables(spark, root)
    orders = {r.order_id: (r.product_id, r.quantity, models.normalize(r.status)) for r in t.production_orders.collect()}
    seen = set()
    expected = {}
    completions = []
    raw = [r for r in collect(read_table(spark, root, "id_requests")) if r["request_type"] == "complete_order"]
    for r in sorted(raw, key=lambda r: r["seq"]):
        o = models.unsigned(r["raw_id"])
        if o is None:
            expected[r["seq"]] = (None, "rejected")
        elif o not in orders:
            expected[r["seq"]] = (o, "not_found")
        elif o in seen or orders[o][2] == "Completed":
            expected[r["seq"]] = (o, "unchanged")
            seen.add(o)
        else:
            seen.add(o)
            expected[r["seq"]] = (o, "applied")
            if orders[o][2] is not None:
                completions.append((r["seq"], orders[o][0], orders[o][1]))
    stock_p = {r.product_id: r.stock_quantity for r in t.products.collect()}
    stock_m = {r.material_id: r.stock_quantity for r in t.materials.collect()}
    stock_p, stock_m = _post_model(t, completions, stock_p, stock_m)
    new, outcomes = posting.complete_orders(t, read_table(spark, root, "id_requests"), chunk_rows=300)
    assert {r.seq: (r.order_id, r.outcome) for r in outcomes.collect()} == expected
    assert {r.product_id: r.stock_quantity for r in new.products.collect()} == stock_p
    assert {r.material_id: r.stock_quantity for r in new.materials.collect()} == stock_m


def test_movement_ledger_matches_model(spark, root):
    t = read_tables(spark, root)
    orders = {r.order_id: (r.product_id, r.quantity, models.normalize(r.status)) for r in t.production_orders.collect()}
    products = {r.product_id: r.stock_quantity for r in t.products.collect()}
    materials = {r.material_id: r.stock_quantity for r in t.materials.collect()}
    suppliers = {r.supplier_id for r in t.suppliers.collect()}
    bom = defaultdict(list)
    for r in t.bom.collect():
        bom[r.product_id].append((r.material_id, r.quantity_required))
    moves = []  # (item, event_ts, rank, seq, source, delta)
    events = {r["seq"]: r for r in collect(read_table(spark, root, "status_events")) if r["order_id"] in orders}
    status = {o: v[2] for o, v in orders.items()}
    for seq in sorted(events):
        e = events[seq]
        new, old = models.normalize(e["new_status"]), status[e["order_id"]]
        if new == "Completed" and old is not None and old != "Completed":
            product, qty, _ = orders[e["order_id"]]
            if product in products:
                moves.append((("product", product), e["event_ts"], 0, seq, "completion", models.Decimal(qty)))
            for material, need in bom.get(product, []):
                if material in materials:
                    moves.append((("material", material), e["event_ts"], 0, seq, "completion", -(need * qty)))
        status[e["order_id"]] = new
    for r in collect(read_table(spark, root, "purchase_requests")):
        s, m = models.unsigned(r["supplier_id"]), models.unsigned(r["material_id"])
        q, c = models.unsigned(r["quantity"], models.INT_MAX), models.amount(r["total_cost"])
        if None not in (s, m, q, c) and s in suppliers and m in materials:
            moves.append((("material", m), r["event_ts"], 1, r["seq"], "purchase", models.Decimal(q)))
    for r in collect(read_table(spark, root, "stock_adjustments")):
        m, q = models.unsigned(r["material_id"]), models.signed(r["quantity"])
        if m is not None and q is not None and m in materials:
            moves.append((("material", m), r["event_ts"], 2, r["seq"], "adjustment", models.Decimal(q)))
    balance = {("product", k): v for k, v in products.items()} | {("material", k): v for k, v in materials.items()}
    expected = {}
    for item, ts, _, seq, source, delta in sorted(moves, key=lambda m: (m[0], m[1], m[2], m[3])):
        balance[item] = models.round_half_away(balance[item] + delta)
        expected[(source, seq, item)] = balance[item]
    ledger, levels = posting.movement_ledger(
        t,
        read_table(spark, root, "status_events"),
        read_table(spark, root, "purchase_requests"),
        read_table(spark, root, "stock_adjustments"),
        chunk_rows=4000,
    )
    got = {(r.source, r.source_seq, (r.item_type, r.item_id)): r.balance_after for r in ledger.collect()}
    assert got == expected
    assert {(r.item_type, r.item_id): r.stock_quantity for r in levels.collect()} == balance
