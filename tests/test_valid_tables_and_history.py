"""Tables split by the declared rules, and stock at earlier moments, against
plain Python over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace import jobs
from millrace.operators import posting, quality, stock_history
from millrace.schema import FOREIGN_KEYS, TABLE_SPECS
from millrace.session import stored
from millrace.tables import Tables, read_table, read_tables
from tests.conftest import data_root
from tests.edge_tables import edge_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def split_in_python(t):
    """Kept rows and reasons per table, worked out row by row."""
    kept, reasons = {}, {}
    for name, spec in TABLE_SPECS.items():
        rows = list({tuple(r): r for r in t[name].collect()}.values())
        copies = Counter(tuple(r[k] for k in spec.key) for r in rows)
        parents = [
            (fk.column, {p[fk.parent_column] for p in kept[fk.parent]}) for fk in FOREIGN_KEYS if fk.child == name
        ]
        kept[name], reasons[name] = [], []
        for r in rows:
            found = ["not_null"] if any(r[c] is None for c in spec.required) else []
            found += ["too_long"] if any(len(r[c] or "") > n for c, n in spec.max_length.items()) else []
            found += ["repeated_key"] if copies[tuple(r[k] for k in spec.key)] > 1 else []
            if any(r[column] is not None and r[column] not in known for column, known in parents):
                found.append("orphan")
            if found:
                reasons[name].append((",".join(str(r[k]) for k in spec.key), tuple(found)))
            else:
                kept[name].append(r)
    return kept, reasons


def test_a_bad_supplier_takes_its_rows_along(spark):
    t = edge_tables(spark)
    # Cedar sold the only purchase; Alder supplies boards and felt, which most products need.
    suppliers = t.suppliers.replace("Alder", "A" * 101)
    kept, aside = quality.split_valid(t.with_tables(suppliers=suppliers, plants=t.plants.union(t.plants)))
    keys = {(r.table_name, r.row_key): r.reasons for r in quality.quarantined_keys(aside).collect()}
    assert keys.pop(("suppliers", "1")) == ["too_long"]
    assert set(keys) == {("materials", "1"), ("materials", "4"), ("purchases", "1"), ("bom", "1,1"), ("bom", "2,1"), ("bom", "4,1")}
    assert {tuple(r) for r in keys.values()} == {("orphan",)}
    assert kept.plants.count() == 3 and kept.production_orders.count() == 7


def test_valid_tables_keep_every_rule(spark, sf0001, scratch):
    found = {(r.table_name, r.row_key, tuple(r.reasons)) for r in jobs.load_valid_tables(spark, sf0001, scratch).collect()}
    kept, reasons = split_in_python(read_tables(spark, sf0001))
    assert found == {(name, *r) for name, rows in reasons.items() for r in rows}
    back = read_tables(spark, scratch)
    for name, rows in kept.items():
        assert Counter(map(tuple, back[name].collect())) == Counter(map(tuple, rows))
        assert read_table(spark, f"{scratch}/quarantine", name).count() == len(reasons[name])


def test_nothing_is_wrong_with_valid_tables(spark, root):
    t = read_tables(spark, root)
    kept, aside = quality.split_valid(t)
    for check in (quality.check_columns, quality.check_primary_keys, quality.check_foreign_keys):
        assert check(kept).count() == 0
    for name, df in t.items():
        assert kept[name].count() + aside[name].count() == df.distinct().count()


@pytest.fixture(scope="module")
def history(spark, root):
    t = read_tables(spark, root)
    feeds = [read_table(spark, root, f) for f in ("status_events", "purchase_requests", "stock_adjustments")]
    ledger, balances = posting.movement_ledger(t, *feeds)
    ledger = stored(ledger, "test_ledger")
    rank = posting.SOURCE_RANK
    moves = defaultdict(list)
    for r in sorted(ledger.collect(), key=lambda r: (r.event_ts, rank[r.source], r.source_seq)):
        moves[r.item_type, r.item_id].append(r)
    return t, ledger, moves, balances


def test_month_end_stock(spark, history):
    t, ledger, moves, balances = history
    found = stock_history.month_end_stock(t, ledger).collect()
    stamps = [m.event_ts for rows in moves.values() for m in rows]
    first, last = min(stamps), max(stamps)
    months = [dt.date(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    months = [m for m in months if first.date().replace(day=1) <= m <= last.date()]
    items = {("product", r.product_id): (r.stock_quantity, r.unit_price) for r in t.products.collect()}
    items |= {("material", r.material_id): (r.stock_quantity, r.unit_cost) for r in t.materials.collect()}
    expected = {}
    for item, (stock, value) in items.items():
        for month in months:
            until = (month + dt.timedelta(days=32)).replace(day=1)
            done = [m.balance_after for m in moves[item] if m.event_ts.date() < until]
            expected[month, *item] = (done[-1] if done else stock, (done[-1] if done else stock) * value)
    assert {(r.month, r.item_type, r.item_id): (r.stock_quantity, r.stock_value) for r in found} == expected
    assert len(found) == len(expected)
    closing = {(r.item_type, r.item_id): r.stock_quantity for r in found if r.month == months[-1]}
    assert closing == {(r.item_type, r.item_id): r.balance for r in balances.withColumnRenamed("stock_quantity", "balance").collect()}


def test_stock_reconciliation(spark, root, history):
    t, ledger, moves, _ = history
    readings = read_table(spark, root, "stock_readings")
    opening = {r.material_id: r.stock_quantity for r in t.materials.collect()}
    read = {r.material_id: (r.read_at, r.stock_quantity) for r in readings.collect()}
    expected = {}
    for material in opening.keys() | read.keys():
        if material in opening and material in read:
            at, stock = read[material]
            done = [m for m in moves["material", material] if m.event_ts <= at]
            balance = done[-1].balance_after if done else opening[material]
            total = sum((m.delta for m in done), Decimal(0))
            expected[material] = (opening[material], total, balance, stock, stock - balance)
        else:
            expected[material] = (opening.get(material), None, None, read.get(material, (None, None))[1], None)
    found = stock_history.stock_reconciliation(t, ledger, readings).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_no_movements(spark):
    t = edge_tables(spark)
    schema = "source string, source_seq long, event_ts timestamp, item_type string, item_id long, delta decimal(21,2), balance_after int"
    assert stock_history.month_end_stock(t, spark.createDataFrame([], schema)).count() == 0


def test_loaded_and_clustered_tables_are_where_they_should_be(spark, sf0001, scratch):
    jobs.load_tables(spark, sf0001, f"{scratch}/loaded")
    loaded: Tables = read_tables(spark, f"{scratch}/loaded")
    assert loaded.purchases.count() == read_tables(spark, sf0001).purchases.distinct().count()
    jobs.write_clustered_tables(spark, sf0001, f"{scratch}/clustered")
    materials = spark.read.parquet(f"{scratch}/clustered/materials.parquet")
    assert materials.count() == loaded.materials.count()


def test_larger_tables_are_judged_by_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100, raising=False)
    orders = read_tables(spark, sf0001).production_orders
    parents = dict(read_tables(spark, sf0001).items())
    judged = quality.judge_rows(orders, "production_orders", parents)
    sizes = [r["count"] for r in judged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == orders.distinct().count() and max(sizes) < 200
