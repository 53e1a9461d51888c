"""Tracing material lots against a plain queue of supplies."""

import datetime as dt
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators import lots, posting
from millrace.schema import ALL_SCHEMAS
from millrace.session import stored
from millrace.tables import read_table, read_tables
from tests.edge_tables import edge_tables


def traced_in_python(t, ledger, orders, suppliers):
    """Each use takes from the head of the queue of all supplies."""
    moves = defaultdict(list)
    for r in t.materials.collect():
        moves[r.material_id].append(("opening", None, Decimal(r.stock_quantity)))
    rank = posting.SOURCE_RANK
    rows = [r for r in ledger.collect() if r.item_type == "material" and r.item_id in moves]
    for r in sorted(rows, key=lambda r: (r.event_ts, rank[r.source], r.source_seq)):
        moves[r.item_id].append((r.source, r.source_seq, r.delta))
    found = Counter()
    for material, rows in moves.items():
        supplies = deque([source, seq, delta] for source, seq, delta in rows if delta > 0)
        for source, seq, delta in rows:
            left = -delta
            order = orders[seq] if source == "completion" else None
            while left > 0:
                if not supplies:
                    found[material, source, seq, order, None, None, None, left] += 1
                    break
                head = supplies[0]
                taken = min(left, head[2])
                supplier = suppliers[head[1]] if head[0] == "purchase" else None
                found[material, source, seq, order, head[0], head[1], supplier, taken] += 1
                left -= taken
                head[2] -= taken
                if not head[2]:
                    supplies.popleft()
    return found


@pytest.mark.parametrize("stretch_rows", [3, lots.STRETCH_ROWS])
def test_uses_take_the_oldest_supplies(spark, sf0001, stretch_rows):
    t = read_tables(spark, sf0001)
    events, bought, adjusted = (read_table(spark, sf0001, f) for f in ("status_events", "purchase_requests", "stock_adjustments"))
    ledger = stored(posting.movement_ledger(t, events, bought, adjusted)[0], "test_lots")
    orders = {r.seq: r.order_id for r in events.collect()}
    suppliers = {r.seq: int(r.supplier_id) if r.supplier_id and r.supplier_id.strip().isdecimal() else None for r in bought.collect()}
    found = Counter(map(tuple, lots.trace_material_lots(t, ledger, events, bought, stretch_rows).collect()))
    assert found == traced_in_python(t, ledger, orders, suppliers)
    assert any(r[4] is None for r in found) and any(r[6] for r in found)

    # Without movements, only negative opening stock counts as used.
    still = lots.trace_material_lots(t, ledger.limit(0), events, bought, stretch_rows)
    assert still.count() == t.materials.filter("stock_quantity < 0").count()


def test_busy_material_is_spread_over_tasks(spark):
    """Also if the tables are too large to be broadcast."""
    rows = [("completion", n, dt.datetime(2026, 3, 1) + dt.timedelta(hours=n), "material", 1, Decimal(-3)) for n in range(1, 201)]
    ledger = spark.createDataFrame(
        rows, "source string, source_seq bigint, event_ts timestamp, item_type string, item_id bigint, delta decimal(21,2)"
    )
    events, bought = (spark.createDataFrame([], ALL_SCHEMAS[f]) for f in ("status_events", "purchase_requests"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        traced = lots.trace_material_lots(edge_tables(spark), ledger, events, bought, stretch_rows=10)
        found = traced.filter("material_id = 1").select("quantity", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.quantity for r in found) == 600
    assert len({r.task for r in found}) > 1
