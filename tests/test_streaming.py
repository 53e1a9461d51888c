"""Streams equal the batch jobs over the same rows, across micro-batches and
across a stop and a restart from the checkpoint."""

import os
import time

import pyarrow.parquet as pq
import pytest

from millrace.operators import posting, requests
from millrace.streaming import completions, feeds, intake, stock
from millrace.tables import read_table, read_tables
from tests.rows import assert_same_rows, spark_rows

PIECES = 4


@pytest.fixture(autouse=True, params=["in order", "reversed"])
def landing(request):
    """Files land by seq, or with the highest seq first."""
    land.backwards = request.param == "reversed"


def land(src_root, dest_root, name, pieces=PIECES, upto=None):
    """Copy a feed into a folder as several files cut by seq."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by("seq")
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // pieces)
    stop = pieces if upto is None else upto
    for i in range(stop):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            piece = pieces - 1 - i if land.backwards else i
            pq.write_table(table.slice(piece * size, size), path)
            stamp = 1_700_000_000 + i
            os.utime(path, (stamp, stamp))
            time.sleep(0.01)
    return dest_root


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_tables(spark, sf0001)


@pytest.mark.parametrize("compact_every", [1, 3])
def test_completions_stream_equals_batch_across_restart(spark, tables, sf0001, scratch, compact_every):
    land(sf0001, scratch, "status_events", pieces=6, upto=2)

    def stream():
        return feeds.feed_stream(spark, scratch, "status_events", max_files_per_trigger=1)

    completions.CompletionStream(spark, tables, f"{scratch}/job", compact_every).run(stream())
    land(sf0001, scratch, "status_events", pieces=6)
    got = completions.CompletionStream(spark, tables, f"{scratch}/job", compact_every).run(stream())
    want = posting.completion_transitions(tables, read_table(spark, sf0001, "status_events"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="completions")


def test_order_intake_equals_batch(spark, tables, sf0001, scratch):
    land(sf0001, scratch, "order_requests", upto=1)
    def stream():
        return feeds.feed_stream(spark, scratch, "order_requests", max_files_per_trigger=1)

    intake.run_order_intake(spark, tables, stream(), f"{scratch}/job")
    land(sf0001, scratch, "order_requests")
    got, orders = intake.run_order_intake(spark, tables, stream(), f"{scratch}/job")
    _, want = requests.create_orders(tables, read_table(spark, sf0001, "order_requests"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="order intake")
    assert orders.select("order_id").distinct().count() == orders.count() - (
        tables.production_orders.count() - tables.production_orders.select("order_id").distinct().count()
    )


def test_purchase_intake_equals_batch(spark, tables, sf0001, scratch):
    land(sf0001, scratch, "purchase_requests", upto=3)
    def stream():
        return feeds.feed_stream(spark, scratch, "purchase_requests", max_files_per_trigger=1)

    intake.run_purchase_intake(spark, tables, stream(), f"{scratch}/job")
    land(sf0001, scratch, "purchase_requests")
    got, after = intake.run_purchase_intake(spark, tables, stream(), f"{scratch}/job")
    raw = read_table(spark, sf0001, "purchase_requests")
    batch_tables, want = requests.record_purchases(tables, raw, requests.F.to_date("event_ts"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="purchase intake")
    assert_same_rows(spark_rows(after.materials), spark_rows(batch_tables.materials), context="materials")
    assert_same_rows(spark_rows(after.purchases), spark_rows(batch_tables.purchases), context="purchases")


def test_adjustment_intake_equals_batch(spark, tables, sf0001, scratch):
    land(sf0001, scratch, "stock_adjustments")
    stream = feeds.feed_stream(spark, scratch, "stock_adjustments", max_files_per_trigger=1)
    got, after = intake.run_adjustment_intake(spark, tables, stream, f"{scratch}/job")
    batch_tables, want = requests.adjust_stock(tables, read_table(spark, sf0001, "stock_adjustments"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="adjustment intake")
    assert_same_rows(spark_rows(after.materials), spark_rows(batch_tables.materials), context="materials")


def test_completion_requests_equal_batch(spark, tables, sf0001, scratch):
    land(sf0001, scratch, "id_requests", upto=2)
    def stream():
        return feeds.feed_stream(spark, scratch, "id_requests", max_files_per_trigger=1)

    intake.run_completion_requests(spark, tables, stream(), f"{scratch}/job")
    land(sf0001, scratch, "id_requests")
    got, after = intake.run_completion_requests(spark, tables, stream(), f"{scratch}/job")
    batch_tables, want = posting.complete_orders(tables, read_table(spark, sf0001, "id_requests"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="completion requests")
    assert_same_rows(spark_rows(after.materials), spark_rows(batch_tables.materials), context="materials")
    assert_same_rows(spark_rows(after.products), spark_rows(batch_tables.products), context="products")


def test_stock_levels_stream_equals_ledger(spark, tables, sf0001, scratch):
    for name in ("status_events", "purchase_requests", "stock_adjustments"):
        land(sf0001, scratch, name, upto=2)

    def run():
        job = stock.StockStream(spark, tables, f"{scratch}/job", compact_every=2)
        job.run(
            stock.unified_feed(
                feeds.feed_stream(spark, scratch, "status_events", 1),
                feeds.feed_stream(spark, scratch, "purchase_requests", 1),
                feeds.feed_stream(spark, scratch, "stock_adjustments", 1),
            )
        )
        return job

    run()
    for name in ("status_events", "purchase_requests", "stock_adjustments"):
        land(sf0001, scratch, name)
    balances, ledger, late = run().drain()
    want_ledger, want_balances = posting.movement_ledger(
        tables,
        read_table(spark, sf0001, "status_events"),
        read_table(spark, sf0001, "purchase_requests"),
        read_table(spark, sf0001, "stock_adjustments"),
    )
    assert late == 0
    assert_same_rows(spark_rows(balances), spark_rows(want_balances), context="balances")
    assert_same_rows(spark_rows(ledger), spark_rows(want_ledger), context="ledger")
