"""Numbers that never arrive, arrive late or twice, and what a job leaves on
disk.  Micro-batches are handed over one by one."""

import os

import pytest
from pyspark.sql import types as T

from millrace import jobs
from millrace.operators.posting import order_facts
from millrace.streaming.completions import CompletionStream
from millrace.streaming.sequenced import SequencedStream
from millrace.streaming.state import BatchStore, KeyedState
from millrace.tables import read_tables

SEQ = T.StructType([T.StructField("seq", T.LongType())])


class Recorder:
    """A job that writes down which numbers each batch applies."""

    def __init__(self, spark, root, **settings):
        self.spark = spark
        self.store = BatchStore(spark, root)
        self.job = SequencedStream(self.store, self.apply, {"rows": 0}, **settings)

    def apply(self, rows, batch_id, scalars):
        self.store.write_output(batch_id, "applied", rows.select("seq"))
        return {"rows": scalars["rows"] + rows.count()}

    def hand_over(self, batch_id, *numbers):
        self.job.handle(self.spark.createDataFrame([(n,) for n in numbers], SEQ), batch_id)
        return self.applied().get(batch_id, [])

    def applied(self):
        found: dict[int, list[int]] = {}
        for r in self.store.read_output("applied", SEQ).collect():
            found.setdefault(r.batch_id, []).append(r.seq)
        return {b: sorted(numbers) for b, numbers in found.items()}


def test_a_number_that_never_arrives_is_given_up(spark, scratch):
    job = Recorder(spark, scratch, patience=2)
    assert job.hand_over(0, 1, 2, 4, 4, 5) == [1, 2]
    assert job.hand_over(1, 6, 5, 9) == []
    # What waits is a draft at the end of a run.
    job.job.settle(SEQ)
    assert job.applied() == {0: [1, 2], 2: [4, 5, 6, 9]}
    # 3 is given up for those that waited long enough, and what follows them.
    assert job.hand_over(2, 10) == [4, 5, 6]
    assert job.hand_over(3, 7, 2) == [7, 9, 10]
    assert job.hand_over(4, 11) == [11]
    # Late rows are applied once, replays never.
    assert job.hand_over(5, 3, 8, 12, 4) == [3, 8, 12]
    assert job.hand_over(6, 3, 8, 13) == [13]
    # Nothing waits behind the old gaps.
    assert job.store.scalars(6, {})["waiting_since"] is None
    assert job.store.scalars(6, {})["rows"] == 13


def test_a_replayed_batch_changes_nothing(spark, scratch):
    job = Recorder(spark, scratch, patience=1)
    job.hand_over(0, 1, 3)
    first = job.hand_over(1, 5)
    assert first == job.hand_over(1, 5) == Recorder(spark, scratch, patience=1).hand_over(1, 5) == [3]
    assert job.hand_over(2, 2) == [2, 5]


def test_feeds_wait_for_their_own_numbers(spark, scratch):
    store = BatchStore(spark, scratch)

    def apply(rows, batch_id, scalars):
        store.write_output(batch_id, "applied", rows)
        return {}

    schema = T.StructType([T.StructField("feed", T.StringType()), *SEQ.fields])
    job = SequencedStream(store, apply, {}, ("a", "b"), patience=1)
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [("a", 2), ("a", 4)], [("b", 1), ("a", 3)]]):
        job.handle(spark.createDataFrame(rows, schema), batch_id)
    found = {(r.batch_id, r.feed, r.seq) for r in store.read_output("applied", schema).collect()}
    assert found == {(0, "a", 1), (1, "a", 2), (1, "b", 2), (2, "a", 3), (2, "a", 4), (2, "b", 1)}


def test_state_stays_small(spark, scratch):
    """However many batches have run, the job's folders hold those since the
    last compaction but one."""
    store = BatchStore(spark, scratch)
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])
    state = KeyedState(store, "latest", schema, "key", compact_every=3)
    for batch_id in range(11):
        state.write(batch_id, spark.createDataFrame([(batch_id % 4, batch_id)], schema))
        store.commit(batch_id, {})
    assert {tuple(r) for r in state.read(11).collect()} == {(0, 8), (1, 9), (2, 10), (3, 7)}
    changes = [f for f in os.listdir(f"{scratch}/out/latest_changes") if f.startswith("batch_id")]
    assert sorted(changes) == ["batch_id=10", "batch_id=9"]
    assert len(os.listdir(f"{scratch}/state/latest")) == 1
    assert len([f for f in os.listdir(f"{scratch}/commits") if f.isdigit()]) == 2


def test_a_late_reopening_does_not_undo_a_later_completion(spark, sf0001, scratch):
    t = read_tables(spark, sf0001)
    order = order_facts(t).filter("stored_status = 'Pending' and product_id is not null").first()
    job = CompletionStream(spark, t, scratch)
    batches = SequencedStream(job.store, job.apply, {}, patience=1)
    schema = "seq bigint, event_ts timestamp, order_id bigint, new_status string"

    def hand_over(batch_id, *events):
        rows = [(seq, None, order.order_id, status) for seq, status in events]
        batches.handle(spark.createDataFrame(rows, schema), batch_id)
        return sorted(r.seq for r in job.completions().collect())

    assert hand_over(0, (1, "Completed"), (3, "Completed")) == [1]
    assert hand_over(1, (4, "Completed")) == [1]
    # The order was reopened in between, but its later events were applied.
    assert hand_over(2, (2, "Pending")) == [1]
    assert hand_over(3, (5, "Completed")) == [1]
    assert hand_over(4, (6, "Pending"), (7, "Completed")) == [1, 7]


@pytest.mark.parametrize("job", [jobs.stream_order_intake, jobs.stream_stock_levels])
def test_a_job_started_again_goes_on_where_it_stopped(spark, sf0001, scratch, job):
    first = sorted(map(tuple, job(spark, sf0001, root=scratch).collect()), key=str)
    assert first == sorted(map(tuple, job(spark, sf0001, root=scratch).collect()), key=str)
    assert sorted(os.listdir(f"{scratch}/tables")) == ["000000", "000001"]
