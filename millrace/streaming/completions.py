"""Completions read from the status feed as a stream.

Each micro-batch takes the orders' last statuses committed by earlier
micro-batches (see ``KeyedState``), finds the events that enter Completed
with window functions over the batch, and commits the completions and the
statuses of the orders it touched together.  Events apply in seq order
whatever order files land in (see ``SequencedStream``), and a replayed
micro-batch overwrites its own output, so no completion is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millrace.operators.posting import order_facts, transitions_after
from millrace.streaming.sequenced import SequencedStream
from millrace.streaming.state import BatchStore, KeyedState
from millrace.tables import Tables

COMPLETION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
ORDER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("last_status", T.StringType()),
        T.StructField("last_seq", T.LongType()),
    ]
)


class CompletionStream:
    """Completion tracking with its state and outputs under ``root``."""

    def __init__(self, spark: SparkSession, t: Tables, root: str, compact_every: int = 20):
        self.spark = spark
        self.facts = order_facts(t)
        self.root = root.rstrip("/")
        self.store = BatchStore(spark, f"{self.root}/store")
        self.statuses = KeyedState(self.store, "order_status", ORDER_STATUS_SCHEMA, "order_id", compact_every)

    def apply(self, events: DataFrame, batch_id: int, scalars: dict) -> dict:
        completions, changed = transitions_after(self.facts, events, self.statuses.read(batch_id))
        self.store.write_output(batch_id, "completions", completions)
        self.statuses.write(batch_id, changed)
        return {}

    def run(self, status_stream: DataFrame) -> DataFrame:
        SequencedStream(self.store, self.apply, {}).run(status_stream, self.root)
        return self.completions()

    def completions(self) -> DataFrame:
        return self.store.read_output("completions", COMPLETION_SCHEMA).drop("batch_id")
