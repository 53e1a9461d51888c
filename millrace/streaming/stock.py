"""Stock balances kept current from three streamed feeds.

Completions (from the status feed), applied purchase requests and applied
stock adjustments move stock.  Per item, movements apply in event-time
order, then by source (completion, purchase, adjustment), then seq, with the
balance rounded to a whole number after each.  Because feeds arrive out of
event-time order, a movement is held until the watermark -- the latest event
time seen minus the lateness allowance, the smallest over the three feeds as
Spark does for several inputs -- has passed it; a row that arrives below the
watermark is late: its movement is dropped and counted.  When the stream has
delivered everything, ``drain`` applies the movements still held.

State lives in the job's own folder: held movements as one committed
snapshot per micro-batch (see ``BatchStore``), balances and order statuses
as each batch's changes with periodic compaction (see ``KeyedState``), so a
replayed batch recomputes the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.ledger import fold_balances
from millrace.operators.posting import (
    completion_movements,
    order_facts,
    source_rank,
    stock_levels,
    transitions_after,
)
from millrace.operators.requests import judge_adjustments, judge_purchase_requests
from millrace.session import cut_lineage
from millrace.sources import fs
from millrace.streaming.completions import ORDER_STATUS_SCHEMA
from millrace.streaming.sequenced import SequencedStream
from millrace.streaming.state import BatchStore, KeyedState
from millrace.tables import Tables

FEEDS = ("status", "purchase", "adjustment")
SCALARS = {"late_rows": 0, **{f"max_ts_{f}": None for f in FEEDS}}

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_seq", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("delta", T.DecimalType(21, 2)),
    ]
)
LEDGER_SCHEMA = T.StructType(list(MOVEMENT_SCHEMA.fields) + [T.StructField("balance_after", T.LongType())])
BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("item_type", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("stock_quantity", T.LongType()),
    ]
)


def unified_feed(status: DataFrame, purchases: DataFrame, adjustments: DataFrame) -> DataFrame:
    """The three feeds as one stream with a ``feed`` column."""
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    return (
        status.select(
            F.lit("status").alias("feed"), "seq", "event_ts", "order_id", "new_status",
            null_s.alias("supplier_id"), null_s.alias("material_id"), null_s.alias("quantity"), null_s.alias("total_cost"),
        )
        .unionByName(
            purchases.select(
                F.lit("purchase").alias("feed"), "seq", "event_ts", null_l.alias("order_id"), null_s.alias("new_status"),
                "supplier_id", "material_id", "quantity", "total_cost",
            )
        )
        .unionByName(
            adjustments.select(
                F.lit("adjustment").alias("feed"), "seq", "event_ts", null_l.alias("order_id"), null_s.alias("new_status"),
                null_s.alias("supplier_id"), "material_id", "quantity", null_s.alias("total_cost"),
            )
        )
    )


@dataclass
class StockStream:
    """A running stock-level job: its folder, tables and lateness allowance."""

    spark: SparkSession
    tables: Tables
    root: str
    allowance: dt.timedelta = dt.timedelta(days=3)
    chunk_rows: int | None = None

    compact_every: int = 20

    def __post_init__(self) -> None:
        self.store = BatchStore(self.spark, f"{self.root}/store")
        self.facts = order_facts(self.tables)
        self.statuses = KeyedState(self.store, "order_status", ORDER_STATUS_SCHEMA, "order_id", self.compact_every)
        self.balances = KeyedState(
            self.store,
            "balances",
            BALANCE_SCHEMA,
            ["item_type", "item_id"],
            self.compact_every,
            initial=stock_levels(self.tables),
        )

    # -- state -----------------------------------------------------------------
    def _pending(self, batch_id: int) -> DataFrame:
        """Movements that a batch left to wait for the watermark."""
        if batch_id < 0:
            return self.spark.createDataFrame([], MOVEMENT_SCHEMA)
        return self.store.read_state("pending", batch_id, MOVEMENT_SCHEMA)

    # -- one micro-batch --------------------------------------------------------
    def _completions(self, events: DataFrame, order_status: DataFrame) -> tuple[DataFrame, DataFrame]:
        return transitions_after(self.facts, events, order_status, self.chunk_rows)

    def _movements(self, batch: DataFrame, order_status: DataFrame) -> tuple[DataFrame, DataFrame]:
        events = batch.filter(F.col("feed") == "status").select("seq", "event_ts", "order_id", "new_status")
        completions, updated = self._completions(events, order_status)
        done = completion_movements(self.tables, completions).select(
            F.lit("completion").alias("source"), F.col("seq").alias("source_seq"), "event_ts", "item_type", "item_id", "delta"
        )
        bought = (
            judge_purchase_requests(
                self.tables,
                batch.filter(F.col("feed") == "purchase").select(
                    "seq", "event_ts", "supplier_id", "material_id", "quantity", "total_cost"
                ),
            )
            .filter(F.size("reasons") == 0)
            .select(
                F.lit("purchase").alias("source"), F.col("seq").alias("source_seq"), "event_ts",
                F.lit("material").alias("item_type"), F.col("material_id").alias("item_id"),
                F.col("quantity").cast("decimal(21,2)").alias("delta"),
            )
        )
        adjusted = (
            judge_adjustments(
                self.tables,
                batch.filter(F.col("feed") == "adjustment").select("seq", "event_ts", "material_id", "quantity"),
            )
            .filter(F.col("outcome") == "applied")
            .select(
                F.lit("adjustment").alias("source"), F.col("seq").alias("source_seq"), "event_ts",
                F.lit("material").alias("item_type"), F.col("material_id").alias("item_id"),
                F.col("quantity").cast("decimal(21,2)").alias("delta"),
            )
        )
        return done.unionByName(bought).unionByName(adjusted), updated

    def _apply(self, ready: DataFrame, balances: DataFrame) -> tuple[DataFrame, DataFrame]:
        openings = balances.select("item_type", "item_id", F.col("stock_quantity").alias("opening"))
        rows, new_balances = fold_balances(
            ready.withColumn("_source_rank", source_rank()),
            openings,
            ["item_type", "item_id"],
            ["event_ts", "_source_rank", "source_seq"],
            chunk_rows=self.chunk_rows,
        )
        ledger = rows.select(*[f.name for f in LEDGER_SCHEMA.fields])
        return ledger, new_balances.withColumnRenamed("balance", "stock_quantity")

    def _watermark(self, max_ts: dict[str, int | None]) -> int | None:
        """Micros below which no row may still arrive: the smallest of the
        feeds' latest event times, minus the allowance; None until every
        feed has delivered a row."""
        if any(max_ts[f] is None for f in FEEDS):
            return None
        return min(max_ts[f] for f in FEEDS) - self.allowance // dt.timedelta(microseconds=1)

    def apply(self, fresh: DataFrame, batch_id: int, s: dict) -> dict:
        """Turn a batch's rows into movements and apply those that no earlier
        one can precede any more.  Every status event counts for its order,
        late or not; only late movements are dropped, and they are counted."""
        store = self.store
        latest = {
            r["feed"]: r["ts"] for r in fresh.groupBy("feed").agg(F.max(F.unix_micros("event_ts")).alias("ts")).collect()
        }
        before = {f: s[f"max_ts_{f}"] for f in FEEDS}
        watermark = self._watermark(before)
        movements, changed_statuses = self._movements(fresh, self.statuses.read(batch_id))
        late_rows = 0
        if watermark is not None:
            movements = cut_lineage(movements)
            late = F.unix_micros("event_ts") < F.lit(watermark)
            late_rows = movements.filter(late).select("source", "source_seq").distinct().count()
            movements = movements.filter(~late)
        pending = cut_lineage(self._pending(batch_id - 1).unionByName(movements))
        after = {f: max((x for x in (before[f], latest.get(f)) if x is not None), default=None) for f in FEEDS}
        cutoff = self._watermark(after)
        # Until every feed has delivered a row, nothing is ready.
        passed = F.lit(False) if cutoff is None else F.unix_micros("event_ts") < F.lit(cutoff)
        ready = pending.filter(passed)
        ledger, balances = self._apply(ready, self.balances.read(batch_id))
        store.write_output(batch_id, "ledger", ledger)
        moved = ready.select("item_type", "item_id").distinct()
        self.balances.write(batch_id, balances.join(moved, ["item_type", "item_id"], "left_semi"))
        store.write_state("pending", batch_id, pending.filter(~passed))
        store.replace(batch_id, store.state_path("pending", batch_id - 1))
        self.statuses.write(batch_id, changed_statuses)
        return {"late_rows": int(s["late_rows"] or 0) + late_rows, **{f"max_ts_{f}": after[f] for f in FEEDS}}

    def run(self, stream: DataFrame) -> None:
        SequencedStream(self.store, self.apply, SCALARS, FEEDS).run(stream, self.root)

    def drain(self) -> tuple[DataFrame, DataFrame, int]:
        """Apply every movement still held; returns final balances, the
        whole ledger and the number of rows dropped as late.

        The result is kept per last committed batch, so draining again
        without new data reads it back; a drain that failed half way is
        written again."""
        latest = self.store.latest()
        last = -1 if latest is None else latest
        s = self.store.scalars(last, SCALARS)
        draft = "" if self.store.draft is None else "-draft"
        path = f"{self.root}/final/{last:012d}{draft}"
        if not fs.exists(self.spark, f"{path}/balances/_SUCCESS"):
            current = self.balances.read(last + 1)
            ledger_tail, balances = self._apply(self._pending(last), current)
            ledger_tail.write.mode("overwrite").parquet(f"{path}/ledger_tail")
            balances.write.mode("overwrite").parquet(f"{path}/balances")
        ledger = (
            self.store.read_output("ledger", LEDGER_SCHEMA)
            .drop("batch_id")
            .unionByName(self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/ledger_tail"))
        )
        return self.spark.read.parquet(f"{path}/balances"), ledger, int(s["late_rows"] or 0)
