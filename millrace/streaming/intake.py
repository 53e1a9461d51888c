"""Typed-in requests processed continuously with ``foreachBatch``.

Each micro-batch is checked and applied exactly like the batch job over the
same rows, starting from the state earlier micro-batches committed: the
last key handed out, and for completions the orders already requested and the
current stock (both kept as each batch's changes).  Requests apply in seq order
whatever order files land in (see ``SequencedStream``), so new keys keep
increasing with seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import requests
from millrace.operators.keys import max_key
from millrace.operators.posting import complete_orders
from millrace.schema import COMPLETED
from millrace.streaming.sequenced import SequencedStream
from millrace.streaming.state import BatchStore, KeyedState
from millrace.tables import Tables, with_wide_stock

ORDER_OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
PURCHASE_OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
ADJUSTMENT_OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("material_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
COMPLETION_OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)
REQUESTED = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("done", T.BooleanType())])
STOCK_DELTAS = T.StructType([T.StructField("material_id", T.LongType()), T.StructField("delta", T.LongType())])


def run_order_intake(spark: SparkSession, t: Tables, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Create orders from streamed order requests.  Returns the outcomes of
    every request and the orders table with the created orders."""
    store = BatchStore(spark, f"{root}/store")
    base_id = max_key(t.production_orders, "order_id")

    def apply(fresh: DataFrame, batch_id: int, s: dict) -> dict:
        created, outcomes = requests.new_orders(t, fresh, s["last_id"])
        store.write_output(batch_id, "outcomes", outcomes)
        store.write_output(batch_id, "created", created)
        return {"last_id": max(s["last_id"], max_key(created, "order_id"))}

    SequencedStream(store, apply, {"last_id": base_id}).run(stream, root)
    outcomes = store.read_output("outcomes", ORDER_OUTCOMES).drop("batch_id")
    created = store.read_output("created", t.production_orders.schema).drop("batch_id")
    return outcomes, t.production_orders.unionByName(created)


def run_purchase_intake(spark: SparkSession, t: Tables, stream: DataFrame, root: str) -> tuple[DataFrame, Tables]:
    """Record streamed purchase requests, dated by the UTC day of their event
    time, and raise material stock."""
    store = BatchStore(spark, f"{root}/store")
    base_id = max_key(t.purchases, "purchase_id")

    def apply(fresh: DataFrame, batch_id: int, s: dict) -> dict:
        added, outcomes = requests.new_purchases(t, fresh, F.to_date("event_ts"), s["last_id"])
        store.write_output(batch_id, "outcomes", outcomes)
        store.write_output(batch_id, "purchases", added)
        return {"last_id": max(s["last_id"], max_key(added, "purchase_id"))}

    SequencedStream(store, apply, {"last_id": base_id}).run(stream, root)
    outcomes = store.read_output("outcomes", PURCHASE_OUTCOMES).drop("batch_id")
    added = store.read_output("purchases", t.purchases.schema).drop("batch_id")
    deltas = added.select("material_id", F.col("quantity").cast("bigint").alias("delta"))
    materials = requests.add_material_stock(t.materials, deltas)
    return outcomes, t.with_tables(purchases=t.purchases.unionByName(added), materials=materials)


def run_adjustment_intake(spark: SparkSession, t: Tables, stream: DataFrame, root: str) -> tuple[DataFrame, Tables]:
    """Apply streamed stock adjustments; applied quantities add in any order."""
    store = BatchStore(spark, f"{root}/store")

    def apply(fresh: DataFrame, batch_id: int, s: dict) -> dict:
        judged = requests.judge_adjustments(t, fresh)
        store.write_output(batch_id, "outcomes", judged.select("seq", "material_id", "outcome", "reasons"))
        store.write_output(
            batch_id,
            "stock_deltas",
            judged.filter(F.col("outcome") == "applied").select(
                "material_id", F.col("quantity").cast("bigint").alias("delta")
            ),
        )
        return {}

    SequencedStream(store, apply, {}).run(stream, root)
    outcomes = store.read_output("outcomes", ADJUSTMENT_OUTCOMES).drop("batch_id")
    deltas = store.read_output("stock_deltas", STOCK_DELTAS).drop("batch_id")
    return outcomes, t.with_tables(materials=requests.add_material_stock(t.materials, deltas))


def _stock_changed(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` whose stock differs from ``before``."""
    old = before.select(key, F.col("stock_quantity").alias("_old"))
    return (
        after.join(old, key, "left")
        .filter(~F.col("stock_quantity").eqNullSafe(F.col("_old")))
        .select(*after.columns)
    )


def run_completion_requests(
    spark: SparkSession,
    t: Tables,
    stream: DataFrame,
    root: str,
    chunk_rows: int | None = None,
    compact_every: int = 20,
) -> tuple[DataFrame, Tables]:
    """Complete streamed order-completion requests and post stock, in seq
    order across micro-batches.  Each batch starts from the stock and the
    set of requested orders committed by earlier ones; it records only the
    products and materials whose stock it changed."""
    t = with_wide_stock(t)
    store = BatchStore(spark, f"{root}/store")
    requested = KeyedState(store, "requested", REQUESTED, "order_id", compact_every)
    products = KeyedState(store, "products", t.products.schema, "product_id", compact_every, initial=t.products)
    materials = KeyedState(store, "materials", t.materials.schema, "material_id", compact_every, initial=t.materials)

    def current(before: int, orders: DataFrame) -> Tables:
        marked = (
            orders.distinct()
            .join(requested.read(before), "order_id", "left")
            .withColumn("status", F.when(F.col("done"), F.lit(COMPLETED)).otherwise(F.col("status")))
            .select(*orders.columns)
        )
        return t.with_tables(
            production_orders=marked, products=products.read(before), materials=materials.read(before)
        )

    def apply(fresh: DataFrame, batch_id: int, s: dict) -> dict:
        fresh = fresh.filter(F.col("request_type") == "complete_order")
        named = requests.id_requests_of(fresh, "complete_order").select(F.col("id").alias("order_id"))
        before = current(batch_id, t.production_orders.join(named, "order_id", "left_semi"))
        after, outcomes = complete_orders(before, fresh, chunk_rows)
        store.write_output(batch_id, "outcomes", outcomes)
        known = outcomes.filter(F.col("outcome").isin("applied", "unchanged")).select("order_id").distinct()
        requested.write(batch_id, known.withColumn("done", F.lit(True)))
        products.write(batch_id, _stock_changed(after.products, before.products, "product_id"))
        materials.write(batch_id, _stock_changed(after.materials, before.materials, "material_id"))
        return {}

    SequencedStream(store, apply, {}).run(stream, root)
    outcomes = store.read_output("outcomes", COMPLETION_OUTCOMES).drop("batch_id")
    last = store.latest()
    return outcomes, current(0 if last is None else last + 1, t.production_orders)
