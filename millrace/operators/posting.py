"""Order status changes and the stock postings they trigger.

When an order enters Completed from another known status, its product gains
the order quantity and every material on the product's bill of materials
loses ``quantity_required x quantity``, the balance being rounded to a whole
number after each order.  Completing twice posts once; reopening and
completing again posts again; an order whose previous status is NULL changes
status but posts nothing.

The status feed may hold replayed copies of an event (same ``seq``) and
events for unknown orders; both are dropped before anything is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import normalize_status
from millrace.operators.ledger import fold_balances
from millrace.operators.requests import id_requests_of
from millrace.operators.sequences import with_previous
from millrace.schema import COMPLETED
from millrace.session import cut_lineage
from millrace.tables import Tables


def order_facts(t: Tables) -> DataFrame:
    """One row per order: product, quantity and normalized stored status.

    Rows sharing an order_id are copies, so the distinct rows of these
    columns are one per order; a distinct over all of them runs as a hash
    aggregate, where keeping one row per order_id would sort."""
    return (
        t.production_orders.select("order_id", "product_id", "quantity", "status")
        .distinct()
        .select("order_id", "product_id", "quantity", normalize_status("status").alias("stored_status"))
    )


def status_transitions(t: Tables, events: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Every event of a known order, once, with ``old_status``: the stored
    status for the order's first event, the previous event's new status
    after that.

    Replays (exact copies) are dropped by a hash over all columns, which
    spreads a long history, and ``with_previous`` splits it over several tasks.
    """
    known = (
        events.select("seq", "event_ts", "order_id", "new_status")
        .distinct()
        .join(order_facts(t), "order_id")
        .withColumn("new_status", normalize_status("new_status"))
    )
    ordered = with_previous(known, ["order_id"], "seq", "new_status", "_previous", "_first", chunk_rows)
    return ordered.withColumn(
        "old_status", F.when(F.col("_first"), F.col("stored_status")).otherwise(F.col("_previous"))
    ).drop("_previous", "_first")


def _entered_completed() -> F.Column:
    return (F.col("new_status") == COMPLETED) & F.col("old_status").isNotNull() & (F.col("old_status") != COMPLETED)


def completion_transitions(t: Tables, events: DataFrame) -> DataFrame:
    """Events that enter Completed from a known, different status:
    ``seq, event_ts, order_id, product_id, quantity``.  A NULL old status
    makes the comparison unknown, so such an event posts nothing."""
    return completions_of(status_transitions(t, events))


def completions_of(transitions: DataFrame) -> DataFrame:
    return transitions.filter(_entered_completed()).select("seq", "event_ts", "order_id", "product_id", "quantity")


def latest_status_of(transitions: DataFrame) -> DataFrame:
    """``order_id, _latest``: the new status of each order's last event."""
    return transitions.groupBy("order_id").agg(F.max_by("new_status", "seq").alias("_latest"))


def transitions_after(
    facts: DataFrame, events: DataFrame, prior: DataFrame, chunk_rows: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Completions of a batch of events that continues earlier ones.

    ``events`` are new events (``seq, event_ts, order_id, new_status``), each
    at most once; ``prior`` holds ``order_id, last_status, last_seq`` for orders
    that had events before.  An order's first new event takes its prior status,
    or its stored status if it has none.  An event that comes too late, after
    one of its order with a higher seq, changes nothing.  Returns the
    completions and ``order_id, last_status, last_seq`` of the orders the batch
    changed.
    """
    known = (
        events.select("seq", "event_ts", "order_id", normalize_status("new_status").alias("new_status"))
        .join(facts, "order_id")
        .join(prior, "order_id", "left")
        .filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
    )
    ordered = with_previous(
        known,
        ["order_id"],
        "seq",
        "new_status",
        "_previous",
        "_first",
        chunk_rows,
    )
    moves = ordered.withColumn(
        "old_status",
        F.when(
            F.col("_first"),
            F.when(F.col("last_seq").isNotNull(), F.col("last_status")).otherwise(F.col("stored_status")),
        ).otherwise(F.col("_previous")),
    )
    completions = completions_of(moves)
    latest = known.groupBy("order_id").agg(
        F.max_by("new_status", "seq").alias("last_status"), F.max("seq").alias("last_seq")
    )
    return completions, latest


def merge_latest_status(t: Tables, events: DataFrame, transitions: DataFrame | None = None) -> DataFrame:
    """Orders (distinct rows) with the status of their latest event, NULL
    included; orders without events keep their normalized stored status."""
    if transitions is None:
        # Replayed copies do not change the status at the highest seq, and
        # the left join from the orders drops unknown orders, so one
        # partially aggregated shuffle of the feed is enough.
        latest = events.groupBy("order_id").agg(
            F.max_by(normalize_status("new_status"), F.col("seq")).alias("_latest")
        )
    else:
        latest = latest_status_of(transitions)
    latest = latest.withColumn("_has_event", F.lit(True))
    orders = t.production_orders.distinct()
    return (
        orders.join(latest, "order_id", "left")
        .withColumn(
            "status",
            F.when(F.col("_has_event"), F.col("_latest")).otherwise(normalize_status("status")),
        )
        .select(*t.production_orders.columns)
    )


def completion_movements(t: Tables, completions: DataFrame) -> DataFrame:
    """Stock movements of completions: ``item_type, item_id, delta`` plus the
    completion's ``seq`` and ``event_ts``.  Products and materials that do
    not exist get no movement."""
    products = completions.join(t.products.select("product_id"), "product_id").select(
        "seq",
        "event_ts",
        F.lit("product").alias("item_type"),
        F.col("product_id").alias("item_id"),
        F.col("quantity").cast("decimal(21,2)").alias("delta"),
    )
    # Quantities per (product, seq) meet the bill of materials here; the
    # join is on product_id, and adaptive execution splits hot products.
    materials = (
        completions.filter(F.col("product_id").isNotNull())
        .join(t.bom, "product_id")
        .join(t.materials.select("material_id"), "material_id")
        .select(
            "seq",
            "event_ts",
            F.lit("material").alias("item_type"),
            F.col("material_id").alias("item_id"),
            (-(F.col("quantity_required") * F.col("quantity"))).cast("decimal(21,2)").alias("delta"),
        )
    )
    return products.unionByName(materials)


def _credit_products(products: DataFrame, completions: DataFrame) -> DataFrame:
    added = completions.groupBy("product_id").agg(F.sum("quantity").alias("_added"))
    return (
        products.join(added, "product_id", "left")
        .withColumn(
            "stock_quantity",
            F.col("stock_quantity") + F.coalesce("_added", F.lit(0).cast("bigint")),
        )
        .select(*products.columns)
    )


def _consume_materials(t: Tables, completions: DataFrame, chunk_rows: int | None) -> DataFrame:
    moves = completion_movements(t, completions).filter(F.col("item_type") == "material")
    openings = t.materials.select(F.col("material_id").alias("item_id"), F.col("stock_quantity").alias("opening"))
    _, balances = fold_balances(
        moves.select("item_id", "seq", "delta"), openings, ["item_id"], ["seq"], chunk_rows=chunk_rows
    )
    return (
        t.materials.join(balances.withColumnRenamed("item_id", "material_id"), "material_id", "left")
        .withColumn("stock_quantity", F.coalesce("balance", "stock_quantity"))
        .select(*t.materials.columns)
    )


def post_completions(t: Tables, completions: DataFrame, chunk_rows: int | None = None) -> Tables:
    """Credit products and consume materials for completions, in seq order."""
    return t.with_tables(
        products=_credit_products(t.products, completions),
        materials=_consume_materials(t, completions, chunk_rows),
    )


def post_status_events(t: Tables, events: DataFrame, chunk_rows: int | None = None) -> tuple[Tables, DataFrame]:
    """Apply the status feed in seq order: new order statuses and stock.

    Returns the new tables and the completions that posted stock.
    """
    transitions = cut_lineage(status_transitions(t, events, chunk_rows))
    completions = completions_of(transitions)
    posted = post_completions(t, completions, chunk_rows)
    return posted.with_tables(production_orders=merge_latest_status(t, events, transitions)), completions


def stock_levels(t: Tables) -> DataFrame:
    """``item_type, item_id, stock_quantity`` of every product and material."""
    return t.products.select(
        F.lit("product").alias("item_type"), F.col("product_id").alias("item_id"), "stock_quantity"
    ).unionByName(
        t.materials.select(F.lit("material").alias("item_type"), F.col("material_id").alias("item_id"), "stock_quantity")
    )


def complete_orders(t: Tables, raw: DataFrame, chunk_rows: int | None = None) -> tuple[Tables, DataFrame]:
    """Mark requested orders Completed and post stock; one outcome per request.

    The first request for an order sets it to Completed (``applied``, or
    ``unchanged`` when it already was); later requests are ``unchanged``.
    Unknown ids are ``not_found`` and malformed ones ``rejected``.  An applied
    request posts stock, in seq order, unless the old status was NULL.
    """
    requests = id_requests_of(raw, "complete_order").withColumnRenamed("id", "order_id")
    facts = order_facts(t).withColumn("_known", F.lit(True))
    first = (
        requests.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("seq").alias("_first_seq"))
    )
    judged = (
        requests.join(facts, "order_id", "left")
        .join(first, "order_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("order_id").isNull(), F.lit("rejected"))
            .when(F.col("_known").isNull(), F.lit("not_found"))
            .when(
                (F.col("seq") == F.col("_first_seq"))
                & (F.col("stored_status").isNull() | (F.col("stored_status") != COMPLETED)),
                F.lit("applied"),
            )
            .otherwise(F.lit("unchanged")),
        )
    )
    judged = cut_lineage(judged)
    completions = judged.filter((F.col("outcome") == "applied") & F.col("stored_status").isNotNull()).select(
        "seq", "event_ts", "order_id", "product_id", "quantity"
    )
    completed_ids = first.select("order_id").join(facts.select("order_id"), "order_id").withColumn("_done", F.lit(True))
    orders = (
        t.production_orders.distinct()
        .join(completed_ids, "order_id", "left")
        .withColumn("status", F.when(F.col("_done"), F.lit(COMPLETED)).otherwise(F.col("status")))
        .select(*t.production_orders.columns)
    )
    posted = post_completions(t, completions, chunk_rows).with_tables(production_orders=orders)
    return posted, judged.select("seq", "order_id", "outcome")


# Order of sources for movements with the same event time.
SOURCE_RANK = {"completion": 0, "purchase": 1, "adjustment": 2}


def source_rank() -> F.Column:
    """Rank of a movement's ``source`` among movements at the same time."""
    return (
        F.when(F.col("source") == "completion", F.lit(SOURCE_RANK["completion"]))
        .when(F.col("source") == "purchase", F.lit(SOURCE_RANK["purchase"]))
        .otherwise(F.lit(SOURCE_RANK["adjustment"]))
    )


def ledger_movements(
    t: Tables, completions: DataFrame, purchase_requests: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Every stock movement: ``source, source_seq, event_ts, item_type,
    item_id, delta``.  Completions credit products and consume materials;
    applied purchase requests and stock adjustments change materials."""
    from millrace.operators.requests import judge_adjustments, judge_purchase_requests

    done = completion_movements(t, completions).select(
        F.lit("completion").alias("source"),
        F.col("seq").alias("source_seq"),
        "event_ts",
        "item_type",
        "item_id",
        "delta",
    )
    bought = (
        judge_purchase_requests(t, purchase_requests)
        .filter(F.size("reasons") == 0)
        .select(
            F.lit("purchase").alias("source"),
            F.col("seq").alias("source_seq"),
            "event_ts",
            F.lit("material").alias("item_type"),
            F.col("material_id").alias("item_id"),
            F.col("quantity").cast("decimal(21,2)").alias("delta"),
        )
    )
    adjusted = (
        judge_adjustments(t, adjustments)
        .filter(F.col("outcome") == "applied")
        .select(
            F.lit("adjustment").alias("source"),
            F.col("seq").alias("source_seq"),
            "event_ts",
            F.lit("material").alias("item_type"),
            F.col("material_id").alias("item_id"),
            F.col("quantity").cast("decimal(21,2)").alias("delta"),
        )
    )
    return done.unionByName(bought).unionByName(adjusted)


def movement_ledger(
    t: Tables,
    events: DataFrame,
    purchase_requests: DataFrame,
    adjustments: DataFrame,
    chunk_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The ordered ledger with the balance after each movement, and the
    final ``item_type, item_id, stock_quantity`` of every product and
    material.  Per item, movements go by event time, then source
    (completion, purchase, adjustment), then seq."""
    completions = completions_of(status_transitions(t, events, chunk_rows))
    movements = ledger_movements(t, completions, purchase_requests, adjustments).withColumn(
        "_source_rank", source_rank()
    )
    openings = stock_levels(t).withColumnRenamed("stock_quantity", "opening")
    rows, balances = fold_balances(
        movements,
        openings,
        ["item_type", "item_id"],
        ["event_ts", "_source_rank", "source_seq"],
        chunk_rows=chunk_rows,
    )
    ledger = rows.select("source", "source_seq", "event_ts", "item_type", "item_id", "delta", "balance_after")
    return ledger, balances.withColumnRenamed("balance", "stock_quantity")
