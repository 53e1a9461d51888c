"""Stock at earlier moments, read off the movement ledger.

The ledger holds the balance after each movement, so the stock at a moment is
that after the item's last movement before it.  Only the last movement of a period
is kept per task before anything is shuffled, so busy items cost no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.posting import source_rank
from millrace.operators.reports import inventory_valuation
from millrace.tables import Tables

ITEM = ["item_type", "item_id"]


def last_balance() -> Column:
    """The balance after the last movement of a group, in the ledger's order."""
    return F.max_by("balance_after", F.struct("event_ts", source_rank(), "source_seq"))


def month_end_stock(t: Tables, ledger: DataFrame) -> DataFrame:
    """Stock and value of every product and material at the end of each month
    from the first to the last movement, at current prices and costs.

    Months in which an item did not move take the stock of the month before,
    and the stored stock before its first movement."""
    month = F.trunc("event_ts", "month")
    moved = ledger.groupBy(*ITEM, month.alias("month")).agg(last_balance().alias("balance"))
    first, last = ledger.agg(F.min(month), F.max(month)).first()
    items = inventory_valuation(t).select(*ITEM, "stock_quantity", "unit_value")
    if first is None:
        months = F.array().cast("array<date>")
    else:
        months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    upto = Window.partitionBy(*ITEM).orderBy("month")
    stock = F.coalesce(F.last("balance", ignorenulls=True).over(upto), F.col("stock_quantity"))
    return (
        items.withColumn("month", F.explode(months))
        .join(moved, [*ITEM, "month"], "left")
        .withColumn("stock_quantity", stock)
        .select("month", *ITEM, "stock_quantity", (F.col("stock_quantity") * F.col("unit_value")).cast("decimal(21,2)").alias("stock_value"))
    )


def stock_reconciliation(t: Tables, ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Stock that was read off later against what the ledger leads one to
    expect at that moment, per material; a difference of 0 means that all is
    explained.  Materials that were never read, and readings of unknown
    materials, have no expectation."""
    opening = t.materials.select("material_id", F.col("stock_quantity").alias("opening_stock"))
    stored = readings.select("material_id", "read_at", F.col("stock_quantity").alias("stored_stock"))
    moves = ledger.filter(F.col("item_type") == "material").withColumnRenamed("item_id", "material_id")
    counted = (
        moves.join(stored.select("material_id", "read_at"), "material_id")
        .filter(F.col("event_ts") <= F.col("read_at"))
        .groupBy("material_id")
        .agg(F.sum("delta").alias("moved"), last_balance().alias("balance"))
    )
    both = F.col("opening_stock").isNotNull() & F.col("stored_stock").isNotNull()
    expected = F.coalesce("balance", "opening_stock")
    return (
        opening.join(stored, "material_id", "full")
        .join(counted, "material_id", "left")
        .select(
            "material_id",
            "opening_stock",
            F.when(both, F.coalesce("moved", F.lit(0))).cast("decimal(38,2)").alias("movement_total"),
            F.when(both, expected).alias("expected_stock"),
            "stored_stock",
            F.when(both, F.col("stored_stock").cast("bigint") - expected).alias("difference"),
        )
    )
