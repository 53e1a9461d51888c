"""Which supply each use of a material drew on, oldest stock first.

Uses and supplies of a material are laid end to end, each side from unit 0 on in
the ledger's order.  A use drew on the supplies that lie at the same units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.posting import source_rank
from millrace.operators.requests import judge_purchase_requests
from millrace.session import stored
from millrace.tables import Tables

# Movements that a stretch of a material's units holds on average.
STRETCH_ROWS = 10_000


def material_lots(t: Tables, ledger: DataFrame, events: DataFrame, purchase_requests: DataFrame) -> DataFrame:
    """Opening stock and ledger movements of all known materials that supply or
    use something: ``material_id, event_ts, source, source_seq, order_id,
    supplier_id, used`` and ``size`` in hundredths of a unit."""
    none = F.lit(None).cast("bigint")
    completed = events.select(F.lit("completion").alias("source"), F.col("seq").alias("source_seq"), "order_id", none.alias("supplier_id"))
    bought = judge_purchase_requests(t, purchase_requests).filter(F.size("reasons") == 0)
    bought = bought.select(F.lit("purchase"), "seq", none, "supplier_id")
    parties = completed.distinct().union(bought)
    moved = (
        ledger.filter(F.col("item_type") == "material")
        .withColumnRenamed("item_id", "material_id")
        .join(t.materials.select("material_id"), "material_id", "left_semi")
        .join(parties, ["source", "source_seq"], "left")
        .select("material_id", "event_ts", "source", "source_seq", "order_id", "supplier_id", "delta")
    )
    opening = t.materials.select(
        "material_id", F.lit(None).cast("timestamp"), F.lit("opening"), none, none, none, F.col("stock_quantity").cast("decimal(21,2)")
    )
    hundredths = (F.col("delta") * 100).cast("bigint")
    return (
        moved.union(opening)
        .filter(F.col("delta") != 0)
        .select("*", (F.col("delta") < 0).alias("used"), F.abs(hundredths).alias("size"))
        .drop("delta")
    )


def with_places(lots: DataFrame, stretch_rows: int) -> DataFrame:
    """Add ``until``, the units of the lot's side up to its end, and ``width``,
    the units in a stretch of its material.

    Both are taken from sums per day, so a task orders one day of a material at a
    time, and none receives all lots of a busy material.
    Opening stock has no time and comes first."""
    side = ["material_id", "used"]
    dated = lots.withColumn("day", F.coalesce(F.to_date("event_ts"), F.lit("0001-01-01").cast("date")))
    earlier = Window.partitionBy(*side).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    material = Window.partitionBy("material_id")
    days = dated.groupBy(*side, "day").agg(F.sum("size").alias("units"), F.count(F.lit(1)).alias("lots"))
    # Dealt by material once, for both windows.
    days = days.repartition("material_id").withColumn("before", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
    stretches = F.ceil(F.sum("lots").over(material) / F.lit(stretch_rows))
    width = F.ceil(F.max(F.col("before") + F.col("units")).over(material) / stretches)
    days = days.select(*side, "day", "before", width.alias("width"))
    same_day = Window.partitionBy(*side, "day").orderBy("event_ts", source_rank(), "source_seq")
    summed = dated.withColumn("within", F.sum("size").over(same_day))
    return summed.join(days, [*side, "day"]).withColumn("until", F.col("before") + F.col("within")).drop("day", "before", "within")


def trace_material_lots(
    t: Tables, ledger: DataFrame, events: DataFrame, purchase_requests: DataFrame, stretch_rows: int = STRETCH_ROWS
) -> DataFrame:
    """One row per use and supply of a material that share units, with the
    completed order and the supplier, to recall what a faulty delivery went into.

    The n-th unit used is the n-th unit supplied, even if it was supplied later.
    Uses that no supply covers have NULL as their supply; unused supplies have no row.

    A material's units are cut into stretches, which are matched separately, so a
    busy material is spread over tasks.  Lots that lie in several stretches add
    at most one row for each stretch and side.
    """
    # Written once, as both the lots and their sums per day are read from them.
    lots = stored(material_lots(t, ledger, events, purchase_requests), "material_lots")
    lots = with_places(lots, stretch_rows)
    start = F.col("until") - F.col("size")
    stretches = F.sequence(F.floor(start / F.col("width")), F.floor((F.col("until") - 1) / F.col("width")))
    lot = F.struct("source", "source_seq", "order_id", "supplier_id")
    pieces = lots.select(
        "material_id",
        "width",
        F.when(F.col("used"), lot).alias("use"),
        F.when(~F.col("used"), lot).alias("supply"),
        "until",
        F.explode(stretches).alias("stretch"),
    )
    # From the last end backwards, the latest lot seen is the one that holds the
    # units between an end and the one before it.
    backwards = Window.partitionBy("material_id", "stretch").orderBy(F.desc("end"))
    holding = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("stretch") * F.col("width")
    shared = (
        pieces.withColumn("end", F.least("until", first + F.col("width")))
        .select(
            "material_id",
            F.last("use", ignorenulls=True).over(holding).alias("use"),
            F.last("supply", ignorenulls=True).over(holding).alias("supply"),
            (F.col("end") - F.coalesce(F.lead("end").over(backwards), first)).alias("units"),
        )
        .filter((F.col("units") > 0) & F.col("use").isNotNull())
    )
    return (
        shared.groupBy("material_id", "use", "supply")
        .agg(F.sum("units").cast("decimal(21,0)").alias("units"))
        .select(
            "material_id",
            F.col("use.source").alias("use_source"),
            F.col("use.source_seq").alias("use_seq"),
            F.col("use.order_id").alias("order_id"),
            F.col("supply.source").alias("supply_source"),
            F.col("supply.source_seq").alias("supply_seq"),
            F.col("supply.supplier_id").alias("supplier_id"),
            (F.col("units") / 100).cast("decimal(21,2)").alias("quantity"),
        )
    )
