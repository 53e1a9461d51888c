"""Synthetic production orders of any size.

Every drawn value is a hash of the seed, the order id and the column, so the
same arguments give the same rows whatever the partitioning or cluster size.
Product and plant ids are drawn from the ids that exist: each id list is
densely ranked (``rank_by``) and a draw picks a rank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keys import rank_by
from millrace.schema import COMPLETED, IN_PROGRESS, PENDING

DEFAULT_START = dt.date(2026, 1, 1)
DEFAULT_DAYS = 120
QUANTITY_MIN = 50
QUANTITY_SPAN = 500  # quantities 50 to 549


def _draw(seed: int, column: str, modulus: Column | int) -> Column:
    """A value from 0 to ``modulus - 1`` that depends only on seed, order id
    and column name."""
    h = F.xxhash64(F.lit(seed), F.col("order_id"), F.lit(column))
    return F.pmod(h, modulus if isinstance(modulus, Column) else F.lit(modulus))


def _ranked_ids(ids: DataFrame, key: str) -> tuple[DataFrame, int]:
    distinct = ids.select(key).filter(F.col(key).isNotNull()).distinct()
    ranked = rank_by(distinct, key, "_pick")
    return ranked.withColumn("_pick", F.col("_pick") - 1), distinct.count()


def generate_orders(
    spark: SparkSession,
    products: DataFrame,
    plants: DataFrame,
    n: int,
    seed: int,
    start: dt.date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """``n`` orders with ids 1 to n over the existing products and plants.

    Quantity is 50 to 549, start date is ``start`` plus 0 to ``days - 1``
    days, and status follows the order id modulo 3: 0 Completed,
    1 In Progress, 2 Pending.
    """
    product_ids, n_products = _ranked_ids(products, "product_id")
    plant_ids, n_plants = _ranked_ids(plants, "plant_id")
    if n_products == 0 or n_plants == 0:
        raise ValueError("orders need at least one product and one plant")
    base = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    drawn = base.select(
        "order_id",
        _draw(seed, "product_id", n_products).alias("_product_pick"),
        _draw(seed, "plant_id", n_plants).alias("_plant_pick"),
        (F.lit(QUANTITY_MIN) + _draw(seed, "quantity", QUANTITY_SPAN)).cast("int").alias("quantity"),
        F.date_add(F.lit(start), _draw(seed, "start_date", days).cast("int")).alias("start_date"),
        F.when(F.col("order_id") % 3 == 0, F.lit(COMPLETED))
        .when(F.col("order_id") % 3 == 1, F.lit(IN_PROGRESS))
        .otherwise(F.lit(PENDING))
        .alias("status"),
    )
    return (
        drawn.join(product_ids.withColumnRenamed("_pick", "_product_pick"), "_product_pick")
        .join(F.broadcast(plant_ids.withColumnRenamed("_pick", "_plant_pick")), "_plant_pick")
        .select("order_id", "product_id", "plant_id", "quantity", "start_date", "status")
    )
