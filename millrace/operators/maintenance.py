"""Deletes that follow the declared reference rules.

A delete request is refused when a row that may not lose its parent still
names the row (purchases name suppliers and materials; orders name products
and plants).  Otherwise the row goes, and so do the rows that cascade from
it (bom lines), or their reference is set to NULL (a material's supplier).
Every function takes the requested ids as a one-column DataFrame and returns
the new tables with one outcome row per request.  Requests are judged once and the
outcomes stored, so the new tables do not read the refusing table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import stored
from millrace.tables import Tables


def _judge(requests: DataFrame, key: str, blockers: DataFrame) -> DataFrame:
    """``(key, outcome)``: rejected when any blocker row names the key."""
    used = blockers.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn("blocked", F.lit(True))
    outcome = F.when(F.col("blocked"), F.lit("rejected")).otherwise(F.lit("deleted"))
    return stored(requests.select(key).join(used, key, "left").select(key, outcome.alias("outcome")), f"{key}_deletes")


def _deleted_ids(outcomes: DataFrame, key: str) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "deleted").select(key)


def delete_suppliers(t: Tables, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete suppliers no purchase names; their materials lose the supplier."""
    outcomes = _judge(ids, "supplier_id", t.purchases)
    gone = _deleted_ids(outcomes, "supplier_id").withColumn("gone", F.lit(True))
    suppliers = t.suppliers.join(gone.select("supplier_id"), "supplier_id", "left_anti")
    materials = (
        t.materials.join(gone, "supplier_id", "left")
        .withColumn("supplier_id", F.when(F.col("gone"), F.lit(None).cast("bigint")).otherwise(F.col("supplier_id")))
        .select(*t.materials.columns)
    )
    return t.with_tables(suppliers=suppliers, materials=materials), outcomes


def delete_products(t: Tables, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete products no order names, together with their bom lines."""
    outcomes = _judge(ids, "product_id", t.production_orders)
    gone = _deleted_ids(outcomes, "product_id")
    return (
        t.with_tables(
            products=t.products.join(gone, "product_id", "left_anti"),
            bom=t.bom.join(gone, "product_id", "left_anti"),
        ),
        outcomes,
    )


def delete_materials(t: Tables, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete materials no purchase names, with the bom lines naming them;
    use in bom lines does not block the delete."""
    outcomes = _judge(ids, "material_id", t.purchases)
    gone = _deleted_ids(outcomes, "material_id")
    return (
        t.with_tables(
            materials=t.materials.join(gone, "material_id", "left_anti"),
            bom=t.bom.join(gone, "material_id", "left_anti"),
        ),
        outcomes,
    )


def delete_plants(t: Tables, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete plants no order names."""
    outcomes = _judge(ids, "plant_id", t.production_orders)
    gone = _deleted_ids(outcomes, "plant_id")
    return t.with_tables(plants=t.plants.join(gone, "plant_id", "left_anti")), outcomes
