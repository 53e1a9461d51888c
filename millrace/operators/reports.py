"""Read-only reports over the operational tables.

Each function takes the ``Tables`` bundle and returns a lazy DataFrame whose
columns and types are fixed.  Order quantities are summed per product before
they fan out over the bill of materials, so the joins see one row per
product and bom line rather than one per order.  Only ``plants``, which never
grows, is broadcast by hint; every other join is left to the optimizer and
adaptive execution, which broadcast a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import (
    is_active_status,
    is_completed_status,
    is_open_status,
    normalize_status,
)
from millrace.operators.orders import (
    distinct_orders,
    material_requirement,
    orders_where,
)
from millrace.tables import Tables


def production_status(t: Tables) -> DataFrame:
    """Every order with its product and plant names; orders whose product or
    plant is NULL or unknown drop out."""
    orders = distinct_orders(t.production_orders, "product_id", "plant_id", "quantity", "start_date", "status")
    return (
        orders.join(t.products.select("product_id", "product_name"), "product_id")
        .join(F.broadcast(t.plants.select("plant_id", "plant_name")), "plant_id")
        .select(
            "order_id",
            "product_name",
            "plant_name",
            "quantity",
            "start_date",
            normalize_status("status").alias("status"),
        )
    )


def material_inventory(t: Tables) -> DataFrame:
    """Stock of every material with its supplier's name, NULL when the
    material has no supplier or names an unknown one."""
    return t.materials.join(
        t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left"
    ).select("material_id", "material_name", "unit", "stock_quantity", "supplier_name")


def purchase_history(t: Tables) -> DataFrame:
    """Purchases with the names of the supplier they were bought from (not the
    material's usual supplier) and of the material."""
    return (
        t.purchases.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .join(t.materials.select("material_id", "material_name"), "material_id")
        .select("purchase_id", "supplier_name", "material_name", "quantity", "total_cost", "purchase_date")
    )


def explode_bom(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """One row per order and bom line: the quantity and cost that order needs."""
    if orders is None:
        orders = distinct_orders(t.production_orders, "product_id", "quantity")
    required = F.col("quantity_required") * F.col("quantity")
    return (
        orders.join(t.bom, "product_id")
        .join(t.materials.select("material_id", "unit_cost"), "material_id")
        .select(
            "order_id",
            "material_id",
            required.cast("decimal(21,2)").alias("required_quantity"),
            (required * F.col("unit_cost")).cast("decimal(32,4)").alias("required_cost"),
        )
    )


def unit_material_cost(t: Tables) -> DataFrame:
    """Per product with bom lines: material cost of one unit, rounded half away
    from zero to cents once, after the sum."""
    return (
        t.bom.join(t.materials.select("material_id", "unit_cost"), "material_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity_required") * F.col("unit_cost")).alias("raw_cost"))
        .select("product_id", F.round("raw_cost", 2).cast("decimal(10,2)").alias("material_cost"))
    )


def product_material_cost(t: Tables) -> DataFrame:
    """Material cost of one unit of every product; 0.00 without bom lines."""
    return (
        t.products.select("product_id", "product_name")
        .join(unit_material_cost(t), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("material_cost", F.lit(0).cast("decimal(10,2)")).alias("material_cost"),
        )
    )


def product_margin(t: Tables) -> DataFrame:
    """Unit price against unit material cost; the margin may be negative."""
    cost = F.coalesce("material_cost", F.lit(0).cast("decimal(10,2)"))
    return (
        t.products.select("product_id", "product_name", "unit_price")
        .join(unit_material_cost(t), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "unit_price",
            cost.alias("material_cost"),
            (F.col("unit_price") - cost).cast("decimal(11,2)").alias("margin"),
        )
    )


def _active_usage(t: Tables) -> DataFrame:
    """Per material used by active orders: total quantity and cost, with the
    material's descriptive columns and supplier id."""
    active = orders_where(t.production_orders, is_active_status("status"), "product_id", "quantity")
    used = material_requirement(active, t.bom)
    return used.join(
        t.materials.select("material_id", "material_name", "unit", "unit_cost", "supplier_id"), "material_id"
    ).select(
        "material_id",
        "material_name",
        "unit",
        "supplier_id",
        F.col("requirement").alias("total_consumed"),
        # unit_cost is constant per material, so cost = unit_cost x total quantity exactly.
        (F.col("requirement") * F.col("unit_cost")).cast("decimal(38,4)").alias("total_material_cost"),
    )


def material_usage(t: Tables) -> DataFrame:
    """Quantity and cost of each material needed by In Progress and Completed
    orders; materials without a known supplier are absent."""
    return (
        _active_usage(t)
        .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("material_id", "material_name", "unit", "supplier_name", "total_consumed", "total_material_cost")
    )


def supplier_deliveries(t: Tables) -> DataFrame:
    """Per supplier: how many of its materials active orders use, and their
    total quantity and value.  Deliveries mean usage; purchases are not read."""
    per_supplier = (
        _active_usage(t)
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("materials_supplied"),
            F.sum("total_consumed").cast("decimal(38,2)").alias("total_units_delivered"),
            F.sum("total_material_cost").cast("decimal(38,4)").alias("total_delivery_value"),
        )
    )
    return per_supplier.join(t.suppliers.select("supplier_id", "supplier_name", "phone_number"), "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "phone_number",
        "materials_supplied",
        "total_units_delivered",
        "total_delivery_value",
    )


def inventory_valuation(t: Tables) -> DataFrame:
    """Finished-goods and material stock valued at current prices and costs."""
    products = t.products.select(
        F.lit("product").alias("item_type"),
        F.col("product_id").alias("item_id"),
        F.col("product_name").alias("item_name"),
        "stock_quantity",
        F.col("unit_price").alias("unit_value"),
    )
    materials = t.materials.select(
        F.lit("material").alias("item_type"),
        F.col("material_id").alias("item_id"),
        F.col("material_name").alias("item_name"),
        "stock_quantity",
        F.col("unit_cost").alias("unit_value"),
    )
    return products.unionByName(materials).withColumn(
        "stock_value", (F.col("stock_quantity") * F.col("unit_value")).cast("decimal(21,2)")
    )


def material_shortfall(t: Tables) -> DataFrame:
    """Material that open (Pending, In Progress) orders still need against
    current stock; only materials with a nonzero requirement."""
    open_orders = orders_where(t.production_orders, is_open_status("status"), "product_id", "quantity")
    need = material_requirement(open_orders, t.bom).filter(F.col("requirement") != 0)
    gap = F.col("open_requirement") - F.col("stock_quantity")
    return (
        need.join(t.materials.select("material_id", "material_name", "unit", "stock_quantity"), "material_id")
        .withColumnRenamed("requirement", "open_requirement")
        .select(
            "material_id",
            "material_name",
            "unit",
            "stock_quantity",
            "open_requirement",
            F.when(gap > 0, gap).otherwise(F.lit(0)).cast("decimal(38,2)").alias("shortfall"),
        )
    )


def purchase_vs_consumption(t: Tables) -> DataFrame:
    """Per material: units bought (every purchases row) against units used
    by active orders; materials without a supplier are included."""
    bought = t.purchases.groupBy("material_id").agg(F.sum("quantity").alias("purchased_units"))
    active = orders_where(t.production_orders, is_active_status("status"), "product_id", "quantity")
    used = material_requirement(active, t.bom)
    return (
        t.materials.select("material_id", "material_name")
        .join(bought, "material_id", "left")
        .join(used, "material_id", "left")
        .select(
            "material_id",
            "material_name",
            F.coalesce("purchased_units", F.lit(0).cast("bigint")).alias("purchased_units"),
            F.coalesce("requirement", F.lit(0).cast("decimal(38,2)")).alias("consumed_units"),
        )
    )


def purchase_price_variance(t: Tables) -> DataFrame:
    """Each purchase's typed-in total against quantity x current unit cost."""
    expected = (F.col("quantity") * F.col("unit_cost")).cast("decimal(21,2)")
    return (
        t.purchases.join(t.materials.select("material_id", "unit_cost"), "material_id")
        .select("purchase_id", "material_id", "quantity", "total_cost", expected.alias("expected_cost"))
        .withColumn("variance", (F.col("total_cost") - F.col("expected_cost")).cast("decimal(22,2)"))
    )


def material_where_used(t: Tables) -> DataFrame:
    """For every material: the number of bom lines naming it and the sum of
    their quantities per unit of product."""
    uses = t.bom.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("products_using"),
        F.sum("quantity_required").alias("quantity_per_set"),
    )
    return t.materials.select("material_id", "material_name").join(uses, "material_id", "left").select(
        "material_id",
        "material_name",
        F.coalesce("products_using", F.lit(0).cast("bigint")).alias("products_using"),
        F.coalesce("quantity_per_set", F.lit(0)).cast("decimal(20,2)").alias("quantity_per_set"),
    )


def purchase_spend_by_supplier_month(t: Tables) -> DataFrame:
    """Monthly purchase rows, units and spend per supplier, by purchase date."""
    monthly = (
        t.purchases.withColumn("month", F.trunc("purchase_date", "month"))
        .groupBy("supplier_id", "month")
        .agg(
            F.count(F.lit(1)).alias("purchase_rows"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_cost").cast("decimal(38,2)").alias("total_spend"),
        )
    )
    return monthly.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "month", "purchase_rows", "total_quantity", "total_spend"
    )


def plant_monthly_output(t: Tables) -> DataFrame:
    """Completed orders, units and value per plant (by id) and start month."""
    done = orders_where(
        t.production_orders, is_completed_status("status"), "product_id", "plant_id", "quantity", "start_date"
    )
    per_product = (
        done.withColumn("month", F.trunc("start_date", "month"))
        .groupBy("plant_id", "month", "product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    )
    valued = per_product.join(t.products.select("product_id", "unit_price"), "product_id").withColumn(
        "value", F.col("units") * F.col("unit_price")
    )
    return (
        valued.groupBy("plant_id", "month")
        .agg(
            F.sum("orders").alias("completed_orders"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("value").cast("decimal(38,2)").alias("value"),
        )
        .join(F.broadcast(t.plants.select("plant_id", "plant_name")), "plant_id")
        .select("plant_id", "plant_name", "month", "completed_orders", "units", "value")
    )


def order_cycle_times(t: Tables, status_events: DataFrame) -> DataFrame:
    """Hours from an order's first status event to its first completion.

    Replayed copies of an event change neither minimum, so the feed is not
    de-duplicated.  Events are reduced to one row per order before the semi
    join that drops unknown orders, so the raw feed is shuffled only after
    map-side aggregation.
    """
    known = t.production_orders.select("order_id")
    per_order = (
        status_events.groupBy("order_id")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.min(F.when(is_completed_status("new_status"), F.col("event_ts"))).alias("completed_ts"),
        )
        .filter(F.col("completed_ts").isNotNull())
        .join(known, "order_id", "left_semi")
    )
    seconds = F.unix_micros("completed_ts") - F.unix_micros("first_event_ts")
    return per_order.select(
        "order_id", "first_event_ts", "completed_ts", (seconds / F.lit(3.6e9)).cast("double").alias("cycle_hours")
    )
