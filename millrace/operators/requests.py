"""Typed-in requests: validation, then the change each valid request asks for.

Request fields arrive as raw text.  Validation runs as built-in column
expressions over the whole feed and records reason codes in an array, in a
fixed order, so that every request gets exactly one outcome row.  New keys
are the table's highest key plus the request's rank by ``seq`` among the
accepted requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import parse_amount, parse_signed, parse_unsigned, parse_ymd_date
from millrace.operators.keys import max_key, next_keys
from millrace.operators.reports import unit_material_cost
from millrace.schema import PENDING
from millrace.session import cut_lineage
from millrace.tables import Tables

CREATED_MESSAGE = "Successfully created order for Product ID: "


def _reasons(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(code)) for bad, code in checks]))


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validate_order_requests(raw: DataFrame) -> DataFrame:
    """Typed order requests with ``format_reasons`` for malformed fields."""
    typed = raw.select(
        "seq",
        "event_ts",
        parse_unsigned("product_id", "bigint").alias("product_id"),
        parse_unsigned("plant_id", "bigint").alias("plant_id"),
        parse_unsigned("quantity", "int").alias("quantity"),
        parse_ymd_date("start_date").alias("start_date"),
    )
    return typed.withColumn(
        "format_reasons",
        _reasons(
            (F.col("product_id").isNull(), "bad_product_id"),
            (F.col("plant_id").isNull(), "bad_plant_id"),
            (F.col("quantity").isNull(), "bad_quantity"),
            (F.col("start_date").isNull(), "bad_start_date"),
        ),
    )


def judge_order_requests(t: Tables, raw: DataFrame) -> DataFrame:
    """Every request with its ``reasons``: format problems first, and only
    without those, unknown product or plant."""
    typed = validate_order_requests(raw)
    checked = typed.join(_known(t.products, "product_id", "has_product"), "product_id", "left").join(
        F.broadcast(_known(t.plants, "plant_id", "has_plant")), "plant_id", "left"
    )
    lookup = _reasons(
        (F.col("has_product").isNull(), "unknown_product"),
        (F.col("has_plant").isNull(), "unknown_plant"),
    )
    return checked.withColumn(
        "reasons", F.when(F.size("format_reasons") > 0, F.col("format_reasons")).otherwise(lookup)
    ).drop("format_reasons", "has_product", "has_plant")


def create_orders(t: Tables, raw: DataFrame) -> tuple[Tables, DataFrame]:
    """Turn order requests into new Pending orders; one outcome per request."""
    created, outcomes = new_orders(t, raw, max_key(t.production_orders, "order_id"))
    return t.with_tables(production_orders=t.production_orders.unionByName(created)), outcomes


def new_orders(t: Tables, raw: DataFrame, last_order_id: int) -> tuple[DataFrame, DataFrame]:
    """The orders that requests create, with ids above ``last_order_id``, and
    the requests' outcomes.  Stored orders are not read."""
    judged = cut_lineage(judge_order_requests(t, raw))
    accepted = cut_lineage(next_keys(judged.filter(F.size("reasons") == 0), "seq", last_order_id, "order_id"))
    created = accepted.select(
        "order_id", "product_id", "plant_id", "quantity", "start_date", F.lit(PENDING).alias("status")
    )
    outcomes = judged.join(accepted.select("seq", "order_id"), "seq", "left").select(
        "seq",
        "order_id",
        F.when(F.size("reasons") == 0, F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(
            F.size("reasons") == 0, F.concat(F.lit(CREATED_MESSAGE), F.col("product_id").cast("string"))
        ).alias("message"),
        "reasons",
    )
    return created, outcomes


def validate_purchase_requests(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        "seq",
        "event_ts",
        parse_unsigned("supplier_id", "bigint").alias("supplier_id"),
        parse_unsigned("material_id", "bigint").alias("material_id"),
        parse_unsigned("quantity", "int").alias("quantity"),
        parse_amount("total_cost", 12, 2).alias("total_cost"),
    )
    return typed.withColumn(
        "format_reasons",
        _reasons(
            (F.col("supplier_id").isNull(), "bad_supplier_id"),
            (F.col("material_id").isNull(), "bad_material_id"),
            (F.col("quantity").isNull(), "bad_quantity"),
            (F.col("total_cost").isNull(), "bad_total_cost"),
        ),
    )


def judge_purchase_requests(t: Tables, raw: DataFrame) -> DataFrame:
    typed = validate_purchase_requests(raw)
    checked = typed.join(_known(t.suppliers, "supplier_id", "has_supplier"), "supplier_id", "left").join(
        _known(t.materials, "material_id", "has_material"), "material_id", "left"
    )
    lookup = _reasons(
        (F.col("has_supplier").isNull(), "unknown_supplier"),
        (F.col("has_material").isNull(), "unknown_material"),
    )
    return checked.withColumn(
        "reasons", F.when(F.size("format_reasons") > 0, F.col("format_reasons")).otherwise(lookup)
    ).drop("format_reasons", "has_supplier", "has_material")


def add_material_stock(materials: DataFrame, deltas: DataFrame) -> DataFrame:
    """Materials with ``deltas`` (material_id, delta) summed into their stock."""
    totals = deltas.groupBy("material_id").agg(F.sum("delta").alias("_delta"))
    return (
        materials.join(totals, "material_id", "left")
        .withColumn(
            "stock_quantity",
            F.when(F.col("_delta").isNull(), F.col("stock_quantity")).otherwise(
                (F.col("stock_quantity") + F.col("_delta")).cast("int")
            ),
        )
        .select(*materials.columns)
    )


def record_purchases(t: Tables, raw: DataFrame, as_of: dt.date | Column) -> tuple[Tables, DataFrame]:
    """Record valid purchase requests dated ``as_of`` and raise material stock.

    Both changes come from the same accepted rows, so a request either adds
    its purchase and its stock or neither.  ``as_of`` may be a column, such
    as the date of each request's event time.
    """
    added, outcomes = new_purchases(t, raw, as_of, max_key(t.purchases, "purchase_id"))
    materials = add_material_stock(t.materials, added.select("material_id", F.col("quantity").alias("delta")))
    return t.with_tables(purchases=t.purchases.unionByName(added), materials=materials), outcomes


def new_purchases(
    t: Tables, raw: DataFrame, as_of: dt.date | Column, last_purchase_id: int
) -> tuple[DataFrame, DataFrame]:
    """The purchases that requests record, with ids above
    ``last_purchase_id``, and the requests' outcomes.  Stored purchases are not
    read."""
    judged = cut_lineage(judge_purchase_requests(t, raw))
    accepted = cut_lineage(
        next_keys(judged.filter(F.size("reasons") == 0), "seq", last_purchase_id, "purchase_id")
    )
    purchase_date = as_of if isinstance(as_of, Column) else F.lit(as_of)
    added = accepted.select(
        "purchase_id",
        "supplier_id",
        "material_id",
        "quantity",
        purchase_date.cast("date").alias("purchase_date"),
        "total_cost",
    )
    outcomes = judged.join(accepted.select("seq", "purchase_id"), "seq", "left").select(
        "seq",
        "purchase_id",
        F.when(F.size("reasons") == 0, F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
        "reasons",
    )
    return added, outcomes


def judge_adjustments(t: Tables, raw: DataFrame) -> DataFrame:
    """Typed adjustments with ``reasons`` and ``outcome``."""
    typed = raw.select(
        "seq",
        "event_ts",
        parse_unsigned("material_id", "bigint").alias("material_id"),
        parse_signed("quantity", "int").alias("quantity"),
    )
    reasons = _reasons(
        (F.col("material_id").isNull(), "bad_material_id"),
        (F.col("quantity").isNull(), "bad_quantity"),
    )
    return (
        typed.withColumn("reasons", reasons)
        .join(_known(t.materials, "material_id", "has_material"), "material_id", "left")
        .withColumn(
            "outcome",
            F.when(F.size("reasons") > 0, F.lit("rejected"))
            .when(F.col("has_material").isNull(), F.lit("not_found"))
            .otherwise(F.lit("applied")),
        )
        .drop("has_material")
    )


def adjust_stock(t: Tables, raw: DataFrame) -> tuple[Tables, DataFrame]:
    """Add signed corrections to material stock; unknown materials change
    nothing and report ``not_found``.  Stock may go negative."""
    judged = judge_adjustments(t, raw)
    applied = judged.filter(F.col("outcome") == "applied").select("material_id", F.col("quantity").alias("delta"))
    outcomes = judged.select("seq", "material_id", "outcome", "reasons")
    return t.with_tables(materials=add_material_stock(t.materials, applied)), outcomes


def id_requests_of(raw: DataFrame, request_type: str) -> DataFrame:
    """Requests of one exact type, with ``id`` parsed (NULL when malformed)."""
    return raw.filter(F.col("request_type") == request_type).select(
        "seq", "event_ts", parse_unsigned("raw_id", "bigint").alias("id")
    )


def cost_lookup(t: Tables, raw: DataFrame) -> DataFrame:
    """Answer unit material cost lookups, telling unknown products (NULL
    cost) apart from products without bom lines (0.00)."""
    lookups = id_requests_of(raw, "cost_lookup").withColumnRenamed("id", "product_id")
    known = t.products.select("product_id", "product_name").join(unit_material_cost(t), "product_id", "left")
    known = known.select(
        "product_id",
        "product_name",
        F.coalesce("material_cost", F.lit(0).cast("decimal(10,2)")).alias("material_cost"),
        F.lit(True).alias("found"),
    )
    return lookups.join(known, "product_id", "left").select(
        "seq",
        "product_id",
        "product_name",
        "material_cost",
        F.when(F.col("product_id").isNull(), F.lit("rejected"))
        .when(F.col("found"), F.lit("found"))
        .otherwise(F.lit("not_found"))
        .alias("outcome"),
    )
