"""Runnable jobs: each takes a Spark session and the folder holding the
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters that a
user would normally pass (report dates, keys, seeds) have defaults here that
suit the stored tables, and every job reads whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import lots, maintenance, planning, posting, quality, reports, requests, security, stock_history
from millrace.operators import production_report as pr
from millrace.plans import access, catalog
from millrace.session import apply_settings, stored, work_path
from millrace.sources import generate, io
from millrace.streaming.sequenced import deliver
from millrace.tables import Tables, as_declared, read_table, read_tables, table_path

# A Wednesday inside the stored order history, so that the daily, weekly and
# monthly reports each cover a non-empty, different period.
DEFAULT_AS_OF = dt.date(2025, 3, 12)
# Typed-in bounds of the custom report, as a user would enter them.
DEFAULT_CUSTOM_RANGE = (" 2025-1-1", "2025-03-31 ")
# Date given to purchases recorded from typed-in requests.
DEFAULT_PURCHASE_DATE = dt.date(2026, 7, 1)
# Backup time of the snapshot jobs.
DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 7, 1, 8, 15, 0)
# Demonstration key for phone encryption; made up, pass a real key in use.
DEMO_PHONE_KEY = "millrace-demo-key"
# Seed of the synthetic order generator.
DEFAULT_SEED = 20260101


def _tables(spark: SparkSession, path: str) -> Tables:
    apply_settings(spark)
    return read_tables(spark, path)


def material_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.material_usage(_tables(spark, path))


def supplier_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return reports.supplier_deliveries(_tables(spark, path))


def production_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.production_status(_tables(spark, path))


def material_inventory(spark: SparkSession, path: str) -> DataFrame:
    return reports.material_inventory(_tables(spark, path))


def purchase_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.purchase_history(_tables(spark, path))


def explode_bom(spark: SparkSession, path: str) -> DataFrame:
    return reports.explode_bom(_tables(spark, path))


def product_material_cost(spark: SparkSession, path: str) -> DataFrame:
    return reports.product_material_cost(_tables(spark, path))


def product_margin(spark: SparkSession, path: str) -> DataFrame:
    return reports.product_margin(_tables(spark, path))


def inventory_valuation(spark: SparkSession, path: str) -> DataFrame:
    return reports.inventory_valuation(_tables(spark, path))


def material_shortfall(spark: SparkSession, path: str) -> DataFrame:
    return reports.material_shortfall(_tables(spark, path))


def purchase_vs_consumption(spark: SparkSession, path: str) -> DataFrame:
    return reports.purchase_vs_consumption(_tables(spark, path))


def purchase_price_variance(spark: SparkSession, path: str) -> DataFrame:
    return reports.purchase_price_variance(_tables(spark, path))


def material_where_used(spark: SparkSession, path: str) -> DataFrame:
    return reports.material_where_used(_tables(spark, path))


def purchase_spend_by_supplier_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.purchase_spend_by_supplier_month(_tables(spark, path))


def plant_monthly_output(spark: SparkSession, path: str) -> DataFrame:
    return reports.plant_monthly_output(_tables(spark, path))


def order_cycle_times(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return reports.order_cycle_times(t, read_table(spark, path, "status_events"))


def _write_report(spark: SparkSession, report: pr.Report, job: str, destination: str | None) -> DataFrame:
    """Write ``production`` and the ``stock_summary`` that ends every period
    report below ``destination``, and return the former in report order."""
    root = destination or work_path(spark, job)
    report.production.write.parquet(f"{root}/production")
    report.stock.write.parquet(f"{root}/stock_summary")
    return spark.read.parquet(f"{root}/production").orderBy("product_name", "plant_name", F.asc_nulls_last("status"))


def stock_summary(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    """Current stock and price of every product, written to ``destination``."""
    target = destination or work_path(spark, "stock_summary")
    pr.stock_summary(_tables(spark, path)).write.parquet(target)
    return spark.read.parquet(target).orderBy("product_id")


def report_daily(
    spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF, destination: str | None = None
) -> DataFrame:
    return _write_report(spark, pr.report_daily(_tables(spark, path), as_of), f"report_daily", destination)


def report_weekly(
    spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF, destination: str | None = None
) -> DataFrame:
    return _write_report(spark, pr.report_weekly(_tables(spark, path), as_of), f"report_weekly", destination)


def report_monthly(
    spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF, destination: str | None = None
) -> DataFrame:
    return _write_report(spark, pr.report_monthly(_tables(spark, path), as_of), f"report_monthly", destination)


def report_custom(
    spark: SparkSession,
    path: str,
    start: str = DEFAULT_CUSTOM_RANGE[0],
    end: str = DEFAULT_CUSTOM_RANGE[1],
    destination: str | None = None,
) -> DataFrame:
    return _write_report(spark, pr.report_custom(_tables(spark, path), start, end), "report_custom", destination)


def production_report_ci(
    spark: SparkSession,
    path: str,
    start: dt.date = pr.parse_report_date(DEFAULT_CUSTOM_RANGE[0]),
    end: dt.date = pr.parse_report_date(DEFAULT_CUSTOM_RANGE[1]),
) -> DataFrame:
    return pr.production_report_ci(_tables(spark, path), start, end)


def daily_production_history(spark: SparkSession, path: str) -> DataFrame:
    return pr.daily_production_history(_tables(spark, path))


def _write_changed(
    spark: SparkSession, t: Tables, names: tuple[str, ...], job: str, destination: str | None = None
) -> str:
    """Write changed tables to ``destination``, a new folder."""
    root = destination or work_path(spark, job)
    io.write_tables(spark, {n: as_declared(t[n]) for n in names}, root)
    return root


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_columns(_tables(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, path))


def _delete_all(
    spark: SparkSession, path: str, table: str, key: str, op, changed: tuple[str, ...], destination: str | None
) -> DataFrame:
    t = _tables(spark, path)
    new, outcomes = op(t, t[table].select(key))
    _write_changed(spark, new, changed, f"delete_{table}", destination)
    return outcomes


def delete_suppliers(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    return _delete_all(
        spark, path, "suppliers", "supplier_id", maintenance.delete_suppliers, ("suppliers", "materials"), destination
    )


def delete_products(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    return _delete_all(
        spark, path, "products", "product_id", maintenance.delete_products, ("products", "bom"), destination
    )


def delete_materials(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    return _delete_all(
        spark, path, "materials", "material_id", maintenance.delete_materials, ("materials", "bom"), destination
    )


def delete_plants(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    return _delete_all(
        spark, path, "plants", "plant_id", maintenance.delete_plants, ("plants",), destination
    )


def generate_orders(spark: SparkSession, path: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many synthetic orders as the stored orders table has rows, unless ``n`` is given."""
    t = _tables(spark, path)
    if n is None:
        n = t.production_orders.count()
    return generate.generate_orders(spark, t.products, t.plants, n, seed)


def register_sql(spark: SparkSession, path: str) -> DataFrame:
    return catalog.register_sql(spark, _tables(spark, path))


def encrypt_supplier_phones(spark: SparkSession, path: str, key: str = DEMO_PHONE_KEY) -> DataFrame:
    t = _tables(spark, path)
    return stored(security.encrypt_supplier_phones(t.suppliers, key), "suppliers_encrypted")


def publish_role_datasets(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    """Write one extract per role and readable dataset; list their columns.

    A dataset readable by several roles is computed once, written once, and
    each role's extract is the granted columns of that copy."""
    t = _tables(spark, path)
    report_range = tuple(pr.parse_report_date(x) for x in DEFAULT_CUSTOM_RANGE)
    root = destination or work_path(spark, "role_datasets")
    # Whole datasets stay outside the published folder.
    staged = work_path(spark, "role_datasets_staged")
    full = {}
    for role in access.ROLES:
        for dataset in access.READ_GRANTS[role]:
            if dataset not in full:
                target = f"{staged}/{dataset}"
                access.dataset(t, dataset, report_range).write.parquet(target)
                full[dataset] = spark.read.parquet(target)
    listed = []
    for role in access.ROLES:
        for dataset, df in access.role_datasets(t, role, report_range, sources=full).items():
            target = f"{root}/{role}/{dataset}"
            df.write.parquet(target)
            for column in spark.read.parquet(target).columns:
                listed.append((role, dataset, column))
    return spark.createDataFrame(listed, "role string, dataset string, column_name string")


def load_tables(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    """Write the seven tables, cleaned, to ``destination``; list their sizes."""
    apply_settings(spark)
    return io.load_tables(spark, path, destination or work_path(spark, "loaded_tables"))


def load_valid_tables(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    """Write the rows that keep every declared rule to ``destination``, the
    others with their reasons below ``destination/quarantine``, and list these."""
    kept, aside = quality.split_valid(_tables(spark, path))
    root = destination or work_path(spark, "valid_tables")
    io.write_tables(spark, dict(kept.items()), root)
    io.write_tables(spark, aside, f"{root}/quarantine")
    return quality.quarantined_keys({name: spark.read.parquet(table_path(f"{root}/quarantine", name)) for name in aside})


def snapshot_export(
    spark: SparkSession, path: str, at: dt.datetime = DEFAULT_SNAPSHOT_AT, root: str | None = None
) -> DataFrame:
    return io.snapshot_export(_tables(spark, path), root or work_path(spark, "snapshots"), at)


def write_clustered_tables(spark: SparkSession, path: str, destination: str | None = None) -> DataFrame:
    """Write orders and materials to ``destination`` in the order they are
    looked up by."""
    return io.write_clustered(_tables(spark, path), destination or work_path(spark, "clustered"))


def create_orders_from_requests(
    spark: SparkSession, path: str, destination: str | None = None
) -> DataFrame:
    t = _tables(spark, path)
    new, outcomes = requests.create_orders(t, read_table(spark, path, "order_requests"))
    outcomes = stored(outcomes, "order_request_outcomes")
    _write_changed(spark, new, ("production_orders",), "created_orders", destination)
    return outcomes


def record_purchases_from_requests(
    spark: SparkSession, path: str, as_of: dt.date = DEFAULT_PURCHASE_DATE, destination: str | None = None
) -> DataFrame:
    t = _tables(spark, path)
    new, outcomes = requests.record_purchases(t, read_table(spark, path, "purchase_requests"), as_of)
    outcomes = stored(outcomes, "purchase_request_outcomes")
    _write_changed(spark, new, ("purchases", "materials"), "recorded_purchases", destination)
    return outcomes


def adjust_stock_from_requests(
    spark: SparkSession, path: str, destination: str | None = None
) -> DataFrame:
    t = _tables(spark, path)
    new, outcomes = requests.adjust_stock(t, read_table(spark, path, "stock_adjustments"))
    outcomes = stored(outcomes, "adjustment_outcomes")
    _write_changed(spark, new, ("materials",), "adjusted_materials", destination)
    return outcomes


def cost_lookup_from_requests(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return requests.cost_lookup(t, read_table(spark, path, "id_requests"))


def complete_orders_from_requests(
    spark: SparkSession, path: str, destination: str | None = None
) -> DataFrame:
    t = _tables(spark, path)
    new, outcomes = posting.complete_orders(t, read_table(spark, path, "id_requests"))
    outcomes = stored(outcomes, "completion_outcomes")
    _write_changed(spark, new, ("production_orders", "products", "materials"), "completed_orders", destination)
    return outcomes


def post_status_events(
    spark: SparkSession, path: str, destination: str | None = None
) -> DataFrame:
    t = _tables(spark, path)
    new, _ = posting.post_status_events(t, read_table(spark, path, "status_events"))
    root = _write_changed(spark, new, ("production_orders", "products", "materials"), "posted_status_events", destination)
    return posting.stock_levels(_reread(spark, root, new))


def _reread(spark: SparkSession, root: str, t: Tables) -> Tables:
    names = ("products", "materials", "production_orders")
    return t.with_tables(**{n: spark.read.parquet(table_path(root, n)) for n in names})


def merge_status_events(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    merged = posting.merge_latest_status(t, read_table(spark, path, "status_events"))
    return stored(merged, "merged_orders")


def stock_movement_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _ledger(spark, path, _tables(spark, path))


def _ledger(spark: SparkSession, path: str, t: Tables) -> DataFrame:
    ledger, _ = posting.movement_ledger(
        t,
        read_table(spark, path, "status_events"),
        read_table(spark, path, "purchase_requests"),
        read_table(spark, path, "stock_adjustments"),
    )
    return as_declared(stored(ledger, "stock_ledger"), "balance_after")


def month_end_stock(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return as_declared(stock_history.month_end_stock(t, _ledger(spark, path, t)))


def stock_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    readings = read_table(spark, path, "stock_readings")
    return as_declared(stock_history.stock_reconciliation(t, _ledger(spark, path, t), readings), "expected_stock")


def trace_material_lots(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    events, bought = (read_table(spark, path, feed) for feed in ("status_events", "purchase_requests"))
    return lots.trace_material_lots(t, _ledger(spark, path, t), events, bought)


def order_readiness(spark: SparkSession, path: str) -> DataFrame:
    return planning.order_readiness(_tables(spark, path))


def supplier_lead_times(spark: SparkSession, path: str) -> DataFrame:
    return planning.supplier_lead_times(_tables(spark, path))


# The streaming jobs keep checkpoint, state and results below ``root``.  A job
# started again with the same root goes on where it stopped.  Each run writes
# the tables it leaves behind to the next folder below ``root/tables``.


def stream_completions(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Completions from the status feed read as a stream."""
    from millrace.streaming import completions, feeds

    t = _tables(spark, path)
    job = completions.CompletionStream(spark, t, root or work_path(spark, "stream_completions"))
    return job.run(feeds.feed_stream(spark, path, "status_events")).select("seq", "order_id", "product_id", "quantity")


def stream_order_intake(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    from millrace.streaming import feeds, intake

    t = _tables(spark, path)
    root = root or work_path(spark, "stream_order_intake")
    outcomes, orders = intake.run_order_intake(spark, t, feeds.feed_stream(spark, path, "order_requests"), root)
    deliver(root, production_orders=orders)
    return outcomes


def stream_purchase_intake(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    from millrace.streaming import feeds, intake

    t = _tables(spark, path)
    root = root or work_path(spark, "stream_purchase_intake")
    outcomes, new = intake.run_purchase_intake(spark, t, feeds.feed_stream(spark, path, "purchase_requests"), root)
    deliver(root, purchases=new.purchases, materials=new.materials)
    return outcomes


def stream_adjustment_intake(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    from millrace.streaming import feeds, intake

    t = _tables(spark, path)
    root = root or work_path(spark, "stream_adjustment_intake")
    outcomes, new = intake.run_adjustment_intake(spark, t, feeds.feed_stream(spark, path, "stock_adjustments"), root)
    deliver(root, materials=new.materials)
    return outcomes


def stream_completion_requests(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    from millrace.streaming import feeds, intake

    t = _tables(spark, path)
    root = root or work_path(spark, "stream_completion_requests")
    outcomes, new = intake.run_completion_requests(spark, t, feeds.feed_stream(spark, path, "id_requests"), root)
    deliver(
        root,
        production_orders=new.production_orders,
        products=as_declared(new.products),
        materials=as_declared(new.materials),
    )
    return outcomes


def stream_stock_levels(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Balances kept current from the three feeds read as streams."""
    from millrace.streaming import feeds, stock

    t = _tables(spark, path)
    root = root or work_path(spark, "stream_stock_levels")
    job = stock.StockStream(spark, t, root)
    job.run(
        stock.unified_feed(
            feeds.feed_stream(spark, path, "status_events"),
            feeds.feed_stream(spark, path, "purchase_requests"),
            feeds.feed_stream(spark, path, "stock_adjustments"),
        )
    )
    balances, _, late = job.drain()
    balances = as_declared(balances)
    deliver(root, balances=balances, late_rows=spark.createDataFrame([(late,)], "late_rows long"))
    return balances


def bom_cost_breakdown(spark: SparkSession, path: str) -> DataFrame:
    from millrace.operators import costing

    return costing.bom_cost_breakdown(_tables(spark, path))


def purchase_unit_price_by_month(spark: SparkSession, path: str) -> DataFrame:
    from millrace.operators import costing

    return costing.purchase_unit_price_by_month(_tables(spark, path))
