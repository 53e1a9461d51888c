"""Generator, SQL catalog, role grants, encryption, snapshots and layout."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import posting, production_report, reports, security
from millrace.plans import access, catalog
from millrace.sources import generate, io
from millrace.tables import read_table, read_tables
from tests.rows import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return read_tables(spark, sf0001)


def test_generated_orders_do_not_depend_on_partitioning(spark, t):
    a = generate.generate_orders(spark, t.products, t.plants, 50, seed=7)
    b = generate.generate_orders(spark, t.products.repartition(5), t.plants.repartition(3), 50, seed=7)
    assert_same_rows(spark_rows(a), spark_rows(b), context="generated")
    got = a.collect()
    assert sorted(r.order_id for r in got) == list(range(1, 51))
    counts = {s: sum(1 for r in got if r.status == s) for s in ("Completed", "In Progress", "Pending")}
    assert counts == {"Completed": 16, "In Progress": 17, "Pending": 17}
    products = {r.product_id for r in t.products.collect()}
    plants = {r.plant_id for r in t.plants.collect()}
    for r in got:
        assert r.product_id in products and r.plant_id in plants
        assert 50 <= r.quantity <= 549
        assert dt.date(2026, 1, 1) <= r.start_date <= dt.date(2026, 4, 30)
    other = generate.generate_orders(spark, t.products, t.plants, 50, seed=8)
    assert spark_rows(other) != spark_rows(a)


def test_sql_catalog(spark, t):
    listed = {r.object_name: r.kind for r in catalog.register_sql(spark, t).collect()}
    assert len(listed) == 14 and listed["production_report"] == "table_function"
    assert_same_rows(
        spark_rows(spark.sql("SELECT * FROM material_usage")), spark_rows(reports.material_usage(t)), context="view"
    )
    costs = spark.sql("SELECT product_id, product_name, calculate_material_cost(product_id) FROM products")
    assert_same_rows(spark_rows(costs), spark_rows(reports.product_material_cost(t)), context="cost function")
    assert spark.sql("SELECT calculate_material_cost(-1)").first()[0] == 0
    start, end = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    table_fn = spark.sql(f"SELECT * FROM production_report(DATE'{start}', DATE'{end}')")
    assert_same_rows(
        spark_rows(table_fn), spark_rows(production_report.production_report(t, start, end)), context="table function"
    )


def test_roles_get_only_granted_columns(t):
    rng = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    finance = access.role_datasets(t, "finance_user", rng)
    assert finance["products"].columns == ["product_id", "product_name", "unit_price"]
    assert finance["materials"].columns == ["material_id", "material_name", "unit_cost"]
    for role in access.ROLES:
        assert "purchases" not in access.role_datasets(t, role, rng)
    assert set(access.role_datasets(t, "warehouse_staff", rng)) == {
        "products", "materials", "bom", "production_orders", "production_status", "material_inventory", "material_usage"
    }


def test_screen_changes(spark, t):
    requests = spark.createDataFrame(
        [(r, a, n, c) for r in access.ROLES for a in access.ACTIONS for n, df in t.items() for c in df.columns],
        "role string, action string, object_name string, column_name string",
    )
    allowed, denied = access.screen_changes(requests)
    ok = {tuple(r) for r in allowed.collect()}
    no = {tuple(r) for r in denied.collect()}
    assert ("warehouse_staff", "update", "materials", "stock_quantity") in ok
    assert ("warehouse_staff", "update", "materials", "unit_cost") in no
    assert ("finance_user", "select", "products", "description") in no
    assert ("prod_manager", "insert", "production_orders", "status") in ok
    assert ("prod_manager", "select", "purchases", "purchase_id") in no
    assert not any(r[1] == "delete" for r in ok)
    assert len(ok) + len(no) == 3 * 4 * sum(len(df.columns) for _, df in t.items())


def test_aes_matches_a_known_vector(spark):
    key = bytes(range(16))
    assert security.fold_key(key) == key
    df = spark.createDataFrame([(bytes.fromhex("00112233445566778899aabbccddeeff"),)], "p binary")
    cipher = df.select(security.encrypt_phone(F.col("p"), key)).first()[0]
    assert bytes(cipher)[:16].hex() == "69c4e0d86a7b0430d8cdb78070b4c55a"


def test_key_fold_and_round_trip(spark, t):
    assert security.fold_key("a" * 17) == bytes([ord("a") ^ ord("a")]) + b"a" * 15
    enc = security.encrypt_supplier_phones(t.suppliers, "made-up test key")
    rows = enc.select("phone_number", security.decrypt_phone(F.col("encrypted_phone"), "made-up test key").alias("back"), "encrypted_phone").collect()
    by_phone = {}
    for r in rows:
        assert r.back == r.phone_number
        if r.phone_number is None:
            assert r.encrypted_phone is None
        else:
            by_phone.setdefault(r.phone_number, set()).add(bytes(r.encrypted_phone))
    assert all(len(v) == 1 for v in by_phone.values())


def test_snapshot_round_trip_and_refusals(spark, t, scratch):
    at = dt.datetime(2026, 3, 4, 8, 15, 0)
    manifest = io.snapshot_export(t, scratch, at).collect()
    assert {r.snapshot_name for r in manifest} == {"20260304_081500"}
    restored, counts = io.restore_snapshot(spark, scratch)
    for name, df in t.items():
        assert_same_rows(spark_rows(restored[name]), spark_rows(df), context=name)
    assert {r.table_name: r.row_count for r in counts.collect()} == {r.table_name: r.row_count for r in manifest}
    # A folder without a manifest is not a snapshot.
    os.makedirs(os.path.join(scratch, "20991231_000000"))
    assert io.restore_snapshot(spark, scratch)[1].count() == 7
    with pytest.raises(ValueError):
        io.restore_snapshot(spark, scratch, "20991231_000000")
    # Exporting again with the same time gives the same snapshot.
    again = io.snapshot_export(t, scratch, at).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, manifest))


def test_snapshot_with_wrong_counts_is_refused(spark, t, scratch):
    at = dt.datetime(2026, 3, 5, 0, 0, 0)
    io.snapshot_export(t, scratch, at)
    folder = os.path.join(scratch, "20260305_000000")
    plants = read_table(spark, folder, "plants")
    plants.limit(3).write.mode("overwrite").parquet(os.path.join(scratch, "extra"))
    spark.read.parquet(os.path.join(scratch, "extra")).write.mode("append").parquet(os.path.join(folder, "plants.parquet"))
    with pytest.raises(ValueError):
        io.restore_snapshot(spark, scratch, "20260305_000000")


def test_loaded_tables_are_clean_and_stable(spark, sf0001, scratch):
    first = {r.table_name: r.row_count for r in io.load_tables(spark, sf0001, f"{scratch}/a").collect()}
    again = {r.table_name: r.row_count for r in io.load_tables(spark, f"{scratch}/a", f"{scratch}/b").collect()}
    assert first == again
    statuses = {r.status for r in read_table(spark, f"{scratch}/a", "production_orders").select("status").distinct().collect()}
    raw = read_table(spark, sf0001, "production_orders")
    assert first["production_orders"] == raw.distinct().count()
    assert {"Pending", "In Progress", "Completed"} <= statuses
    assert not any(s and s != s.strip() and s.strip().lower() in ("pending", "in progress", "completed") for s in statuses)


def test_clustered_orders_prune_months(spark, t, scratch):
    stats = {r.table_name: (r.row_count, r.partitions) for r in io.write_clustered(t, scratch).collect()}
    assert stats["production_orders"][0] == t.production_orders.count()
    assert stats["materials"] == (t.materials.count(), None)
    back = io.read_clustered_orders(spark, scratch).drop("start_month")
    assert_same_rows(spark_rows(back), spark_rows(t.production_orders), context="orders")
    picked = io.clustered_orders_between(spark, scratch, dt.date(2025, 3, 1), dt.date(2025, 3, 12))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "start_month" in plan and "PartitionFilters" in plan
    want = t.production_orders.filter(F.col("start_date").between(dt.date(2025, 3, 1), dt.date(2025, 3, 12)))
    assert_same_rows(spark_rows(picked), spark_rows(want), context="range")


def test_merging_events_twice_changes_nothing(spark, t, sf0001):
    events = read_table(spark, sf0001, "status_events")
    once = posting.merge_latest_status(t, events)
    twice = posting.merge_latest_status(t.with_tables(production_orders=once), events)
    assert_same_rows(spark_rows(twice), spark_rows(once), context="merge")


def test_csv_tables_load_like_parquet(spark, t, scratch):
    from millrace.operators import security
    from millrace.tables import write_csv_table

    csv_root = f"{scratch}/csv"
    source = t.with_tables(suppliers=security.encrypt_supplier_phones(t.suppliers, "made-up test key"))
    for name, df in source.items():
        write_csv_table(df, csv_root, name)
    back = {n: read_table(spark, csv_root, n, "csv") for n, _ in source.items()}
    for name, df in source.items():
        assert back[name].schema == df.schema
        assert_same_rows(spark_rows(back[name]), spark_rows(df), context=name)
    counts = {r.table_name: r.row_count for r in io.load_tables(spark, csv_root, f"{scratch}/loaded", "csv").collect()}
    assert counts["suppliers"] == t.suppliers.distinct().count()


def test_gcm_round_trip_differs_per_encryption(spark, t):
    key = "made-up test key"
    enc = security.encrypt_supplier_phones(t.suppliers, key, "GCM")
    rows = enc.select("phone_number", "encrypted_phone", security.decrypt_phone(F.col("encrypted_phone"), key, "GCM").alias("back")).collect()
    assert all(r.back == r.phone_number for r in rows)
    again = {r.supplier_id: bytes(r.encrypted_phone) for r in security.encrypt_supplier_phones(t.suppliers, key, "GCM").collect() if r.encrypted_phone}
    first = {r.supplier_id: bytes(r.encrypted_phone) for r in enc.collect() if r.encrypted_phone}
    assert first and all(first[k] != again[k] for k in first)
