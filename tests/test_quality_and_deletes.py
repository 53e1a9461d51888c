"""Constraint checks, deletes, status merge and the checked append equal their
reference SQL; deletes leave no new orphan references."""

import os

import pytest

from millrace import jobs
from millrace.operators import maintenance, quality
from millrace.operators.sql import reference_sql
from millrace.tables import read_tables
from tests.conftest import data_root
from tests.rows import assert_same_rows, duckdb_over, spark_rows

NAMES = [
    "check_columns",
    "check_primary_keys",
    "check_foreign_keys",
    "delete_suppliers",
    "delete_products",
    "delete_materials",
    "delete_plants",
    "merge_status_events",
    "post_status_events",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    root = os.path.join(data_root(), request.param)
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data, name):
    root, con = data
    actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = con.execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected, context=name)


@pytest.mark.parametrize(
    "op,table,key",
    [
        (maintenance.delete_suppliers, "suppliers", "supplier_id"),
        (maintenance.delete_products, "products", "product_id"),
        (maintenance.delete_materials, "materials", "material_id"),
        (maintenance.delete_plants, "plants", "plant_id"),
    ],
)
def test_deletes_create_no_new_orphans(spark, sf001, op, table, key):
    t = read_tables(spark, sf001)
    before = set(spark_rows(quality.check_foreign_keys(t)))
    new, outcomes = op(t, t[table].select(key))
    after = set(spark_rows(quality.check_foreign_keys(new)))
    assert after <= before
    deleted = outcomes.filter("outcome = 'deleted'").count()
    assert new[table].count() == t[table].count() - deleted


def test_checked_append_matches_reference_sql(spark, data):
    root, con = data
    t = read_tables(spark, root)
    _, outcomes = quality.seed_bulk_append(
        t.with_tables(production_orders=t.production_orders.limit(0)), t.production_orders
    )
    expected = con.execute(reference_sql("seed_bulk_append")).fetchall()
    assert_same_rows(spark_rows(outcomes), expected, context="seed_bulk_append")
