"""Scans, writes and snapshots of the seven operational tables.

Every writer records what it wrote in a manifest of
``(table_name, row_count)``, written after all tables, with each count
observed as the rows are written.  A folder without a manifest is incomplete
and is never read as a table set; a restore checks the counts against the
files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import normalize_status
from millrace.schema import ALL_SCHEMAS, TABLE_NAMES, TABLE_SPECS
from millrace.sources import fs
from millrace.tables import Tables, read_table, table_path

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def write_manifest(spark: SparkSession, root: str, counts: dict[str, int], mode: str = "errorifexists") -> DataFrame:
    rows = [(name, int(counts[name])) for name in counts]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode(mode).parquet(f"{root.rstrip('/')}/{MANIFEST}")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST}")


def has_manifest(spark: SparkSession, root: str) -> bool:
    return fs.exists(spark, f"{root.rstrip('/')}/{MANIFEST}/_SUCCESS")


def write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write each table as Parquet under ``root``, then the manifest of the
    rows written to each.  By default an existing table is an error, so a
    job never replaces data it did not write."""
    counts = {}
    for name, df in tables.items():
        # The row count is observed while the table is written, so the
        # written files are not read a second time to count them.
        seen = Observation(f"written_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(table_path(root, name))
        counts[name] = int(seen.get["rows"])
    return write_manifest(spark, root, counts, mode)


def clean_tables(t: Tables) -> Tables:
    """Order statuses in their standard spelling, exact repeats dropped.

    Rows that share a key but differ elsewhere, such as corrected purchases,
    are all kept; no other value changes."""
    cleaned = {}
    for name, df in t.items():
        if name == "production_orders":
            df = df.withColumn("status", normalize_status("status"))
        cleaned[name] = df.distinct()
    return Tables(**cleaned)


def load_tables(spark: SparkSession, source: str, dest: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the seven tables at ``source`` (Parquet or CSV), cleaned
    by ``clean_tables`` and written as Parquet under ``dest``.  Returns the
    manifest."""
    raw = Tables(**{name: read_table(spark, source, name, fmt) for name in TABLE_NAMES})
    return write_tables(spark, dict(clean_tables(raw).items()), dest)


def snapshot_name(at: dt.datetime) -> str:
    return at.strftime("%Y%m%d_%H%M%S")


def snapshot_export(t: Tables, root: str, at: dt.datetime) -> DataFrame:
    """Back up all seven tables, unchanged, under ``root/<yyyyMMdd_HHmmss>``.

    The tables are written to a new folder beside it, whose manifest comes
    last, and the folder takes its name when it is complete.  If any write
    fails, the new folder is removed, so a snapshot folder is always whole.
    A snapshot that exists is returned as it is.
    """
    spark = t.plants.sparkSession
    name = snapshot_name(at)
    folder = f"{root.rstrip('/')}/{name}"
    if has_manifest(spark, folder):
        manifest = read_manifest(spark, folder)
    else:
        partial = f"{root.rstrip('/')}/.{name}-{uuid.uuid4().hex}"
        try:
            write_tables(spark, dict(t.items()), partial)
            fs.rename(spark, partial, folder)
        except Exception:
            fs.delete_tree(spark, partial)
            raise
        manifest = read_manifest(spark, folder)
    return manifest.select(F.lit(name).alias("snapshot_name"), "table_name", "row_count")


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    return [name for name in fs.list_dirs(spark, root) if has_manifest(spark, f"{root.rstrip('/')}/{name}")]


def restore_snapshot(spark: SparkSession, root: str, name: str | None = None) -> tuple[Tables, DataFrame]:
    """Load a complete snapshot: the named one, or else the latest one with a
    manifest.  A snapshot without a manifest, or whose tables do not hold the
    manifest's row counts, is refused with ``ValueError``."""
    if name is None:
        names = complete_snapshots(spark, root)
        if not names:
            raise ValueError(f"no complete snapshot under {root}")
        name = names[-1]
    folder = f"{root.rstrip('/')}/{name}"
    if not has_manifest(spark, folder):
        raise ValueError(f"snapshot {name} has no manifest")
    expected = {r.table_name: r.row_count for r in read_manifest(spark, folder).collect()}
    tables = {n: read_table(spark, folder, n) for n in TABLE_NAMES}
    found = {n: df.count() for n, df in tables.items()}
    wrong = {n: (found[n], expected.get(n)) for n in TABLE_NAMES if expected.get(n) != found[n]}
    if wrong:
        raise ValueError(f"snapshot {name} does not match its manifest: {wrong}")
    counts = spark.createDataFrame([(n, found[n]) for n in TABLE_NAMES], MANIFEST_SCHEMA)
    return Tables(**tables), counts


def write_clustered(t: Tables, dest: str, partitions: int | None = None) -> DataFrame:
    """Lay out orders and materials for their usual access paths.

    Orders are partitioned on disk by start month and sorted by status and
    start date within each file; materials are range-clustered by supplier
    and sorted by name.  Range partitioning splits a month or supplier that
    holds many rows over several files.  Returns
    ``(table_name, row_count, partitions)``.
    """
    spark = t.plants.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders_path = table_path(dest, "production_orders")
    materials_path = table_path(dest, "materials")
    (
        t.production_orders.withColumn("start_month", F.date_format("start_date", "yyyy-MM"))
        .repartitionByRange(n, "start_month", "status", "start_date")
        .sortWithinPartitions("start_month", "status", "start_date")
        .write.partitionBy("start_month")
        .parquet(orders_path)
    )
    (
        t.materials.repartitionByRange(n, "supplier_id", "material_name")
        .sortWithinPartitions("supplier_id", "material_name")
        .write.parquet(materials_path)
    )
    orders = read_clustered_orders(spark, dest)
    order_stats = orders.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("start_month").alias("months")).first()
    material_count = spark.read.schema(ALL_SCHEMAS["materials"]).parquet(materials_path).count()
    rows = [
        ("production_orders", int(order_stats["n"]), int(order_stats["months"])),
        ("materials", int(material_count), None),
    ]
    schema = "table_name string, row_count bigint, partitions bigint"
    return spark.createDataFrame(rows, schema)


def read_clustered_orders(spark: SparkSession, dest: str) -> DataFrame:
    """Orders written by ``write_clustered``, with the ``start_month`` column."""
    schema = T.StructType(list(ALL_SCHEMAS["production_orders"].fields) + [T.StructField("start_month", T.StringType())])
    return spark.read.schema(schema).parquet(table_path(dest, "production_orders"))


def clustered_orders_between(spark: SparkSession, dest: str, start: dt.date, end: dt.date) -> DataFrame:
    """Orders starting from ``start`` to ``end``, reading only those months.

    A predicate on start_date alone does not prune the month folders, so the
    matching month range is added as a partition predicate."""
    orders = read_clustered_orders(spark, dest)
    return orders.filter(
        F.col("start_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
        & F.col("start_date").between(F.lit(start), F.lit(end))
    ).drop("start_month")


def jdbc_ingest(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    dest: str,
    partitions: int,
    table_names: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the seven tables from an operational database into Parquet.

    Each table is read by ``partitions`` parallel ranges of its first key
    column between that column's lowest and highest value.  Spark's JDBC
    reader gives the first range every value below its upper edge and NULL
    keys, and the last range every value from its lower edge up, so each
    source row is read exactly once whatever the number of ranges.  Values
    keep their declared types.  Returns the manifest.
    """
    names = table_names or {name: name for name in TABLE_NAMES}
    copies = {}
    for name in TABLE_NAMES:
        source = names[name]
        key = TABLE_SPECS[name].key[0]
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds", properties=properties)
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            df = spark.read.jdbc(url, source, properties=properties)
        else:
            df = spark.read.jdbc(
                url,
                source,
                column=key,
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=max(1, partitions),
                properties=properties,
            )
        schema = TABLE_SPECS[name].schema
        copies[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return write_tables(spark, copies, dest)
