"""Constraint checks run as data-quality jobs, and the checked bulk append.

Plain Parquet tables enforce no keys, NULL rules or lengths, so each declared
constraint becomes a job that lists its violations as rows of
``(table_name, row_key, column_name, rule)``.  Each table is read once per
check: all column rules of a table are evaluated in a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.keys import max_key, next_keys
from millrace.schema import FOREIGN_KEYS, TABLE_SPECS
from millrace.session import stored
from millrace.tables import Tables


# Most rows of a table, on average, that one task compares with each other.
TASK_ROWS = 250_000


def row_key(table: str) -> Column:
    """A row's key in decimal digits; bom's two parts joined by a comma.
    NULL when a key part is NULL."""
    parts = [F.col(c).cast("string") for c in TABLE_SPECS[table].key]
    if len(parts) == 1:
        return parts[0]
    return F.concat(parts[0], *[F.concat(F.lit(","), p) for p in parts[1:]])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def checked_columns(table: str) -> list[str]:
    """Columns whose NULLs this check reports.  NULL keys are the primary-key
    check's business, except in purchases, where every column is required."""
    spec = TABLE_SPECS[table]
    return [c for c in spec.required if table == "purchases" or c not in spec.key]


def check_columns(t: Tables) -> DataFrame:
    """NULLs in required columns and strings longer than their limits
    (counted in Unicode code points, white space included)."""
    frames = []
    for name, spec in TABLE_SPECS.items():
        checks = []
        for column in checked_columns(name):
            checks.append(F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("c"), F.lit("not_null").alias("r"))))
        for column, limit in spec.max_length.items():
            checks.append(
                F.when(F.length(column) > limit, F.struct(F.lit(column).alias("c"), F.lit("too_long").alias("r")))
            )
        found = t[name].select(row_key(name).alias("row_key"), F.explode(F.array_compact(F.array(*checks))).alias("v"))
        frames.append(
            found.select(
                F.lit(name).alias("table_name"),
                "row_key",
                F.col("v.c").alias("column_name"),
                F.col("v.r").alias("rule"),
            )
        )
    return _union(frames).distinct()


def check_primary_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, and tables with a NULL key part."""
    frames = []
    for name, spec in TABLE_SPECS.items():
        key_cols = list(spec.key)
        has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
        counted = (
            t[name]
            .select(*key_cols)
            .groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                F.lit(name).alias("table_name"),
                F.when(has_null, F.lit(None).cast("string")).otherwise(row_key(name)).alias("row_key"),
                F.lit(",".join(key_cols)).alias("column_name"),
                F.when(has_null, F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("rule"),
                "n",
            )
            .filter((F.col("rule") == "null_key") | (F.col("n") > 1))
            .drop("n")
        )
        frames.append(counted)
    return _union(frames).distinct()


def _references(df: DataFrame, table: str, *keep: Column) -> DataFrame:
    """One row per reference of the table's rows that is not NULL: ``keep``,
    ``column_name`` and ``value``.  The table is read once for all columns."""
    named = [
        F.struct(F.lit(fk.column).alias("column_name"), F.col(fk.column).alias("value"))
        for fk in FOREIGN_KEYS
        if fk.child == table
    ]
    return df.select(*keep, F.inline(F.array(*named))).filter(F.col("value").isNotNull())


def orphan_values(children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value``: what rows of the child tables refer
    to and no parent row has.  Values are made distinct before they are
    shuffled."""
    used, held = [], []
    for child, df in children.items():
        named = F.lit(child).alias("table_name")
        used.append(_references(df, child, named))
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == child):
            held.append(
                parents[fk.parent].select(named, F.lit(fk.column).alias("column_name"), F.col(fk.parent_column).alias("value"))
            )
    missing = _union(used).distinct().join(_union(held), ["table_name", "column_name", "value"], "left_anti")
    return stored(missing, "orphan_values")


def check_foreign_keys(t: Tables) -> DataFrame:
    """References to missing parent rows; NULL references are not orphans.

    Each child table is read twice, whatever number of references it has: for
    the values it refers to, and for the rows that hold orphan values.  These
    are few as a rule and then broadcast, so the rows are not shuffled.
    """
    children = {fk.child: t[fk.child] for fk in FOREIGN_KEYS}
    rows = [_references(df, name, F.lit(name).alias("table_name"), row_key(name).alias("row_key")) for name, df in children.items()]
    orphans = _union(rows).join(orphan_values(children, dict(t.items())), ["table_name", "column_name", "value"], "left_semi")
    return orphans.select("table_name", "row_key", "column_name", F.lit("orphan").alias("rule")).distinct()


def judge_rows(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The table's distinct rows with ``reasons``, the declared rules that each
    one breaks: ``not_null``, ``too_long``, ``repeated_key`` (another distinct row
    has its key) and ``orphan`` (it refers to no row of ``parents``)."""
    spec = TABLE_SPECS[table]
    # Equal rows share a key, so one shuffle serves both steps.  Tasks sort whole
    # rows, so their number grows with the table and their size does not.
    tasks = df.count() // TASK_ROWS + 1
    rows = df.repartition(tasks, *spec.key).distinct().withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*spec.key)))
    orphaned = F.lit(False)
    references = [fk for fk in FOREIGN_KEYS if fk.child == table]
    if references:
        values = orphan_values({table: df}, parents)
        for i, fk in enumerate(references):
            bad = values.filter(F.col("column_name") == fk.column).select(
                F.col("value").alias(fk.column), F.lit(True).alias(f"_orphan_{i}")
            )
            rows = rows.join(bad, fk.column, "left")
            orphaned = orphaned | F.col(f"_orphan_{i}").isNotNull()
    checks = [
        (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required]), "not_null"),
        (reduce(lambda a, b: a | b, [F.length(c) > n for c, n in spec.max_length.items()], F.lit(False)), "too_long"),
        (F.col("_copies") > 1, "repeated_key"),
        (orphaned, "orphan"),
    ]
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(code)) for bad, code in checks]))
    return rows.select(*df.columns, reasons.alias("reasons"))


def split_valid(t: Tables) -> tuple[Tables, dict[str, DataFrame]]:
    """Tables in which every declared rule holds, and per table the other rows
    with their reasons.

    Tables are judged after those they refer to.  A row whose parent is set
    aside is an orphan, so a bad supplier takes its materials and purchases along,
    and these their bom lines."""
    kept: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}
    for table in TABLE_SPECS:
        judged = stored(judge_rows(t[table], table, kept), f"judged_{table}")
        kept[table] = judged.filter(F.size("reasons") == 0).drop("reasons")
        aside[table] = judged.filter(F.size("reasons") > 0)
    return Tables(**kept), aside


def quarantined_keys(aside: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, reasons`` of the rows that were set aside."""
    return _union([df.select(F.lit(name).alias("table_name"), row_key(name).alias("row_key"), "reasons") for name, df in aside.items()])


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Rows in the table's declared column order and types.

    A column the rows omit gets its declared default (stock 0, status
    Pending) or NULL; a column present with an explicit NULL keeps it.
    Columns outside the table, such as a request's ``seq``, are kept after
    the declared ones."""
    spec = TABLE_SPECS[table]
    cols = []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    extra = [c for c in rows.columns if c not in spec.schema.names]
    return rows.select(*cols, *extra)


def _parent_reason(parent: str) -> str:
    return "unknown_" + (parent[:-1] if parent.endswith("s") else parent)


def bulk_append(
    t: Tables, table: str, rows: DataFrame, order_key: str = "seq"
) -> tuple[Tables, DataFrame]:
    """Append a multi-row batch to ``table``, enforcing its declared rules.

    Omitted columns get their defaults; an omitted single-column key is
    assigned in ``order_key`` order above the table's highest key.  Each
    distinct row then gets reason codes, in this order: ``not_null`` (a
    required column is NULL), ``too_long`` (a string over its limit),
    ``repeated_key`` (another batch row or a stored row has its key), and
    ``unknown_<parent>`` per declared reference, in declared order (a
    non-NULL value with no parent row).  Rows without reasons are appended
    unchanged; nothing else changes, so no stock moves.  Returns the new
    tables and one outcome row per distinct batch row: the key columns,
    ``outcome`` (appended or rejected) and ``reasons``.
    """
    spec = TABLE_SPECS[table]
    key = list(spec.key)
    filled = apply_defaults(rows, table)
    if len(key) == 1 and key[0] not in rows.columns and order_key in rows.columns:
        filled = next_keys(filled.drop(key[0]), order_key, max_key(t[table], key[0]), key[0]).select(*filled.columns)
    batch = filled.select(*spec.schema.names).distinct()
    in_batch = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    stored = t[table].select(*key).distinct().withColumn("_stored", F.lit(True))
    checked = batch.join(in_batch, key, "left").join(stored, key, "left")
    checks = [
        (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required]), "not_null"),
        (
            reduce(lambda a, b: a | b, [F.length(c) > n for c, n in spec.max_length.items()], F.lit(False)),
            "too_long",
        ),
        ((F.col("_copies") > 1) | F.col("_stored").isNotNull(), "repeated_key"),
    ]
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child == table):
        flag = f"_parent_{i}"
        parents = (
            t[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).filter(F.col(fk.column).isNotNull()).distinct()
        )
        checked = checked.join(parents.withColumn(flag, F.lit(True)), fk.column, "left")
        checks.append((F.col(fk.column).isNotNull() & F.col(flag).isNull(), _parent_reason(fk.parent)))
    judged = checked.withColumn(
        "reasons", F.array_compact(F.array(*[F.when(bad, F.lit(code)) for bad, code in checks]))
    )
    appended = judged.filter(F.size("reasons") == 0).select(*spec.schema.names)
    outcomes = judged.select(
        *key,
        F.when(F.size("reasons") == 0, F.lit("appended")).otherwise(F.lit("rejected")).alias("outcome"),
        "reasons",
    )
    return t.with_tables(**{table: t[table].unionByName(appended)}), outcomes


def seed_bulk_append(t: Tables, batch: DataFrame) -> tuple[Tables, DataFrame]:
    """Append a batch of orders to the (typically empty) orders table of ``t``
    with ``bulk_append``: reasons ``not_null``, ``too_long``,
    ``repeated_key``, ``unknown_product`` and ``unknown_plant``; status is
    kept as given, NULL included, and no stock moves."""
    return bulk_append(t, "production_orders", batch)
