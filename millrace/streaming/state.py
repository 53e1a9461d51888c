"""Exactly-once state for ``foreachBatch`` jobs.

Spark numbers micro-batches without gaps, and each one ends before the next
begins.  So a micro-batch reads what the batch before it committed, writes its
outputs and state under its own number, and commits with one small file that also
holds the job's counters.  A replayed batch reads the same earlier state and
overwrites its own files, so nothing is counted twice.

State that later batches replace is removed once no replay can need it, provided
this run wrote it; what earlier runs left stays.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources import fs

Scalars = dict[str, int | None]


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A batch that counts as committed for reading only, see SequencedStream.
        self.draft: int | None = None
        self._draft_scalars: Scalars = {}
        self._made: set[str] = set()
        # Folders and files to remove, by the batch that replaced them.
        self._replaced: dict[int, list[str]] = {}

    def _commit_file(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id:012d}"

    def output_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/out/{name}/batch_id={batch_id}"

    def state_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/state/{name}/{batch_id:012d}"

    def latest(self) -> int | None:
        """The last batch that committed, or the draft after it."""
        if self.draft is not None:
            return self.draft
        return max((int(name) for name in fs.list_files(self.spark, f"{self.root}/commits") if name.isdigit()), default=None)

    def commit(self, batch_id: int, scalars: Scalars) -> None:
        fs.write_text(self.spark, self._commit_file(batch_id), json.dumps(scalars))
        self._made.add(self._commit_file(batch_id))
        self.replace(batch_id, self._commit_file(batch_id - 1))
        # If this batch runs again, it needs what the one before it left.
        for earlier in [b for b in self._replaced if b < batch_id]:
            for path in self._replaced.pop(earlier):
                fs.delete_tree(self.spark, path)

    def set_draft(self, batch_id: int | None, scalars: Scalars) -> None:
        self.draft, self._draft_scalars = batch_id, scalars

    def replace(self, batch_id: int, *paths: str) -> None:
        """Remove ``paths`` after the batch that follows ``batch_id``, if this
        run made them."""
        self._replaced.setdefault(batch_id, []).extend(p for p in paths if p in self._made)

    def scalars(self, batch_id: int | None, defaults: Scalars) -> Scalars:
        """The counters that a batch committed."""
        if batch_id is None or batch_id < 0:
            return dict(defaults)
        if batch_id == self.draft:
            return {**defaults, **self._draft_scalars}
        return {**defaults, **json.loads(fs.read_text(self.spark, self._commit_file(batch_id)))}

    def write_state(self, name: str, batch_id: int, df: DataFrame) -> str:
        path = self.state_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._made.add(path)
        return path

    def read_state(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.state_path(name, batch_id))

    def write_output(self, batch_id: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.output_path(name, batch_id))
        self._made.add(self.output_path(name, batch_id))

    def read_output(self, name: str, schema: T.StructType) -> DataFrame:
        """An output of all committed batches."""
        path, last = f"{self.root}/out/{name}", self.latest()
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if last is None or not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path).filter(F.col("batch_id") <= last)

    def read_outputs_of(self, name: str, schema: T.StructType, batch_ids: range) -> DataFrame:
        """An output of some batches, all of which wrote it; other batches'
        folders are not looked at."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if not batch_ids:
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.schema(full).option("basePath", f"{self.root}/out/{name}")
        return reader.parquet(*[self.output_path(name, b) for b in batch_ids])


class KeyedState:
    """Latest value per key, kept as each micro-batch's changes plus a
    compacted base every ``compact_every`` batches.

    A micro-batch writes only the keys it changed, so its write is
    proportional to the batch rather than to all keys ever seen; reading
    takes the last base (or ``initial`` before the first one) and the changes
    after it.  A job's folder must keep the same ``compact_every``.
    """

    def __init__(
        self,
        store: BatchStore,
        name: str,
        schema: T.StructType,
        key: str | list[str],
        compact_every: int = 20,
        initial: DataFrame | None = None,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.keys = [key] if isinstance(key, str) else list(key)
        self.compact_every = compact_every
        self.initial = initial

    def read(self, before: int) -> DataFrame:
        """The latest value of every key as of the batches before ``before``."""
        base = before // self.compact_every * self.compact_every - 1
        parts = [self.store.read_outputs_of(f"{self.name}_changes", self.schema, range(base + 1, before))]
        if base >= 0:
            parts.append(self.store.read_state(self.name, base, self.schema).withColumn("batch_id", F.lit(-1).cast("bigint")))
        elif self.initial is not None:
            parts.append(self.initial.select(*self.schema.names).withColumn("batch_id", F.lit(-1).cast("bigint")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in self.schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(*[F.max_by(F.col(c), F.col("batch_id")).alias(c) for c in values])
        return latest.select(*self.schema.names)

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Record the batch's changed keys; every ``compact_every`` batches
        also write the compacted base, before the batch commits."""
        store, changes = self.store, f"{self.name}_changes"
        store.write_output(batch_id, changes, changed.select(*self.schema.names))
        if (batch_id + 1) % self.compact_every == 0:
            current = self.read(batch_id)
            mine = store.read_outputs_of(changes, self.schema, range(batch_id, batch_id + 1)).drop("batch_id")
            store.write_state(self.name, batch_id, current.join(mine.select(*self.keys), self.keys, "left_anti").unionByName(mine))
            merged = range(batch_id - self.compact_every + 1, batch_id + 1)
            store.replace(
                batch_id,
                store.state_path(self.name, batch_id - self.compact_every),
                *(store.output_path(changes, b) for b in merged),
            )
