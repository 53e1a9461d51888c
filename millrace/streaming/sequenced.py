"""Feed rows applied in seq order, whatever order their files land in.

A row is applied once every lower seq of its feed has arrived; until then it
waits in the job's state, written once.  So a row at or below the highest applied
seq is a replay.  When a run ends, ``settle`` applies what still waits as a draft:
the results include it, and the next run replaces it.

Some numbers never arrive.  After ``patience`` further micro-batches a missing
number is given up: the rows behind it are applied for good, and nothing waits for
it again.  If its row arrives after all, it is applied then, after the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import cut_lineage
from millrace.sources import fs
from millrace.streaming.state import BatchStore, Scalars

# Missing numbers are kept in runs that end at multiples of this, to join by it.
SPAN = 1 << 20
# ``back`` marks numbers that were given up and arrived later.
GIVEN_UP = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("span", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("back", T.BooleanType()),
    ]
)


class SequencedStream:
    """``apply(rows, batch_id, scalars)`` writes a batch's outputs and state
    to the store and returns the new scalars.  Rows of several feeds are told
    apart by a ``feed`` column.  Each feed's seq starts at ``first_seq``; with
    a higher start its rows wait like those behind any missing number."""

    def __init__(
        self,
        store: BatchStore,
        apply: Callable[[DataFrame, int, Scalars], Scalars],
        defaults: Scalars,
        feeds: tuple[str, ...] = ("rows",),
        first_seq: int = 1,
        patience: int = 20,
    ):
        self.store = store
        self.apply = apply
        self.feeds = feeds
        self.patience = patience
        # ``waiting_since``: the first batch whose rows may still wait;
        # ``given_up``: the batch that last wrote the numbers given up.
        own = {"waiting_since": None, "given_up": None}
        self.defaults = {**defaults, **own, **{f"applied_{f}": first_seq - 1 for f in feeds}}

    def _feed(self) -> Column:
        return F.col("feed") if len(self.feeds) > 1 else F.lit(self.feeds[0])

    def _beyond(self, upto: dict[str, int]) -> Column:
        limit = F.create_map(*[F.lit(x) for f in self.feeds for x in (f, upto[f])])
        return F.col("seq") > limit[self._feed()]

    def _numbers(self, rows: DataFrame, marks: dict[str, int]) -> DataFrame:
        marked = rows.sparkSession.createDataFrame(list(marks.items()), "feed string, seq bigint")
        return rows.select(self._feed().alias("feed"), "seq").union(marked)

    def _ends(self, numbers: DataFrame) -> DataFrame:
        """Numbers that the next one does not follow."""
        return numbers.join(numbers.select("feed", (F.col("seq") - 1).alias("seq")), ["feed", "seq"], "left_anti")

    def _upto(self, rows: DataFrame, marks: dict[str, int]) -> tuple[dict[str, int], bool]:
        """The highest seq of each feed up to which no row is missing after
        its mark, and whether any row lies beyond."""
        ends = self._ends(self._numbers(rows.filter(self._beyond(marks)), marks))
        found = ends.groupBy("feed").agg(F.min("seq").alias("upto"), F.max("seq").alias("last")).collect()
        return {r["feed"]: r["upto"] for r in found}, any(r["last"] > r["upto"] for r in found)

    def _waiting(self, schema: T.StructType, batch_id: int, scalars: Scalars) -> DataFrame | None:
        """Rows of the batches before ``batch_id`` that were not applied yet."""
        since = scalars["waiting_since"]
        if since is None:
            return None
        rows = self.store.read_outputs_of("waiting", schema, range(since, batch_id))
        return rows.filter(self._beyond(self._applied(scalars)))

    def _applied(self, scalars: Scalars) -> dict[str, int]:
        return {f: scalars[f"applied_{f}"] for f in self.feeds}

    def _arrived_late(self, rows: DataFrame, scalars: Scalars) -> DataFrame | None:
        """Rows whose number was given up, on their first arrival."""
        if scalars["given_up"] is None:
            return None
        known = self.store.read_state("given_up", scalars["given_up"], GIVEN_UP).withColumnRenamed("feed", "_feed")
        passed = rows.filter(~self._beyond(self._applied(scalars))).withColumn("_span", F.floor(F.col("seq") / SPAN))
        same = (self._feed() == F.col("_feed")) & (F.col("_span") == F.col("span")) & F.col("seq").between(F.col("low"), F.col("high"))
        first = passed.join(known.filter("not back"), same, "left_semi").join(known.filter("back"), same, "left_anti")
        return cut_lineage(first.drop("_span"))

    def _give_up(self, batch_id: int, rows: DataFrame, late: DataFrame | None, upto: dict[str, int], scalars: Scalars) -> None:
        """Record the numbers missing up to ``upto``, and those in ``late`` as
        back."""
        before = self._applied(scalars)
        numbers = self._numbers(rows.filter(self._beyond(before) & ~self._beyond(upto)), before)
        starts = numbers.join(numbers.select("feed", (F.col("seq") + 1).alias("seq")), ["feed", "seq"], "left_anti")
        edges = self._ends(numbers).withColumn("ends", F.lit(True)).union(starts.withColumn("ends", F.lit(False)))
        # Ends and starts take turns; a number may be both.
        following = F.lead("seq").over(Window.partitionBy("feed").orderBy("seq", "ends"))
        gaps = edges.withColumn("next", following).filter("ends and next is not null")
        span = F.explode(F.sequence(F.floor((F.col("seq") + 1) / SPAN), F.floor((F.col("next") - 1) / SPAN)))
        runs = gaps.select("feed", span.alias("span"), "seq", "next").select(
            "feed",
            "span",
            F.greatest(F.col("seq") + 1, F.col("span") * SPAN).alias("low"),
            F.least(F.col("next") - 1, (F.col("span") + 1) * SPAN - 1).alias("high"),
            F.lit(False).alias("back"),
        )
        if late is not None:
            back = late.select(self._feed().alias("feed"), F.floor(F.col("seq") / SPAN), "seq", F.col("seq").alias("high"), F.lit(True))
            runs = runs.union(back)
        last = scalars["given_up"]
        if last is not None:
            runs = runs.union(self.store.read_state("given_up", last, GIVEN_UP))
            self.store.replace(batch_id, self.store.state_path("given_up", last))
        self.store.write_state("given_up", batch_id, runs)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        store.set_draft(None, {})
        scalars = store.scalars(batch_id - 1, self.defaults)
        before = self._applied(scalars)
        arrived = cut_lineage(batch.distinct())
        late = self._arrived_late(arrived, scalars)
        fresh = rows = arrived.filter(self._beyond(before))
        waiting = self._waiting(batch.schema, batch_id, scalars)
        marks = before
        if waiting is not None:
            rows = fresh.unionByName(waiting.drop("batch_id"))
            if scalars["waiting_since"] <= batch_id - self.patience:
                overdue = waiting.filter(F.col("batch_id") <= batch_id - self.patience)
                found = overdue.groupBy(self._feed().alias("feed")).agg(F.max("seq").alias("seq")).collect()
                marks = {**before, **{r["feed"]: r["seq"] for r in found}}
        upto, more = self._upto(rows, marks)
        ready = rows.filter(~self._beyond(upto))
        if waiting is not None:
            ready = cut_lineage(ready.distinct())
        returned = late is not None and not late.isEmpty()
        changes: Scalars = {f"applied_{f}": upto[f] for f in self.feeds}
        if marks != before or returned:
            self._give_up(batch_id, ready, late, upto, scalars)
            changes["given_up"] = batch_id
        oldest = batch_id if waiting is None else scalars["waiting_since"]
        since = max(oldest, batch_id - self.patience + 1) if more else batch_id + 1
        if more:
            store.write_output(batch_id, "waiting", fresh.filter(self._beyond(upto)))
        store.replace(batch_id, *(store.output_path("waiting", b) for b in range(oldest, since)))
        changes["waiting_since"] = since if more else None
        changed = self.apply(ready.unionByName(late) if returned else ready, batch_id, scalars)
        store.commit(batch_id, {**scalars, **changed, **changes})

    def run(self, stream: DataFrame, root: str) -> None:
        """Process everything that has landed, then settle."""
        query = (
            stream.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.settle(stream.schema)

    def settle(self, schema: T.StructType) -> None:
        store = self.store
        store.set_draft(None, {})
        last = store.latest()
        scalars = store.scalars(last, self.defaults)
        waiting = None if last is None else self._waiting(schema, last + 1, scalars)
        if waiting is not None:
            changed = self.apply(cut_lineage(waiting.drop("batch_id").distinct()), last + 1, scalars)
            store.set_draft(last + 1, {**scalars, **changed})


def deliver(root: str, **results: DataFrame) -> str:
    """Write a run's resulting tables below ``root/tables``, each run to the
    next number, and return the folder."""
    spark = next(iter(results.values())).sparkSession
    folder = f"{root.rstrip('/')}/tables"
    target = f"{folder}/{len(fs.list_dirs(spark, folder)):06d}"
    for name, df in results.items():
        df.write.parquet(f"{target}/{name}.parquet")
    return target
