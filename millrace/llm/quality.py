"""Quality rules: robust multivariate outliers among text statistics.

Each text becomes a small vector of transformed statistics. Within each group
(language and source) the minimum-covariance-determinant estimate describes
the bulk of the texts: mean and covariance of the H_SHARE of rows that lie
closest together, refined by concentration steps. Texts far from it by
Mahalanobis distance are rejected.

Everything is a DataFrame expression. Per group only sums, sums of products
and approximate quantiles are kept, which combine before the shuffle, so one
group may hold any share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Share of a group's rows that the estimate rests on, and concentration steps.
H_SHARE = 0.75
STEPS = 4
# Estimates of up to this many groups are broadcast (about 200 bytes each).
BROADCAST_GROUPS = 20_000
# Chance that a regular (normally distributed) text lies beyond the cut-off.
TAIL = 1e-6
# Least standard deviation of each statistic. Many groups have no spread at
# all in some statistic, and tiny deviations there must not count.
FLOORS = {"word_length": 0.15, "symbols": 0.08, "repeated_lines": 0.12, "repeated_words": 0.15}


def chi_square_4(share: float) -> float:
    """The quantile of the chi-square distribution with 4 degrees of freedom."""
    low, high = 0.0, 200.0
    for _ in range(100):
        x = (low + high) / 2
        low, high = (x, high) if math.exp(-x / 2) * (1 + x / 2) > 1 - share else (low, x)
    return low


def spread_correction(share: float) -> float:
    """What the covariance of the closest ``share`` of normal rows must be
    multiplied by to estimate the covariance of all, in 4 dimensions."""
    x = chi_square_4(share) / 2
    return share / (1 - math.exp(-x) * (1 + x + x * x / 2))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, even where ``use`` reads
    it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over a whole text; null counts as empty.

    ``n_words`` and ``word_chars``: words and their characters.
    ``n_symbols``: characters that prose seldom has.
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier one.
    ``n_repeat_words``: words inside 5-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = bound(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    by_lines = bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    return {
        "by_words": by_words,
        "by_lines": by_lines,
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
    }


def repeated_words(words: Column) -> Column:
    """The number of words covered by windows that occur twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered_words(h)))
    )


def covered_words(hashes: Column) -> Column:
    """The number of words in windows whose hash is not unique."""
    # In order of hash and place, equal windows are neighbours.
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(p: Column) -> Column:
        size = F.size(p)
        first, last = F.array(F.lit(None).cast("long")), F.array(F.lit(None).cast("long"))
        before = F.concat(first, F.slice(p["h"], 1, size - 1))
        after = F.concat(F.slice(p["h"], 2, size - 1), last)
        twin = F.zip_with(before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a")))
        marked = F.zip_with(
            p, twin, lambda w, t: F.when(w["h"].eqNullSafe(t["b"]) | w["h"].eqNullSafe(t["a"]), w["i"])
        )
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    # Each window adds the words that the one before it did not cover.
    return F.aggregate(
        bound(placed, places),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def statistics() -> dict[str, Column]:
    """The statistics from the counts, on scales where regular texts spread
    about evenly."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / lines),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def factored(model: DataFrame) -> DataFrame:
    """Replace each group's covariance ``c`` by its Cholesky factor ``l``. Every
    entry is a column, so later ones refer to it instead of repeating it."""
    for i in range(len(FLOORS)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            entry = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
            model = model.withColumn(f"l{i}{j}", entry)
    return model.drop(*(f"c{i}{j}" for i in range(len(FLOORS)) for j in range(i + 1)))


def squared_distance() -> Column:
    """Mahalanobis distance of the statistics from ``m`` by the factor ``l``."""
    z: list[Column] = []
    for i, name in enumerate(FLOORS):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * z[k]
        z.append(rest / F.col(f"l{i}{i}"))
    total = z[0] * z[0]
    for v in z[1:]:
        total = total + v * v
    return total


def counted(df: DataFrame, key: str, text: str, groups: list[str]) -> DataFrame:
    """One narrow row per text: ``key``, the groups and the counts."""
    raw = df.select(F.col(key).alias("key"), F.array(*groups).alias("groups"), *[c.alias(n) for n, c in text_counts(F.col(text)).items()])
    return raw.select(
        "key",
        "groups",
        F.col("by_words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("by_lines.n").cast("long").alias("n_lines"),
        (F.col("by_lines.n") - F.col("by_lines.different")).cast("long").alias("n_dup_lines"),
        F.col("by_words.repeated").cast("long").alias("n_repeat_words"),
    )


def by_group(rows: DataFrame, table: DataFrame, groups: int) -> DataFrame:
    """Join a table of one row per group. It is broadcast where the number of
    groups is known to be small, so that large groups are not gathered."""
    return rows.join(F.broadcast(table) if groups <= BROADCAST_GROUPS else table, "groups")


def with_distance(rows: DataFrame, model: DataFrame, groups: int) -> DataFrame:
    """Add ``d2``, each row's squared distance from its group's estimate."""
    return by_group(rows, model, groups).withColumn("d2", squared_distance()).select(*rows.columns, "d2")


def estimate(rows: DataFrame, correction: float) -> DataFrame:
    """Mean and covariance of the statistics by group."""
    names, floors = list(FLOORS), list(FLOORS.values())
    aggregates = [F.avg(n).alias(f"m{i}") for i, n in enumerate(names)]
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = F.covar_pop(a, b) * correction
            aggregates.append((value + floors[i] ** 2 if i == j else value).alias(f"c{i}{j}"))
    return rows.groupBy("groups").agg(*aggregates)


def closest(rows: DataFrame, groups: int) -> DataFrame:
    """The H_SHARE of each group's rows with the smallest ``d2``."""
    limits = rows.groupBy("groups").agg(F.percentile_approx("d2", H_SHARE, 1000).alias("limit"))
    return by_group(rows, limits, groups).where("d2 <= limit").drop("limit")


def judge(df: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per row of ``df``: ``key``, the counts, ``base_failed``,
    ``distance`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words
    repeated. Such texts are rejected and do not take part in the estimate.
    The others are kept unless they lie beyond the cut-off. Null texts count
    as empty; a null language or source is a group of its own; repeated rows
    are judged alike.
    """
    rows = counted(df, key, text, list(groups))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # The texts are read once; everything below works on the narrow rows.
    rows = cut_lineage(rows.withColumns({"base_failed": failed, **statistics()}))
    regular = rows.where("not base_failed").select("groups", *FLOORS)
    # First guess: median and spread of each statistic on its own.
    names = list(FLOORS)
    start = regular.groupBy("groups").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names])
    model = start.select(
        "groups",
        *[F.get(n, F.lit(1)).alias(f"m{i}") for i, n in enumerate(names)],
        *[
            (((F.get(a, F.lit(2)) - F.get(a, F.lit(0))) / 1.349) ** 2 + FLOORS[a] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
            for i, a in enumerate(names)
            for j in range(i + 1)
        ],
    )
    model = cut_lineage(factored(model))
    size = model.count()
    for _ in range(STEPS):
        near = closest(with_distance(regular, model, size), size)
        model = cut_lineage(factored(estimate(near, spread_correction(H_SHARE))))
    # Groups without any regular text have no estimate and nothing to judge.
    judged = with_distance(rows.where("not base_failed"), model, size).unionByName(
        rows.where("base_failed").withColumn("d2", F.lit(None).cast("double"))
    )
    return judged.select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.sqrt("d2").alias("distance"),
        (~F.col("base_failed") & (F.col("d2") <= chi_square_4(1 - TAIL))).alias("kept"),
    )
