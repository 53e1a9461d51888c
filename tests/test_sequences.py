"""The previous row of the same key equals a plain sorted scan, however the
rows are cut into chunks."""

import random

import pytest

from millrace.operators.sequences import with_previous


@pytest.mark.parametrize("chunk_rows", [4, 37, 10_000])
def test_previous_value_with_a_hot_key(spark, chunk_rows):
    rng = random.Random(3)
    rows = []
    for seq in range(1, 400):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 9)
        value = rng.choice(["Pending", "In Progress", "Completed", None])
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "order_id bigint, seq bigint, status string")
    got = {
        r.seq: (r.prev, r.first)
        for r in with_previous(df, ["order_id"], "seq", "status", "prev", "first", chunk_rows).collect()
    }
    expected = {}
    last = {}
    for key, seq, value in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[seq] = (last.get(key), key not in last)
        last[key] = value
    assert got == expected


@pytest.mark.parametrize("target_rows", [3, 50, 10_000])
def test_ranks_follow_the_key_for_clustered_keys(spark, target_rows):
    from millrace.operators.keys import rank_by

    # Keys clustered at both ends of a wide range.
    keys = list(range(1, 60)) + [10**12 + k for k in range(40)] + [5 * 10**11]
    df = spark.createDataFrame([(k,) for k in keys], "seq bigint").repartition(7)
    got = {r.seq: r.rank for r in rank_by(df, "seq", "rank", target_rows).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
