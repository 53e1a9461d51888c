"""The split fold equals a plain one-movement-at-a-time fold."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators.ledger import fold_balances


def one_by_one(opening, deltas):
    balance = Decimal(opening)
    out = []
    for d in deltas:
        balance = (balance + Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        out.append(int(balance))
    return out


def run_fold(spark, openings, moves, chunk_rows):
    mv = spark.createDataFrame(
        [(item, seq, Decimal(d).quantize(Decimal("0.01"))) for item, seq, d in moves],
        "item_id bigint, seq bigint, delta decimal(21,2)",
    )
    op = spark.createDataFrame(list(openings.items()), "item_id bigint, opening int")
    rows, balances = fold_balances(mv, op, ["item_id"], ["seq"], chunk_rows=chunk_rows)
    got_rows = {(r.item_id, r.seq): r.balance_after for r in rows.collect()}
    got_bal = {r.item_id: r.balance for r in balances.collect()}
    return got_rows, got_bal


def expected(openings, moves):
    rows, bal = {}, dict(openings)
    for item in openings:
        mine = sorted((s, d) for i, s, d in moves if i == item)
        after = one_by_one(openings[item], [d for _, d in mine])
        for (s, _), b in zip(mine, after):
            rows[(item, s)] = b
        if after:
            bal[item] = after[-1]
    return rows, bal


def test_half_rounding_follows_the_order(spark):
    # 600 - 0.50 x 101 gives 550, not 549.
    rows, bal = run_fold(spark, {1: 600}, [(1, 1, "-50.50")], 10)
    assert bal[1] == 550
    # Two deductions of 1.5 from 2: 2 - 1.5 = 0.5 -> 1; 1 - 1.5 = -0.5 -> -1.
    rows, bal = run_fold(spark, {1: 2}, [(1, 1, "-1.5"), (1, 2, "-1.5")], 10)
    assert rows == {(1, 1): 1, (1, 2): -1}


@pytest.mark.parametrize("chunk_rows", [3, 17, 1000])
def test_mixed_signs_hot_item_and_many_chunks(spark, chunk_rows):
    rng = random.Random(7)
    openings = {1: 0, 2: 40, 3: -5, 4: 1000}
    moves = []
    seq = 0
    for _ in range(400):
        seq += 1
        item = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4])
        d = Decimal(rng.randint(-60, 60)) * Decimal("0.25")
        moves.append((item, seq, d))
    rows, bal = run_fold(spark, openings, moves, chunk_rows)
    exp_rows, exp_bal = expected(openings, moves)
    assert rows == exp_rows
    assert bal == exp_bal


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=-8, max_value=8), min_size=1, max_size=40),
    st.integers(min_value=-3, max_value=3),
    st.integers(min_value=1, max_value=6),
)
def test_fold_matches_one_by_one(spark, halves, opening, chunk_rows):
    moves = [(1, i + 1, Decimal(h) / 2) for i, h in enumerate(halves)]
    rows, bal = run_fold(spark, {1: opening, 9: 5}, moves, chunk_rows)
    exp_rows, exp_bal = expected({1: opening, 9: 5}, moves)
    assert rows == exp_rows
    assert bal == exp_bal


@pytest.mark.parametrize("chunk_rows", [5, 1000])
def test_items_spanning_arrow_batches(spark, chunk_rows):
    """Balances carry over when an item's rows arrive in several Arrow
    batches of one partition."""
    rng = random.Random(11)
    openings = {i: rng.randint(-5, 50) for i in range(1, 6)}
    moves = [(rng.randint(1, 5), seq, Decimal(rng.randint(-40, 40)) * Decimal("0.25")) for seq in range(1, 300)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows, bal = run_fold(spark, openings, moves, chunk_rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    exp_rows, exp_bal = expected(openings, moves)
    assert rows == exp_rows
    assert bal == exp_bal
