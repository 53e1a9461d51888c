"""Groups of equal texts, against grouping in plain Python."""

import hashlib
from collections import defaultdict

from millrace.llm.radix_groups import equal_texts


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[lower(text)].append(key)
    best = {t: max((k for k in keys if k is not None), default=None) for t, keys in groups.items()}
    return sorted(
        (str(key), str(best[lower(text)]), len(groups[lower(text)]), hashlib.sha256(lower(text)).hexdigest()) for key, text in rows
    )


def test_texts_that_part_early_late_or_never(spark):
    long = "All work and no play. " * 20_000
    texts = ["", None, "a", "A", "É", "é", "a\0", "x" * 64, "X" * 64, "x" * 65, "x" * 64 + "y", " a"]
    texts += [long, long.upper(), long[:-1] + "!", long[:5000] + "?" + long[5001:], "?" + long[1:], long + "x"]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    # A repeated row, missing keys, and a text that a third of all rows share.
    rows += [(7, texts[7]), (None, "b"), (None, "b"), (None, "a")] + [(1000 + i, "the Same") for i in range(30)]
    # Columns with names that the operator uses as well.
    table = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in rows], "doc_id long, text string, row int, key int, holder int")
    found = equal_texts(table.repartition(5)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected(rows)
    kept = [r for r in found if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({lower(t) for _, t in rows})


def test_no_rows_and_no_copies(spark):
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    (row,) = equal_texts(spark.createDataFrame([("k", "t")], "doc_id string, text string")).collect()
    assert (row.doc_id, row.keep_id, row.group_size, row.kept) == ("k", "k", 1, True)
