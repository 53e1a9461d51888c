"""Infilling examples, against cutting Python strings."""

import hashlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from millrace.llm import text_arrays
from millrace.llm.infilling import CodePoints, fill_in_middle, restore


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, suffix + prefix + middle
    return len(text), "psm", a, b - a, prefix + suffix + middle


@pytest.mark.parametrize("slice_bytes", [1 << 20, 100])
def test_texts_of_all_widths_are_cut_between_code_points(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(text_arrays, "SLICE_BYTES", slice_bytes)
    letters = np.array(list("aé語😀\0\n<PSM>"))
    draw = np.random.Generator(np.random.PCG64(1))
    texts = ["".join(draw.choice(letters, n % 70)) for n in range(400)]
    texts += ["", None, "a<P>b", "<M>", "<S", "S><P", "😀" * 300_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "no key", "x", 1)]
    # Columns with names that the operator uses as well.
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, cuts int")
    made = fill_in_middle(table).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert [(r.doc_id, r.restored) for r in made] == [(k, t or "") for k, t, *_ in rows]
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made] == [expected(k, t) for k, t, *_ in rows]
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_code_point_is_found():
    text = "aé語😀" * 9
    points = CodePoints(np.frombuffer(text.encode(), np.uint8))
    ends = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert points.end(np.arange(len(text) + 1)).tolist() == ends
    assert points.before(np.array(ends)).tolist() == list(range(len(text) + 1))
