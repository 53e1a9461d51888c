"""Operators on documents, on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import chunks, jaccard, language, mixing, quality, toxicity
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string"
EMPTY = [(900, None, None, None), (901, "", "en", "a"), (902, " \n\t", None, "a"), (903, "one", "en", None)]


def prose(seed, size):
    pick = random.Random(seed)
    return [pick.choice("abcdefghij") + pick.choice("aeiou") + pick.choice("klmnop") + str(pick.randint(0, 9)) for _ in range(size)]


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {i: shingle_set(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b) and component[j] < component[i]:
                    component[i], changed = component[j], True
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_jaccard_join_equals_all_pairs(spark):
    rows, pick = list(EMPTY), random.Random(1)
    for group in range(25):
        words = prose(group, pick.choice([1, 3, 5, 6, 8, 12, 20, 60, 300]))
        for copy in range(pick.randint(1, 6)):
            changed = [w if pick.random() > 0.01 * copy else "x" + w for w in words]
            rows.append((group * 10 + copy, " ".join(changed), "en", "a"))
    rows += [(950, "A b C", "en", "a"), (951, "a\nB\tc", "en", "a")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("clash"))
    assert by_id(jaccard.near_duplicates(df)) == brute_components(rows)
    assert jaccard.near_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_are_cut(spark):
    passage = " ".join(prose(100, 60))
    rows = [(i, " ".join(prose(i, 80)) + " " + passage + " " + " ".join(prose(i + 50, 80)), "en", "a") for i in range(5)]
    df = spark.createDataFrame([*rows, (10, " ".join(prose(77, 400)), "de", "b"), *EMPTY], SCHEMA)
    spans = chunks.repeated_spans(df).collect()
    assert sorted(r.doc_id for r in spans) == [1, 2, 3, 4] and {r.first_key for r in spans} == {0}
    left = by_id(chunks.remove_repeats(df))
    assert len(left) == df.count() and left[0][0] == rows[0][1] and left[900][0] is None
    for i in range(1, 5):
        assert passage[100:200] not in left[i][0]
        assert left[i][0].startswith(" ".join(prose(i, 80))) and left[i][0].endswith(" ".join(prose(i + 50, 80)))
    assert chunks.repeated_spans(df.limit(0)).count() == 0


def test_short_passages_are_found_whole(spark):
    """Each passage of 25 to 60 words, in any place of two later texts."""
    rows, expected = [], set()
    for n in range(180):
        passage = " ".join(prose(5000 + n, 25 + n % 36))
        for copy in range(3):
            before = " ".join([*prose(10_000 + 3 * n + copy, n % 40), ""])
            rows.append((1000 * copy + n, before + passage + " " + " ".join(prose(20_000 + 3 * n + copy, 30))))
            if copy:
                expected.add((1000 * copy + n, len(before), len(before + passage), 25 + n % 36, n))
    found = chunks.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_repeated_rows_are_one_text(spark):
    passage = " ".join(prose(100, 60))
    first, later = [(i, " ".join([*prose(i, 40), passage, *prose(i + 50, 40)])) for i in (1, 2)]
    df = spark.createDataFrame([first, first, later, later, later], "doc_id long, text string")
    start = len(" ".join(prose(2, 40))) + 1
    assert [tuple(r) for r in chunks.repeated_spans(df).collect()] == [(2, start, start + len(passage), 60, 1)]
    left = later[1].replace(passage, "")
    assert sorted(map(tuple, chunks.remove_repeats(df).collect())) == [first] * 2 + [(2, left)] * 3


def test_all_but_an_insertion_is_found(spark):
    text, at = " ".join(prose(5, 500)), 700
    df = spark.createDataFrame([(1, text), (2, text[:at] + "inserted é " + text[at:])], "doc_id long, text string")
    found = sum(r.stop - r.start for r in chunks.repeated_spans(df).collect())
    # Only the word that the insertion splits, and a space on either side, may differ.
    assert found >= len(text) - 6


def test_passages_repeated_within_a_text(spark):
    words = prose(6, 30)
    df = spark.createDataFrame([(1, " ".join(words + ["x"] + words)), (2, "la " * 40)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.words) for r in chunks.repeated_spans(df).collect()}
    assert found == {(1, len(" ".join(words)) + 3, 30), (2, 3, 39)}


def test_mix_meets_its_targets(spark):
    sizes = {None: 50, "a": 400, "b": 30, "c": 200}
    rows = [(100 * k + i, "w " * (i % 17), "en", s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    df = spark.createDataFrame([*rows, rows[5], (999, None, None, "a")], SCHEMA)
    got = mixing.mix_sources(df).toPandas()
    assert len(got) == df.count()
    groups = got.groupby(got["source"].fillna("null"))
    for _, g in groups:
        assert g["size"].sum() == g["source_size"].iloc[0]
        assert abs(g["taken"].sum() - g["target"].iloc[0]) <= 1
    assert (got["taken"] <= 3 * got["size"]).all()
    assert groups["target"].first().sum() == pytest.approx(got["size"].sum())
    # b is small and full; the others share the rest by weight 1 (a), 3 (c), 1 (null).
    target = groups["target"].first()
    assert target["b"] == 3 * groups["size"].sum()["b"] and target["c"] == pytest.approx(3 * target["a"])
    again = mixing.mix_sources(df.repartition(7)).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_quality_counts_and_outliers(spark):
    clean = [(i, " ".join(prose(i, 60)) + "\n" + " ".join(prose(i + 500, 40)), "en", "a") for i in range(60)]
    junk = [(70, "### $$$ %%% &&& " * 3 + " ".join(w + "***" for w in prose(1, 80)), "en", "a")]
    again = [(71, " ".join(prose(2, 30)) + "\n" + " ".join(prose(2, 30)), "en", "a")]
    df = spark.createDataFrame([*clean, *junk, *again, *EMPTY], SCHEMA).withColumn("key", F.lit(1))
    got = {r.doc_id: r for r in quality.judge(df).collect()}
    for i, text, *_ in [*clean, *junk, *again, *EMPTY]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert all(got[i].kept for i in range(60)) and not got[70].kept and not got[71].kept
    assert quality.judge(df.limit(0)).count() == 0


def test_language_on_held_out_documents(spark):
    df = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    model = language.train(df.where(~held_out))
    got = df.where(held_out).select("lang", language.language(model, df, F.col("text")).alias("p")).collect()
    assert sum(r.p.lang_pred == r.lang for r in got) > 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "Я")], "id long, text string")
    got = by_id(odd.select("id", language.language(model, odd, F.col("text"))["lang_pred"]))
    assert [got[i][0] for i in (1, 2, 3)] == ["und"] * 3 and got[4][0] in model.languages
    assert language.train(df.limit(0)) is None


def test_toxic_sentences_are_located(spark):
    insults = ["badword", "worseword"]
    rows = []
    for i in range(300):
        sentences = [" ".join(prose(1000 * i + k, 8)) for k in range(4)]
        if i % 4 == 0:
            sentences[i % 3] += " " + insults[i % 8 // 4]
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.train(df.where("id < 200").select("id", "text"), df.select("id", "toxic"))
    odd = df.where("id >= 200").select("id", "text").union(spark.createDataFrame([(901, None), (902, "")], "id long, text string"))
    found = odd.select("id", toxicity.toxicity(model, df, F.col("text")), toxicity.offending_sentences(model, df, F.col("text"))).collect()
    for i, score, sentences in found:
        assert 0 <= score <= 1 and (score >= 0.5) == (i < 900 and i % 4 == 0)
        assert len(sentences) == (i < 900 and i % 4 == 0)
        assert all(any(w in s["sentence"] for w in insults) for s in sentences)
