"""The corpus stages on repeated rows and rows without an id, made up for the tests."""

from collections import Counter

import corpus_pipeline as corpus
from tests.llm.test_documents import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document(key, *seeds):
    text = "\n".join(" ".join(prose(seed, 50)) for seed in seeds)
    return key, text, "en", "a", len(text)


def test_each_stage_with_repeated_rows_and_null_ids(spark):
    different = [document(i, i, i + 500) for i in range(60)] + [document(None, 90, 91), document(None, 92, 93)]
    rows = different + [different[3]] * 2 + [different[-1]]
    docs = spark.createDataFrame(rows, SCHEMA)

    def after(stage):
        return Counter(map(tuple, stage(spark, docs, "").collect()))

    assert after(corpus.drop_poor_documents) == Counter(rows)
    assert after(corpus.keep_one_of_each_group) == Counter(different)
    assert after(corpus.cut_repeated_passages) == Counter(rows)
    # With one source, the mix takes every row once.
    assert after(corpus.mix_sources) == Counter(rows)
    assert Counter(r.doc_id for r in corpus.encode(spark, docs, "").collect()) == Counter(r[0] for r in rows)


def test_rows_without_an_id_come_last(spark):
    shared, late = document(7, 1, 2), document(None, 3, 2)
    docs = spark.createDataFrame([late, late, shared, (None, *shared[1:])], SCHEMA)
    first = corpus.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, first)) == Counter([shared, late])
    cut = corpus.cut_repeated_passages(spark, docs, "").collect()
    left = " ".join(prose(3, 50)) + "\n"
    assert Counter(map(tuple, cut)) == Counter([shared] + [(None, left, "en", "a", len(left))] * 2)


def test_stages_keep_columns_of_any_name_and_odd_texts(spark):
    """Columns called like those that stages and operators use, and null, empty
    and very long texts."""
    names = ["row", "place", "rest", "key", "_row", "_key", "_cuts", "copies", "equal", "size"]
    long = " ".join(prose(9_999, 60_000))
    rows = [document(i, i, i + 500) for i in range(20)] + [(50, None, None, None, None), (51, "", "en", "a", 0), (52, long, "en", "a", len(long))]
    docs = spark.createDataFrame([(*r, *range(len(names))) for r in rows], SCHEMA + "".join(f", `{n}` int" for n in names))
    for _, stage in corpus.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, "")
            assert kept.columns == docs.columns
            found = {r.doc_id: tuple(r) for r in kept.collect()}
            assert len(found) >= 21 * (table is docs)
            assert all(r[5:] == tuple(range(len(names))) and r[1] == dict((x[0], x[1]) for x in rows)[i] for i, r in found.items())
    assert corpus.encode(spark, docs, "").count() == len(rows) and corpus.encode(spark, docs.limit(0), "").count() == 0
