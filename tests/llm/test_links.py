"""Links between similar texts that share many candidates, on made-up sets."""

import numpy as np

from millrace.llm import between_groups, jaccard
from millrace.llm.components import connected_components


def similar(a, b):
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def test_every_similar_pair_between_components_is_found(spark, monkeypatch):
    """Most sets hold about 0.7 to 0.9 of one common core, so that each is similar
    to some others only; groups are split into parts of 7."""
    monkeypatch.setattr(between_groups, "BLOCK", 7)
    draw = np.random.Generator(np.random.PCG64(3))
    core = draw.integers(0, 1 << 63, 60, dtype=np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate((draw.permutation(core)[: 60 - k % 14], draw.integers(0, 1 << 63, k % 9, dtype=np.uint64)))) for k in range(80)]
    sets += [core[:1], np.sort(core[:2]), np.sort(core[:30])]
    contents = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "set long, content binary")
    groups = spark.createDataFrame([(i, i // 3) for i in range(len(sets))], "set long, component long")
    signed = contents.mapInArrow(jaccard.sign_contents, "signature long, set long, size int").join(groups, "set")
    candidates = between_groups.pairs_between(signed, contents, whole=True)
    found = {(r.a, r.b) for r in jaccard.verified(candidates, contents).collect()}
    apart = {(i, j) for j in range(len(sets)) for i in range(j) if i // 3 != j // 3}
    expected = {(i, j) for i, j in apart if similar(sets[i], sets[j])}
    assert found == expected and 0 < len(expected) < len(apart)
    assert between_groups.pairs_between(signed.limit(0), contents, whole=True).count() == 0

    # Crowded groups need fewer links for the same components.
    assert between_groups.pairs_between(signed, contents, whole=False).where("crowded is not null").count() > 0
    known = [(i, j) for j in range(len(sets)) for i in range(j) if i // 3 == j // 3]
    links = jaccard.links_between(contents, groups, spark.createDataFrame(known, "a long, b long"))
    assert components(links) == components(spark.createDataFrame([*known, *expected], "a long, b long"))


def components(links):
    return {(r.vertex, r.component) for r in connected_components(links).collect()}


def test_small_graphs_take_few_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # One chain of 30 vertices.
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(29)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= 41
        assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(30)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
