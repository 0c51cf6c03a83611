"""The mix of sources on small made-up documents."""

from __future__ import annotations

import pytest

from pairclass.llm.mixing import mix, word_count


def shared(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by handing the excess on until no source is above its limit."""
    left, given = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    open_ = set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in above or open_:
            given[s] = min(unit * weights[s], most * sizes[s])
        left -= sum(most * sizes[s] for s in above)
        open_ = open_ - above if above else set()
    return given


@pytest.mark.parametrize("share,most", [(1.5, 2.0), (0.4, 1.0), (0.05, 3.0), (2.0, 2.0)])
def test_every_source_gives_its_target(spark, share, most):
    rows = [(i, "word " * (i * 7 % 90), "abc"[min(i % 10, 2)]) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "one\x0btwo\u00a0two", None), (None, "x y z", None), (None, "x y z", None), (5, "again and again", "b")]
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, place int")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = mix(docs.repartition(5), table, share, most).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= most * r["size"] for r in found)
    sizes = {s: sum(r["size"] for r in found if r.source == s) for s in weights}
    goals = shared(sizes, weights, share, most)
    for source, goal in goals.items():
        own = [r for r in found if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[source], round(goal, 6))}
        # only the two equal rows may lose a part of a word each
        assert abs(sum(r.taken for r in own) - goal) <= (2 if source is None else 0.5)
        assert len({r.taken // r["size"] for r in own if r["size"]}) <= 3
    again = mix(docs, table, share, most).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_a_larger_mix_contains_the_smaller_one(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 13), "s") for i in range(200)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    small, large = ({r.doc_id: r.taken for r in mix(docs, weights, share, 2.0).collect()} for share in (0.3, 0.5))
    assert all(large[i] >= n for i, n in small.items()) and sum(large.values()) > sum(small.values())


def test_sources_without_weight_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "c", "t"), (3, None, "u")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0), ("t", 0.0), ("u", 1.0)], "source string, weight double")
    assert {r.doc_id: (r.target, r.taken) for r in mix(docs, weights, 0.5).collect()} == {1: (1.0, 1), 2: (0.0, 0), 3: (0.0, 0)}
    assert mix(docs.limit(0), weights).count() == 0


def test_words_end_at_ascii_white_space_only(spark):
    texts = {"": 0, " \t\n": 0, "a b": 2, "a\u00a0b c": 1, "\x0ca\x0bb\r\n": 2, None: 0}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.n for r in table.select("text", word_count("text").alias("n")).collect()} == texts
