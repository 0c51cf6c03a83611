"""Archives, vectors and conversations on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pairclass.llm import archives, near_vectors, neighbour_graph, quotes, vector_search
from pairclass.llm.components import components, joined_at_once


def test_archives_give_back_what_was_written(spark, scratch):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "x" * 300_000, 6: "\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(i, f"http://a.example/ {i}", h) for i, h in html.items()], "page_id long, url string, html string")
    written = archives.write_archives(archives.with_references(pages), scratch)
    found = {r.page_id: r for r in archives.read_archives(written).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), archives.payload_digest(data))
        assert found[i].payload is None if found[i].refers_to else bytes(found[i].payload) == data
    assert {i: r.refers_to for i, r in found.items()} == {1: 4, 2: 3, 3: None, 4: None, 5: None, 6: None}
    assert archives.read_archives(archives.write_archives(archives.with_references(pages.limit(0)), scratch)).count() == 0


def test_many_archives_are_read_by_many_tasks(spark, scratch):
    from pyspark.sql import functions as F

    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"page {i}" * 9) for i in range(40)], "page_id long, url string, html string")
    written = archives.write_archives(archives.with_references(pages).repartition(8), scratch, archive_bytes=200, sample_bytes=100, dictionary_bytes=64)
    read = archives.read_archives(written).withColumn("task", F.spark_partition_id())
    assert written.count() > 8 and read.count() == 40 and read.select("task").distinct().count() > 4


def vectors() -> dict[int, list | None]:
    pick = np.random.default_rng(9)
    rows = {i: pick.standard_normal(16).tolist() for i in range(300)}
    for i in range(100, 140):
        rows[i] = (np.array(rows[100]) + pick.standard_normal(16) * 0.05).tolist()
    rows |= {i: rows[5] for i in range(140, 150)}
    return rows | {300: None, 301: [0.0] * 16, 302: [float("nan")] * 16, 303: [None, *[1.0] * 15], 304: []}


def test_near_vectors_equal_brute_force(spark):
    rows = vectors()
    usable = np.array([rows[i] for i in range(300)])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(300)
    for a, b in zip(*np.nonzero(links)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(300)] == (links.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(300, 305))


def test_one_link_joins_two_dense_groups(spark):
    pick = np.random.default_rng(3)
    # odd ids point to 0 degrees and even ones to 30; only 3 and 4 are near enough to be linked across
    angles = np.radians([{3: 3, 4: 27}.get(i, 30 * (i % 2 == 0)) for i in range(1, 61)])
    rows = np.column_stack((np.cos(angles), np.sin(angles), pick.normal(0, 0.001, (60, 6))))
    table = spark.createDataFrame([(i + 1, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert {r.component_id for r in found.values()} == {1} and [i for i, r in found.items() if r.kept] == [1]
    assert {i: r.n_links for i, r in found.items()} == {i: 29 + (i in (3, 4)) for i in range(1, 61)}


def test_search_finds_the_nearest(spark):
    rows = vectors()
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    usable = np.array([rows[i] for i in range(300)])
    right = 0
    for query in range(0, 300, 20):
        far = np.sqrt(((usable - usable[query]) ** 2).sum(1))
        far[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and np.allclose([r.score for r in own], far[[r.vec_id for r in own]])
        right += len({r.vec_id for r in own} & set(np.lexsort((np.arange(300), far))[:10].tolist()))
    assert right >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 300, 20))


def test_neighbour_lists_are_refined_until_recall_suffices(spark, monkeypatch):
    table = spark.createDataFrame([(i, v) for i, v in vectors().items() if i < 60], "vec_id long, embedding array<double>")
    [usable] = neighbour_graph.usable_vectors(table, "vec_id", "embedding", unit=False)
    measured = iter([0.5, 0.6, 0.7, 0.7, 0.7, 0.8, 0.8, 0.8, 0.9, 0.96])
    monkeypatch.setattr(neighbour_graph, "audited", lambda *_: lambda edges: next(measured))
    assert neighbour_graph.neighbour_graph(usable).count() and next(measured, None) is None
    monkeypatch.setattr(neighbour_graph, "audited", lambda *_: lambda edges: 0.5)
    # where recall stays low, all nodes are compared
    monkeypatch.setattr(neighbour_graph, "compared", only_meetings(neighbour_graph.compared))
    monkeypatch.setattr(neighbour_graph, "STRETCH", 16)
    found = neighbour_graph.neighbour_graph(usable, k=5, usual_rounds=1, patience=1).collect()
    rows = usable.orderBy("node").collect()
    far = neighbour_graph.squared_distances(neighbour_graph.lengthened(neighbour_graph.pa.array([bytes(r.code) for r in rows])))
    np.fill_diagonal(far, np.inf)
    for i, r in enumerate(rows):
        assert np.allclose(sorted(e.far for e in found if e.src == r.node), np.sort(far[i])[:5], atol=1e-3)


def only_meetings(compared):
    """``compared`` that finds nothing in stretches or among neighbours."""
    return lambda rows, key, k, within, most=None: compared(rows if key == "spot" and most is None else rows.limit(0), key, k, within, most)


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    pick = np.random.default_rng(5)
    long, short = pick.standard_normal((30, 8)), pick.standard_normal((4, 3))
    rows = {i: v.tolist() for i, v in enumerate(long)} | {30 + i: v.tolist() for i, v in enumerate(short)} | {34: short[1].tolist(), 35: None}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table, least_cosine=0.9999).collect()}
    assert links == {i: (0, i) for i in rows} | {31: (1, 31), 34: (1, 31)}
    nearest = vector_search.nearest_vectors(table, table.where("vec_id in (0, 31, 35)"), k=3).collect()
    assert {r.vec_id for r in nearest if r.query_id == 31} <= {30, 32, 33, 34} and {r.query_id for r in nearest} == {0, 31}
    assert [r.vec_id for r in nearest if r.query_id == 31 and r.rank == 1] == [34]
    assert len(nearest) == 6 and all(r.vec_id < 30 for r in nearest if r.query_id == 0)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_last_links_are_joined_at_once(spark):
    links = [(5, 4), (1, 2), (4, 2), (8, 9), (9, 8)]
    found = {r.node: r.into for r in joined_at_once(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 4: 1, 5: 1, 8: 8, 9: 8}


def test_replies_follow_what_they_quote(spark):
    # mail made up for the test
    mails = [
        (1, "Shall we  meet?\n\nBring the plan."), (2, "Ann wrote:\n> shall we meet?\n>\n> Bring the plan.\n\nYes."),
        (3, "> > Shall we meet?\n> Yes.\n\nGood."), (4, "> never said\nWhat?"), (5, None), (6, "Yes."), (7, "> yes.\nOK"), (7, "> yes.\nOK"),
    ]
    found = {r.message_id: r for r in quotes.linked_conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in found.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (None, 5, 0), 6: (None, 6, 0), 7: (6, 6, 1)}
    assert found[2].text == "Yes." and found[3].text == "Good." and found[5].text == ""


def test_own_lines_that_end_like_an_attribution_stay(spark):
    # mail made up for the test
    mails = [(1, "This is what Darwin wrote:\nThere is grandeur in this view of life."),
             (2, "Ann wrote:\n\n> This is what Darwin wrote:\n> There is grandeur in this view of life.\n\nWhere?")]
    found = {r.message_id: r for r in quotes.linked_conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert found[1].text == mails[0][1] and (found[2].parent_id, found[2].text) == (1, "Where?")


def test_replies_that_quote_part_of_a_paragraph_are_linked(spark):
    # mail made up for the test
    mails = [
        (1, "Hi all,\nthe pump on deck two leaks again. It needs a new seal\nbefore Friday. Who has the key to the store?"), (2, "Hi all,\nlunch is at noon."),
        (3, "> the pump on deck two leaks again. It needs a new seal\nI have one."), (4, "> Who has the key\n> to the store?\nMe."),
        (5, "> Hi all,\n> the meeting of the board is moved to Monday.\nFine."), (6, "> I have one.\nGreat.")]
    found = {r.message_id: r.parent_id for r in quotes.linked_conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 1, 5: None, 6: 3}


def test_short_answers_are_told_apart_by_the_question_quoted_with_them(spark):
    # made-up messages: two conversations take turns and share the answer "Yes."
    texts = {1: "Is the first archive complete?", 2: "Can the second job start?",
             3: "> Is the first archive complete?\n\nYes.", 4: "> Can the second job start?\n\nYes.",
             5: ">> Is the first archive complete?\n\n> Yes.\n\nThen I will copy it.",
             6: "> Yes.\n>> Can the second job start?\n\nGood.",
             7: ">>> Is the first archive complete?\n>> Yes.\n> Then I will copy it.\n\nThanks.",
             8: "> Yes.\n\nWhich one?"}
    found = quotes.linked_conversations(spark.createDataFrame(list(texts.items()), "message_id long, text string"))
    assert {r.message_id: (r.parent_id, r.conversation_id) for r in found.collect()} == {
        1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 2), 5: (3, 1), 6: (4, 2), 7: (5, 1), 8: (4, 2)}


@pytest.mark.parametrize("seed", [1, 2])
def test_parents_equal_a_plain_search(spark, seed):
    """Each message quotes all of an earlier one; the latest that holds all of it is the parent."""
    pick = random.Random(seed)
    levels: dict[int, list[tuple[int, str]]] = {}  # passages (level, words) of each made-up message
    expected = {}
    for i in range(120):
        quoted = [(level + 1, words) for level, words in levels[pick.randrange(i)]] if i > 5 and pick.random() < 0.8 else []
        levels[i] = [*quoted, (0, pick.choice(["Yes.", "No.", "Why?", f"Message {i} says more."]))]
        holders = [j for j in range(i) if quoted and levels[j] == [(level - 1, words) for level, words in quoted]]
        expected[i] = max(holders, default=None)
    rows = [(i, "\n\n".join(">" * level + " " + words for level, words in passages)) for i, passages in levels.items()]
    found = quotes.linked_conversations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == expected
