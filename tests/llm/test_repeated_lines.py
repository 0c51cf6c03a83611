"""Deleted passages of lines against a plain search over all earlier lines."""

from __future__ import annotations

import random

import pytest

from pairclass.llm.repeated_lines import without_repeats

WORDS = 12


def by_hand(texts: dict[int, str]) -> dict[int, str]:
    """Delete each shortest passage of enough words that is equal to an earlier one, but never that one's lines."""
    first: dict[tuple, tuple] = {}
    kept = {}
    for i in sorted(texts):
        lines, gone = texts[i].split("\n"), set()
        count = [len(line.split()) for line in lines]
        spans = set()
        for a in range(len(lines)):
            onward = next((b for b in range(a, len(lines)) if sum(count[a:b + 1]) >= WORDS), None)
            back = next((b for b in range(a, -1, -1) if sum(count[b:a + 1]) >= WORDS), None)
            spans |= {(a, onward)} if onward is not None else set()
            spans |= {(back, a)} if back is not None else set()
        for a, b in sorted(spans):
            place = first.setdefault(tuple(line.strip() for line in lines[a:b + 1]), (i, a, b))
            if place != (i, a, b):
                gone |= set(range(max(a, place[2] + 1) if place[0] == i else a, b + 1))
        kept[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return kept


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, seed):
    pick = random.Random(seed)
    # few different lines, so that runs of every length repeat within and between texts
    lines = [" ".join(f"w{n}" for _ in range(pick.choice([0, 1, 4, 7, 15]))) for n in range(14)]
    texts = {i: "\n".join(pick.choice(lines) for _ in range(pick.choice([1, 5, 40]))) for i in range(60)}
    found = without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5), WORDS).collect()
    assert {r.doc_id: r.text for r in found} == by_hand(texts)
    assert all(len(texts[r.doc_id].split("\n")) - r.lines_removed == len(r.text.split("\n")) or not r.text for r in found)


def test_a_passage_that_repeats_itself_keeps_its_first_words(spark):
    line = " ".join(f"w{i}" for i in range(10))
    table = spark.createDataFrame([(1, "\n".join([line] * 20))], "doc_id long, text string")
    assert [(r.text, r.lines_removed) for r in without_repeats(table).collect()] == [("\n".join([line] * 5), 15)]


def test_odd_rows_and_clashing_columns(spark):
    text = "\n".join(f"w{i} x y z" for i in range(20))
    rows = [(1, text, 1, 2), (1, text, 3, 4), (None, text, 5, 6), (2, None, 7, 8), (3, "", 9, 10), (1, text + "\nmore", 0, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int, spans int").selectExpr("*", "'x' as doc", "0 as lines_removed")
    found = without_repeats(table).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "text", "row", "spans", "doc", "lines_removed"}
    # nulls come first, so the text without an id keeps the passage
    assert {r.row: r.text for r in found} == {1: "", 3: "", 5: text, 7: None, 9: "", 0: "more"}
    assert without_repeats(table.limit(0)).count() == 0


def test_texts_are_looked_up_and_cut_in_different_tasks(spark):
    docs = spark.createDataFrame([(i, "\n".join(["a b c d e f g"] * 3)) for i in range(4)], "doc_id long, text string")
    # from the last step upwards, as Spark prints its plan
    plan = without_repeats(docs, WORDS)._jdf.queryExecution().sparkPlan().toString()
    cutting = plan[plan.index("MapInArrow"):]
    assert "ArrowEvalPython" in cutting
    assert "Exchange" in cutting[:cutting.index("ArrowEvalPython")]
