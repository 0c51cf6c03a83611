"""Each stage of the corpus pipeline on odd documents."""

from __future__ import annotations

import pytest
from conftest import data_dir

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spare string, doc string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, None, len(text or ""), "r", "s", "d") for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    # texts made up for the test
    return [" ".join(f"{word}{i * k % 97}" for i in range(70)) for k, word in enumerate(["river", "stone", "cloud", "apple"], 2)]


def test_documents_stay_where_no_language_is_known(spark, texts):
    docs = documents(spark, [(1, texts[0], None), (None, texts[1], None), (3, None, "en"), (4, "12 34", "en")])
    assert sorted(map(str, pipeline.keep_known_languages(spark, docs, "").collect())) == sorted(map(str, docs.collect()))
    assert pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_go_whatever_the_ids(spark, texts):
    docs = documents(spark, [(1, texts[0], None), (1, f"{texts[0]}\nmore", None), (None, texts[1], None), (2, texts[1], None), (5, None, None), (5, "", None)])
    cut = pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    # the passage of the first two stays in one of them, and the document that is left empty goes
    found = sorted((str(r.text), r.n_chars) for r in cut.collect())
    assert found in ([(x, len(x) if x != "None" else 0) for x in sorted(["", "None", texts[1], *kept])] for kept in ([texts[0], "more"], [f"{texts[0]}\nmore"]))
    assert pipeline.cut_repeated_passages(spark, docs.limit(0), "").count() == 0


def test_different_texts_stay_though_they_share_an_id(spark, texts):
    rows = [(7, texts[0], None), (7, texts[1], None), (None, texts[2], None), (None, texts[3], None), (None, texts[3], None), (8, f"{texts[0]} end", None), (9, None, None), (9, "", None)]
    kept = pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "")
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    found = sorted(str(r.text) for r in kept.collect())
    assert found in (sorted(["", "None", *texts[1:], first]) for first in (texts[0], f"{texts[0]} end"))
    assert pipeline.keep_one_of_near_copies(spark, documents(spark, rows).limit(0), "").count() == 0


def test_the_stages_keep_most_of_a_corpus(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    packed = pipeline.run(spark, data_dir())
    assert packed.select("doc_id").distinct().count() > 0.8 * docs.count()
