"""Tokens, packing, languages, repeated lines and near-duplicate texts on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from conftest import data_dir
from tokenizers import Tokenizer

from pairclass.llm import byte_pairs, edited_counts, language, near_texts, packing, repeated_lines, shingles

PIECES = ["a", "b", "'", "re", " ", "  ", "\n", "1", "é", ".", "don't", "the ", "ll", "🙂", "----"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.from_rank_file(byte_pairs.default_rank_file())


def odd_texts(n: int) -> list[str | None]:
    pick = random.Random(4)
    return [None, "", "a" * 3000, "<|endoftext|>"] + ["".join(pick.choice(PIECES) for _ in range(pick.choice([1, 9, 200]))) for _ in range(n)]


def with_odd_columns(spark, rows, schema="doc_id long, text string"):
    """Rows with further columns, one of them named like an output."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, schema).withColumn("length", F.lit("x")).withColumn("set", F.lit(None).cast("string"))


def test_encoding_equals_tiktoken_and_decodes(spark, vocabulary):
    texts = odd_texts(80)
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.tokens, special_tokens={})
    found = {r.doc_id: r for r in byte_pairs.encode_decode(with_odd_columns(spark, list(enumerate(texts))), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == encoding.encode_ordinary(text or "") and bytes(found[i].decoded).decode() == (text or "")
    assert byte_pairs.fingerprints(with_odd_columns(spark, []), vocabulary).count() == 0


def test_edits_count_like_a_full_encoding(vocabulary):
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.tokens, special_tokens={})
    pick, counts = random.Random(5), edited_counts.WordCounts(vocabulary)
    for text in odd_texts(300):
        tree = edited_counts.TokenTree(text or "", counts)
        for _ in range(3):
            at, removed, inserted = pick.randint(0, len(tree.text) + 1), pick.choice([0, 1, 60]), "".join(pick.choice(PIECES) for _ in range(pick.randint(0, 4)))
            expected = tree.text[:at] + inserted + tree.text[at + removed:]
            tree.edit(at, removed, inserted)
            assert tree.text == expected and tree.tokens == len(encoding.encode_ordinary(expected))


def test_packing_places_every_token_once(spark, vocabulary):
    texts = odd_texts(60) + ["word " * 5000] * 3
    rows = packing.pack_documents(with_odd_columns(spark, list(enumerate(texts))), vocabulary).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
        for _, start, length, crc in pieces:
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert packing.pack_documents(with_odd_columns(spark, []), vocabulary).count() == 0


def test_plan_is_close_to_the_lower_bound():
    pick = random.Random(6)
    histogram = {length: pick.randint(1, 50) for length in range(1, 1025)}
    plan = packing.plan_sequences(histogram)
    assert sum(last - first + 1 for _, first, last, _ in plan.places) == sum(histogram.values())
    assert plan.sequences <= 1.02 * sum(k * n for k, n in histogram.items()) / 1024


def test_languages_are_told_apart_on_held_out_texts(spark):
    words = {"en": "the of and with this that from have".split(), "de": "der die und nicht für über schön zu".split()}
    pick = random.Random(7)
    rows = [(i, " ".join(pick.choices(words[lang], k=pick.randint(5, 40))), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    model = language.fit(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    asked = [(i, text) for i, text, _ in rows[150:]] + [(900, None), (901, "12 !"), (902, "漢字漢字"), (902, "漢字漢字")]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] and r.accepted for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.accepted) for r in found if r.doc_id in (900, 901)] == [("und", False)] * 2
    assert not any(r.accepted for r in found if r.doc_id == 902) and len(found) == len(asked)
    none = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), none).collect()} == {"und"}


def test_unlearned_languages_in_the_same_letters_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").where("lang is not null and text is not null")
    model = language.fit(docs.where("lang != 'fr'").where(~language.held_out()))
    accepted = lambda rows: model.nearest([r.text for r in rows.collect()])[2].mean()
    assert accepted(docs.where("lang = 'fr'")) < 0.05
    assert accepted(docs.where("lang != 'fr'").where(language.held_out())) > 0.98


def test_repeated_passages_go_and_short_repeats_stay(spark):
    line = lambda seed, n: " ".join(f"w{seed}x{i}" for i in range(n))
    passage = [line("p", 30), line("q", 15), line("r", 20)]
    texts = ["\n".join([line(1, 9), *passage, line(2, 9)]), "\n".join([line(3, 9), *passage, "short"]), "\n".join([line(4, 60), "short", passage[1]]), None, ""]
    found = {r.doc_id: r for r in repeated_lines.without_repeats(with_odd_columns(spark, list(enumerate(texts)))).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "\n".join([line(3, 9), "short"]), texts[2], None, ""]
    assert found[1].lines_removed == 3 and found[1].length == "x"
    assert repeated_lines.without_repeats(with_odd_columns(spark, [])).count() == 0


def test_near_texts_equal_brute_force(spark):
    pick = random.Random(8)
    texts: list[str | None] = [None, "", " \t", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([6, 40, 300, 1500]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 40))):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_texts.near_texts(with_odd_columns(spark, list(enumerate(texts)))).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_similar_sets_share_one_of_few_signatures():
    pick = np.random.default_rng(3)
    for size in [1, 2, 4, 5, 9, 40, 111, 160, 700, 2500] * 5:
        whole = pick.integers(0, 2**64, size, np.uint64)
        fresh = pick.integers(0, 2**64, size, np.uint64)
        # the smallest similar subset, and a set of equal size with as many others as allowed
        sets = [np.unique(x) for x in (whole, whole[: -(-size * 4 // 5)], np.append(whole[size // 9:], fresh[: size // 9]))]
        found = [[], [], []]
        sizes = np.array(list(map(len, sets)))
        for of, signature in shingles.signatures(np.repeat(np.arange(3), sizes), np.concatenate(sets), sizes):
            for i, x in zip(of.tolist(), signature.tolist()):
                found[i].append(x)
        assert set(found[0]) & set(found[1]) and set(found[0]) & set(found[2])
        if size >= 700:
            # a quarter may differ, and sets between two numbers of parts take both
            assert max(map(len, found)) <= 2 * (size // 4 + 1)
            assert min(map(len, found)) <= size // 4 + 1
