"""Fingerprints by locally consistent parsing.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from starwright.llm import fingerprints
from starwright.llm.fingerprints import fingerprint, likeness


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeinorstlé") for _ in range(pick.randint(1, 9))) for _ in range(words))


def names(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return fingerprints.phrases(data, np.array([0, len(data)]))[0]


def test_a_shared_passage_has_the_same_phrases_wherever_it_stands():
    passage = prose(1, 80)
    whole = names(passage)
    for seed in range(20):
        around = names(prose(seed + 2, seed) + "-" * seed + passage + prose(seed + 50, 5))
        assert " ".join(map(str, whole[12:-12])) in " ".join(map(str, around))


def test_phrases_of_several_texts_are_those_of_each(spark):
    texts = ["", "a", "aaaaaaa", prose(3, 40), "", "b" * 300, "ab" * 100, prose(4, 2)]
    data = "".join(texts).encode()
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    found, at = fingerprints.phrases(np.frombuffer(data, dtype=np.uint8), offsets)
    split = np.searchsorted(at, offsets)
    for text, lo, hi in zip(texts, split, split[1:]):
        assert (found[lo:hi] == (names(text) if text else [])).all()


@pytest.fixture(scope="module")
def compared(spark):
    long_text = prose(7, 40_000)
    pairs = [(None, ""), ("", "x"), ("x", "x"), (prose(1, 300), prose(2, 300)), (long_text, long_text),
             (long_text, long_text[:len(long_text) * 2 // 3] + prose(8, 13_000)), ("z" * 5000, "z" * 5000),
             (prose(1, 60), "intro " + prose(1, 60))]
    frame = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string")
    prints = frame.select("n", fingerprint("a").alias("a"), fingerprint("b").alias("b")).checkpoint()
    return {r.n: r for r in prints.select("*", likeness("a", "b").alias("near")).collect()}


def test_likeness(compared):
    near = {n: r.near for n, r in compared.items()}
    assert [near[n] for n in (0, 1, 2, 4, 6)] == [1, 0, 1, 1, 1]
    assert compared[0].a == "" and len(compared[4].a) == 8 * fingerprints.KEPT
    assert near[3] < 0.1 and 0.5 < near[5] < 0.8 and near[7] > 0.8


def test_long_texts_are_parsed_in_pieces(spark, monkeypatch):
    text = prose(9, 30_000)
    whole = set(names(text) >> np.uint64(32))
    monkeypatch.setattr(fingerprints, "PIECE", 5000)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    block = fingerprints.Block(0, np.array([0, len(data)]), data)
    assert set(fingerprints._hashes(block)[0]) == whole


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).collect() == []
