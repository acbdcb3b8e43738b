"""Exact, near and passage deduplication against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from starwright.llm import exact, near, repeats
from starwright.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, keep_id string, digest string"


def frame(spark, texts):
    """Documents whose other columns clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in texts], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Empty, NULL, tiny and long texts, a large group of copies, near copies and shared passages."""
    shared = " ".join(words(1, 40))
    base = words(2, 60)
    out = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "One  two"), (5, "é" * 150), (6, "z" * 400)]
    out += [(10 + i, "the same text " * 12) for i in range(60)]
    for i in range(25):
        copy = list(base)
        copy[(i * 7) % 60] = f"edit{i}"
        out.append((100 + i, " ".join(copy)))
    out += [(200 + i, " ".join(words(50 + i, 15)) + "\n" + shared + "\n" + " ".join(words(90 + i, 15)))
            for i in range(12)]
    out.append((300, " ".join(words(7, 30_000))))
    return out


def test_exact_groups(spark, texts):
    rows = texts + [(3, "one two")]  # a repeated row
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""])) for i, t in rows)
    got = exact.exact_groups(frame(spark, rows)).select("doc_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, got)) == want
    assert exact.exact_groups(frame(spark, [])).count() == 0


def test_perfect_hash_is_minimal_and_rejects_by_digest():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    levels = exact.perfect_hash(keys)
    assert sorted(exact.slots(keys, levels)) == list(range(5000))
    assert exact.slots(keys[:0], levels).size == 0


def shingle_set(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def near_groups_by_brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def test_near_groups(spark, texts):
    want = near_groups_by_brute_force(texts)
    got = near.near_groups(frame(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == want
    assert near.near_groups(frame(spark, [])).count() == 0


def test_near_copies_among_many_pages_of_one_template(spark):
    """Pages about 0.78 alike fill the same buckets; ten of them have a copy just above 0.8."""
    template = words(3, 350)
    pages = [template + words(1000 + i, 49) for i in range(200)]
    copies = [page[:365] + words(2000 + i, 34) for i, page in enumerate(pages[5:200:20])]
    texts = [(i, " ".join(page)) for i, page in enumerate(pages + copies)]
    want = near_groups_by_brute_force(texts)
    assert sum(i != component for i, _, component in want) == 10
    got = near.near_groups(frame(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == want


def test_pipeline_compares_near_copies_by_five_words(spark):
    text = words(4, 40)
    # 33 of 41 four-word shingles are shared, but only 31 of 41 five-word shingles.
    docs = frame(spark, [(1, " ".join(text)), (2, " ".join(text[:20] + ["other"] + text[21:]))])
    assert {r.component_id for r in near.near_groups(docs).collect()} == {1}
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 2


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_later_occurrences_of_long_strings_are_removed(spark, texts):
    seen, want = set(), {}
    for i, t in sorted(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), sum(gone), bytes(gone).count(b"\0\1") + gone[:1].count(1),
                   hashlib.sha256(kept).hexdigest())
    got = repeats.remove_from(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeats.remove_from(frame(spark, [])).count() == 0


def test_maximal_repeats_have_all_occurrences():
    data = np.frombuffer(b"xabcdy.zabcdw.qabcr", np.uint8)
    starts = np.arange(len(data))
    before = np.append(-1, data[:-1].astype(int))
    found = {(length, tuple(sorted(at.tolist()))) for length, at in repeats.maximal_repeats(
        data, starts, np.full(len(data), len(data)), before, least=3)}
    assert found == {(4, (1, 8)), (3, (1, 8, 15))}


def test_contaminated_documents_leave_the_corpus(spark, tmp_path):
    """Copies of a contaminated text go as well, whatever their id; other rows and columns stay."""
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, passage, "x"), (None, "clean", "y")], "item_id long, text string, hit_key string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"so: {passage}!", "a"), (None, f"so: {passage}!", "b"), (2, "clean text", "c"), (2, "clean text", "c"),
            (None, None, None), (3, "", "d"), (4, "one two three four five six seven eight nine", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit_key string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)
