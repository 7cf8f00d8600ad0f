"""Exact copies, near duplicates, shards and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

from made_documents import documents, odd_documents
from paddock.llm.components import connected_components
from paddock.llm.exact_dups import drop_copies, mark_copies, new_index
from paddock.llm.fingerprints import compare_fingerprints
from paddock.llm.near_dups import link_documents
from paddock.llm.sharding import balanced_shards


def test_the_largest_id_of_equal_texts_stays(spark, odd_documents):
    found = mark_copies(odd_documents, new_index(spark), "first").collect()
    assert len(found) == odd_documents.count()
    marks = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found}
    assert {(1, 4, 2, False), (4, 4, 2, True), (2, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)} <= marks
    assert sorted(r.kept for r in found if r.doc_id == 9) == [False, True]
    assert {r.text_sha256 for r in found if r.doc_id in (2, 3)} == {hashlib.sha256(b"").hexdigest()}


def test_later_batches_meet_the_index(spark, documents):
    index = new_index(spark)
    mark_copies(documents([(1, "old"), (2, "other")]), index, "first")
    later = documents([(8, "old"), (9, "new")])
    for _ in range(2):  # running a batch again changes nothing
        assert {(r.doc_id, r.keep_id, r.kept) for r in mark_copies(later, index, "second").collect()} == {
            (8, 1, False), (9, 9, True)}
    assert [r.doc_id for r in drop_copies(later, index, "second").collect()] == [9]


def test_much_repeated_texts_get_the_same_marks(spark, documents, odd_documents):
    rows = documents([(k, "everywhere" if k % 3 else f"text {k // 6}") for k in range(60)])
    for docs in (rows, odd_documents):
        plain, apart = new_index(spark), new_index(spark, 130_000_000)
        assert (plain.buckets, apart.buckets) == (64, 65)
        for batch in ("first", "second"):  # the second brings only texts that the index holds
            expected = mark_copies(docs, plain, batch).collect()
            assert sorted(map(str, mark_copies(docs, apart, batch, hot_documents=1).collect())) == sorted(map(str, expected))


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(documents):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One  TWO\n")]
    for family in range(6):  # copies of copies, each with some words replaced
        text = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 200]))]
        for _ in range(15):
            text = [f"x{rng.randrange(10**6)}" if rng.random() < 0.012 else w for w in text]
            rows.append((len(rows) + 10, " ".join(text)))
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            one, other = sorted((group[a], group[b]))
            group = {i: one if g == other else g for i, g in group.items()}
    found = link_documents(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_shards_are_gapless_and_near_equal(documents):
    rng = random.Random(4)
    rows = [(i, "t" * rng.randrange(400) + str(i % 2900)) for i in range(3000)] + [(3000, None), (None, "x"), (7, "x")]
    found = balanced_shards(documents(rows), shards=4).toPandas()
    assert len(found) == len(rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.02 * sizes.min()
    assert found.groupby("text_crc32").shard.nunique().max() == 1


def test_fingerprints_hold_against_the_edited_copy(documents):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(10**5)}é" for _ in range(300))) for i in range(20)] + [(30, None), (31, "")]
    found = {r.doc_id: r for r in compare_fingerprints(documents(rows)).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if text:
            assert 0.35 < found[i].near_edited < 0.65 and found[i].near_next < 0.05
    assert found[30].fingerprint == found[31].fingerprint == ""
