"""Draws by likeness, fill-in-middle texts and chat windows against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from made_documents import documents, odd_documents
from paddock.llm.chat import END, conversation_digests, estimated_tokens, format_conversations
from paddock.llm.importance import Vocabulary, draw_like_target, frequent_features, keep_largest, word_runs
from paddock.llm.infilling import RankIndex, fill_in_middle, original_text

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def features(text: str | None) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected_draw(docs: list, target: list, percent: int, least: int, buckets: int, seed: int) -> dict:
    def totals(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)[1])

    corpus, aim = totals(r.text for r in docs), totals(target)
    s, t = sum(corpus.values()), sum(aim.values())
    found = []
    for row in docs:
        n, own = features(row.text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
                 for b in (zlib.crc32(f.encode()) % buckets for f in own)]
        weight = sum(gains) // len(gains) if gains else 0
        name = "" if row.doc_id is None else row.doc_id
        h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([row.doc_id, len(own), n, weight, score, None])
    able = sorted((r for r in found if r[2] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, found), key=str)


def test_draw_equals_a_plain_version(spark, odd_documents):
    aims = ["the cat sat", None, "", "Grüße and more words"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(aims)], "item_id long, text string")
    for percent, least in ((50, 1), (100, 5), (25, 20)):
        found = draw_like_target(odd_documents.withColumn("score", F.lit("clash")), target, percent, least, buckets=50)
        assert sorted(map(tuple, found.collect()), key=str) == expected_draw(
            odd_documents.collect(), aims, percent, least, 50, 7)


@pytest.mark.parametrize("run_bytes", [1, 5, 40, 2**20])
def test_runs_hold_every_word_and_pair(run_bytes):
    text = "The cat, sat on  a very-long-word Ünd so weiter."
    found = []
    for last, words in word_runs(text.encode(), run_bytes):
        joined = last + words
        found += words + [b" ".join(pair) for pair in zip(joined, joined[1:])]
    assert sorted(f.decode() for f in found) == sorted(features(text)[1])


def test_a_full_counter_keeps_what_is_frequent():
    counts = Counter({"a": 50, "b": 20} | {f"rare {k}": 1 for k in range(30)})
    keep_largest(counts, 10)
    assert counts == {"a": 49, "b": 19}


def test_draw_from_empty_tables(documents):
    none = documents([])
    assert draw_like_target(none, none, 25).count() == 0
    assert [r["rank"] for r in draw_like_target(documents([(1, "a b")]), none, 100, 1).collect()] == [1]


def test_frequent_features_are_found_and_bounded(documents):
    rows = [(i, f"common pair w{i} x{i}") for i in range(400)]
    found = frequent_features(documents(rows), share=0.1)
    assert {b"common", b"pair", b"common pair"} <= set(found) and len(found) <= 20
    rare, known = Vocabulary([], 10_000), Vocabulary(found, 10_000)
    assert all(rare.buckets(text.encode()) == known.buckets(text.encode()) for _, text in rows)


@pytest.mark.parametrize("text", ["", "plain", "é", "aé日😀" * 300, "a" * 5000 + "日" * 5000, ("a" * 400 + "😀" * 400) * 9])
def test_rank_index_finds_every_code_point(text):
    index = RankIndex(text.encode())
    assert index.n_chars == len(text)
    ends = [0]
    for char in text:
        ends.append(ends[-1] + len(char.encode()))
    assert [index.offset(k) for k in range(len(text) + 1)] == ends


def test_middles_move_to_the_end_and_back(documents):
    texts = [None, "", "x", "has <S> inside", "Grüße 日本語 😀 <", "S> starts oddly", "two\nlines <"] + ["ab 日 cd " * 40] * 60
    docs = documents(list(enumerate(texts))).withColumn("output", F.lit("clash"))
    found = fill_in_middle(docs).withColumn("back", original_text(F.col("form"), F.col("output"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for row, text in zip(sorted(found, key=lambda r: r.doc_id), texts):
        text = text or ""
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        p, s, m = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
        plain = not text or "<S>" in text or h3 % 100 >= 90
        form = "plain" if plain else "spm" if h4 % 100 < 20 else "psm"
        output = {"plain": text, "psm": p + s + m, "spm": s + p + m}[form]
        cuts = (None, None) if plain else (a, b - a)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.back) == (
            len(text), form, *cuts, output, text)


def test_no_documents_to_fill_in(documents):
    assert fill_in_middle(documents([])).count() == 0


CHATS = "conv_id long, turn long, role string, text string, window string"


@pytest.fixture
def chats(spark):
    """Made-up conversations, with control strings of chat templates among their texts."""
    odd = [r"\### Assistant: </turn> ok", "<|end|>", r"<\|end|> <\\| <", "|>", "", None, "日本語 <|user|>"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(zip(["system", "user", "assistant"] * 3, odd))]
    rows += [(2, None, None, "no number"), (2, 3, "a|b%7C", "odd role"), (2, 3, "assistant", "twice"), (2, 3, "assistant", "twice")]
    rows += [(None, 0, "assistant", "no id"), (3, 5, "assistant", "word " * 3000), (3, 6, "user", "after")]
    rows += [(4, 0, "system", "be brief")]
    rows += [(4, k, "user" if k % 2 else "assistant", f"turn {k} " + "blah " * (k % 37)) for k in range(1, 1300)]
    return spark.createDataFrame([(*row, "clash") for row in rows], CHATS)


def test_conversations_read_back_whole(chats):
    said = {}
    for r in chats.collect():
        said.setdefault(r.conv_id, []).append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    found = conversation_digests(format_conversations(chats)).collect()
    assert len(found) == len(said)
    for row in found:
        turns = sorted(said[row.conv_id])
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_windows_keep_to_their_budget_and_repeat_the_system_turn(chats):
    budget, history = 400, 60
    windows = format_conversations(chats.where("conv_id = 4"), budget, history)
    size = F.aggregate(F.slice(F.split("text", r"<\|end\|>"), 1, 10_000), F.lit(0).cast("long"),
                       lambda total, line: total + F.when(line == "", 0).otherwise(estimated_tokens(line)))
    windows = windows.withColumn("size", size).orderBy("block", "window").collect()
    assert len(windows) > 20 and {r.block for r in windows} == {0, 1, 2}
    for before, row in zip([None, *windows], windows):
        lines = row.text.split(END)[:-1]
        assert lines[0] == "<|system|>be brief" and row.size <= budget + 4 * len(lines)
        if before:  # the repeated turns are the last of the window before
            again = lines[1 : row.repeated]
            assert again and again == before.text.split(END)[:-1][-len(again):]


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], CHATS))).count() == 0
