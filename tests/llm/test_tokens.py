"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_documents import documents, odd_documents
from paddock.config import new_work_dir
from paddock.llm.packing import pack_documents, plan_sequences
from paddock.llm.token_counts import count_tokens
from paddock.llm.token_files import EliasFano, read_token_files, write_token_files
from paddock.llm.tokenizing import Vocabulary, read_tokenizer


def library_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(read_tokenizer(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(odd_documents, name):
    found = count_tokens(odd_documents, read_tokenizer(name), limit=2048).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(library_ids(name, r.text)))
                for r in odd_documents.collect()]
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in found] == expected
    assert [r.over_limit for r in found] == [n > 2048 for _, _, n in expected]


def test_token_files_round_trip(spark, odd_documents):
    path = new_work_dir(spark, "test-token-files")
    write_token_files(odd_documents, path, read_tokenizer("word_bpe_49k.json"), end_id=2)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    start = 0
    for r in found:
        ids = np.array([*library_ids("word_bpe_49k.json", texts[r.doc_id]), 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_no_documents(spark, documents):
    path = new_work_dir(spark, "test-token-files")
    write_token_files(documents([]), path, read_tokenizer("word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("numbers", [[], [0], [0, 0, 5], [7] * 600, list(range(0, 10**7, 9973)), [2**40, 2**40 + 1]])
def test_elias_fano_returns_its_numbers(numbers):
    packed = EliasFano(EliasFano.pack(np.array(numbers, dtype=np.uint64)))
    assert packed.numbers().tolist() == numbers
    assert [packed.select(i) for i in range(len(numbers))] == numbers


def test_packing_places_every_token_once(odd_documents):
    name = "byte_bpe_50k.json"
    found = pack_documents(odd_documents, read_tokenizer(name), end_id=0, capacity=100).toPandas()
    expected = sum(len(library_ids(name, r.text)) + 1 for r in odd_documents.collect())
    assert found.length.sum() == expected and found.length.max() <= 100
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 100


@pytest.mark.parametrize("histogram", [{}, {7: 1}, {10: 3}, {6: 5, 5: 1}, {1: 25, 4: 3, 9: 2}, {3: 1, 4: 1, 5: 100}])
def test_plans_of_few_lengths_hold_everything(histogram):
    used = {}
    for config, times in plan_sequences(histogram, capacity=10):
        assert times > 0 and sum(size * n for size, n in config.items()) <= 10
        for size, n in config.items():
            used[size] = used.get(size, 0) + n * times
    assert used == histogram


def test_plan_holds_each_piece_once_in_few_sequences():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 200, 5000), return_counts=True)
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity=200)
    used = np.zeros(201, dtype=int)
    for config, times in plan:
        assert sum(size * n for size, n in config.items()) <= 200
        for size, n in config.items():
            used[size] += n * times
    assert used[lengths].tolist() == counts.tolist()
    assert sum(times for _, times in plan) <= 1.02 * -(-(lengths * counts).sum() // 200)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_merged_ids_are_told_apart_by_the_bytes_they_spell(name):
    vocabulary = Vocabulary(read_tokenizer(name))
    words = ["the", "ÿ", "naïveté", "\x00\x01", "日本語", "</w>", "zqxj" * 9]
    expected = [vocabulary._merges.encode(
        ["".join(vocabulary._letters[byte] for byte in word.encode())], is_pretokenized=True).ids for word in words]
    ids, sizes = vocabulary.merge(words)
    assert sizes.tolist() == [len(one) for one in expected]
    assert ids.tolist() == sum(expected, [])
