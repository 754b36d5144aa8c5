"""Repeated passages against a brute-force search for every window."""

import random

import numpy as np
import pytest

from ledgerlake.llm import passage_dedup


def removed_words(docs: list[tuple], window: int) -> dict:
    """Kept words of each document, by comparing every window with all windows of earlier documents."""
    cut = {i: (text or "").replace("\t", " ").replace("\n", " ").split(" ") for i, text in docs}
    cut = {i: [w for w in words if w] for i, words in cut.items()}
    found = {}
    for i, words in cut.items():
        before = {tuple(o[a : a + window]) for j, o in cut.items() if j < i for a in range(len(o) - window + 1)}
        gone = {a + k for a in range(len(words) - window + 1) if tuple(words[a : a + window]) in before for k in range(window)}
        found[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


@pytest.mark.parametrize("pack_bytes", [200, 1 << 22])
def test_removed_passages_equal_those_of_a_brute_force_search(spark, monkeypatch, pack_bytes):
    monkeypatch.setattr(passage_dedup, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(passage_dedup, "RANGE_BYTES", 4 * pack_bytes)
    pick = random.Random(5)
    shared = [" ".join(pick.choices("abcdefg", k=n)) for n in (5, 9, 30)]
    docs = [(i, " ".join(pick.choices([*"abcdefghijklmnop", *shared, "\t", "\n", "é x"], k=pick.randrange(40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, docs[3][1]), (-4, docs[7][1]), (103, "a a a a a a a a a a a a"), (104, "a a a a a a a")]
    frame = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, pack string")
    rows = passage_dedup.without_repeated_passages(frame, window=5).collect()
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in rows}
    assert len(rows) == len(docs)
    assert found == removed_words(docs, 5)


def test_rows_without_an_id_are_last_and_equal_ids_do_not_count_against_each_other(spark):
    text = "one two three four"
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text + " five")], "doc_id long, text string")
    rows = passage_dedup.without_repeated_passages(frame, window=3).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, ""), (5, text), (5, text), (9, "five")]
    assert passage_dedup.without_repeated_passages(frame.limit(0)).count() == 0


def test_hashes_roll_over_the_borders_of_chunks(monkeypatch):
    values = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    whole = passage_dedup.rolling_hashes(values, 7)
    monkeypatch.setattr(passage_dedup, "CHUNK", 64)
    assert (passage_dedup.rolling_hashes(values, 7) == whole).all()
    for half, (modulus, base) in enumerate(passage_dedup.HALVES):
        at = 321
        expected = sum((int(values[at + k]) >> 32 * half & 0xFFFFFFFF) * pow(base, k, modulus) for k in range(7)) % modulus
        assert int(whole[at]) >> 32 * half & 0xFFFFFFFF == expected
