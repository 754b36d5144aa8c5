"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import lexical_search
from ledgerlake.llm.tables import written


def ranking(docs: list[tuple], queries: dict, k: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    bags = [(i, Counter(cut(text))) for i, text in docs]
    holding = [bag for _, bag in bags if bag]
    n_docs, n_terms = len(holding), sum(bag.total() for bag in holding)
    found = []
    for query, text in queries.items():
        scores = []
        for i, bag in bags:
            score = 0
            for term in set(cut(text)):
                df = sum(term in bag for bag in holding)
                if bag[term]:
                    m = 100 - 50 + 50 * bag.total() * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 20 * m))
            scores.append((-score, i))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("shard_terms", "block", "together"), [(200, 4, 3), (1 << 21, 128, 1000)])
def test_search_ranks_as_a_full_scan_does(spark, monkeypatch, shard_terms, block, together):
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "TOGETHER", together)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "UPPER", "upper", "漢字", "x-y", "_", "..."]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randrange(60)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "..."), (403, docs[5][1]), (404, docs[5][1]), (405, "w1 " * 700)]
    queries = {i: " ".join(pick.choices(words, k=pick.randrange(1, 12))) for i in range(8)} | {20: None, 21: "nowhere", 22: "- -"}
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*queries.items(), (3, queries[3])], "item_id int, text string")
    rows = lexical_search.search(written(lexical_search.term_index(frame), "index"), asked, 7).collect()
    assert sorted(tuple(r) for r in rows) == ranking(docs, queries, 7)


def test_search_of_nothing_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id int, text string")
    for some, queries in [(docs.limit(0), asked), (docs, asked.limit(0)), (docs.where("false"), asked.where("false"))]:
        assert lexical_search.search(written(lexical_search.term_index(some), "index"), queries, 5).count() == 0


def test_blocks_unpack_to_what_was_packed():
    random = np.random.default_rng(0)
    sizes = [1, 130, 3, 500]
    doc = np.concatenate([np.sort(random.choice(60_000, n, replace=False)) for n in sizes])
    times = np.where(random.random(len(doc)) < 0.01, 70_000, random.integers(1, 9, len(doc)))
    start = np.cumsum([0, *sizes[:-1]])
    heads, first, data = lexical_search.pack_blocks(doc, times, start, np.arange(60_000))
    found = [lexical_search.unpack_block(head, data) for head in heads]
    assert (np.concatenate([d for d, _ in found]) == doc).all()
    assert (np.concatenate([t for _, t in found]) == times).all()
    assert first.tolist() == [0, 1, 3, 4]
