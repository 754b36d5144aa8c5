"""Near, exact and line duplicates against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import time
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from ledgerlake.llm import exact_dedup, line_dedup, simhash

WORDS = "red green blue stone river cloud lamp tree salt iron glass moon".split()
KINDS = "doc_id long, text string, id string, fingerprint string, run int"


def frame(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], KINDS)


@pytest.fixture(scope="module")
def texts():
    """Made up: random texts, copies, near copies, nulls, white space, and a very long text."""
    draw = random.Random(3)
    base = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 300))) for _ in range(40)]
    near = [t.replace("moon", "sun", 1) for t in base[:20]]
    return [*base, *near, *base[:10], None, None, "", " \t\n", "One", "one", "word " * 100_000]


def components(close):
    """The least position reachable from each position over a matrix of links."""
    label = np.arange(len(close))
    while True:
        new = np.array([label[row].min() for row in close])
        if (new == label).all():
            return label.tolist()
        label = new


def plain_fingerprint(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    codes = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [found[i].fingerprint for i in range(len(texts))] == codes.view(np.int64).tolist()
    expected = components(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


def test_large_index_nodes_are_split_without_losing_links(spark, texts, monkeypatch):
    whole = sorted(simhash.near_duplicate_groups(frame(spark, texts)).collect())
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert sorted(simhash.near_duplicate_groups(frame(spark, texts)).collect()) == whole


@pytest.mark.parametrize("spread", [3, 14, 64])
def test_index_search_equals_all_pairs(spread):
    draw = np.random.default_rng(spread)
    codes = np.unique(draw.integers(0, 2**spread - 1, 900, dtype=np.uint64, endpoint=True) ^ np.uint64(0xABCDEF))
    draw.shuffle(codes)
    assert simhash.linked(codes, 4).tolist() == components(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4)


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_duplicates_equal_grouping(spark, texts, keep):
    found = exact_dedup.exact_duplicate_groups(frame(spark, texts), keep=keep).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    assert len(found) == len(texts)
    for row in found:
        group = groups[texts[row.doc_id] or ""]
        best = min(group) if keep == "min" else max(group)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(group), row.doc_id == best)
        assert row.text_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicate_groups(frame(spark, []), keep=keep).count() == 0


def test_copies_that_fill_several_ranges_are_one_group(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', CAST(id AS string)) AS text")
    kept = exact_dedup.exact_duplicate_groups(docs).where("text_sha256 = sha2('same', 256)")
    assert kept.select("keep_id", "group_size").distinct().collect() == [(0, 1667)]


def test_null_ids_are_kept_only_alone(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.kept, r.group_size) for r in exact_dedup.exact_duplicate_groups(docs).collect()}
    assert found == {(None, False, 2), (5, True, 2), (None, True, 1)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def changed(draw, text, times):
    for _ in range(times):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "b"]) + text[at + draw.randrange(2) :]
    return text


def test_banded_distance_and_keys_equal_the_full_table():
    draw = random.Random(5)
    for _ in range(4_000):
        a = "".join(draw.choices("abc", k=draw.randrange(16)))
        b, edits = changed(draw, a, draw.randrange(6)), draw.randrange(1, 4)
        assert line_dedup.within_edits(a, b, edits) == (edit_distance(a, b) <= edits)
        a = "".join(draw.choices("abcd", k=30))
        assert line_dedup.keys(a, edits) & line_dedup.keys(changed(draw, a, edits), edits)


def test_very_long_lines_compare_within_seconds():
    line = "".join(random.Random(3).choices("abcdef ", k=1_000_000))
    start = time.monotonic()
    assert line_dedup.within_edits("x" + line, line + "y", 2) and not line_dedup.within_edits("xxx" + line[1:], line + "yy", 2)
    assert time.monotonic() - start < 20


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    draw = random.Random(7)
    base = [" ".join(draw.choices(WORDS, k=6)) for _ in range(12)] + ["home | menu", "next page >", "page 12 of 300 now", "see also", "twenty characters ab"]
    texts = ["\n".join(changed(draw, draw.choice(base), draw.randrange(3)) for _ in range(draw.randrange(9))) for _ in range(30)]
    texts += [None, "", "\n\n", "ok\nok\nno"]
    places = [(i, n, line) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    allowed = lambda length: 2 if length >= 20 else 1 if length >= 8 else 0
    alike = lambda a, b: edit_distance(a, b) <= allowed(min(len(a), len(b)))
    label = components(np.array([[alike(a, b) for _, _, b in places] for _, _, a in places]))
    expected = {(i, n, *places[k][:2]) for (i, n, _), k in zip(places, label, strict=True) if places[k][:2] != (i, n)}
    for block in (1000, 3):
        monkeypatch.setattr(line_dedup, "BLOCK", block)
        rows = line_dedup.repeated_lines(frame(spark, texts)).collect()
        assert {(r.doc_id, x.line_no, x.first_id, x.first_line) for r in rows for x in r.repeats} == expected
        assert {r.doc_id: r.n_lines for r in rows} == {i: len((t or "").split("\n")) for i, t in enumerate(texts)}
    docs = frame(spark, texts)
    shorter = {r.doc_id: r.text for r in line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs)).collect()}
    assert shorter[33] == "ok\nno" and shorter[30] is None and line_dedup.repeated_lines(frame(spark, [])).count() == 0
