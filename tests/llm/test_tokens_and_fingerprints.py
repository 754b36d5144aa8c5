"""Token ids, the token store, fingerprints and pseudonyms: round trips and library results."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, merkle, pseudonyms, token_store
from ledgerlake.llm.tables import new_table_path

# Made up to hold every kind of white space, script and number that the split pattern tells apart.
TEXTS = [
    "It's  a test,\n\n with   spaces \t and odd ones here ", " lead", "Grüße, señor! 你好 世界 🙂🙂", "x" * 3_000, "a b" * 5_000,
    "1234 5678.90 $%&  !!", "<|endoftext|> stays text", "", None, "\r\n\r\n", "\x1c \x85 \x00", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids int, shard string").repartition(3)


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    entries = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, entries), entries).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == plain.encode_ordinary(text) and row.decoded == text.encode()
    assert bpe.encode_texts(docs.limit(0), entries).count() == 0


def test_token_store_reads_back_in_id_order(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_table_path(spark, "store-test")
    token_store.write_token_store(docs, path, file, end_id=2, shard_tokens=500)
    store = token_store.read_token_store(spark, path)
    tokenizer = Tokenizer.from_file(file)
    start, everything = 0, []
    for row in sorted(token_store.stored_documents(store).collect()):
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
        everything += ids
    assert store.count() > 1 and start == len(everything)
    assert token_store.token_occurrences(store, 2).count() == everything.count(2)
    empty = new_table_path(spark, "store-test")
    token_store.write_token_store(docs.limit(0), empty, file, end_id=2)
    assert token_store.stored_documents(token_store.read_token_store(spark, empty)).count() == 0


@pytest.mark.parametrize("digits", [False, True])
def test_texts_encoded_by_words_equal_the_library(digits):
    """Made-up texts of all kinds of neighbours, for a tokenizer that cuts after letters and one that parts digits first."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        parsed = json.load(file)
    if digits:
        parsed["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, parsed["pre_tokenizer"]]}
    tokenizer = Tokenizer.from_str(json.dumps(parsed))
    draw = random.Random(7)
    pieces = [*" " * 9, *"ab.,'7\n\t", "word", "'s", "'ll", "  ", "é", "à", "\xa0", "\x85", "\u2003", "\u3000", "\x1c", "“", "か", "你", "🙂", "e\u0301"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(20_000)]
    texts += [" a <|endoftext|> b", " <|endoftext|>", *TEXTS[:8], ""]
    batch = pa.array(["left out", *texts])[1:]
    encode = token_store.WordEncoder(json.dumps(parsed))
    expected = [[*e.ids, 2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for part in (batch[:9_000], batch[9_000:], batch):
        found = token_store.encoded_texts(part, encode, b"\2\0\0\0", ["<|endoftext|>"], not digits)
        assert [ids.tolist() for ids in found] == (expected if part is batch else expected[:9_000] if len(part) == 9_000 else expected[9_000:])


def test_each_different_word_is_encoded_once():
    calls = []

    def encode(parts, whole):
        calls.extend(parts.to_pylist())
        return pa.array([len(part).to_bytes(4, "little") for part in parts.to_pylist()], pa.large_binary())

    texts = pa.array([" ".join(f"word{'abcdefghij'[i % 10]}, or, word{'abcdefghij'[i // 10 % 10]}." for i in range(500))] * 3 + [""])
    found = token_store.encoded_texts(texts, encode, b"\0\0\0\0", after_letters=True)
    assert len(calls) == len(set(calls)) < 30
    assert [ids.sum() for ids in found] == [len(text) for text in texts.to_pylist()] and all(ids[-1] == 0 for ids in found)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 4_000])
def test_wavelet_matrix_answers_as_the_plain_sequence(length):
    ids = np.random.default_rng(length).integers(0, 40, length).astype(np.uint16)
    matrix = token_store.WaveletMatrix.of(ids, 6)
    assert matrix.ids().tolist() == ids.tolist()
    for at in range(0, length, 97):
        assert matrix.token(at) == ids[at]
    for token in (0, 7, 39, 63):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places) and matrix.count(token, length // 2) == sum(p < length // 2 for p in places)
        assert [matrix.find(token, n) for n in range(len(places))] == places


def test_merkle_fingerprints_show_equality_and_edits(docs):
    lines = [f"paragraph {i} says something of its own about number {i * i}.\n" for i in range(60)]
    edited = [*lines[:20], "another paragraph stands here now.\n", *lines[21:]]
    a, b = merkle.fingerprint("".join(lines)), merkle.fingerprint("".join(edited))
    assert merkle.likeness(a, a) == 1 and merkle.edited_paragraphs(a, a) == []
    assert 0.9 < merkle.likeness(a, b) < 1 and merkle.edited_paragraphs(a, b) == [20]
    assert merkle.likeness(a, merkle.fingerprint("nothing shared")) == 0 == merkle.likeness(a, merkle.fingerprint(None))
    words = [f"word{i}" for i in range(400)]
    assert 0.9 < merkle.likeness(merkle.fingerprint(" ".join(words)), merkle.fingerprint(" ".join([*words[:9], "inserted", *words[9:]]))) < 1
    found = {r.doc_id: r.fingerprint for r in merkle.with_fingerprint(docs).collect()}
    assert found == {i: merkle.fingerprint(t) for i, t in enumerate(TEXTS)}
    assert len(set(found.values())) == len({t or "" for t in TEXTS})


# Invented values in the formats of real ones.
PERSONAL = {
    "email": "jo.smith7@mail.example.com", "ip": "10.20.30.40", "day": "1980-02-29", "ssn": "123-45-6789",
    "card": "4111 1111 1111 1111", "phone": "+1 (212) 555-0188",
}


def test_pseudonyms_keep_formats_links_and_the_way_back(spark):
    text = "born 12/31/1999; " + ", ".join(PERSONAL.values()) + " and again " + PERSONAL["phone"] + "."
    clean = "Version 2.0 of 1234567 rows, 4111 1111 1111 1112, 999.1.1.1, 2023-13-45"
    rows = [(1, text, "x"), (2, text, None), (3, clean, ""), (4, None, ""), (5, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pseudonyms string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymised(docs, b"key").collect()}
    new = found[1].text
    assert new == found[2].text and not any(value in new for value in PERSONAL.values())
    spans = {p.kind: new[p.start : p.end] for p in found[1].pseudonyms if p.kind != "day"}
    assert spans.keys() == PERSONAL.keys() - {"day"} and new.count(spans["phone"]) == 2
    assert pseudonyms._luhn(spans["card"].replace(" ", "")) == 0 and spans["card"][4::5] == "   "
    assert (found[3].text, found[4].text, found[5].text) == (clean, None, "") and found[3].pseudonyms == []
    back = pseudonyms.pseudonymised(pseudonyms.pseudonymised(docs, b"key"), b"key", restore=True)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t for i, t, _ in rows}


def test_values_beside_other_numbers_are_found():
    """Card numbers made up for the test, beside an expiry date, a security code or a count; dates with a time."""
    draw = random.Random(4)
    for _ in range(300):
        body = str(draw.randrange(3, 7)) + "".join(draw.choices("0123456789", k=14))
        card = body + str(-pseudonyms._luhn(body + "0") % 10)
        parts = " ".join(card[i : i + 4] for i in range(0, 16, 4))
        alone = pseudonyms.pseudonymise(card, b"key")[0]
        for form in (card, parts, parts.replace(" ", "-")):
            for beside in ("{} 12/26", "{} 123", "2 {}", "12/26 {}", "1234 {}", "2 {} 123", "{} 12 34 56"):
                text = beside.format(form)
                new, found = pseudonyms.pseudonymise(text, b"key")
                assert [new[a:b].replace(" ", "").replace("-", "") for _, a, b in found] == [alone], text
                assert pseudonyms.pseudonymise(new, b"key", restore=True)[0] == text
    for text, value in {
        "at 1990-05-17T00:00:00Z": "1990-05-17", "row 1234 123-45-6789": "123-45-6789", "row 1234 212-555-0188": "212-555-0188",
    }.items():
        new, found = pseudonyms.pseudonymise(text, b"key")
        assert value not in new and len(found) == 1 and pseudonyms.pseudonymise(new, b"key", restore=True)[0] == text
    years = " ".join(map(str, range(1950, 2030)))
    assert pseudonyms.pseudonymise(years, b"key") == (years, [])


@pytest.mark.parametrize("size", [1, 2, 10, 97])
def test_feistel_is_a_permutation(size):
    feistel = pseudonyms.Feistel(b"key", "test", size)
    assert sorted(map(feistel.move, range(size))) == list(range(size))
    assert [feistel.restore(feistel.move(x)) for x in range(size)] == list(range(size))
