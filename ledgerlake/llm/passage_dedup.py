"""Passages that repeat across documents, found by hashes of every window of words.

Each run of ``window`` consecutive words gets a Rabin-Karp hash, rolled along the text.
Spark deals the hashes out by range, and for each one the smallest document id is found.
Windows that stand in an earlier document are removed; those that overlap or touch merge
into the longest intervals.

Documents travel in packs of a few megabytes. A pack asks once for each of its hashes,
however many of its documents hold it, and is answered by one bit. So a passage that a
third of all documents share costs one question per pack, and the text is shuffled once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW = 50
#: Bytes of text in a pack, and those whose hashes are compared in one task.
PACK_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
#: Modulus and base of each half of a hash: primes just below 2 ** 32, so that products fit 64 bits.
HALVES = ((4294967291, 2654435761), (4294967279, 2246822519))
#: Words hashed at once.
CHUNK = 1 << 15
#: Rows without an id come after all others.
NO_ID = np.iinfo(np.int64).max


@lru_cache(maxsize=8)
def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), modulus)) % np.uint64(modulus)])
    return found[:count]


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """The 64-bit Rabin-Karp hash of every ``window`` consecutive ones of ``values`` (uint64)."""
    count = max(0, len(values) - window + 1)
    found = np.zeros(count, np.uint64)
    for half, (modulus, base) in enumerate(HALVES):
        shift, prime = np.uint64(32 * half), np.uint64(modulus)
        up, down = _powers(base, modulus, CHUNK + window), _powers(pow(base, -1, modulus), modulus, CHUNK)
        for start in range(0, count, CHUNK):
            part = values[start : start + CHUNK + window - 1] >> shift & np.uint64(0xFFFFFFFF)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)] % prime)])
            inside = (sums[window:] - sums[:-window]) % prime
            found[start : start + CHUNK] |= inside * down[: len(inside)] % prime << shift
    return found


class _Values(dict):
    """A 64-bit value for each word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh64_intdigest(word)
        return value


class _Pack:
    """The windows of some documents, and a question for each distinct hash: does an earlier document hold it?"""

    def __init__(self, docs: pa.Table, window: int, ranges: int):
        self.docs = docs.set_column(0, "key", pc.fill_null(docs["id"].cast(pa.int64()), NO_ID)).append_column("id", docs["id"]).sort_by("key")
        ids = self.docs["key"].to_numpy()
        self.words = [text.split() if text else [] for text in self.docs["text"].to_pylist()]
        sizes = np.array([len(words) for words in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        total = int(sizes.sum())
        hashes = rolling_hashes(np.fromiter(map(_Values().__getitem__, chain.from_iterable(self.words)), np.uint64, total), window)
        counts = np.maximum(sizes - window + 1, 0)
        doc = np.repeat(np.arange(len(sizes)), counts)
        #: Place of each window's first word in the pack; windows never run from one document into the next.
        self.starts = np.arange(len(doc)) + np.repeat(self.ends - sizes - np.cumsum(counts) + counts, counts)
        self.hashes, first, self.of = np.unique(hashes[self.starts], return_index=True, return_inverse=True)
        self.owners = ids[doc[first]]
        self.later = ids[doc] > self.owners[self.of]
        part = (self.hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        # In the order of the text, the owners of neighbouring hashes are mostly the same and pack well.
        self.order = np.lexsort((first, part))
        self.parts, cuts = np.unique(part, return_index=True)
        self.cuts = list(zip(cuts, np.append(cuts, len(part))[1:], strict=True))


def _ask(window: int, ranges: int):
    def ask(key: tuple, docs: pa.Table) -> pa.Table:
        pack = _Pack(docs.select(["id", "text"]), window, ranges)
        hashes, owners = pack.hashes[pack.order], pack.owners[pack.order]
        return pa.table({
            "range": pa.array(pack.parts.astype(np.int64)),
            "pack": pa.array([key[0].as_py()] * len(pack.cuts), pa.int64()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in pack.cuts], pa.binary()),
            "owners": pa.array([owners[a:b].tobytes() for a, b in pack.cuts], pa.binary()),
        })

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each pack a bit for each of its hashes: set if a document with a smaller id has the hash too."""
    raw = asked["hashes"].to_pylist()
    hashes = np.frombuffer(b"".join(raw), np.uint64)
    owners = np.frombuffer(b"".join(asked["owners"].to_pylist()), np.int64)
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.repeat(np.minimum.reduceat(owners[order], starts), np.diff([*starts, len(order)]))
    seen = np.empty(len(order), bool)
    seen[order] = owners[order] > least
    ends = np.cumsum([len(x) // 8 for x in raw])
    bits = [np.packbits(seen[end - len(x) // 8 : end]).tobytes() for x, end in zip(raw, ends, strict=True)]
    return pa.table({"pack": asked["pack"], "range": asked["range"], "seen": pa.array(bits, pa.binary())})


def _intervals(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _remove(window: int, ranges: int):
    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        pack = _Pack(docs.select(["id", "text"]), window, ranges)
        bits, seen = dict(zip(answers["range"].to_pylist(), answers["seen"].to_pylist(), strict=True)), np.zeros(len(pack.hashes), bool)
        for part, (a, b) in zip(pack.parts.tolist(), pack.cuts, strict=True):
            seen[pack.order[a:b]] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=b - a)
        gone = pack.starts[seen[pack.of] | pack.later]
        steps = np.zeros(int(pack.ends[-1]) + 1, np.int32)
        steps[gone] += 1
        steps[gone + window] -= 1
        covered = np.cumsum(steps[:-1]) > 0
        removed, kept = [], []
        for words, end in zip(pack.words, pack.ends.tolist(), strict=True):
            inside = covered[end - len(words) : end]
            removed.append(_intervals(inside) if inside.any() else [])
            kept.append(b" ".join(compress(words, (~inside).tolist()) if removed[-1] else words))
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({
            "id": pack.docs["id"],
            "n_words": pa.array([len(words) for words in pack.words], pa.int64()),
            "removed": pa.array(removed, spans),
            "kept": pa.array(kept, pa.binary()),
        })

    return remove


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, the word intervals ``removed`` and the text that is ``kept``.

    Words end at ASCII white space and are compared unchanged. A word goes if one of
    the windows that cover it also stands in a document with a smaller integer id,
    whatever is removed there. Kept words are joined by one space. Null and empty
    texts have no words; shorter texts than a window keep all. Rows with the same id
    don't count against each other, and rows without an id come last. An empty table
    gives no rows. Other columns are not read.

    Two different windows have the same hash with a chance of about 2 ** -64.
    """
    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = thin.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, total // RANGE_BYTES)
    kind = thin.schema["id"].dataType.simpleString()
    packs = thin.withColumn("pack", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, total // PACK_BYTES)))).groupBy("pack")
    asked = packs.applyInArrow(_ask(window, ranges), "range long, pack long, hashes binary, owners binary")
    answers = asked.groupBy("range").applyInArrow(_answer, "pack long, range long, seen binary")
    found = packs.cogroup(answers.groupBy("pack")).applyInArrow(
        _remove(window, ranges), f"id {kind}, n_words long, removed array<struct<start:int,end:int>>, kept binary"
    )
    return found.select(F.col("id").alias(id_col), "n_words", "removed", F.col("kept").cast("string").alias("kept"))
