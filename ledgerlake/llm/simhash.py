"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds 64 bits; near copies differ in few of them. Two fingerprints
within ``distance`` bits agree in full on at least ``segments - distance`` of
``segments`` bit ranges, so every close pair meets under a shared masked pattern:
the upper nodes of the index, which Spark deals out. Below each upper node the
fingerprints are sorted by Gray rank, neighbours are grouped level by level under
the bits they share, and a search adds up the differences to those shared bits
and leaves a whole group as soon as the sum passes ``distance``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerlake.llm.tables import connected_components, written

SEED = 42
#: Fingerprints below one upper node that one task compares; larger nodes are split into pairs of blocks.
BLOCK = 8192
#: Children of a node inside the local index.
FANOUT = 16
#: Shingles hashed before their bits are counted: bounds memory for very long texts.
CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of the word shingles of ``text``; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time. A bit is set if it is set in over half the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        digests = np.frombuffer(b"".join([xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8)
        ones += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` of each document, the latter as a signed 64-bit integer of the same bits."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return thin.mapInArrow(digest, thin.withColumn("fingerprint", F.lit(None).cast("long")).drop("text").schema)


def segment_masks(segments: int, distance: int) -> list[int]:
    """A mask for each choice of ``segments - distance`` of the bit ranges, as signed 64-bit integers."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    ranges = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(ranges, segments - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Groups of neighbouring codes: the bits that all share (``fixed``), their values, and the codes they span."""

    def __init__(self, every: np.ndarray, some: np.ndarray, width: int, count: int):
        self.every, self.some, self.width = every, some, width
        self.fixed = ~(every ^ some)
        self.end = np.minimum((np.arange(len(every)) + 1) * width, count)


def _levels(codes: np.ndarray) -> list[_Level]:
    levels = [_Level(codes, codes, 1, len(codes))]
    while len(levels[-1].every) > FANOUT:
        below = levels[-1]
        cuts = np.arange(0, len(below.every), FANOUT)
        every = np.bitwise_and.reduceat(below.every, cuts)
        some = np.bitwise_or.reduceat(below.some, cuts)
        levels.append(_Level(every, some, below.width * FANOUT, len(codes)))
    return levels[::-1]


def linked(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct ``codes`` (uint64), the least position in its component of pairs within ``distance`` bits.

    A group whose codes all belong to the component of the code that is searched
    for is left as well, so a dense group costs little more than its first members.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, levels = codes[order], _levels(codes[order])
    label = np.arange(len(codes))
    step = max(16, (1 << 21) // max(len(codes), 1))
    for start in range(0, len(codes), step):
        query = np.arange(start, min(start + step, len(codes)))
        top = np.arange(len(levels[0].every))
        query, node = np.repeat(query, len(top)), np.tile(top, len(query))
        far, known = np.zeros(len(query), dtype=np.uint8), np.zeros(1, dtype=np.uint64)
        for depth, level in enumerate(levels):
            cuts = np.arange(0, len(codes), level.width)
            low, high = np.minimum.reduceat(label, cuts), np.maximum.reduceat(label, cuts)
            above = known[node // FANOUT] if depth else known[np.zeros_like(node)]
            # Only bits that this level newly fixes add to the differences so far.
            far = far + np.bitwise_count((codes[query] ^ level.every[node]) & level.fixed[node] & ~above)
            joined = (low[node] == high[node]) & (low[node] == label[query])
            keep = (far <= distance) & ~joined & (level.end[node] > query)
            query, node, far, known = query[keep], node[keep], far[keep], level.fixed
            if depth + 1 < len(levels):
                width = len(levels[depth + 1].every)
                query, far = np.repeat(query, FANOUT), np.repeat(far, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < width
                query, node, far = query[inside], node[inside], far[inside]
        _merge(label, label[query], label[node])
    root = np.full(len(codes), len(codes))
    np.minimum.at(root, label, order)
    found = np.empty(len(codes), dtype=np.int64)
    found[order] = root[label]
    return found


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the labels that ``a`` and ``b`` pair up one common label, in place."""
    pairs = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.empty((0, 2), dtype=np.int64)
    to: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := to.get(x, x)) != x:
            to[x] = to.get(up, up)
            x = up
        return x

    for x, y in pairs.tolist():
        x, y = root(x), root(y)
        if x != y:
            to[max(x, y)] = min(x, y)
    if to:
        names = np.arange(len(label))
        for x in to:
            names[x] = root(x)
        label[:] = names[label]


def _links_below(distance: int):
    """For rows of fingerprints below one upper node: an edge from each linked one to the first of its component."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                codes = np.asarray(members, dtype=np.int64).view(np.uint64)
                if len(codes) == 2:
                    if int(codes[0] ^ codes[1]).bit_count() <= distance:
                        found.append(codes.view(np.int64).reshape(1, 2))
                    continue
                root = linked(codes, distance)
                tied = np.flatnonzero(root != np.arange(len(codes)))
                found.append(np.stack([codes[tied], codes[root[tied]]], axis=1).view(np.int64))
            if found:
                edges = np.concatenate(found)
                yield pd.DataFrame({"a": edges[:, 0], "b": edges[:, 1]})

    return search


def fingerprint_links(codes: DataFrame, code: str, distance: int, segments: int = 6) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    Not every close pair has an edge, but any two are connected by edges. An upper
    node with over ``BLOCK`` fingerprints is split by hash into blocks, and each
    pair of blocks is searched on its own, so no task holds over two blocks.
    ``segments`` sets how selective upper nodes are: 6 give 15 nodes of about 21
    bits per fingerprint, 8 give 70 nodes of 32 bits, for billions of fingerprints.
    """
    masks = segment_masks(segments, distance)
    patterns = F.array(*[F.struct(F.lit(i).alias("m"), F.col(code).bitwiseAND(F.lit(m)).alias("p")) for i, m in enumerate(masks)])
    under = codes.select(F.col(code).alias("code"), F.explode(patterns).alias("node")).select("code", "node.m", "node.p")
    large = under.groupBy("m", "p").count().where(F.col("count") > BLOCK)
    large = large.select("m", "p", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own: Column = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = under.join(large, ["m", "p"], "left").select(
        "m", "p", "code", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)).alias("at")
    )
    groups = dealt.groupBy("m", "p", "at").agg(F.collect_list("code").alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInPandas(_links_below(distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4, segments: int = 6
) -> DataFrame:
    """One row per document: its id, its fingerprint and the smallest id reachable over close fingerprints.

    Null and empty texts and texts of white space have fingerprint zero and are
    linked like any other. Equal texts have equal fingerprints, so they share a
    component; only distinct fingerprints are searched. Repeated ids keep a row
    each. An empty table gives an empty result. Other columns are not read.
    Returns ``id_col``, ``fingerprint`` (signed 64-bit integer) and ``component_id``.
    """
    codes = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = codes.groupBy("fingerprint").agg(F.min("id").alias("first"))
    edges = fingerprint_links(first, "fingerprint", distance, segments)
    roots = connected_components(edges, "a", "b")
    placed = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    placed = written(placed, "placed")
    # Written before it is joined, so that the join of a large component can be split.
    least = written(placed.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    component = placed.join(least, "root").select("fingerprint", "component_id")
    return codes.join(component, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
