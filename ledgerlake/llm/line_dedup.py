"""Lines that repeat across documents, exactly or within a few edits.

If two lines differ by at most ``edits`` edits and one is cut into ``edits + 1``
segments, the other holds one of these segments unchanged, close to its place. So
each distinct line is indexed by its segments, and looks with its own substrings of
the right length and place for lines as long or shorter. Lines that meet are
compared by a bit-parallel edit distance that keeps to a band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.tables import connected_components, written

EDITS = 2
#: Lines from so many characters on may differ by ``EDITS``, and from the second length on by one edit.
#: Shorter ones repeat only if they are equal: an edit would change what they say.
LEAST_CHARS, SHORT_CHARS = 20, 8
#: Characters whose places are held at once while two lines are compared.
SPAN = 512
#: Lines under one segment that a task compares; more are split into pairs of blocks.
BLOCK = 1000


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``edits + 1`` even segments of a line; longer ones come last."""
    count = edits + 1
    short, rest = divmod(length, count)
    sizes = [short + (i >= count - rest) for i in range(count)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def keys(line: str, edits: int) -> set[int]:
    """Hashes under which a line meets all lines within ``edits`` edits.

    Segment i of a line ``less`` characters shorter starts at most i edits from its
    place counted from the left, and at most ``edits - i`` from that counted from the right.
    """
    found, length = set(), len(line)
    for less in range(edits + 1):
        for i, (start, size) in enumerate(segments(length - less, edits)):
            low = max(start - i, start + less - (edits - i), 0)
            high = min(start + i, start + less + (edits - i), length - size)
            for at in range(low, high + 1):
                text = f"{length - less}:{i}:{line[at : at + size]}"
                found.add(xxh64_intdigest(text.encode("utf-8", "surrogatepass")))
    return found


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Only cells up to ``edits`` from the diagonal are computed. One integer holds a
    column of them as steps of plus or minus one, and moves down with the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    skip = _shared(a, b)
    a, b = a[skip:], b[skip:]
    if not b:
        return True
    full = (1 << (2 * edits + 1)) - 1
    # Bit k stands for row (column - edits + k); rows above the first have no steps.
    plus, minus, distance = full >> (edits + 1) << (edits + 1), 0, 0
    for column, sign in enumerate(b, 1):
        if column % SPAN == 1:
            low, places = max(0, column - 1 - edits), {}
            for i, other in enumerate(a[low : column - 1 + SPAN + edits]):
                places[other] = places.get(other, 0) | 1 << i
        shift = column - edits - 1 - low
        same = places.get(sign, 0)
        same = (same >> shift if shift >= 0 else same << -shift) & full
        plus, minus = plus >> 1 | 1 << (2 * edits), minus >> 1
        level = ((((same & plus) + plus) ^ plus) | same | minus) & full
        right_up = (minus | ~(level | plus)) & full
        right_down = level & plus
        above = right_up << 1 | 1
        plus, minus = (right_down << 1 | ~(level | above)) & full, above & level & full
        distance += not level >> edits & 1
        if distance > 2 * edits:
            return False
    for row in range(edits + 1, edits + 1 + len(a) - len(b)):
        distance += (plus >> row & 1) - (minus >> row & 1)
    return distance <= edits


def _parity(line: str) -> int:
    """One bit for each of 64 classes of characters: set if it has an odd number. An edit changes two at most."""
    counts = np.bincount(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4") % 64, minlength=64)
    return int.from_bytes(np.packbits(counts & 1 == 1).tobytes(), "big")


def link_lines(lines: list[str], edits: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all lines within ``edits`` edits; lines that are connected already aren't compared."""
    label, found = np.arange(len(lines)), []
    sizes = np.array([len(line) for line in lines])
    parity = np.array([_parity(line) for line in lines], np.uint64)
    for i, line in enumerate(lines):
        near = (np.abs(sizes[i + 1 :] - sizes[i]) <= edits) & (np.bitwise_count(parity[i + 1 :] ^ parity[i]) <= 2 * edits)
        for j in (np.flatnonzero(near & (label[i + 1 :] != label[i])) + i + 1).tolist():
            if label[j] != label[i] and within_edits(line, lines[j], edits):
                label[label == label[j]] = label[i]
                found.append((i, j))
    return found


def _line_keys(edits: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(keys(line, edits), np.uint64).view(np.int64) for line in batch.column("line").to_pylist()]
            ids = np.repeat(batch.column("line_id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([*found, np.empty(0, np.int64)]))], ["line_id", "key"])

    return index


def _line_links(edits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for group in batch.column("members"):
                members = sorted({(m["line_id"], m["line"]) for m in group.as_py()})
                edges += [(members[i][0], members[j][0]) for i, j in link_lines([line for _, line in members], edits)]
            a, b = zip(*edges, strict=True) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return verify


def line_links(lines: DataFrame, edits: int) -> DataFrame:
    """Edges (a, b) between ``line_id`` of distinct lines that connect all pairs within ``edits`` edits."""
    keyed = lines.mapInArrow(_line_keys(edits), "line_id long, key long")
    under = Window.partitionBy("key")
    met = keyed.withColumns({"low": F.min("line_id").over(under), "high": F.max("line_id").over(under), "n": F.count("key").over(under)})
    met = written(met.where("low < high").select("line_id", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "line-keys")
    own = F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = met.join(lines, "line_id").select("key", "line_id", "line", F.explode(pairs).alias("at"))
    groups = dealt.groupBy("key", "at").agg(F.collect_list(F.struct("line_id", "line")).alias("members"))
    return groups.where(F.size("members") > 1).select("members").mapInArrow(_line_links(edits), "a long, b long")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per document: its number of lines, and those that repeat a line before them.

    ``repeats`` lists ``line_no`` (from 0) with ``first_id`` and ``first_line``: the
    place of the first line, by id and number, of the class that it belongs to. Lines
    of one class are linked by steps of at most ``edits`` edits, or one edit if the shorter
    line has under ``least_chars`` characters; under ``SHORT_CHARS`` lines are alike only
    if equal, and blank lines never repeat. Null and
    empty texts have one blank line. A document whose id is repeated or null counts
    as one with the others of that id. Other columns aren't read.
    """
    cut = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("line_no", "line"))
    spoken = cut.where(F.trim("line") != "")
    hashed = F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2")
    place = F.struct("id", "line_no")
    # Two hashes stand for a line from here on; its text is kept once.
    distinct = spoken.groupBy(*hashed).agg(F.min(place).alias("first"), F.first("line").alias("line"))
    distinct = written(distinct.withColumn("line_id", F.monotonically_increasing_id()), "lines")
    long = distinct.where(F.length("line") >= least_chars).select("line_id", "line")
    links = line_links(long, edits)
    if edits > 1:
        # A pair whose shorter line is too short for more edits: the longer one has one character more at most.
        short = distinct.where(F.length("line").between(SHORT_CHARS, least_chars)).select("line_id", "line")
        links = links.unionByName(line_links(short, 1))
    roots = connected_components(links, "a", "b")
    placed = distinct.select("h", "h2", "line_id", "first").join(roots, F.col("line_id") == F.col("node"), "left")
    placed = placed.withColumn("root", F.coalesce("root", "line_id"))
    first = placed.groupBy("root").agg(F.min("first").alias("class"))
    classes = placed.join(first, "root").select("h", "h2", "class")
    at = spoken.select("id", "line_no", *hashed).join(classes, ["h", "h2"]).where(~F.col("class").eqNullSafe(place))
    repeat = F.struct("line_no", F.col("class.id").alias("first_id"), F.col("class.line_no").alias("first_line"))
    repeats = at.groupBy("id").agg(F.sort_array(F.collect_list(repeat)).alias("repeats"))
    breaks = F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"))
    counts = docs.groupBy(F.col(id_col).alias("doc")).agg(F.sum(breaks).alias("n_lines"))
    none = F.array().cast(repeats.schema["repeats"].dataType)
    joined = counts.join(repeats, F.col("doc").eqNullSafe(F.col("id")), "left")
    return joined.select(F.col("doc").alias(id_col), "n_lines", F.coalesce("repeats", none).alias("repeats"))


def without_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines listed in ``repeats`` taken out of the texts."""
    drop = repeats.select(F.col(id_col).alias("_id"), F.col("repeats.line_no").alias("_drop"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_drop", i))
    text = F.when(F.size("_drop") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    return docs.join(drop, docs[id_col].eqNullSafe(F.col("_id")), "left").withColumn(text_col, text).select(*docs.columns)
