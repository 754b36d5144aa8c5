"""Ranked search for words over all documents, by Block-Max MaxScore.

``term_index`` turns documents into shards of postings: for each term the documents that
hold it and how often, in compressed blocks. Beside each block stand its largest
frequency and its shortest document, which bound every score inside.

A search goes through a shard's lists from the highest bound down. Once the lists that
are left can't lift a new document into the best ones, they are non-essential: only
documents found so far are looked up there, and most are rejected by the bound of the
block where they would stand, before that block is unpacked. The best of all shards are
then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

#: Postings in a block.
BLOCK = 128
#: Terms after which a shard is closed, and documents that its 16-bit numbers allow.
SHARD_TERMS, SHARD_DOCS = 1 << 21, 1 << 16
#: Searches that a shard answers in one task.
TOGETHER = 1000
#: A term is a run of these characters; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: A block's first and last document, its postings, largest frequency, shortest document and place in the data.
_HEAD = np.dtype([(name, "<i4") for name in ("first", "last", "count", "most", "shortest", "at")])


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_LETTERS).split() if text else []


def pack_blocks(doc: np.ndarray, times: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Heads of all blocks, the first head of each list, and the data as bytes.

    ``start`` says where each term's list begins in ``doc`` and ``times``. A block
    holds the distance of each document to the first one in one or two bytes, then
    the frequencies in one or four, low bytes of all postings first.
    """
    sizes = np.diff(np.append(start, len(doc)))
    blocks = -(-sizes // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    begin = np.repeat(start - first_block * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
    heads = np.zeros(len(begin), _HEAD)
    heads["count"] = count = np.diff(np.append(begin, len(doc)))
    heads["first"], heads["last"] = doc[begin], doc[begin + count - 1]
    heads["most"], heads["shortest"] = np.maximum.reduceat(times, begin), np.minimum.reduceat(lengths[doc], begin)
    wide, big = heads["last"] - heads["first"] > 255, heads["most"] > 255
    size = count * (2 + wide + 3 * big)
    heads["at"] = at = np.cumsum(size) - size
    data = np.zeros(size.sum(), np.uint8)
    of = np.repeat(np.arange(len(begin)), count)
    place, step, inside = at[of] + np.arange(len(doc)) - begin[of], count[of], doc - doc[begin][of]
    data[place] = inside & 255
    data[(place + step)[wide[of]]] = inside[wide[of]] >> 8
    place = place + step * (1 + wide[of])
    data[place] = times & 255
    for byte in (1, 2, 3):
        data[(place + byte * step)[big[of]]] = times[big[of]] >> 8 * byte & 255
    return heads, first_block, data


def unpack_block(head: np.void, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and frequencies of one block."""
    count, at = int(head["count"]), int(head["at"])
    planes = data[at : at + count * (2 + int(head["last"] - head["first"] > 255) + 3 * int(head["most"] > 255))].reshape(-1, count).astype(np.int64)
    wide = head["last"] - head["first"] > 255
    doc = planes[0] + (planes[1] << 8 if wide else 0) + head["first"]
    return doc, sum(plane << 8 * i for i, plane in enumerate(planes[1 + wide :]))


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _shard(number: int, docs: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for the documents of a shard and one for each of its terms."""
    docs.sort(key=lambda x: (x[0] is None, x[0]))
    lengths = np.array([len(found) for _, found in docs], np.int64)
    numbers = _Numbers()
    codes = np.fromiter((numbers[word] for _, found in docs for word in found), np.int64, lengths.sum())
    pairs, times = np.unique(codes * len(docs) + np.repeat(np.arange(len(docs)), lengths), return_counts=True)
    term, doc = np.divmod(pairs, len(docs))
    start = np.flatnonzero(np.diff(term, prepend=-1))
    yield pa.RecordBatch.from_pylist([{"shard": number, "docs": int((lengths > 0).sum()), "ids": [i for i, _ in docs], "lengths": lengths.tolist()}], schema)
    if not len(start):
        return
    heads, first_block, data = pack_blocks(doc, times, start, lengths)
    data_at = heads["at"][first_block]
    heads["at"] -= np.repeat(data_at, np.diff(np.append(first_block, len(heads)))).astype(np.int32)

    def cut(raw: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(raw.tobytes())])

    words = pa.array(list(numbers), pa.binary()).cast(pa.string())
    nothing = pa.nulls(len(start))
    columns = {
        "shard": pa.array(np.full(len(start), number)),
        "term": words,
        "docs": pa.array(np.diff(np.append(start, len(doc)))),
        "heads": cut(heads, np.append(first_block, len(heads)) * _HEAD.itemsize),
        "data": cut(data, np.append(data_at, len(data))),
    }
    yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else nothing.cast(f.type) for f in schema], schema=schema)


def term_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The postings of all terms of all documents, in shards that can be searched on their own.

    A row holds the list of one ``term`` in one ``shard``; the row without a term holds
    the shard's documents, those without any term too. Write the result before it is
    searched. Null texts have no terms; other columns are not read.
    """
    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = thin.schema["id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, total, schema = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            schema = pa.schema([
                ("shard", pa.int64()), ("term", pa.string()), ("docs", pa.int64()), ("heads", pa.binary()),
                ("data", pa.binary()), ("ids", pa.list_(batch.schema.field("id").type)), ("lengths", pa.list_(pa.int64())),
            ])
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                waiting.append((doc, terms(text.as_py())))
                total += len(waiting[-1][1])
                if total >= SHARD_TERMS or len(waiting) == SHARD_DOCS:
                    yield from _shard(number, waiting, schema)
                    number, waiting, total = number + 1, [], 0
        if waiting:
            yield from _shard(number, waiting, schema)

    return thin.mapInArrow(build, f"shard long, term string, docs long, heads binary, data binary, ids array<{id_type}>, lengths array<long>")


def _share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's frequency in a document adds to the score, for a weight of one."""
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


class _List:
    """One term's postings in a shard; blocks are unpacked when they are first needed."""

    def __init__(self, heads: bytes, data: bytes, norms: np.ndarray, norm_of):
        self.heads, self.data, self.norms, self.known = np.frombuffer(heads, _HEAD), np.frombuffer(data, np.uint8), norms, {}
        self.bounds = _share(self.heads["most"].astype(np.int64), norm_of(self.heads["shortest"].astype(np.int64)))

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.known:
            doc, times = unpack_block(self.heads[number], self.data)
            self.known[number] = doc, _share(times, self.norms[doc])
        return self.known[number]


def best_documents(lists: list[tuple[int, _List]], count: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a shard's ``count`` documents for weighted lists, and their scores; ties go to the lower number."""
    lists = sorted(lists, key=lambda x: -x[0] * int(x[1].bounds.max()))
    tops = np.array([weight * int(found.bounds.max()) for weight, found in lists], np.int64)
    rest = np.append(np.cumsum(tops[::-1])[::-1], 0)
    score, least, at = np.zeros(count, np.int64), 1, 0

    def kth(values: np.ndarray) -> int:
        return max(least, int(np.partition(values, -k)[-k])) if len(values) >= k else least

    # Essential lists: a document that stands only in these or later ones may still be among the best.
    while at < len(lists) and rest[at] >= least:
        weight, found = lists[at]
        for number in range(len(found.heads)):
            doc, share = found.block(number)
            score[doc] += weight * share
        at += 1
        least = kth(score)
    doc = np.flatnonzero((score > 0) & (score + rest[at] >= least))
    for left, (weight, found) in enumerate(lists[at:], at + 1):
        block = np.minimum(np.searchsorted(found.heads["last"], doc), len(found.heads) - 1)
        inside = (found.heads["first"][block] <= doc) & (doc <= found.heads["last"][block])
        keep = score[doc] + np.where(inside, weight * found.bounds[block], 0) + rest[left] >= least
        doc, block, inside = doc[keep], block[keep], inside[keep]
        for number in np.unique(block[inside]).tolist():
            there, share = found.block(number)
            sought = doc[inside & (block == number)]
            place = np.minimum(np.searchsorted(there, sought), len(there) - 1)
            hit = there[place] == sought
            score[sought[hit]] += weight * share[place[hit]]
        least = kth(score[doc])
    doc = doc[score[doc] >= least]
    doc = doc[np.lexsort((doc, -score[doc]))][:k]
    return doc, score[doc]


def _search(docs_with_terms: int, all_terms: int, k: int):
    def norm_of(length: np.ndarray) -> np.ndarray:
        return 50 + 50 * length * docs_with_terms // all_terms

    def search(postings: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query": [], "id": [], "score": []}
        for row in range(len(asked) if len(postings) else 0):
            ids = asked["ids"][row].values
            norms = norm_of(asked["lengths"][row].values.to_numpy())
            columns = (postings[name].to_pylist() for name in ("term", "heads", "data"))
            lists = {term: _List(heads, data, norms, norm_of) for term, heads, data in zip(*columns, strict=True)}
            for query in asked["queries"][row].as_py():
                mine = [(t["weight"], lists[t["term"]]) for t in query["terms"] if t["term"] in lists and t["weight"] > 0]
                if mine:
                    doc, score = best_documents(mine, len(norms), k)
                    found["query"] += [query["query"]] * len(doc)
                    found["id"] += ids.take(pa.array(doc)).to_pylist()
                    found["score"] += score.tolist()
        query, doc = (field.type for field in (asked.schema.field("queries").type.value_type.field("query"), asked.schema.field("ids").type.value_field))
        return pa.table({"query": pa.array(found["query"], query), "id": pa.array(found["id"], doc), "score": pa.array(found["score"], pa.int64())})

    return search


def _query_terms(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))


def search(index: DataFrame, queries: DataFrame, k: int, query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query_col``, ``rank``, ``doc_id`` and ``score``.

    With N documents that have terms, L terms in all of them, and df documents that
    hold a term, its weight is floor(1000 ln((2N+2) / (2df+1))). It counts
    10^9 tf div (1000 tf + 20 m) times, where tf is its frequency in the document and
    m = 50 + 50 n N div L for a document of n terms. Equal scores are ranked by
    ascending document id, rows without an id last.

    Rows of ``queries`` with the same id are one query; a query without terms, or
    whose terms stand nowhere, gives no rows. ``index`` is a written ``term_index``.
    Queries are dealt to groups, and each shard answers a group in one task.
    """
    whole = index.where("term IS NULL")
    totals = whole.agg(F.sum("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    docs_with_terms, all_terms = totals[0] or 0, totals[1] or 0
    groups = max(1, -(-queries.count() // TOGETHER))
    asked = queries.select(F.col(query_col).alias("query"), F.explode(_query_terms(F.col(text_col))).alias("term")).distinct()
    asked = written(asked.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups))), "query-terms")
    postings = written(index.join(asked.select("term").distinct(), "term").select("shard", "term", "docs", "heads", "data"), "query-postings")
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs_with_terms + 2) / (2 * F.sum("docs") + 1)))
    weights = postings.groupBy("term").agg(weight.alias("weight"))
    each = asked.join(weights, "term").groupBy("group", "query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    grouped = each.groupBy("group").agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    shards = whole.select("shard", "ids", "lengths", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    left = postings.join(asked.select("group", "term").distinct(), "term").groupBy("group", "shard")
    right = shards.join(grouped, "group").groupBy("group", "shard")
    kinds = tuple(field.simpleString() for field in (asked.schema["query"].dataType, index.schema["ids"].dataType.elementType))
    found = left.cogroup(right).applyInArrow(_search(docs_with_terms, all_terms, k), f"query {kinds[0]}, id {kinds[1]}, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias("doc_id"), "score")
