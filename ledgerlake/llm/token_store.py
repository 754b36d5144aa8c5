"""Token ids in compressed files that can be searched: one wavelet matrix per shard.

A wavelet matrix keeps a sequence as bit planes, highest bit first; after each
plane the ids are stably parted by that bit. With the ones counted every
``BLOCK_BITS`` bits, any token can be read, counted up to a position, or found by
its n-th occurrence from the planes alone. A shard holds the ids of consecutive
documents and is one row in a Parquet file of its own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import bounded_broadcast

BLOCK_BITS = 512
#: Tokens after which a shard is closed; a shard ends with a whole document.
SHARD_TOKENS = 1 << 22
#: Words that the tokenizers library gets at once.
SLICE_PARTS = 1 << 12
#: Bytes of words and ids that a worker remembers, or those of the last texts if they have more.
REMEMBERED = 32 << 20
#: Bytes of texts whose words are encoded together: bounds a worker's memory.
TOGETHER = 24 << 20

#: Bytes that are or may begin white space, by the length of the character in UTF-8; 0 for all others.
_WHITE = np.zeros(256, np.uint8)
_WHITE[:33], _WHITE[0xC2], _WHITE[0xE1:0xE4] = 1, 2, 3
#: ASCII letters.
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


class WaveletMatrix:
    """A sequence of ids below ``2 ** levels`` in bit planes with rank and select."""

    def __init__(self, length: int, levels: int, zeros: list[int], planes: bytes, ranks: bytes):
        self.length, self.levels, self.zeros = length, levels, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(levels, -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(levels, -1)

    @classmethod
    def of(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        length = len(ids)
        width = (length // BLOCK_BITS + 1) * BLOCK_BITS // 8
        planes, zeros = np.zeros((levels, width), np.uint8), []
        for level in range(levels):
            bits = (ids >> (levels - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bits]])
        ones = np.bitwise_count(planes).reshape(levels, -1, BLOCK_BITS // 8).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros_like(ones)
        np.cumsum(ones[:, :-1], axis=1, out=ranks[:, 1:])
        return cls(length, levels, zeros, planes.tobytes(), ranks.astype("<u4").tobytes())

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        bits = np.unpackbits(self.planes[level, block * BLOCK_BITS // 8 : end // 8 + 1])
        return int(self.ranks[level, block]) + int(bits[: end - block * BLOCK_BITS].sum())

    def _down(self, level: int, at: int, bit: int) -> int:
        ones = self._ones(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def token(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for level in range(self.levels):
            bit = self.planes[level, position // 8] >> (7 - position % 8) & 1
            found = found << 1 | int(bit)
            position = self._down(level, position, bit)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low = 0
        for level in range(self.levels):
            bit = token >> (self.levels - 1 - level) & 1
            low, end = self._down(level, low, bit), self._down(level, end, bit)
        return low, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end``, or in all."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low if token >> self.levels == 0 else 0

    def find(self, token: int, nth: int) -> int:
        """The position of the ``nth`` occurrence of an id, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        at = self._range(token, self.length)[0] + nth
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            before = self.ranks[level].astype(np.int64)
            if not bit:
                before = np.arange(len(before)) * BLOCK_BITS - before
            block = int(np.searchsorted(before, wanted, side="right")) - 1
            start = block * BLOCK_BITS // 8
            bits = np.unpackbits(self.planes[level, start : start + BLOCK_BITS // 8])
            at = block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[wanted - before[block]])
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane from the lowest bit."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in reversed(range(self.levels)):
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[: self.zeros[level]]
            above[bits] = ids[self.zeros[level] :] | kind(1 << (self.levels - 1 - level))
            ids = above
        return ids


class WordEncoder:
    """Encodes arrays of different words with the tokenizers library and remembers their ids."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Byte-level tokens have one character for each byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, words: pa.Array, whole: list[str]) -> pa.Array:
        """The ids of each word as bytes; ``whole`` lists those that are texts with an added token."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        # Words like " word" stay apart when joined; the others are encoded alone.
        size = pc.binary_length(new).to_numpy()
        apart = (size > 1) & (size - pc.binary_length(pc.utf8_trim_whitespace(new)).to_numpy() == 1)
        apart &= pc.starts_with(new, " ").to_numpy(zero_copy_only=False)
        apart &= ~pc.is_in(new, value_set=pa.array(whole, pa.large_string())).to_numpy(zero_copy_only=False)
        joined, alone = new.filter(pa.array(apart)), new.filter(pa.array(~apart))
        known = pa.concat_arrays([self.words, joined, alone])
        ids = pa.concat_arrays([self.ids, self._joined(joined), self._alone(alone)])
        order = np.empty(len(new), np.int32)
        order[np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])] = np.arange(len(self.words), len(known))
        found = ids.take(pc.replace_with_mask(place, place.is_null(), pa.array(order)))
        # When the memory is full, it starts again with the words just seen.
        self.words, self.ids = (known, ids) if known.nbytes + ids.nbytes <= REMEMBERED else (words, found)
        return found

    def _joined(self, words: pa.Array) -> pa.Array:
        """The ids of words that stay apart, cut by the bytes that the tokens stand for."""
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        slices = ["".join(words[first : first + SLICE_PARTS].to_pylist()) for first in range(0, len(words), SLICE_PARTS)]
        encoded = self.tokenizer.encode_batch_fast(slices, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in encoded)])
        cuts = 4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(np.append(0, cuts)), pa.py_buffer(ids)])

    def _alone(self, words: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.large_binary())


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """A worker's encoder, kept with its words from task to task."""
    return WordEncoder(tokenizer_json)


def _cuts(data: np.ndarray, after_letters: bool) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which a byte-level tokenizer always cuts.

    These are single spaces between two characters that are no white space and, with
    ``after_letters``, each ASCII character but a letter that follows an ASCII letter.
    """
    white = np.concatenate([np.ones(3, np.uint8), _WHITE[data], np.ones(1, np.uint8)])
    cuts = (data == 32) & (white[4:] == 0) & (white[2:-2] != 1) & (white[1:-3] != 2) & (white[:-4] != 3)
    if after_letters:
        cuts[1:] |= _LETTER[data[:-1]] & ~_LETTER[data[1:]] & (data[1:] < 128)
    return cuts


def encoded_texts(
    texts: pa.Array, encode: Callable[[pa.Array, list[str]], pa.Array], end: bytes, added: Iterable[str] = (), after_letters: bool = False
) -> list[np.ndarray]:
    """The ids of each text, followed by ``end``; ``encode`` gets every different word of all texts once.

    Texts that hold a string of ``added`` stay whole, and ``encode`` gets a list of them
    too. ``after_letters`` says that the tokenizer cuts wherever an ASCII letter is followed
    by an ASCII character that is none.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    cuts = np.append(_cuts(data, after_letters), True)
    cuts[bounds[1:] - 1] = False
    whole = []
    for token in added:
        for text in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist():
            cuts[bounds[text] : bounds[text + 1]] = False
            whole.append(texts[text].as_py().decode())
    cuts[bounds] = True
    starts = np.flatnonzero(cuts)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
    different = words.dictionary.cast(pa.large_string())
    last = np.searchsorted(starts, bounds[1:])
    order = np.insert(words.indices.to_numpy(), last, len(different))
    found = pa.concat_arrays([encode(different, whole), pa.array([end], pa.large_binary())]).take(pa.array(order))
    ends = np.frombuffer(found.buffers()[1], np.int64)[last + np.arange(1, len(last) + 1)] // 4
    return np.split(np.frombuffer(found.buffers()[2], "<u4", ends[-1]), ends[:-1])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TOGETHER`` bytes."""
    waiting, size = [], 0
    for batch in batches:
        rows = max(1, len(batch) * TOGETHER // max(1, batch.nbytes))
        for first in range(0, len(batch), rows):
            waiting.append(batch.slice(first, rows))
            size += waiting[-1].nbytes
            if size >= TOGETHER:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _shard(number: int, docs: list, ids: list[np.ndarray], levels: int, kind: pa.DataType) -> pa.RecordBatch:
    sizes = [len(x) for x in ids]
    matrix = WaveletMatrix.of(np.concatenate(ids).astype(np.uint16 if levels <= 16 else np.uint32), levels)
    row = {
        "shard": pa.array([number], pa.int64()),
        "doc_ids": pa.array([docs], pa.list_(kind)),
        "doc_tokens": pa.array([sizes], pa.list_(pa.int64())),
        "tokens": pa.array([matrix.length], pa.int64()),
        "levels": pa.array([levels], pa.int32()),
        "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
        "planes": pa.array([matrix.planes.tobytes()], pa.binary()),
        "ranks": pa.array([matrix.ranks.tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode whole texts with a byte-level tokenizer file and write them to ``path`` in ascending id order.

    ``end_id`` follows each document; null and empty texts have only that. Where a text
    holds the string of an added token it becomes that token, as the tokenizers library
    does by default, but none are put around a text. Rows without an id come first and
    repeated ids keep a row each, in no fixed order. Other columns are not read.
    A document longer than ``shard_tokens`` has a shard of its own. An empty table
    writes an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    parsed = json.loads(tokenizer)
    added = [token["content"] for token in parsed["added_tokens"]]
    levels = max(*parsed["model"]["vocab"].values(), *(token["id"] for token in parsed["added_tokens"]), end_id).bit_length()
    end = np.array([end_id], "<u4").tobytes()
    # The library's own pattern for byte-level texts ends a word after its last letter.
    own_pattern = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    after_letters = own_pattern.items() <= (parsed["pre_tokenizer"] or {}).items()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        docs, ids, total = [], [], 0
        kind = pa.int64()
        for batch in _together(batches):
            kind = batch.schema.field("id").type
            found = encoded_texts(batch.column("text"), _encoder(tokenizer), end, added, after_letters)
            for doc, tokens in zip(batch.column("id").to_pylist(), found, strict=True):
                docs.append(doc)
                ids.append(tokens)
                total += len(tokens)
                if total >= shard_tokens:
                    yield _shard(number, docs, ids, levels, kind)
                    docs, ids, total, number = [], [], 0, number + 1
        if docs:
            yield _shard(number, docs, ids, levels, kind)

    thin = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = thin.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, _store_schema(thin))
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _store_schema(thin: DataFrame) -> str:
    kind = thin.schema["id"].dataType.simpleString()
    return f"shard long, doc_ids array<{kind}>, doc_tokens array<long>, tokens long, levels int, zeros array<long>, planes binary, ranks binary"


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a store, a row each."""
    return spark.read.parquet(path)


def stored_documents(store: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    kind = store.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                matrix = _matrix(one)
                ids, sizes = matrix.ids().astype("<u4"), one.column("doc_tokens").to_pylist()[0]
                ends = np.cumsum(sizes)
                docs = one.column("doc_ids").flatten()
                for first in range(0, len(docs), 1000):
                    last = min(first + 1000, len(docs))
                    cut = [ids[e - n : e].tobytes() for e, n in zip(ends[first:last], sizes[first:last], strict=True)]
                    columns = [
                        docs.slice(first, last - first),
                        pa.array([one.column("shard")[0].as_py()] * (last - first), pa.int64()),
                        pa.array(ends[first:last] - sizes[first:last], pa.int64()),
                        pa.array(sizes[first:last], pa.int64()),
                        pa.array(cut, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "inside", "n_tokens", "ids"])

    docs = store.mapInArrow(decode, f"doc_id {kind}, shard long, inside long, n_tokens long, ids binary")
    # One small row per shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    # Without a broadcast all decoded ids would be shuffled; beyond its row bound they are.
    return docs.join(bounded_broadcast(starts), "shard").select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids")


def _matrix(row: pa.RecordBatch) -> WaveletMatrix:
    of = {name: row.column(name)[0].as_py() for name in ("tokens", "levels", "zeros", "planes", "ranks")}
    return WaveletMatrix(of["tokens"], of["levels"], of["zeros"], of["planes"], of["ranks"])


def token_occurrences(store: DataFrame, token: int, first: Column | int = 0) -> DataFrame:
    """Shard and position inside it of each occurrence of a token, found without rebuilding any document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                matrix, shard = _matrix(batch.slice(row, 1)), batch.column("shard")[row].as_py()
                found = [matrix.find(token, n) for n in range(matrix.count(token))]
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(found), pa.int64()), "position": pa.array(found, pa.int64())})

    return store.where(F.col("shard") >= first).mapInArrow(search, "shard long, position long")
