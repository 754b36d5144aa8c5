"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

Each byte becomes one character, each vocabulary entry a piece with its negative
rank as score, and the text is left as it is. Sentencepiece then merges the pair
with the lowest rank first, as byte-level BPE does. Pre-tokens are encoded one by
one, and ids are decoded by looking up their bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import unused_name
from ledgerlake.llm.words import WordMemory

#: Cuts a text into pre-tokens: contractions, words, numbers and signs with a space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows that are encoded or decoded at once: bounds a worker's memory for their texts and ids.
ROWS = 512

#: Byte b is written as the character FIRST + b: letters, none of them white space or special to sentencepiece.
FIRST = 0x100


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 bytes and rank on each line) in rank order."""
    with open(path, "rb") as file:
        entries = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    if sorted(entries) != list(range(len(entries))):
        raise ValueError("ranks must be 0, 1, 2, ... without gaps")
    missing = {bytes([b]) for b in range(256)} - set(entries.values())
    if missing:
        raise ValueError(f"{len(missing)} single bytes have no rank")
    return [entries[rank] for rank in range(len(entries))]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS))


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: integers as varints, floats as 32 bits, bytes with their length."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``entries``.

    The unknown piece that sentencepiece asks for comes last; no text reaches it.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, "".join(chr(FIRST + b) for b in entry).encode()) + _field(2, float(-rank)) + _field(3, normal))
        for rank, entry in enumerate(entries)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(entries))
    # No Unicode normalisation, no space put before the text, no white space removed or replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


@lru_cache(maxsize=1)
def _word_memory(model: bytes, pattern: str) -> WordMemory:
    import regex
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern)
    letters = {b: chr(FIRST + b) for b in range(256)}

    def encode(parts: list[str]) -> list[bytes]:
        cuts = [split.findall(part) for part in parts]
        tokens = [t.encode("utf-8", "surrogatepass").decode("latin-1").translate(letters) for cut in cuts for t in cut]
        ids = iter(processor.encode(tokens, num_threads=1) if tokens else [])
        return [array("i", chain.from_iterable(islice(ids, len(cut)))).tobytes() for cut in cuts]

    return WordMemory(encode)


def _decoded(ids: list[int], entries: list[bytes]) -> bytes:
    return b"".join(map(entries.__getitem__, ids))


def encode_texts(
    docs: DataFrame,
    entries: list[bytes],
    text_col: str = "text",
    ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the token ids of each whole text as an integer array; null and empty texts have none.

    With ``decoded_col`` the ids are decoded in the same pass, to check or to replace
    the text. Special tokens' strings are ordinary text. Columns named ``ids_col`` or
    ``decoded_col`` are replaced; all others pass unchanged, and rows are neither
    dropped nor merged. ``pattern`` must cut before a single space between two other
    characters, as the default does.
    """
    model = sentencepiece_model(entries)
    rest = docs.drop(ids_col, *[decoded_col] * bool(decoded_col))
    source = unused_name(docs, "text_to_encode")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_memory(model, pattern)
        for batch in _small(batches):
            texts = batch.column(batch.schema.get_field_index(source)).to_pylist()
            ids = memory.ids(text or "" for text in texts)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name != source} | {ids_col: found}
            if decoded_col:
                columns[decoded_col] = pa.array([_decoded(np.frombuffer(x, "<i4").tolist(), entries) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        memory.forget()

    added = {ids_col: F.lit(None).cast("array<int>")} | ({decoded_col: F.lit(None).cast("binary")} if decoded_col else {})
    return docs.withColumn(source, F.col(text_col)).select(*rest.columns, source).mapInArrow(encode, rest.withColumns(added).schema)


def decode_ids(docs: DataFrame, entries: list[bytes], ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each array of token ids stands for; a null array gives no bytes.

    A column named ``bytes_col`` is replaced; all others pass unchanged.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            arrays = batch.column(batch.schema.get_field_index(source))
            found = pa.array([_decoded(ids.values.to_pylist(), entries) if ids.is_valid else b"" for ids in arrays], pa.binary())
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name != source} | {bytes_col: found}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rest = docs.drop(bytes_col)
    source = unused_name(docs, "ids_to_decode")
    schema = rest.withColumn(bytes_col, F.lit(None).cast("binary")).schema
    return docs.withColumn(source, F.col(ids_col)).select(*rest.columns, source).mapInArrow(decode, schema)
