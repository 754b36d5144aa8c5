"""Document fingerprints as Merkle trees over sections, paragraphs and runs of words.

Equal texts have equal roots. For two different texts the trees are compared from
the top: equal branches are left at once, and the branches that differ say where
the texts were edited and how much they still share.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or white space at the end of a paragraph.
_WORD = re.compile(r"\s*\S+|\s+")
#: One word in so many ends a leaf.
LEAF_WORDS = 8
#: Hexadecimal digits of a leaf in a fingerprint.
LEAF_DIGITS = 8


def leaves(line: str) -> list[bytes]:
    """A paragraph cut into leaves of about ``LEAF_WORDS`` words.

    A leaf ends with a word whose own checksum says so, so an inserted word moves no border after it.
    """
    found, leaf = [], b""
    for word in _WORD.findall(line):
        part = word.encode("utf-8", "surrogatepass")
        leaf += part
        if crc32(part.lstrip()) % LEAF_WORDS == 0:
            found.append(leaf)
            leaf = b""
    return [*found, leaf] if leaf else found


def fingerprint(text: str | None) -> str:
    """``root:leaves``: the root's hash, and the leaves' hashes with ``.`` between paragraphs and ``/`` between sections.

    A paragraph is a line. A section ends with an empty paragraph, or with one
    whose own hash is divisible by 8, so that an edit moves no later border.
    Null counts as the empty text, which has a root and no leaves.
    """
    sections, branches, section, branch = [], [], [], blake2b(digest_size=16)
    for line in (text or "").splitlines(keepends=True):
        paragraph, digits = blake2b(digest_size=16), []
        for leaf in leaves(line):
            digest = blake2b(leaf, digest_size=16).digest()
            paragraph.update(digest)
            digits.append(digest.hex()[:LEAF_DIGITS])
        section.append("".join(digits))
        digest = paragraph.digest()
        branch.update(digest)
        if digest[0] % 8 == 0 or not line.strip():
            sections.append(".".join(section))
            branches.append(branch.digest())
            section, branch = [], blake2b(digest_size=16)
    if section:
        sections.append(".".join(section))
        branches.append(branch.digest())
    root = blake2b(b"".join(branches), digest_size=16).hexdigest()
    return f"{root}:{'/'.join(sections)}"


def _leaves(branch: str) -> list[str]:
    return [part[i : i + LEAF_DIGITS] for part in branch.split(".") for i in range(0, len(part), LEAF_DIGITS)]


def _open_branches(a: str, b: str) -> tuple[Counter, Counter, list[str], list[str]]:
    """Sections of both trees by number of occurrences, and those without an equal in the other tree."""
    one, two = (Counter(x.partition(":")[2].split("/")) for x in (a, b))
    return one, two, list((one - two).elements()), list((two - one).elements())


def likeness(a: str, b: str) -> float:
    """The share of leaves that two fingerprints have in common: 1 for equal roots, 0 without a common leaf."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    one, two, left, right = _open_branches(a, b)
    rest, other = (Counter(leaf for branch in x for leaf in _leaves(branch)) for x in (left, right))
    shared = sum(len(_leaves(branch)) * n for branch, n in (one & two).items())
    total = 2 * shared + rest.total() + other.total()
    return 2 * (shared + (rest & other).total()) / total if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``a`` that ``b`` doesn't have; equal sections aren't opened."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    _, _, left, right = _open_branches(a, b)
    closed, there = Counter(left), Counter(p for branch in right for p in branch.split("."))
    found, at = [], 0
    for branch in a.partition(":")[2].split("/"):
        paragraphs = branch.split(".")
        if closed[branch] > 0:
            closed[branch] -= 1
            for i, paragraph in enumerate(paragraphs):
                if there[paragraph] > 0:
                    there[paragraph] -= 1
                else:
                    found.append(at + i)
        at += len(paragraphs)
    return found


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; all other columns and rows stay. A column ``name`` is replaced."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return docs.withColumn(name, fingerprints(F.col(text_col)))


def with_likeness(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``docs`` with the likeness of two fingerprint columns, null where one of them is null."""

    @F.pandas_udf("double")
    def compare(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(one, two, strict=True)], dtype="float64")

    return docs.withColumn(name, compare(F.col(a), F.col(b)))
