"""Encode texts word by word with a memory of the words seen.

Byte-level BPE tokenizers cut a text into pre-tokens before they merge bytes, and
always cut before a single space that stands between two other characters. So a
text's ids are the ids of its parts between such cuts, and most parts repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Parts remembered per generation: bounds a worker's memory (about 200 bytes each).
REMEMBERED = 250_000
#: Characters of texts whose new parts are encoded together.
TOGETHER = 1 << 18
#: Longer parts are encoded each time they occur.
LONGEST = 64

_CUT = re.compile(r"(?<=\S) (?=\S)")
_ODD = re.compile(r"\s\s|^ | $")


def parts(text: str) -> list[str]:
    """``text`` cut before each single space between two characters that are no white space."""
    found = _CUT.split(text) if _ODD.search(text) else text.split(" ")
    return found[:1] + [" " + part for part in found[1:]]


class WordMemory:
    """Encodes texts through ``encode``, which maps new parts to their ids as bytes.

    Two generations are kept: when the young one is full it becomes the old one,
    so frequent parts stay known and memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode, self.young, self.old = encode, {}, {}

    def ids(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, one after the other, as ``encode`` writes them."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(parts(text))
            size += len(text)
            if size > TOGETHER:
                found += self._encoded(waiting)
                waiting, size = [], 0
        return found + self._encoded(waiting)

    def forget(self) -> None:
        """Free the memory, so that a worker doesn't hold it while it does other work."""
        self.young, self.old = {}, {}

    def _encoded(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.young) > REMEMBERED:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        missing = set().union(*texts).difference(young)
        known = {part: old[part] for part in missing if part in old}
        young.update(known)
        new = [part for part in missing if part not in known]
        young.update(zip(new, self.encode(new), strict=True))
        found = [b"".join(map(young.__getitem__, cut)) for cut in texts]
        for part in new:
            if len(part) > LONGEST:
                del young[part]
        return found
