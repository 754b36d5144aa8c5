"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is checked, read as a number within its format, and moved to another
number of the same format by a keyed Feistel permutation. Equal values therefore
get equal pseudonyms in all documents, different values different ones, and the
holder of the key can turn them back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Dates are moved within these years.
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

#: Values as they stand in texts; each must also pass the check of its kind.
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+%-])[A-Za-z0-9][\w.+%-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-]))
    |(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))
    |(?P<day>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\4\d{4})(?:(?=T\d\d)|(?![\w/-])))
    |(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))
    |(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d(?:[ .-]?\d){7,14}(?![\w-]))""",
    re.VERBOSE | re.ASCII,
)

#: All values have one of these signs in their first word; the words from there on that may go on a value.
_SIGN, _REGION = re.compile(r"[0-9@]"), re.compile(r"\S*(?: (?=[0-9(])\S*)*")


#: More digits beside a run of them.
_BEFORE, _AFTER = re.compile(r"\d[ -]\Z", re.ASCII), re.compile(r"[ -]\d", re.ASCII)
#: Groups of digits as on cards. Years and numbers of up to three digits, as in tables, don't start one.
_PRINTED = re.compile(r"\d{13,19}|(?:2[2-9]|[3-9]\d)\d\d+(?:[ -]\d{4,})*[ -]\d+", re.ASCII)
#: Digits of a card number, the usual lengths first.
CARD_DIGITS = (16, 15, 19, 18, 17, 14, 13)


def _card_place(text: str, whole: bool = True) -> tuple[int, int] | None:
    """Where a card number stands in a run of digit groups, which may hold a count, a date or a code beside it.

    Any grouping will do if the card is the ``whole`` run.
    """
    groups = [group.span() for group in re.finditer(r"\d+", text)]
    for i, (start, _) in enumerate(groups):
        ends, digits = {}, 0
        for first, end in groups[i:]:
            digits += end - first
            ends[digits] = end
        for end in (ends[n] for n in CARD_DIGITS if n in ends):
            if _PRINTED.fullmatch(text, start, end) and _is_card(text[start:end]):
                return start, end
    return (0, len(text)) if whole and not (" " in text and "-" in text) and _is_card(text) else None


def _places(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what may be a value, looked for only in the words around digits and at-signs."""
    end = 0
    while sign := _SIGN.search(text, end):
        start = sign.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = _REGION.match(text, start).end()
        while match := PATTERN.search(text, start, end):
            kind, (first, start) = match.lastgroup, match.span()
            if kind == "card":
                whole = not (_BEFORE.search(text, max(0, first - 2), first) or _AFTER.match(text, start))
                place = _card_place(match[0], whole)
                if place is None:
                    # Another value may stand after the first number.
                    start = text.find(" ", first, start) + 1 or start
                    continue
                first, start = first + place[0], first + place[1]
            yield kind, first, start


class Feistel:
    """A keyed permutation of the numbers from 0 to ``size - 1``, its own for each ``kind``."""

    def __init__(self, key: bytes, kind: str, size: int):
        self.size, self.side = size, isqrt(max(size - 1, 0)) + 1
        self.key = blake2b(f"{kind}:{size}".encode(), key=key[:64], digest_size=32).digest()

    def _mix(self, turn: int, half: int) -> int:
        return int.from_bytes(blake2b(b"%d:%d" % (turn, half), key=self.key, digest_size=24).digest(), "big") % self.side

    def move(self, value: int) -> int:
        """The pseudonym of a number. Results outside the range are permuted again until one lies inside."""
        while True:
            left, right = divmod(value, self.side)
            for turn in range(ROUNDS):
                left, right = right, (left + self._mix(turn, right)) % self.side
            value = left * self.side + right
            if value < self.size:
                return value

    def restore(self, value: int) -> int:
        """The number that has this pseudonym."""
        while True:
            left, right = divmod(value, self.side)
            for turn in reversed(range(ROUNDS)):
                left, right = (right - self._mix(turn, left)) % self.side, left
            value = left * self.side + right
            if value < self.size:
                return value


Permute = Callable[[str, int, int], int]


def _letters(text: str, kind: str, permute: Permute, least: dict[int, int] | None = None) -> str:
    """Permute the digits and ASCII letters of ``text`` in their places; ``least`` has the lowest digit allowed at some."""
    size, value, alphabets = 1, 0, []
    for at, sign in enumerate(text):
        low = str((least or {}).get(at, 0))
        start, radix = next(((s, n) for s, n, last in ((low, 10 - int(low), "9"), ("a", 26, "z"), ("A", 26, "Z")) if s <= sign <= last), ("", 0))
        alphabets.append((start, radix))
        if radix:
            size, value = size * radix, value * radix + ord(sign) - ord(start)
    value, out = permute(kind, size, value), []
    for sign, (start, radix) in zip(reversed(text), reversed(alphabets), strict=True):
        if radix:
            value, digit = divmod(value, radix)
            sign = chr(ord(start) + digit)
        out.append(sign)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The checksum of a card number: 0 if its last digit is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _email(text: str, permute: Permute) -> str:
    name, _, host = text.partition("@")
    return f"{_letters(name, 'email', permute)}@{host}"


def _ip(text: str, permute: Permute) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    return ".".join(map(str, permute("ip", 1 << 32, int.from_bytes(bytes(parts), "big")).to_bytes(4, "big")))


def _day(text: str, permute: Permute) -> str | None:
    """ISO dates, and dates with points or slashes: day first, or month first if only that is a date.

    Month-first dates move among days after the 12th, so they are still read month first.
    """
    mark = text[2] if text[2] in "./" else "-"
    orders = ["%Y-%m-%d"] if mark == "-" else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]
    for order in orders:
        fields = dict(zip(re.findall(r"%(\w)", order), map(int, text.split(mark)), strict=True))
        try:
            day = date(fields["Y"], fields["m"], fields["d"])
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        days = (LAST_DAY - FIRST_DAY).days + 1
        moved = FIRST_DAY + timedelta(permute("day", days, (day - FIRST_DAY).days))
        while order == orders[-1] != orders[0] and moved.day <= 12:
            moved = FIRST_DAY + timedelta(permute("day", days, (moved - FIRST_DAY).days))
        return mark.join({"Y": f"{moved.year:04}", "m": f"{moved.month:02}", "d": f"{moved.day:02}"}[x] for x in fields)
    return None


def _ssn(text: str, permute: Permute) -> str | None:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute("ssn", 898 * 99 * 9999, value), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return not _luhn(digits) and len(set(digits)) > 1


def _card(text: str, permute: Permute) -> str:
    """Card numbers with a right check digit; the first digit, which names the network, stays.

    They move among numbers that are found in the same place, so that they can be turned back.
    """
    digits = re.sub(r"\D", "", text)
    year = digits[:2] in ("20", "21")
    while True:
        body = digits[0] + _letters(digits[1:-1], "card", permute)
        digits = body + str(-_luhn(body + "0") % 10)
        signs = iter(digits)
        new = "".join(next(signs) if sign.isdigit() else sign for sign in text)
        if (digits[:2] in ("20", "21")) == year and _card_place(new) == (0, len(new)):
            return new


def _phone(text: str, permute: Permute) -> str | None:
    """Phone numbers of 7 to 15 digits; a country code stays, and so do leading digits of 2 and more in +1 numbers."""
    code = re.match(r"\+1(?=\D)|\+\d{1,3}(?=[ .(-])|\+\d\d|", text)[0]
    rest = text[len(code) :]
    places = [i for i, sign in enumerate(rest) if sign.isdigit()]
    if not 7 <= len(places) + len(code) - bool(code) <= 15:
        return None
    north = len(places) == 10 and code in ("+1", "") and rest[places[0]] >= "2" and rest[places[3]] >= "2"
    return code + _letters(rest, "phone", permute, {places[0]: 2, places[3]: 2} if north else None)


KINDS = {"email": _email, "ip": _ip, "day": _day, "ssn": _ssn, "card": _card, "phone": _phone}


def pseudonymise(text: str, key: bytes, restore: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with each personal value replaced, and their kinds, starts and ends in the new text."""

    def permute(kind: str, size: int, value: int) -> int:
        feistel = Feistel(key, kind, size)
        return feistel.restore(value) if restore else feistel.move(value)

    out, found, at, length = [], [], 0, 0
    for kind, start, end in _places(text):
        new = KINDS[kind](text[start:end], permute)
        if new is None:
            continue
        length += start - at
        out += [text[at:start], new]
        found.append((kind, length, length + len(new)))
        at, length = end, length + len(new)
    return ("".join([*out, text[at:]]), found) if found else (text, found)


def pseudonymised(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str = "pseudonyms", restore: bool = False) -> DataFrame:
    """``docs`` with the personal values in each whole text replaced by pseudonyms of the same format.

    ``found_col`` lists kind, start and end of each pseudonym in the new text; a
    column of that name is replaced. Null texts stay null and have an empty list,
    as have texts without personal values, which stay as they are. Numbers that
    fail the check of their kind stay too. ``restore=True`` turns pseudonyms back.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            done = [(None, []) if text is None else pseudonymise(text, key, restore) for text in batch.column(at).to_pylist()]
            columns = [batch.column(i) for i in range(batch.num_columns)]
            columns[at] = pa.array([text for text, _ in done], pa.string())
            found = pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in found] for _, found in done], kind)
            yield pa.RecordBatch.from_arrays([*columns, found], [*batch.schema.names, found_col])

    rest = docs.drop(found_col)
    schema = rest.withColumn(found_col, F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")).schema
    return rest.mapInArrow(replace, schema)
