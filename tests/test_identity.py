"""Customers registered twice, against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from ledgerlake.operators.identity import pairs_to_compare, same_person_customers
from ledgerlake.sources.lake import Lake

COLUMNS = "customer_id string, full_name string, date_of_birth string, phone string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def all_pairs(rows: list[tuple]) -> list[tuple]:
    people: dict[str, tuple[set, set, set]] = {}
    for customer, name, born, phone in rows:
        names, births, phones = people.setdefault(customer, (set(), set(), set()))
        names |= {name.strip(" ").lower()} if name is not None else set()
        births |= {born} - {None}
        phones |= {phone} if phone and len(phone) >= 7 else set()
    found = []
    for a, b in combinations(sorted(people), 2):
        (names, births, phones), (others, other_births, other_phones) = people[a], people[b]
        distances = [(edits(x, y), max(len(x), len(y))) for x in names for y in others]
        shared = bool(births & other_births), bool(phones & other_phones)
        if any(shared) and any(5 * d <= size for d, size in distances):
            found.append((a, b, min(distances)[0], *map(int, shared)))
    return found


def test_pairs_equal_those_of_a_comparison_of_all(spark):
    pick = random.Random(11)

    def changed(name: str, times: int) -> str:
        for _ in range(times):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "a", "é", "李"]) + name[at + pick.randrange(2) :]
        return name

    # Made-up names of 1 to 90 characters, each in several versions up to and beyond the limit.
    rows = []
    for size in [1, 2, 4, 5, 6, 9, 10, 11, 14, 15, 19, 20, 24, 25, 31, 44, 59, 60, 61, 62, 75, 90]:
        name = "".join(pick.choice("abn oé") for _ in range(size))
        for _ in range(12):
            version = changed(name, pick.randrange(size // 5 + 3))
            rows.append((f"C{len(rows):03}", version, pick.choice(["1990-01-01", "1990-01-01", "1985-02-03", None]), f"555000{pick.randrange(60)}"))
    rows += [("X1", " Zoë Ångström", "1", None), ("X2", "ZOË ÅNGSTRÖM ", "1", None), ("X3", "zoe angstrom", "1", None), ("X4", None, "1", None)]
    rows += [("Y1", "Ann Other", None, "12345"), ("Y2", "Ann Other", None, "12345"), ("Y3", "", "2", None), ("Y4", " ", "2", None)]
    # Two names of one customer, values spread over several rows, and a repeated row.
    rows += [("Z1", "Maria Lopez", None, None), ("Z1", "Maria Garcia", "3", None), ("Z2", "Maria Garcla", "3", None), ("Z2", "Maria Garcla", "3", None)]
    expected = all_pairs(rows)
    found = [tuple(r) for r in same_person_customers(spark.createDataFrame(rows, COLUMNS), Lake.fresh(spark, "people")).collect()]
    assert len(expected) > 200 and sorted(found) == sorted(expected)
    assert {("X1", "X2", 0, 1, 0), ("Y3", "Y4", 0, 1, 0), ("Z1", "Z2", 1, 1, 0)} <= set(found)


def test_no_records_give_no_pairs(spark):
    assert same_person_customers(spark.createDataFrame([], COLUMNS), Lake.fresh(spark, "people")).count() == 0


def test_pieces_of_names_are_not_broadcast(spark):
    people = spark.createDataFrame([("A", ["ann other"], ["1"], []), ("B", ["ann othr"], ["1"], [])],
                                   "customer_id string, names array<string>, births array<string>, phones array<string>")
    lake = Lake.fresh(spark, "people")
    lake.replace(people, "people")
    pairs = pairs_to_compare(lake.read("people"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in pairs.collect()] == [("A", "B")]
