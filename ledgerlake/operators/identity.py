"""Customers who are probably one person registered under two ids.

Two customers are compared only if they share a birth date or a phone number and, beside it,
a piece of their names. A name that is near another after at most k edits keeps one of k + 1
pieces whole, nearly in place; so no near pair is missed, and a birth date that very many
customers share does not set all of them against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.lake import Lake

#: Shorter phone numbers are fragments and say nothing about a person.
SHORTEST_PHONE = 7
#: One edit is allowed for this many characters of the longer name.
CHARACTERS_PER_EDIT = 5
#: Names longer than this are rare and are compared by the shared value alone: cutting them up costs more than it saves.
LONGEST_CUT_NAME = 60


def _edits(length: str) -> str:
    return f"({length} div {CHARACTERS_PER_EDIT})"


def _piece_start(piece: str, length: str) -> str:
    return f"({piece} * {length} div ({_edits(length)} + 1))"


#: The pieces of a name that may be the longer of a pair.
PIECES = f"""
    if(size > {LONGEST_CUT_NAME}, array(struct(0L AS length, 0L AS piece, '' AS text)),
       transform(sequence(0, {_edits('size')}), i -> struct(
           size AS length, i AS piece,
           substring(name, {_piece_start('i', 'size')} + 1, {_piece_start('(i + 1)', 'size')} - {_piece_start('i', 'size')}) AS text)))
"""

#: The texts by which a name meets the pieces of each longer or equal name that it can be near to.
#: Before piece i of k + 1 lie at most i edits and after it at most k - i, which bounds how far it can have moved.
PROBES = f"""
    array_distinct(flatten(transform(
        filter(sequence(size, size + size div {CHARACTERS_PER_EDIT - 1} + 1), n -> n - {_edits('n')} <= size),
        n -> if(n > {LONGEST_CUT_NAME}, array(struct(0L AS length, 0L AS piece, '' AS text)),
            flatten(transform(sequence(0, {_edits('n')}), i -> transform(
                filter(sequence(-i, i), moved -> abs(moved + n - size) <= {_edits('n')} - i
                    AND {_piece_start('i', 'n')} + moved >= 0 AND {_piece_start('(i + 1)', 'n')} + moved <= size),
                moved -> struct(
                    n AS length, i AS piece,
                    substring(name, {_piece_start('i', 'n')} + moved + 1, {_piece_start('(i + 1)', 'n')} - {_piece_start('i', 'n')}) AS text))))))))
"""


def _people(records: DataFrame) -> DataFrame:
    """One row per customer with all names, birth dates and phones of their records."""
    phone = F.when(F.length("phone") >= SHORTEST_PHONE, F.col("phone"))
    return records.groupBy("customer_id").agg(
        F.collect_set(F.lower(F.trim("full_name"))).alias("names"),
        F.collect_set("date_of_birth").alias("births"),
        F.collect_set(phone).alias("phones"),
    )


def pairs_to_compare(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of customers who share a birth date or phone and, beside it, a piece of their names."""
    shared = F.expr("concat(transform(births, x -> struct('born' AS kind, x AS value)), transform(phones, x -> struct('phone' AS kind, x AS value)))")
    named = people.select("customer_id", F.explode("names").alias("name"), shared.alias("shared")).withColumn("size", F.length("name").cast("long"))
    cut = named.select("customer_id", F.explode("shared").alias("by"), "name", "size")
    place = F.xxhash64("by", "part").alias("place")
    longer = cut.select(F.col("customer_id").alias("a"), "by", F.explode(F.expr(PIECES)).alias("part")).select("a", place)
    shorter = cut.select(F.col("customer_id").alias("b"), "by", F.explode(F.expr(PROBES)).alias("part")).select("b", place)
    # Each customer gives many pieces, which Spark's size estimates leave out: without the hint it would broadcast them.
    pairs = longer.hint("merge").join(shorter, "place").filter("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def same_person_customers(records: DataFrame, lake: Lake) -> DataFrame:
    """Pairs of customers with near names who share a birth date or a phone number.

    ``records`` holds any number of rows per customer_id with full_name, date_of_birth and
    phone; a customer's values are those of all rows. Names are near if a fifth of the
    longer one's characters, or fewer, have to be inserted, deleted or replaced; case and
    outer blanks don't count. ``name_distance`` is the least over all their names. NULLs
    and fragments of phone numbers match nothing. Work tables are written to ``lake``.
    """
    lake.replace(_people(records), "people")
    people = lake.read("people")
    lake.replace(pairs_to_compare(people), "candidate_pairs")

    sides = [people.select(F.col("customer_id").alias(side), F.struct("names", "births", "phones").alias(f"of_{side}")) for side in "ab"]
    compared = lake.read("candidate_pairs").join(sides[0], "a").join(sides[1], "b")
    distances = F.expr("""
        flatten(transform(of_a.names, x -> transform(of_b.names, y ->
            struct(levenshtein(x, y) AS edits, greatest(length(x), length(y)) AS size))))
    """)
    return (
        compared.withColumn("distances", distances)
        .filter(F.exists("distances", lambda d: d["edits"] * CHARACTERS_PER_EDIT <= d["size"]))
        .select(
            F.col("a").alias("customer_id_a"), F.col("b").alias("customer_id_b"),
            F.array_min("distances")["edits"].alias("name_distance"),
            F.arrays_overlap("of_a.births", "of_b.births").cast("int").alias("same_birth_date"),
            F.arrays_overlap("of_a.phones", "of_b.phones").cast("int").alias("same_phone"),
        )
        .filter("same_birth_date + same_phone > 0")
    )
