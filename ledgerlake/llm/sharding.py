"""Shards of equal size that keep linked documents together: balanced label propagation.

Groups that fill a good part of a shard are placed first, as long as there is room for
them whole. All other documents start in the room that is left. In each round the linked
ones ask to join the shard where most of their group is, and as many move as can change
places with others: in rings of shards that each give as many as they get, or with
documents that have no links and don't mind. So every round keeps all shard sizes, and
the rounds end when nothing can move any more.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import numbered, written

#: Groups above this share of a shard are placed first; there can't be more than this many times the shards.
LARGE = 1 / 256


def _places(groups: dict, room: list[int]) -> dict:
    """Shards for each group, largest first, with the running total of members in them; takes up ``room``.

    A group goes where it fits most tightly. If it fits nowhere it fills the emptiest shards.
    """
    found = {}
    for group, left in sorted(groups.items(), key=lambda x: (-x[1], x[0])):
        found[group], total = [], 0
        while left:
            fitting = [s for s, free in enumerate(room) if free >= left]
            shard = min(fitting, key=lambda s: (room[s], s)) if fitting else max(range(len(room)), key=lambda s: (room[s], -s))
            part = min(left, room[shard])
            room[shard] -= part
            left, total = left - part, total + part
            found[group].append((shard, total))
    return found


def _rings(wanted: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The part of all wished moves that goes round: each shard then gets as many as it gives."""
    out: dict[int, dict[int, int]] = {}
    for (a, b), n in wanted.items():
        out.setdefault(a, {})[b] = n
    given = dict.fromkeys(wanted, 0)
    while out:
        path = [next(iter(out))]
        while out.get(path[-1]) and (after := next(iter(out[path[-1]]))) not in path:
            path.append(after)
        if not out.get(path[-1]):
            # Nobody leaves this shard, so no ring leads through it.
            out.pop(path[-1], None)
            for ways in out.values():
                ways.pop(path[-1], None)
            continue
        ring = path[path.index(after):]
        pairs = list(zip(ring, [*ring[1:], ring[0]], strict=True))
        most = min(out[a][b] for a, b in pairs)
        for a, b in pairs:
            given[a, b] += most
            out[a][b] -= most
            if not out[a][b]:
                del out[a][b]
    return given


def _quotas(wanted: dict[tuple[int, int], int], free: dict[int, int], shards: int) -> tuple[list[int], list[list[int]]]:
    """How many may move between two shards, and where each shard's unlinked documents go in exchange.

    Besides the rings, moves change places with unlinked documents of the shard that
    they enter, shared in proportion if these are few.
    """
    rings = _rings(wanted)
    rest = {pair: n - rings[pair] for pair, n in wanted.items()}
    asked = {b: sum(n for (_, to), n in rest.items() if to == b) for b in range(shards)}
    given = {(a, b): n if asked[b] <= free.get(b, 0) else n * free.get(b, 0) // asked[b] for (a, b), n in rest.items()}
    moves = [rings.get((a, b), 0) + given.get((a, b), 0) for a in range(shards) for b in range(shards)]
    leave = []
    for b in range(shards):
        total, ends = 0, []
        for a in range(shards):
            total += given.get((a, b), 0)
            ends.append(total)
        leave.append(ends)
    return moves, leave


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def balanced_shards(docs: DataFrame, id_col: str, group_cols: list[str], shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, gapless from 0 inside each shard.

    Documents are linked if they agree in ``group_cols``; nulls agree with nulls.
    Shard sizes in rows differ by at most one, so a group larger than a shard fills
    several. Rows with null or repeated ids are placed like any other. Columns
    named shard or slot are replaced; an empty table stays empty. Only the sizes of
    large groups and counts per pair of shards come to the driver.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    link = F.xxhash64(*[F.struct(F.col(c)) for c in group_cols])
    second = F.xxhash64(F.lit(1), *[F.struct(F.col(c)) for c in group_cols])
    # A document travels as one column, so that its own names clash with none of these.
    rows = docs.select(F.struct("*").alias("doc"), link.alias("_a"), second.alias("_b"), F.xxhash64(id_col).alias("_by"))
    members = written(rows.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1"), "groups")
    rows = written(rows.join(members, ["_a", "_b"], "left"), "shards")
    large = max(1.0, total / shards * LARGE)
    groups = {(r["_a"], r["_b"]): r["_members"] for r in members.where(F.col("_members") > large).collect()}
    room = [total // shards + (s < total % shards) for s in range(shards)]
    places = _places(groups, room)

    rest = numbered(rows.where(F.coalesce("_members", F.lit(0)) <= large), [], "_by", total)
    ends = _numbers([sum(room[: s + 1]) for s in range(shards)])
    start = F.least(F.size(F.filter(ends, lambda end: end <= F.col("slot"))), F.lit(shards - 1))
    rest = written(rest.withColumn("shard", start.cast("int")).drop("slot"), "shards")
    while True:
        counts = rest.where("_members IS NOT NULL").groupBy("_a", "_b", "shard").agg(F.count(F.lit(1)).alias("n"))
        # Equal counts are settled by a hash of group and shard, so that ties spread over the shards.
        best = counts.groupBy("_a", "_b").agg(F.max_by("shard", F.struct("n", F.xxhash64("_a", "_b", "shard"))).alias("_to"))
        wish = F.when(F.col("_members").isNull(), -1).when(F.col("_to") != F.col("shard"), F.col("_to"))
        asking = written(rest.join(written(best, "best-shards"), ["_a", "_b"], "left").withColumn("_to", wish), "shard-moves")
        flows = {(r["shard"], r["_to"]): r["n"] for r in asking.where("_to IS NOT NULL").groupBy("shard", "_to").agg(F.count(F.lit(1)).alias("n")).collect()}
        moves, leave = _quotas({pair: n for pair, n in flows.items() if pair[1] >= 0}, {a: n for (a, b), n in flows.items() if b < 0}, shards)
        if not any(moves):
            break
        ranked = numbered(asking.where("_to IS NOT NULL"), ["shard", "_to"], "_by", total, "_rank")
        goes = F.element_at(_numbers(moves), F.col("shard") * shards + F.greatest("_to", F.lit(0)) + 1) > F.col("_rank")
        ends = F.element_at(F.array(*map(_numbers, leave)), F.col("shard") + 1)
        place = F.size(F.filter(ends, lambda end: end <= F.col("_rank")))
        swapped = F.when(place < shards, place).otherwise(F.col("shard"))
        moved = F.when(F.col("_to") < 0, swapped).when(goes, F.col("_to")).otherwise(F.col("shard")).cast("int")
        stay = asking.where("_to IS NULL")
        rest = written(ranked.withColumn("shard", moved).drop("_rank").unionByName(stay).drop("_to"), "shards")

    if places:
        whole = numbered(rows.where(F.col("_members") > large), ["_a", "_b"], "_by", total, "_rank")
        steps = json.dumps([{"_a": a, "_b": b, "_in": [s for s, _ in x], "_ends": [n for _, n in x]} for (a, b), x in places.items()])
        kind = "array<struct<_a:bigint,_b:bigint,_in:array<int>,_ends:array<bigint>>>"
        plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(steps), kind)))
        at = F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))) + 1
        whole = whole.join(F.broadcast(plan), ["_a", "_b"]).withColumn("shard", F.element_at("_in", at))
        rest = written(rest.unionByName(whole.select(*rest.columns)), "shards")
    return numbered(rest, ["shard"], "_by", total).select("doc.*", "shard", "slot")


def text_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``size`` (UTF-8 bytes and 1 for the end), ``text_crc32`` and two hashes that equal texts share; null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        id_col,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.lit(1), text).alias("text_hash2"),
    )
