"""Hard negatives for training embeddings: near vectors of another label, but not as near as a true match.

Scores are inner products of whole numbers and come out exactly, whatever the order of
the sums. Each matrix is reduced modulo a few small primes; the remainders are multiplied
in 32-bit floats, where all sums stay below 2 ** 24, and the Chinese remainder theorem
gives back the signed product.

Vectors are dealt to slices and anchors to groups, and every group meets every slice in a
task of its own. Only the best few of each task go on.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

#: Remainders between -510 and 510: 64 products of two of them add up to less than 2 ** 24.
PRIMES, DIMENSIONS = (1021, 1019, 1013, 1009, 997, 991), 64
#: Vectors in a slice, anchors in a group, and anchors multiplied at once.
SLICE, GROUP, TOGETHER = 1 << 14, 1 << 14, 128


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return ((values + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for two matrices of 64-bit integers with rows of the same length."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    needed = next((i for i in range(1, len(PRIMES) + 1) if prod(PRIMES[:i]) > 2 * most), None)
    if needed is None:
        raise ValueError(f"inner products may reach {most}, beyond the {prod(PRIMES) // 2} that can be told apart")
    found, base = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES[:needed]:
        left, right, rest = _centred(a, prime), _centred(b, prime), np.zeros_like(found)
        for at in range(0, a.shape[1], DIMENSIONS):
            rest += (left[:, at : at + DIMENSIONS] @ right[:, at : at + DIMENSIONS].T).astype(np.int64)
        # The next digit of the product in the mixed radix of the primes so far.
        found += (rest - found) % prime * pow(base, -1, prime) % prime * base
        base *= prime
    return np.where(found > base // 2, found - base, found)


def _matrix(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Components times ``scale``, rounded down; short vectors are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    flat = np.floor(scale * pc.list_flatten(vectors).to_numpy().astype(np.float64))
    if len(flat) and np.abs(flat).max() >= 2.0**53:
        raise ValueError("components are too large to be whole numbers")
    found = np.zeros((len(sizes), width), np.int64)
    found[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return found


def _blocks(anchors: pa.Table, rows: pa.Table, scale: float):
    """Each anchor's number, with its scores against all rows."""
    width = max(pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in (anchors, rows)) or 1
    mine, others = (_matrix(table["vector"], scale, width) for table in (anchors, rows))
    for at in range(0, len(mine), TOGETHER):
        yield from enumerate(exact_products(mine[at : at + TOGETHER], others), at)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, highest first; equal ones in the order of the rows."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        some = scores[places]
        places = places[some >= np.partition(some, -count)[-count]]
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _positives(scale: float, count: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        keys = list(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), strict=True))
        for i, scores in _blocks(anchors, rows, scale) if len(rows) else ():
            anchor, label = keys[i]
            best = _best(scores, (labels == label) & (ids != anchor), count)
            found += zip([anchor] * len(best), ids[best].tolist(), scores[best].tolist(), strict=True)
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return find


def _negatives(scale: float, count: int, low: int, high: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, found = rows.sort_by("id"), []
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        keys = list(zip(*(anchors[name].to_pylist() for name in ("id", "label", "positives")), strict=True))
        for i, scores in _blocks(anchors, rows, scale) if len(rows) else ():
            anchor, label, positives = keys[i]
            other = labels != label
            for positive in positives:
                score = positive["positive_score"]
                best = _best(scores, other & (scores >= -(-low * score // 100)) & (scores <= high * score // 100), count)
                found += [(anchor, positive["positive_id"], score, *x) for x in zip(ids[best].tolist(), scores[best].tolist(), strict=True)]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return find


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have all three and finite components only; one row for each id."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    least = F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))).alias("row")
    return whole.groupBy(F.col(id_col).cast("long").alias("id")).agg(least).select("id", "row.label", "row.vector")


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels within a window.

    ``anchors`` is a condition on ``id``, ``label`` and ``vector``. A score is the inner
    product of both vectors after each component was multiplied by ``scale`` and rounded
    down; higher scores are nearer, and of equal ones the smaller id. A negative's
    score lies between ``low`` and ``high`` percent of the positive's.

    Rows with a null id, label, vector or component, or one that isn't finite, take no
    part. Of rows with the same id the least by label and vector counts. Vectors of
    different lengths are compared as if zeros followed. An empty table gives no rows.
    """
    usable = written(usable_vectors(rows, id_col, label_col, vector_col), "vectors")
    chosen = written(usable.where(anchors), "anchors")
    slices, groups = -(-usable.count() // SLICE) or 1, -(-chosen.count() // GROUP) or 1
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (slices, groups)}
    dealt = usable.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"), every[groups].alias("group"))
    by_task = dealt.groupBy("group", "slice")

    def asked(table: DataFrame):
        own = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
        return table.select("*", own, every[slices].alias("slice")).groupBy("group", "slice")

    near = asked(chosen).cogroup(by_task).applyInArrow(_positives(scale, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    matched = written(chosen.join(near, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives"), "positives")
    found = asked(matched).cogroup(by_task).applyInArrow(
        _negatives(scale, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
