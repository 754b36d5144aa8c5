"""Mix sources by temperature: flatten their token shares and repeat the small ones within a budget.

A source with token share p gets weight p ** exponent, normalised. The exponent is
bisected to meet a limit on repetitions or a target entropy. Each source is then
read in passes; every pass is its own keyed permutation of blocks of documents, and
the last pass stops where the source's token budget is met.
"""

from __future__ import annotations

from math import floor, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

BISECTIONS = 60
#: Tokens in a block on average: small against a source's budget, large against a document.
BLOCK_TOKENS = 1 << 20


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text at four UTF-8 bytes each, in any script; at least 1, so that no document is free."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def weights(tokens: list[float], exponent: float) -> list[float]:
    """Token counts raised to ``exponent`` and normalised; 1 keeps their shares, 0 makes them equal."""
    most = max(tokens)
    powers = [(n / most) ** exponent for n in tokens]
    return [p / sum(powers) for p in powers]


def passes(tokens: list[float], exponent: float, budget: float | None = None) -> list[float]:
    """How often each source is read. Without a budget it is the least that reads every source once in full."""
    shares = weights(tokens, exponent)
    if budget is None:
        budget = max(n / w for n, w in zip(tokens, shares, strict=True))
    return [w * budget / n for n, w in zip(tokens, shares, strict=True)]


def find_exponent(tokens: list[float], max_passes: float | None = None, entropy: float | None = None, budget: float | None = None) -> float:
    """The flattest mix within ``max_passes`` of any source, or the least flattened one with ``entropy`` (in nats).

    1 if even that repeats too much, or already has the entropy; 0 if no mix has it.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")

    def flat_enough(exponent: float) -> bool:
        if max_passes is not None:
            return max(passes(tokens, exponent, budget)) > max_passes
        return -sum(w * log(w) for w in weights(tokens, exponent) if w) >= entropy

    low, high = 0.0, 1.0
    if flat_enough(high):
        return high
    if not flat_enough(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_passes: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The documents of the mix: all columns of ``docs``, and ``mix_pass``, ``mix_position`` and ``mix_weight``.

    A document stands there once for every pass that reads it. Without a budget of
    tokens each one is read at least once. ``mix_position`` (0 to 1) orders the mix
    so that any stretch of it holds the sources by weight. ``tokens`` counts a
    document's tokens if the table has them; without it they are estimated from the
    text's bytes. Null is a source of its own; null and empty texts count one token;
    repeated ids stay together. Columns that already have these three names are
    replaced. An empty table stays empty.

    One token count per source comes to the driver. Blocks and passes are planned on
    one row per block; only in the block where a budget ends are documents ranked.
    """
    rest = docs.drop("mix_pass", "mix_position", "mix_weight")
    count = estimated_tokens(text_col) if tokens is None else F.greatest(F.lit(1), F.coalesce(tokens, F.lit(1))).cast("long")
    source, order = F.col(source_col).cast("string"), F.xxhash64(F.lit(seed), F.col(id_col))
    thin = written(rest.select(source.alias("s"), order.alias("o"), count.alias("n")), "mix-tokens")
    counts = [(row["s"], row["n"]) for row in thin.groupBy("s").agg(F.sum("n").alias("n")).collect()]
    counts.sort(key=lambda x: (x[0] is not None, x[0]))
    if not counts:
        return rest.withColumns({"mix_pass": F.lit(0), "mix_position": F.lit(0.0), "mix_weight": F.lit(0.0)})
    totals = [float(n) for _, n in counts]
    exponent = find_exponent(totals, max_passes, entropy, budget)
    # A rounding error must not start one more pass for a few tokens.
    times = [float(round(t)) if abs(t - round(t)) < 1e-9 else t for t in passes(totals, exponent, budget)]
    rows = [
        (k, s, n, max(1, round(n / block_tokens)), w, t, floor(t))
        for k, ((s, n), w, t) in enumerate(zip(counts, weights(totals, exponent), times, strict=True))
    ]
    kinds = "_k int, _source string, _total long, _blocks int, mix_weight double, _times double, _full int"
    # One row per source.
    sources = F.broadcast(docs.sparkSession.createDataFrame(rows, kinds))
    block = F.pmod("o", "_blocks").alias("b")
    dealt = thin.join(sources, F.col("s").eqNullSafe(F.col("_source"))).select("_k", block, "o", "n")

    sizes = dealt.groupBy("_k", "b").agg(F.sum("n").alias("n")).join(sources, "_k")
    turns = sizes.withColumn("p", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_times").cast("int") - 1, F.lit(0)))))
    turn = Window.partitionBy("_k", "p").orderBy(F.xxhash64(F.lit(seed), "_k", "b", "p"), "b")
    before = F.coalesce(F.sum("n").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.when(F.col("p") < F.col("_full"), F.col("_total")).otherwise((F.col("_times") - F.col("_full")) * F.col("_total"))
    drawn = F.col("_times") * F.col("_total")
    plan = turns.withColumn("before", before).withColumn("left", share - F.col("before")).where("left > 0")
    plan = plan.select(
        "_k", "b", "p", "n", "left", "mix_weight",
        ((F.col("p") * F.col("_total") + F.col("before")) / drawn).alias("start"), (F.least("n", "left") / drawn).alias("span"),
    )
    # The one block of a source where its budget ends: documents are taken in hash order until it is met.
    ends = plan.where("left < n").select("_k", "b", "left")
    inside = Window.partitionBy("_k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.join(ends, ["_k", "b"]).withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    cuts = ranked.where("before < left").groupBy("_k").agg(F.max("o").alias("cut"))
    plan = plan.join(cuts, "_k", "left").withColumn("cut", F.when(F.col("left") < F.col("n"), F.col("cut")))
    plan = written(plan.select("_k", "b", "p", "start", "span", "cut", "mix_weight"), "mix-plan")

    # A document travels as one column, so that its own names clash with none of these.
    keyed = rest.select(F.struct("*").alias("doc"), source.alias("s"), order.alias("o"))
    keyed = keyed.join(sources.drop("mix_weight"), F.col("s").eqNullSafe(F.col("_source"))).withColumn("b", F.pmod("o", "_blocks"))
    mixed = keyed.join(plan, ["_k", "b"]).where("cut IS NULL OR o <= cut")
    position = F.col("start") + F.col("span") * F.pmod(F.xxhash64("o", "p"), F.lit(1 << 20)) / (1 << 20)
    return mixed.select("doc.*", F.col("p").alias("mix_pass"), position.alias("mix_position"), "mix_weight")
