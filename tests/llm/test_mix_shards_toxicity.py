"""Source mix, shards and toxicity scores on small made-up documents, and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import jobs, mixing, sharding, toxicity
from ledgerlake.llm.tables import written


def test_exponent_meets_the_limit_or_the_entropy():
    tokens = [900.0, 80.0, 20.0]
    exponent = mixing.find_exponent(tokens, max_passes=3)
    assert max(mixing.passes(tokens, exponent)) == pytest.approx(3) and min(mixing.passes(tokens, exponent)) == pytest.approx(1)
    from math import log

    shares = mixing.weights(tokens, mixing.find_exponent(tokens, entropy=0.9))
    assert -sum(w * log(w) for w in shares) == pytest.approx(0.9)


def test_mix_reads_all_documents_and_meets_the_weights(spark):
    rows = [(i, "a b c d", "big" if i % 10 else None, 0.5) for i in range(2_000)] + [(5_000, None, "one", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_weight double")
    mixed = mixing.mix_sources(docs, max_passes=2.5, block_tokens=200).collect()
    times = Counter(r.doc_id for r in mixed)
    assert times.keys() == {r[0] for r in rows} and len({(r.doc_id, r.mix_pass) for r in mixed}) == len(mixed)
    tokens, weight = defaultdict(int), {}
    for r in mixed:
        tokens[r.source] += 4 if r.text else 1
        weight[r.source] = r.mix_weight
    assert all(abs(n / sum(tokens.values()) - weight[s]) < 0.01 for s, n in tokens.items())
    early = Counter(r.source for r in mixed if r.mix_position < 0.5)
    assert abs(early["big"] / early.total() - weight["big"]) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("large", [sharding.LARGE, 1 / 16])
def test_shards_are_even_and_keep_groups_together(spark, monkeypatch, large):
    monkeypatch.setattr(sharding, "LARGE", large)
    draw = random.Random(1)
    texts = [f"text {draw.randrange(900)}" for _ in range(1_000)] + ["hot"] * 500 + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.balanced_shards(sharding.text_links(docs), "doc_id", ["text_hash", "text_hash2"], 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 8
    assert all({r.slot for r in rows if r.shard == s} == set(range(n)) for s, n in sizes.items())
    groups = defaultdict(set)
    for r in rows:
        groups[texts[r.doc_id] or ""].add(r.shard)
    assert sum(len(s) - 1 for t, s in groups.items() if t != "hot") <= 0.05 * len(groups) and len(groups["hot"]) < 8
    assert sharding.balanced_shards(sharding.text_links(docs.limit(0)), "doc_id", ["text_hash"], 8).count() == 0


@pytest.mark.parametrize(("groups", "size", "least"), [(40, 50, 36), (200, 10, 150)])
def test_groups_stay_whole_where_all_documents_have_copies(spark, groups, size, least):
    docs = spark.createDataFrame([(i, f"text {i % groups}") for i in range(groups * size)], "doc_id long, text string")
    rows = sharding.balanced_shards(docs, "doc_id", ["text"], 8).collect()
    assert set(Counter(r.shard for r in rows).values()) == {groups * size // 8}
    found = defaultdict(set)
    for r in rows:
        found[r.text].add(r.shard)
    assert sum(len(shards) == 1 for shards in found.values()) >= least


def test_rings_of_moves_keep_all_sizes():
    wanted = {(0, 1): 5, (1, 2): 3, (2, 0): 4, (1, 0): 1, (3, 1): 9}
    given = sharding._rings(wanted)
    assert all(given[pair] <= n for pair, n in wanted.items()) and sum(given.values()) >= 9
    for shard in range(4):
        assert sum(n for (a, _), n in given.items() if a == shard) == sum(n for (_, b), n in given.items() if b == shard)


def test_pairs_of_terms_are_learned(spark):
    """Made up: neither 'fool' nor 'group' is toxic, only both together."""
    draw = random.Random(2)
    rows = []
    for i in range(3_000):
        words = [f"w{draw.randrange(40)}" for _ in range(6)]
        both = [draw.random() < 0.5, draw.random() < 0.5]
        rows.append((i, " ".join([*words, *["fool"] * both[0], *["group"] * both[1]]), int(all(both))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"), F.col("doc_id") % 5 != 0)
    held = toxicity.with_toxicity(docs, model).where("doc_id % 5 = 0")
    assert held.where("(score >= 0.5) = (toxic = 1)").count() > 0.97 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.with_toxicity(odd, model).collect())
    blank = toxicity.fit_toxicity(odd.limit(0), docs.limit(0), F.lit(True))
    assert [round(r.score, 6) for r in toxicity.with_toxicity(odd, blank).collect()] == [toxicity.UNKNOWN] * 3


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)], [(100, 1), (101, 0)], [(2, 1)]])
def test_documents_stay_if_no_labels_tell_toxic_ones_apart(spark, tmp_path, labels):
    """No labels, labels held out from learning, labels of other documents, and a toxic one only."""
    ids = [r.id for r in spark.range(99).where(jobs.held_out("id")).limit(2).collect()]
    rows = [(ids[i] if i < 2 else i, toxic) for i, toxic in labels]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(99)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 99


def test_held_out_toxicity_on_the_sample_corpus(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = jobs.toxicity_scores(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    hits = Counter((r.toxic, r.predicted) for r in scored.select("toxic", "predicted").collect())
    # Over a third of the toxic labels there stand on texts without a term that other toxic texts have.
    assert hits[1, 1] / (hits[1, 1] + hits[1, 0]) > 0.5 and hits[0, 1] / (hits[0, 0] + hits[0, 1]) < 0.01


def test_rows_that_stand_there_twice_are_kept_once(spark):
    """Made up: a document delivered twice, ids that come again with another text, and null ids."""
    rows = [(1, "red stone"), (1, "red stone"), (2, "green river"), (3, "green river"), (3, "blue lamp"), (4, "blue lamp")]
    rows += [(None, "salt"), (None, "salt"), (None, "iron"), (5, "iron"), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, left in (
        (corpus_pipeline.drop_exact_copies, {(1, "red stone"), (3, "green river"), (4, "blue lamp"), (None, "salt"), (5, "iron"), (6, "")}),
        (corpus_pipeline.drop_near_copies, {(1, "red stone"), (2, "green river"), (3, "blue lamp"), (None, "salt"), (5, "iron"), (6, "")}),
    ):
        found = [(r.doc_id, r.text or "") for r in stage(spark, docs, "").collect()]
        assert len(found) == len(left) and set(found) == left


def test_mixed_documents_are_encoded_in_the_order_of_the_mix(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "IF(id % 10 = 0, 'small', 'big') AS source")
    mixed = corpus_pipeline.mix(spark, docs, "")
    order = [(r.mix_position, r.source) for r in mixed.collect()]
    assert order == sorted(order, key=lambda x: x[0])
    share = sum(source == "small" for _, source in order) / len(order)
    for at in range(0, len(order) - 400, 400):
        assert abs(sum(source == "small" for _, source in order[at : at + 400]) / 400 - share) < 0.08
    encoded = corpus_pipeline.encode(spark, written(mixed.repartition(7), "mix-test"), "").collect()
    assert [r.mix_position for r in encoded] == [position for position, _ in order]


def test_pipeline_stages_hand_on_the_document_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001)
        assert after.columns[: len(docs.columns)] == docs.columns, name
        assert 0 < after.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()
        docs = after
    assert "token_ids" in docs.columns
