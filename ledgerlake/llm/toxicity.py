"""Toxicity scores from a factorization machine over hashed terms.

Each word and word stem of a text is hashed to a feature. Besides a weight for each
feature the model learns a short vector, and the product of two vectors is the
weight of the pair: an insult beside the mention of a group can count for more than
both alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features, and numbers in the vector of each.
FEATURES, FACTORS = 1 << 18, 8
#: Labelled documents that a model is fitted on at most: those with the least hashed ids.
SAMPLE = 20_000
#: Features in fewer documents of the sample are left out: their weights would be noise.
LEAST_DOCS = 8
EPOCHS, BATCH, RATE, DECAY = 12, 256, 0.05, 2e-3
#: Toxic documents are rare, so a mistake on one counts for more.
TOXIC_WEIGHT = 2.0
#: The score of every text as long as no labels tell toxic texts from others.
UNKNOWN = 0.01

#: Besides whole words, their first letters are terms: they stay when endings change.
STEMS = (4, 5)

#: Documents scored together: bounds the memory for the factors of all their features.
TOGETHER = 256

_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…¡¿–—"


def terms(text: str | None) -> np.ndarray:
    """The features of a text's distinct words and stems, in ascending order; none for null and texts without words."""
    words = {word.strip(_MARKS) for word in set((text or "").lower().split())}
    found = [word for word in words if word]
    for length in STEMS:
        found += {f"{word[:length]}*" for word in words if len(word) > length}
    hashed = pd.util.hash_array(np.array(found, object), categorize=False) if found else np.empty(0, np.uint64)
    return np.unique(hashed % np.uint64(FEATURES)).astype(np.int32)


class FactorizationMachine:
    """Logistic regression with a weight for every feature and, through ``factors``, for every pair."""

    def __init__(self, bias: float, linear: np.ndarray, factors: np.ndarray):
        self.bias, self.linear, self.factors = bias, linear, factors

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.bias], self.linear, self.factors.ravel()]).astype("<f4").tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> FactorizationMachine:
        values = np.frombuffer(raw, "<f4")
        count = (len(values) - 1) // (1 + FACTORS)
        return cls(float(values[0]), values[1 : 1 + count], values[1 + count :].reshape(count, FACTORS))

    def _sums(self, flat: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each document, and the sums of its factors."""
        vectors = self.factors[flat]
        linear = np.bincount(rows, self.linear[flat], count)
        sums = np.stack([np.bincount(rows, vectors[:, f], count) for f in range(FACTORS)], axis=1)
        squares = np.bincount(rows, (vectors * vectors).sum(axis=1), count)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """The probability that each document, given by its features, is toxic."""
        flat = np.concatenate([*documents, np.empty(0, np.int32)]).astype(np.int64)
        rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        odds, _ = self._sums(flat, rows, len(documents))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> FactorizationMachine:
        """Fit by stochastic gradients with a step size for each parameter (AdaGrad)."""
        if labels.all():
            return cls(float(np.log(UNKNOWN / (1 - UNKNOWN))), np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
        counts = np.bincount(np.concatenate([*documents, np.empty(0, np.int32)]).astype(np.int64), minlength=FEATURES)
        known = np.flatnonzero(counts >= min(LEAST_DOCS, max(1, len(documents) // 20)))
        place = np.full(FEATURES, -1)
        place[known] = np.arange(len(known))
        documents = [x[x >= 0] for x in (place[d] for d in documents)]
        random, size = np.random.default_rng(seed), len(known)
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, FACTORS)))
        bias_steps, steps, factor_steps = 1.0, np.ones(size), np.ones((size, FACTORS))
        for _ in range(EPOCHS):
            order = random.permutation(len(documents))
            for start in range(0, len(order), BATCH):
                chosen = order[start : start + BATCH]
                flat = np.concatenate([documents[i] for i in chosen])
                rows = np.repeat(np.arange(len(chosen)), [len(documents[i]) for i in chosen])
                odds, sums = model._sums(flat, rows, len(chosen))
                error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]
                error[labels[chosen] == 1] *= TOXIC_WEIGHT
                # Of each feature in the batch: the summed error, and that times the factors beside it.
                shrink = DECAY * len(chosen) * (np.bincount(flat, minlength=size) > 0)
                total = np.bincount(flat, error[rows], size)
                slope = total + shrink * model.linear
                beside = (error[:, None] * sums)[rows]
                slopes = np.stack([np.bincount(flat, beside[:, f], size) for f in range(FACTORS)], axis=1)
                slopes += (shrink - total)[:, None] * model.factors
                bias_steps += error.sum() ** 2
                steps += slope**2
                factor_steps += slopes**2
                model.bias -= RATE * error.sum() / bias_steps**0.5
                model.linear -= 2 * RATE * slope / steps**0.5
                model.factors -= RATE * slopes / factor_steps**0.5
        linear, factors = np.zeros(FEATURES), np.zeros((FEATURES, FACTORS))
        linear[known], factors[known] = model.linear, model.factors
        model.linear, model.factors = linear, factors
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> bytes:
    """Fit a model on labelled documents, in one task, and return it as bytes.

    ``usable`` says which rows of ``labels`` may be learned from; rows with a null
    id or label aren't. At most ``SAMPLE`` labels are taken, so they can be sent to
    all executors and the texts stay where they are. Without labels, or with toxic
    ones only, every text gets the score ``UNKNOWN`` and so doesn't count as toxic.
    """
    known = labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "terms"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)), key=lambda r: (r[0], r[2]))
        documents = [np.frombuffer(raw, np.int32) for _, _, raw in rows]
        model = FactorizationMachine.fit(documents, np.array([label for _, label, _ in rows], np.float64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.to_bytes()], pa.binary())})

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(sample), "_id").select("id", "label", "text")
    found = chosen.mapInArrow(features, "id string, label int, terms binary").repartition(1).mapInArrow(fit, "model binary").collect()
    return found[0]["model"] if found else FactorizationMachine.fit([], np.empty(0)).to_bytes()


def with_toxicity(docs: DataFrame, model: bytes, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = FactorizationMachine.from_bytes(shared.value)
        for texts in batches:
            parts = [texts.iloc[at : at + TOGETHER] for at in range(0, len(texts), TOGETHER)]
            found = [machine.scores([terms(text) for text in part]) for part in parts]
            yield pd.Series(np.concatenate([*found, np.empty(0)]), dtype="float64")

    return docs.withColumn(name, score(F.col(text_col)))
