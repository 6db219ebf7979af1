"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Single words count with their stems too, so that an insult is known again in forms never seen.
The weights are learnt with FTRL-proximal: each coordinate has its own rate, and the L1 term holds
every feature at zero until it has shown its worth. So the model is a short list of weights, small
enough to send to every task, and the many neutral words of a long text add nothing to its score.
Features count once per text. The fit reads at most ``MOST_LABELLED`` labelled texts, in one task;
scoring reads each text once and moves no text between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import array_slices, text_slices
from quayside.llm.hashing import NO_LETTERS, Words, distinct, labelled_sample, pairs

#: Labelled texts that a fit reads at most.
MOST_LABELLED = 16_000
BITS = 20
#: Bytes from a word's start that count as a stem of it.
STEMS = (4, 5, 6, 7)
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 2.0, 1.0, 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature indices below ``2 ** BITS``, for each occurrence.

    Features are words, stems, adjacent pairs, and pairs that skip one word.
    """
    words = Words(texts, NO_LETTERS)
    h, owner = words.hashes(), words.owner
    near, skip = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    found = np.concatenate([
        h, *(words.hashes(n) for n in STEMS), pairs(h[:-1], h[1:])[near], pairs(h[:-2] + np.uint64(1), h[2:])[skip]])
    owners = np.concatenate([owner, *[owner] * len(STEMS), owner[1:][near], owner[2:][skip]])
    return owners, (found >> np.uint64(64 - BITS)).astype(np.int64)


def once_each(owner: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, in the order of texts."""
    both = distinct(owner << BITS | index)
    return both >> BITS, both & (2 ** BITS - 1)


def labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features as packed 32-bit integers, in place of the text."""
    for part in text_slices(batches):
        owner, index = once_each(*features(part.column("text")))
        own = np.split(index.astype(np.int32), np.searchsorted(owner, np.arange(1, len(part))))
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id"), "label": part.column("label"), "features": pa.array([i.tobytes() for i in own], pa.binary())})


def fit(rows: pa.Table) -> pa.Table:
    """Non-zero weights by index; index -1 has the intercept."""
    place = pc.sort_indices(rows, sort_keys=[("id", "ascending"), ("features", "ascending")]).to_numpy()
    y = rows["label"].to_numpy().astype(float)[place]
    texts = [np.frombuffer(f.as_buffer(), np.int32) for f in rows["features"]]  # without a copy
    texts = [texts[i] for i in place]
    z, n = np.zeros(2 ** BITS), np.zeros(2 ** BITS)
    share = (y.sum() + 0.5) / (len(y) + 2)
    base = np.log(share / (1 - share))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(y)):
            i = texts[k]
            zi, ni = z[i], n[i]
            w = np.where(np.abs(zi) > L1, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2), 0)
            g = 1 / (1 + np.exp(-np.clip(base + w.sum(), -35, 35))) - y[k]
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[i] = ni + g * g
    i = np.flatnonzero(np.abs(z) > L1)
    w = (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
    return pa.table({"index": np.r_[-1, i], "weight": np.r_[base, w]})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[int, float]:
    """The weights that tell texts with ``labels.toxic`` 1 from others; without labels, a score of 0.25 for all."""
    sample = labelled_sample(docs, labels, F.col("toxic"), MOST_LABELLED, id_col, text_col)
    known = sample.mapInArrow(labelled_features, f"id {sample.schema['id'].dataType.simpleString()}, label int, features binary")
    model = known.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(fit, "index long, weight double")
    return {r["index"]: r["weight"] for r in model.collect()} or {-1: float(np.log(1 / 3))}


def add_scores(docs: DataFrame, model: dict[int, float], text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the probability that a text is toxic. A null or empty text gets the base rate."""
    weights = np.zeros(2 ** BITS, np.float32)
    weights[[i for i in model if i >= 0]] = [w for i, w in model.items() if i >= 0]
    sent, base = docs.sparkSession.sparkContext.broadcast(weights), model[-1]

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = sent.value
        for batch in texts:
            total = [np.empty(0)]
            for part in array_slices(batch):
                owner, index = features(part)
                used = w[index] != 0
                owner, index = once_each(owner[used], index[used])
                total.append(base + np.bincount(owner, w[index], len(part)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(total), -35, 35))), pa.float64())

    return docs.withColumn(name, score(text_col))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; columns stay as they are."""
    return add_scores(docs, train(docs, labels), name="_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
