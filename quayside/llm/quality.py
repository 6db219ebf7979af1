"""Expected grade of a text by ordinal regression on graded ratings.

One set of hashed-text weights gives every text a position on a line, and ordered thresholds cut the
line into grades (a cumulative-link model). So a text gets an expected grade and the probability of
the top grades from one sum. Features are words and the last bytes of words, which show markup, upper
case and broken text, and words that repeat the one before; each counts by its presence, scaled to
the number of features of the text. The fit reads at most ``MOST_RATED`` rated texts, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import array_slices
from quayside.llm.hashing import BLANKS, Words, distinct, labelled_sample, mix

#: Rated texts that a fit reads at most.
MOST_RATED = 16_000
BITS = 18
RATE, PASSES, DECAY = 0.5, 6, 1e-6


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature indices below ``2 ** BITS``, each once per text, in the order of texts."""
    words = Words(texts, BLANKS, lower=False)
    h, owner = words.hashes(), words.owner
    tail = words.tails(3)
    again = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    found = np.concatenate([h, mix(tail + np.uint64(1)), mix(np.full(again.sum(), 7, np.uint64))]) >> np.uint64(64 - BITS)
    both = distinct(np.concatenate([owner, owner, owner[1:][again]]) << BITS | found.astype(np.int64))
    return both >> BITS, both & (2 ** BITS - 1)


def fit(rows: pa.Table) -> pa.Table:
    """Weights by index; the thresholds have the indices -1, -2 and so on, from the lowest."""
    grade = rows["label"].to_numpy()
    top = int(grade.max())
    texts: list[np.ndarray] = []
    for part in (s for c in rows["text"].chunks for s in array_slices(c)):
        owner, index = features(part)
        texts += np.split(index.astype(np.int32), np.searchsorted(owner, np.arange(1, len(part))))
    w, seen = np.zeros(2 ** BITS), np.full(2 ** BITS, 1e-3)
    above = np.array([(grade > k).mean() for k in range(top)]).clip(0.001, 0.999)
    cuts = np.maximum.accumulate(-np.log(above / (1 - above)))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            i, y = texts[k], grade[k]
            scale = 1 / np.sqrt(max(1, len(i)))
            over = np.concatenate([[1.0], 1 / (1 + np.exp(np.clip(cuts - w[i].sum() * scale, -35, 35))), [0.0]])
            low, high = over[y], over[y + 1]
            step = (1 - low - high) * scale  # of the log-likelihood, by each weight
            seen[i] += step * step
            w[i] += RATE * step / np.sqrt(seen[i]) - DECAY * w[i]
            share = max(low - high, 1e-9)
            if y > 0:
                cuts[y - 1] -= 0.01 * low * (1 - low) / share
            if y < top:
                cuts[y] += 0.01 * high * (1 - high) / share
            cuts = np.maximum.accumulate(cuts)
    used = np.flatnonzero(w)
    return pa.table({"index": np.r_[-1 - np.arange(top), used], "weight": np.r_[cuts, w[used]]})


def train(docs: DataFrame, ratings: DataFrame, grade: Column, id_col: str = "doc_id", text_col: str = "text") -> dict[int, float]:
    """The model for ``grade``, an expression over ``ratings`` that gives 0, 1, 2 and so on; empty without ratings."""
    sample = labelled_sample(docs, ratings, grade, MOST_RATED, id_col, text_col)
    model = sample.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(
        lambda rows: fit(rows.sort_by([("id", "ascending"), ("text", "ascending")])), "index long, weight double")
    return {r["index"]: r["weight"] for r in model.collect()}


def add_grades(docs: DataFrame, model: dict[int, float], text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    A null or empty text has no features and gets the overall shares of the grades. With an empty
    model both are null. Columns of these names in ``docs`` are replaced.
    """
    weights = np.zeros(2 ** BITS, np.float32)
    weights[[i for i in model if i >= 0]] = [w for i, w in model.items() if i >= 0]
    cuts = np.array([model[i] for i in sorted((i for i in model if i < 0), reverse=True)])
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<expected: double, top: double>")
    def graded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            place = [np.empty(0)]
            for part in array_slices(batch):
                owner, index = features(part)
                size = np.bincount(owner, minlength=len(part))
                place.append(np.bincount(owner, sent.value[index], len(part)) / np.sqrt(np.maximum(size, 1)))
            over = 1 / (1 + np.exp(np.clip(cuts[None, :] - np.concatenate(place)[:, None], -35, 35)))
            known = pa.array(np.full(len(over), not len(cuts)))
            columns = [over.sum(axis=1), over[:, -1] if len(cuts) else np.zeros(len(over))]
            yield pa.StructArray.from_arrays([pa.array(c, mask=known.to_numpy(zero_copy_only=False)) for c in columns], ["expected", "top"])

    return docs.withColumn("_grade", graded(text_col)).withColumn("expected_grade", F.col("_grade.expected")).withColumn(
        "top_probability", F.col("_grade.top")).drop("_grade")
