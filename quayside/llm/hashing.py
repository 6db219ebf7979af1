"""Words as 64-bit hashes, and samples of labelled rows for fitting."""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words whose hashes a Python worker remembers before it starts anew; the worker keeps them while idle.
REMEMBERED = 100_000
LETTERS = re.compile(r"[^\W\d_]+")


def checksum(word: str) -> int:
    """A 64-bit hash that is the same in every process."""
    data = word.encode()
    return crc32(data) << 32 | crc32(data[::-1], 0x5BD1E995)


class Hashes(dict):
    """Maps a string to its checksum."""

    def __missing__(self, word: str) -> int:
        found = self[word] = checksum(word)
        return found


KNOWN = Hashes()


def hashed(words: list[str]) -> np.ndarray:
    if len(KNOWN) > REMEMBERED:
        KNOWN.clear()
    return np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))


def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair, which depends on the order."""
    return mix(left * np.uint64(3) + right)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * ODD
    return h ^ (h >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


class Words:
    """Words of many texts with their hashes, found by arithmetic over all bytes at once.

    The hash of a stretch of bytes is a difference of running sums, so any part of a word costs as
    little as the whole. ``separators`` says of each byte whether it stands between words. ``owner``
    has the text of each word.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = True) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        texts = pa.concat_arrays([pc.utf8_lower(texts) if lower else texts])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.data, self.offsets = data, (offsets := offsets - offsets[0])
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.owner = np.searchsorted(offsets, self.start, side="right") - 1
        self.first = np.searchsorted(self.start, offsets)
        power, self.inverse = powers(max(1 << 20, 1 << len(data).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * power[:len(data)]))

    def hashes(self, most: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``most`` bytes."""
        end = self.end if most is None else np.minimum(self.start + most, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * self.inverse[self.start])

    def tails(self, most: int) -> np.ndarray:
        """Hashes of the last ``most`` bytes of each word."""
        start = np.maximum(self.end - most, self.start)
        return mix((self.sums[self.end] - self.sums[start]) * self.inverse[start])


BYTES = np.random.default_rng(3).integers(1, 2 ** 63, 256, np.uint64)
BLANKS = np.arange(256) <= 32
#: All bytes but letters; those of letters beyond ASCII count as letters.
NO_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number, and their inverses, modulo 2 ** 64."""
    step = np.full(n, ODD)
    step[0] = 1
    back = np.full(n, np.uint64(pow(int(ODD), -1, 2 ** 64)))
    back[0] = 1
    return np.cumprod(step), np.cumprod(back)


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from fitting: one id in five, by checksum."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with their ``label`` (an integer expression over ``labels``), at most ``most`` of them.

    Held-out ids and rows without an id or a label are left out; of several labels for an id, the
    highest counts. The choice is by hash, so it doesn't depend on order or layout.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), label.cast("int").alias("label")).dropna()
        .where(~held_out(F.col("id"))).groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most)
    )
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "text", "label")
