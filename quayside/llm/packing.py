"""Pack tokenised documents into sequences of fixed length, planned on the histogram of lengths.

Only lengths and counts reach the driver: at most ``max_tokens`` rows, whatever the corpus. There,
patterns of one to three documents that fill a sequence are enumerated over ``BINS`` classes of
length, and a non-negative least-squares fit says how often to repeat each so that together they use
up the histogram. The counts are rounded down; what remains goes, longest first, to the fullest
sequence that still has room. The plan says for each length which run of its pieces goes to which
run of sequences. Executors number their pieces within each length and look their places up.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import cut, text_slices
from quayside.llm.stretches import Memory

MAX_TOKENS = 4096
END_ID = 1
#: Classes of length for which patterns are enumerated.
BINS = 128
#: Bytes of text that are worked on at once.
SLICE = 4_000_000
#: How the tokenizer marks tokens that end a word, and words that are encoded as one text.
WORD_END, TOGETHER = "</w>", 200


@lru_cache(maxsize=2)
def word_ids(path: str) -> Memory:
    """Ids by a tokenizer file, one memory for each Python worker.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    stretches in order. A token that ends a word is another than one that doesn't, so many
    words can be encoded as one text, which is faster, and told apart again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode(stretches: list[str]) -> list[bytes]:
        plain = [k for k, s in enumerate(stretches) if s.strip().isalpha()]
        groups = [plain[at:at + TOGETHER] for at in range(0, len(plain), TOGETHER)]
        out: list[bytes | None] = [None] * len(stretches)
        for group, found in zip(groups, tokenizer.encode_batch_fast(
                [" ".join([stretches[k] for k in group]) for group in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            after = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
            if len(after) == len(group):  # else a letter was taken apart, and with it its word
                packed = ids.tobytes()
                for k, a, b in zip(group, [0, *after], after, strict=False):
                    out[k] = packed[a:b]
        alone = [k for k, ids in enumerate(out) if ids is None]
        for k, found in zip(alone, tokenizer.encode_batch_fast([stretches[k] for k in alone], add_special_tokens=False), strict=True):
            out[k] = array("I", found.ids).tobytes()
        return out

    return Memory(encode, at_once=5_000)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, keep_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """Documents as pieces of at most ``max_tokens`` tokens, numbered by task and length (``part``, ``nth``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, met = word_ids(tokenizer), TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        end = np.array([END_ID], "<u4").tobytes()
        for rows in text_slices(batches, most=SLICE):
            out: list[tuple] = []
            found, begin = own.ids(rows.column("text"))
            for doc, a, b in zip(rows.column("id").to_pylist(), begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                ids = found[a:b].tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    held = ids[at:at + 4 * max_tokens]
                    n = len(held) // 4
                    out.append((doc, piece, at // 4, n, zlib.crc32(held), part, int(met[n]), np.frombuffer(held, "<u4") if keep_ids else None))
                    met[n] += 1
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    doc_type = pa.string() if kind == "string" else {"int": pa.int32()}.get(kind, pa.int64())
    arrow = pa.schema([("id", doc_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                       ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.list_(pa.int64()))])
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long, ids array<long>")


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` for which ``a @ x`` comes closest to ``b``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        if slope.max(initial=-np.inf) <= 1e-7 * max(1.0, b.max()):
            break
        free[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (trial[free] > 0).all():
                break
            low = free & (trial <= 0)
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-9
            x[~free] = 0
        x = trial
    return x


def fill_patterns(count: np.ndarray, max_tokens: int) -> list[tuple[dict[int, int], int]]:
    """Use up most of ``count`` (pieces by length) by repeated patterns: (times by length, repeats)."""
    bins = min(BINS, max_tokens)
    klass = -(-np.arange(max_tokens + 1) * bins // max_tokens)  # rounded up, so that a pattern always fits
    have = np.bincount(klass, weights=count, minlength=bins + 1)
    used = [b for b in range(1, bins + 1) if have[b]]
    patterns = [p for a in used for p in (
        [(a,)] if a == bins else
        [(a, b) for b in (bins - a,) if b <= a and have[b]]
        + [(a, b, bins - a - b) for b in used if b <= a and 0 < bins - a - b <= b and have[bins - a - b]])]
    if not patterns:
        return []
    matrix = np.zeros((bins + 1, len(patterns)))
    for k, p in enumerate(patterns):
        np.add.at(matrix[:, k], list(p), 1)
    scale = max(1.0, have.max())
    times = np.floor(least_squares(matrix, have / scale) * scale + 1e-6).astype(np.int64)
    lengths = {b: [n for n in range(max_tokens, 0, -1) if klass[n] == b and count[n]] for b in used}
    groups = []
    for k in np.argsort(-times):
        left = int(times[k])
        while left > 0:
            chosen: dict[int, int] = {}
            for b in patterns[k]:
                n = next((n for n in lengths[b] if count[n] > chosen.get(n, 0)), None)
                if n is None:
                    left = 0
                    break
                chosen[n] = chosen.get(n, 0) + 1
            if left:
                m = min(left, *(int(count[n]) // t for n, t in chosen.items()))
                groups.append((chosen, m))
                left -= m
                for n, t in chosen.items():
                    count[n] -= t * m
                for b in set(patterns[k]):
                    while lengths[b] and not count[lengths[b][0]]:
                        lengths[b].pop(0)
    return groups


def plan_sequences(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> np.ndarray:
    """Runs of places: rows of (length, first piece, first sequence, pieces of that length a sequence, offset).

    The pieces of a length are taken in order: piece ``first + i`` of a run goes to sequence
    ``sequence + i // times`` at ``offset + i % times * length``.
    """
    count = np.zeros(max_tokens + 1, np.int64)
    for n, c in histogram.items():
        count[n] = c
    room: dict[int, list[tuple[dict[int, int], int]]] = {}
    gaps = 0  # a bitmap of the keys of room

    def put(held: dict[int, int], repeats: int) -> None:
        nonlocal gaps
        if repeats:
            gap = max_tokens - sum(n * t for n, t in held.items())
            room.setdefault(gap, []).append((held, repeats))
            gaps |= 1 << gap

    for held, repeats in fill_patterns(count, max_tokens):
        put(held, repeats)
    for n in range(max_tokens, 0, -1):
        left = int(count[n])
        while left:
            if over := gaps >> n:
                gap = n + (over & -over).bit_length() - 1
                held, repeats = room[gap].pop()
                if not room[gap]:
                    gaps &= ~(1 << gap)
            else:
                held, gap, repeats = {}, max_tokens, left
            each = gap // n
            full = min(repeats, left // each)
            rest = min(left - full * each, each) if full < repeats else 0
            put(held | {n: held.get(n, 0) + each}, full)
            if rest:
                put(held | {n: held.get(n, 0) + rest}, 1)
            if held:
                put(held, repeats - full - bool(rest))
            left -= full * each + rest
    runs, first, sequence = [], np.zeros(max_tokens + 1, np.int64), 0
    for held, repeats in (g for gap in sorted(room) for g in room[gap]):
        offset = 0
        for n, times in held.items():
            runs.append((n, first[n], sequence, times, offset))
            first[n] += times * repeats
            offset += n * times
        sequence += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``max_tokens`` tokens; one row per piece.

    A document is its text's ids and an end id; a null text has the end id alone. Only documents
    longer than a sequence are cut. Columns: ``id_col``, ``piece``, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, with ``keep_ids``,
    ``ids``. Repeated rows are packed as documents of their own. No documents give no rows.
    """
    pieces = cut(token_pieces(docs, tokenizer or tokenizer_file(), max_tokens, keep_ids, id_col, text_col))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_sequences(histogram, max_tokens)
    start_of = runs[:, 0] * (1 << 50) + runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        length, nth = length.to_numpy(), nth.to_numpy()
        run = runs[np.searchsorted(start_of, length * (1 << 50) + nth, side="right") - 1]
        i = nth - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 2] + i // run[:, 3]), pa.array(run[:, 4] + i % run[:, 3] * length)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                         *["ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and its ``ids``; needs pieces packed with ``keep_ids``."""
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))
