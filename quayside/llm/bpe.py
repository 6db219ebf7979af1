"""Byte-level BPE with a hierarchical-bitmap rank queue.

The pre-tokens of a batch start as single bytes in one linked list. Each adjacent pair that the
vocabulary can merge lies in the bucket of its merge rank, by position. A two-level bitmap marks the
filled buckets, so the next rank is two find-first-set steps away; entries whose pair has changed
since are skipped when met. All pairs of a rank merge in one step and touch only their neighbours, so
a pre-token of a million bytes costs little more per byte than a short one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import text_slices
from quayside.llm.hashing import distinct
from quayside.llm.stretches import Memory

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that are worked on at once.
SLICE = 8_000_000
WORD = 256


class RankQueue:
    """Positions by rank; ``pop`` gives the lowest rank with all its positions."""

    def __init__(self) -> None:
        self.top, self.low, self.buckets = 0, {}, {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:], strict=False):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                word, bit = divmod(rank, WORD)
                self.top |= 1 << word
                self.low[word] = self.low.get(word, 0) | 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.low[word]
        rank = word * WORD + (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.top &= self.top - 1
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else distinct(np.concatenate(parts))


class Encoder:
    """Encodes and decodes by a table of ranks, in which a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.split = ranks, regex.compile(SPLIT)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items()
                        for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = np.array(merges, np.int64).T.copy()
        #: Tokens that can be part of a merge of lower rank than their own.
        halves = np.stack([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.early = set(halves[halves > self.merged].tolist())
        self.memory = Memory(self.encode_stretches)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in order, and the piece of each."""
        data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64)
        piece, n = np.repeat(np.arange(len(pieces)), sizes), len(data)
        token, alive = self.of_byte[data], np.ones(n, bool)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1], before[ends - sizes] = -1, -1
        rank = np.full(n, -1)
        at = np.flatnonzero(after >= 0)
        rank[at] = self.rank_of(token[at], token[at + 1])
        queue, at = RankQueue(), np.flatnonzero(rank >= 0)
        if len(at):
            queue.push(rank[at], at)
        while queue.top:
            r, at = queue.pop()
            at = at[rank[at] == r]
            if not len(at):
                continue
            if r in self.early:  # a new pair may come before the piece's next one of this rank
                first = np.append(True, piece[at[1:]] != piece[at[:-1]])
                if not first.all():
                    queue.push(rank[at[~first]], at[~first])
                    at = at[first]
            elif (joined := after[at[:-1]] == at[1:]).any():  # of overlapping pairs, every other one merges
                run = np.flatnonzero(np.append(True, ~joined))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            gone = after[at]
            token[at], alive[gone], rank[gone] = r, False, -1
            beyond = after[at] = after[gone]
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            ahead = before[at]
            changed = distinct(np.concatenate([at, ahead[ahead >= 0]]))
            right = after[changed]
            new = np.where(right >= 0, self.rank_of(token[changed], token[right]), -1)
            rank[changed] = new
            if len(found := np.flatnonzero(new >= 0)):
                queue.push(new[found], changed[found])
        return token[alive], piece[alive]

    def encode_stretches(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as 32-bit integers."""
        split = [[p.encode() for p in self.split.findall(t)] for t in texts]
        pieces = [p for own in split for p in own]
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        parts = np.flatnonzero(whole < 0)
        token, piece = self.merge([pieces[i] for i in parts]) if len(parts) else (whole[:0], whole[:0])
        known = np.flatnonzero(whole >= 0)
        owner = np.concatenate([known, parts[piece]])
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate([whole[known], token])[order].astype("<i4").tobytes()
        ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(pieces))))[np.cumsum([0, *map(len, split)])] * 4
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, text: str) -> np.ndarray:
        return self.memory.ids(pa.array([text]))[0]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a rank file, one for each Python worker."""
    return Encoder(read_ranks(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of each token of a rank file, by id."""
    known = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())


def join_tokens(path: str, ids: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The bytes of several runs of ids, which begin at ``begin`` (one entry more)."""
    _, offsets, data = token_bytes(path).take(pa.array(ids)).buffers()
    ends = np.frombuffer(offsets, np.int64)[begin] if len(ids) else np.zeros(len(begin), np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")]).cast(pa.binary())


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row per input row: its id and ``ids``, the tokens of the whole text.

    With ``decoded``, also what ``decode_ids`` would add, from the same tasks.

    ``ranks`` is the path of a rank file that every executor can open. A null text counts as empty
    and has no tokens. Repeated rows give repeated results; other columns are ignored.
    """
    path = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for part in text_slices(batches, most=SLICE):
            ids, begin = own.memory.ids(part.column("text"))
            columns = {"id": part.column("id"), "ids": pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids))}
            yield pa.RecordBatch.from_pydict(columns | ({"decoded": join_tokens(path, ids, begin)} if decoded else {}))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>" + ", decoded binary" * decoded).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the tokens of ``ids_col`` stand for; null where that is null."""
    path = ranks or rank_file()

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        begin = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        found = join_tokens(path, ids.flatten().to_numpy(), begin)
        return pc.if_else(ids.is_valid(), found, None)

    return encoded.withColumn("decoded", joined(ids_col))
